"""Scored requests by the day they were sent, kept up to date as late ones arrive.

A day's folder has one part for each day on which requests for it arrived, so a run writes
only its own parts, a repeated run replaces them by the same rows, and nothing that was
exported before is read or written again.  A backlog of runs is written in one go.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corolla.plans.inputs import Inputs
from corolla.plans.requests import checked_requests, score_requests, stored_model
from corolla.session import work_dir

EXPORTED = "request_id bigint, predicted string, sent_date date, run_date date"


def first_received(requests: DataFrame, run_date: date | None) -> DataFrame:
    """The ``requests`` rows received on ``run_date`` whose ids had not arrived before; all rows without a date."""
    if run_date is None:
        return requests
    start = F.lit(run_date).cast("timestamp_ntz")
    end = F.date_add(F.lit(run_date), 1).cast("timestamp_ntz")
    known = requests.where(F.col("received_at") < start).select("request_id")
    return requests.where((F.col("received_at") >= start) & (F.col("received_at") < end)).join(known, "request_id", "left_anti")


def late_request_export_job(
    spark: SparkSession, base_dir: str, run_date: str | None = None, dest: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """Add the requests that arrived on ``run_date`` to the days they were sent; without a date, run every day of the table.

    Returns one row per run and day that gained requests: how many, and how many the day has from
    this run and those before it.  Rejected requests and those without a sending time are left out.
    """
    inputs, target = Inputs(spark, base_dir), dest or work_dir(spark, "late-requests")
    run = date.fromisoformat(str(run_date)) if run_date is not None else None
    checked = checked_requests(first_received(inputs.table("predict_requests"), run))
    checked = checked.where("reason is null and sent_at is not null").drop("rejected_body")
    scored = score_requests(inputs, checked, stored_model(inputs, model_dir)).select(
        "request_id", inputs.vocab.display(F.col("predicted")).alias("predicted"),
        F.to_date("sent_at").alias("sent_date"), F.to_date("received_at").alias("run_date"))
    # a day's rows are written together, those of a busy day by several tasks
    scored.hint("rebalance", "sent_date", "run_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("sent_date", "run_date").parquet(target)

    runs = spark.read.schema(EXPORTED).parquet(target).groupBy("run_date", "sent_date").agg(F.count("*").alias("n_new"))
    so_far = Window.partitionBy("sent_date").orderBy("run_date")
    report = runs.withColumn("n_total", F.sum("n_new").over(so_far))
    return report if run is None else report.where(F.col("run_date") == F.lit(run))
