"""Daily summaries of the training measurements, and quantiles of any span of days from them.

A summary is a quantile sketch: a few kilobytes that merge with others without losing
their error bound.  Specimens are read once, when their day is summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corolla.functions.validation import MEASUREMENTS
from corolla.plans.inputs import Inputs
from corolla.session import work_dir

#: Size of a sketch: ranks are off by about 0.35%, merged or not.
SKETCH_SIZE = 1000
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
SUMMARY = "class_index int, feature string, n bigint, sketch binary, day date"


def store_daily_summaries(measured: DataFrame, folder: str) -> None:
    """Summarise each day of (features, label, measured_at), replacing the stored summaries of these days only."""
    named = F.inline(F.arrays_zip(F.array(*map(F.lit, MEASUREMENTS)).alias("feature"), F.col("features").alias("value")))
    values = measured.where("measured_at is not null").select(
        F.to_date("measured_at").alias("day"), F.col("label").alias("class_index"), named)
    summaries = values.groupBy("day", "class_index", "feature").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
    # a day's few rows go to one file; all cores write, as opening files takes longer than filling them
    summaries.repartition(measured.sparkSession.sparkContext.defaultParallelism, "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def span_quantiles(summaries: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """Quantiles per class and measurement, for every month with a summary and for the whole period (month null).

    Each value is one that was measured; its rank is off by 1% at most.
    """
    merged = [F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")]
    months = summaries.groupBy(F.trunc("day", "month").alias("month"), "class_index", "feature").agg(*merged)
    whole = months.groupBy(F.lit(None).cast("date").alias("month"), "class_index", "feature").agg(*merged)
    ranks = F.array(*map(F.lit, quantiles))
    each = F.inline(F.arrays_zip(ranks.alias("q"), F.kll_sketch_get_quantile_double("sketch", ranks).alias("value")))
    return months.union(whole).select("month", "class_index", "feature", "n", each).select(
        "month", "class_index", "feature", "q", "n", "value")


def measurement_quantiles_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summarise every day of the training table, then answer all months and the whole period from the summaries."""
    folder = out_dir or work_dir(spark, "daily-summaries")
    store_daily_summaries(Inputs(spark, base_dir).training(keep=("measured_at",)), folder)
    return span_quantiles(spark.read.schema(SUMMARY).parquet(folder))
