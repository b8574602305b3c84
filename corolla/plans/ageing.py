"""How fast a model loses accuracy on newly measured specimens when it is not trained anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corolla.functions.numbers import percent_of_counts
from corolla.operators.knn import nearest_neighbours
from corolla.plans.inputs import Inputs

RESULT = "trained_before date, tested_month date, n_train long, n long, n_correct long, accuracy double"


def ageing_of(measured: DataFrame) -> DataFrame:
    """Accuracy by month of models that each know the specimens measured before a month, on that month and all later.

    ``measured`` holds (specimen_id, features, label, measured_at).  A vector is compared with each
    month's specimens once; the nearest of several months is the nearest of all before.
    """
    spark = measured.sparkSession
    dated = measured.where("measured_at is not null").withColumn("month", F.trunc("measured_at", "month"))
    sizes = dated.groupBy("month").count().orderBy("month").collect()  # one row per calendar month
    if len(sizes) < 2:
        return spark.createDataFrame([], RESULT)
    months = spark.createDataFrame(
        [(i, r.month, sum(s["count"] for s in sizes[:i])) for i, r in enumerate(sizes)], "no int, month date, n_train long")
    rows = dated.join(F.broadcast(months), "month").select("specimen_id", "features", "label", "no").checkpoint()

    vectors = rows.groupBy("features").agg(F.min("specimen_id").alias("vid"), F.max("no").alias("last"))
    earlier = vectors.where("last > 0").select(
        F.col("vid").alias("query_id"), "features", F.explode(F.sequence(F.lit(0), F.col("last") - 1)).alias("known"))
    found = nearest_neighbours(
        rows, earlier, 1, query_id2="known", train_group="no", query_group="known", group_rule="same")
    so_far = Window.partitionBy("qid").orderBy("qid2")
    answers = found.withColumn("best", F.min(F.struct("sq_distance", "tid", "label")).over(so_far)).select(
        F.col("qid").alias("vid"), (F.col("qid2") + 1).cast("int").alias("trained"), F.col("best.label").alias("predicted"))

    asked = rows.groupBy("features", "no", "label").agg(F.count("*").alias("n")).join(vectors, "features")
    scored = asked.join(answers, "vid").where("trained <= no").groupBy("trained", "no").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("predicted") == F.col("label"), F.col("n")).otherwise(0)).alias("n_correct"))
    trained = months.select(F.col("no").alias("trained"), F.col("month").alias("trained_before"), "n_train")
    tested = months.select("no", F.col("month").alias("tested_month"))
    return scored.join(F.broadcast(trained), "trained").join(F.broadcast(tested), "no").select(
        "trained_before", "tested_month", "n_train", "n", "n_correct",
        percent_of_counts(F.col("n_correct"), F.col("n")).alias("accuracy"))


def model_ageing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of every month's model on the specimens measured in that month and in each later one."""
    return ageing_of(Inputs(spark, base_dir).training(keep=("measured_at",)))
