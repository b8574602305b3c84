"""A smaller nearest-neighbour model with the same answers for every training row.

Rows are added until no vector is answered wrongly any more: each round, every row of
the small model gains near vectors of each other class that it still answers for.
Then spare rows are taken out: those whose vectors would all get the same answer from their
second-nearest row.  Rows that step in for each other never go in the same round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corolla.operators.knn import nearest_neighbours
from corolla.session import checkpoint_root

#: Most rows of a class that one row of the small model gains in a round; more take fewer rounds but leave more to remove.
GAINED = 2


def condensed(rows: DataFrame) -> DataFrame:
    """The rows (specimen_id, features, label) that the one-nearest-neighbour answers need, none of them spare.

    Ties go to the lowest specimen_id, as in the full model.
    """
    checkpoint_root(rows.sparkSession)
    vectors = rows.groupBy("features").agg(F.min("specimen_id").alias("query_id")).checkpoint()
    if vectors.isEmpty():
        raise ValueError("no training row")
    full = nearest_neighbours(rows, vectors).select(
        F.col("qid").alias("query_id"), F.col("tid").alias("specimen_id"), F.col("label").alias("answer"))
    points = vectors.join(full, "query_id").checkpoint()
    # of the full model, only rows that answer for a vector can be needed
    answering = rows.join(points.select("specimen_id").distinct(), "specimen_id").checkpoint()
    kept = answering.select(F.min("specimen_id").alias("specimen_id"))
    while (more := _needed(answering.join(kept, "specimen_id"), points)) is not None:
        kept = kept.union(more).checkpoint()
    while (fewer := _without_spare(answering.join(kept, "specimen_id"), points)) is not None:
        kept = fewer
    return answering.join(kept, "specimen_id").select("specimen_id", "features", "label")


def _needed(model: DataFrame, points: DataFrame) -> DataFrame | None:
    """Rows that put some wrong answers of ``model`` right, or None if there are none."""
    found = nearest_neighbours(model, points.select("query_id", "features"))
    wrong = found.join(points.select(F.col("query_id").alias("qid"), "specimen_id", "answer"), "qid").where("label != answer")
    draw = F.pmod(F.xxhash64("qid"), F.lit(GAINED))
    nearest = wrong.groupBy("tid", "answer", draw).agg(F.min(F.struct("sq_distance", "specimen_id")).alias("new"))
    more = nearest.select("new.specimen_id").distinct().checkpoint()
    return None if more.isEmpty() else more


def _without_spare(model: DataFrame, points: DataFrame) -> DataFrame | None:
    """The ids of ``model`` without some spare rows, or None if no row is spare."""
    if model.count() < 2:
        return None
    found = nearest_neighbours(model, points.select("query_id", "features"), 2)
    at = lambda rank, column: F.max(F.when(F.col("rank") == rank, F.col(column)))
    pairs = found.groupBy("qid").agg(at(1, "tid").alias("first"), at(2, "tid").alias("second"), at(2, "label").alias("instead"))
    pairs = pairs.join(points.select(F.col("query_id").alias("qid"), "answer"), "qid").groupBy("first", "second").agg(
        F.bool_and(F.col("instead") == F.col("answer")).alias("same")).checkpoint()
    needed = pairs.where("not same").select(F.col("first").alias("specimen_id")).distinct()
    spare = model.select("specimen_id").join(needed, "specimen_id", "left_anti").checkpoint()
    if spare.isEmpty():
        return None
    # of two spare rows that step in for each other, the one with the higher hash may go
    both = pairs.join(spare.withColumnRenamed("specimen_id", "first"), "first", "left_semi").join(
        spare.withColumnRenamed("specimen_id", "second"), "second", "left_semi")
    order = lambda column: F.struct(F.xxhash64(column).alias("hash"), F.col(column).alias("id"))
    stays = both.select(F.least(order("first"), order("second"))["id"].alias("specimen_id")).distinct()
    gone = spare.join(stays, "specimen_id", "left_anti")
    return model.select("specimen_id").join(gone, "specimen_id", "left_anti").checkpoint()
