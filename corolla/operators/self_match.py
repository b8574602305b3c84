"""Training accuracy of one-nearest-neighbour models without a neighbour search.

A training row's nearest row is itself, or one so close that the distance rounds
to zero; among these the lowest key decides.  So only vectors that nearly touch
have to meet: each distinct vector lies in one cell of a fine grid and is also
listed in the cells that it nearly touches, and an equi-join on group and cell
brings them together.  Groups never meet, and copies of a vector are one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = 1e-4
#: Squared distances below 5e-10 round to zero at nine decimals; this is a little over their root.
REACH = 2.3e-5


def _cell(value: Column) -> Column:
    return F.floor(value / CELL + 0.5)


def _touched_cells(features: Column) -> Column:
    """Every grid cell within REACH of a vector: one, unless it lies at an edge."""
    def with_edges(cells: Column, value: Column) -> Column:
        edges = F.array_distinct(F.array(_cell(value - REACH), _cell(value + REACH)))
        return F.flatten(F.transform(edges, lambda edge: F.transform(cells, lambda cell: F.concat(cell, F.array(edge)))))

    return F.aggregate(features, F.array(F.array().cast("array<bigint>")), with_edges)


def training_hits(rows: DataFrame, key: str, group: str | None = None) -> DataFrame:
    """(group, n, n_correct): per group, the rows whose nearest row of that group, itself included, has their label.

    ``rows`` holds (key, features, label[, group]); null is a group too.  Without
    ``group`` all rows form one group, named null.
    """
    rows = rows.select((F.col(group) if group else F.lit(None).cast("int")).alias("g"), key, "features", "label")
    counts = rows.groupBy("g", "features", "label").agg(F.count("*").alias("n"), F.min(key).alias("key"))
    vectors = counts.groupBy("g", "features").agg(
        F.min(F.struct("key", "label")).alias("first"), F.collect_list(F.struct("label", "n")).alias("labels"))

    own = vectors.select("g", "features", "labels", F.struct("g", F.transform("features", _cell).alias("at")).alias("cell"))
    listed = vectors.select("g", "first", F.col("features").alias("other"), F.explode(_touched_cells(F.col("features"))).alias("at"))
    listed = listed.select("first", "other", F.struct("g", "at").alias("cell"))
    apart = F.aggregate(
        F.zip_with("features", "other", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, square: total + square)
    near = own.join(listed, "cell").where(F.floor(apart * 1e9 + 0.5) == 0)
    nearest = near.groupBy("g", "features").agg(F.min("first").alias("nearest"), F.first("labels").alias("labels"))
    scored = nearest.select("g", "nearest.label", F.explode("labels").alias("own"))
    return scored.groupBy(F.col("g").alias(group or "group")).agg(
        F.sum("own.n").alias("n"), F.sum(F.when(F.col("own.label") == F.col("label"), F.col("own.n")).otherwise(0)).alias("n_correct"))
