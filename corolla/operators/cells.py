"""Nearest neighbours among wide vectors, with a stated share of misses.

Boxes can't prune at this width, so vectors are dealt to cells around centroids, and
each looks for neighbours in the cells nearest to it only.  How many cells that takes
depends on the data: it is measured on sampled vectors whose true neighbours are
found by one pass over all others.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corolla.session import checkpoint_root, ship_package

CELL_VECTORS = 2000
MOST_CELLS = 4096
SAMPLE = 40_000  #: vectors that centroids are fitted on
PROBED = 200  #: vectors whose true neighbours are found
BLOCK = 4_000_000  #: distances held at a time


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T


def centroids(sample: np.ndarray, n: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``n`` cells (Lloyd's algorithm, from the first vectors of the sample)."""
    centres = sample[:n].copy()
    for _ in range(rounds):
        nearest = np.concatenate([_squares(p, centres).argmin(1) for p in np.split(sample, range(5000, len(sample), 5000))])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _nearest_cells(centres: np.ndarray, n: int, batches):
    """Add each vector's ``n`` nearest cells, its own first."""
    for batch in batches:
        order = np.argsort(_squares(_matrix(batch.column("vector")), centres), 1, kind="stable")[:, :n].astype(np.int32)
        lists = pa.ListArray.from_arrays(np.arange(len(order) + 1, dtype=np.int32) * order.shape[1], order.ravel())
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "cells"])


def _shortlist(queries: np.ndarray, vectors: np.ndarray, k: int):
    """(query, vector, distance) of the k nearest vectors of every query, distances worked out exactly."""
    for start in range(0, len(queries), max(BLOCK // len(vectors), 1)):
        part = queries[start : start + max(BLOCK // len(vectors), 1)]
        rough = _squares(part, vectors)
        few = min(k + 8, len(vectors))  # rounding can't move a neighbour further down
        near = np.argpartition(rough, few - 1, 1)[:, :few]
        apart = np.sqrt(((part[:, None] - vectors[near]) ** 2).sum(2))
        order = np.argsort(apart, 1, kind="stable")[:, :k]
        row = np.repeat(np.arange(len(part)), order.shape[1])
        yield row + start, np.take_along_axis(near, order, 1).ravel(), np.take_along_axis(apart, order, 1).ravel()


def _true_neighbours(sample: np.ndarray, k: int, batches):
    for batch in batches:
        if batch.num_rows:
            cells = batch.column("cells").flatten().to_numpy()
            for query, vector, distance in _shortlist(sample, _matrix(batch.column("vector")), k):
                yield pa.RecordBatch.from_pydict({"query": query, "cell": cells[vector], "distance": distance})


def _search(k: int, asked: pa.Table, cell: pa.Table) -> pa.Table:
    schema = pa.schema([("query", pa.int64()), ("distance", pa.float64()), ("ids", pa.list_(pa.int64()))])
    if not len(asked) or not len(cell):
        return schema.empty_table()
    found = list(_shortlist(_matrix(asked["vector"]), _matrix(cell["vector"]), k))
    query, vector, distance = (np.concatenate(side) for side in zip(*found, strict=True))
    return pa.table([asked["query"].to_numpy()[query], distance, cell["ids"].combine_chunks().take(pa.array(vector))], schema=schema)


def similar_vectors(rows: DataFrame, k: int = 10, recall: float = 0.97) -> DataFrame:
    """The ``k`` rows found nearest to each row of (id, vector: array<double>); ids are unique, vectors equally long.

    Returns (id, rank, neighbour_id, distance).  About ``recall`` of the true
    neighbours are found; equal vectors are neighbours at distance 0.  Equal vectors are
    searched once and stored with the few ids that a result can name.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    few = rows.withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    n = distinct.count()
    if not n:
        return spark.createDataFrame([], "id long, rank int, neighbour_id long, distance double")
    drawn = distinct.orderBy(F.xxhash64("vector")).select("vector").limit(SAMPLE).toArrow()
    sample = _matrix(drawn["vector"])
    centres = centroids(sample, min(-(-n // CELL_VECTORS), MOST_CELLS, len(sample)))

    placed = distinct.mapInArrow(partial(_nearest_cells, centres, 1), "vector array<double>, ids array<long>, cells array<int>")
    probed = sample[:PROBED]
    near = placed.mapInArrow(partial(_true_neighbours, probed, k + 1), "query long, cell int, distance double")
    first = F.row_number().over(Window.partitionBy("query").orderBy("distance"))
    true = near.withColumn("place", first).where(F.col("place") <= k + 1).select("query", "cell").toPandas()
    order = np.argsort(_squares(probed, centres), 1, kind="stable").argsort(1)
    needed = order[true["query"], true["cell"]] + 1  # cells to visit until this neighbour is met
    probes = int(np.quantile(needed, recall, method="higher"))

    asked = distinct.select("vector", "ids").mapInArrow(
        partial(_nearest_cells, centres, probes), "vector array<double>, ids array<long>, cells array<int>")
    asked = asked.select(F.col("ids")[0].alias("query"), "vector", F.explode("cells").alias("cell"))
    cells = placed.select("ids", "vector", F.col("cells")[0].alias("cell"))
    # no task holds more than some cells' worth of vectors or of searches
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / (8 * CELL_VECTORS)).alias("parts")).join(
        asked.groupBy("cell").agg(F.ceil(F.count("*") / (32 * CELL_VECTORS)).alias("blocks")), "cell").checkpoint()
    split = lambda name: F.pmod(F.xxhash64("vector"), F.col(name))
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    asked = asked.join(sizes, "cell").withColumn("block", split("blocks")).withColumn("part", every("parts"))
    cells = cells.join(sizes, "cell").withColumn("part", split("parts")).withColumn("block", every("blocks"))
    found = asked.select("cell", "part", "block", "query", "vector").groupBy("cell", "part", "block").cogroup(
        cells.select(F.col("cell").alias("c"), F.col("part").alias("p"), F.col("block").alias("b"), "ids", "vector").groupBy("c", "p", "b")
    ).applyInArrow(partial(_search, k + 1), "query long, distance double, ids array<long>")

    best = F.row_number().over(Window.partitionBy("query").orderBy("distance", F.col("ids")[0]))
    named = F.transform("ids", lambda i: F.struct("distance", i.alias("id")))
    merged = found.withColumn("place", best).where(F.col("place") <= k + 1).groupBy("query").agg(
        F.sort_array(F.flatten(F.collect_list(named))).alias("near"))
    results = distinct.select("vector", F.col("ids")[0].alias("query")).join(merged, "query").select("vector", "near")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)
    return rows.join(results, "vector").select("id", F.posexplode(others).alias("rank", "other")).select(
        "id", (F.col("rank") + 1).alias("rank"), F.col("other.id").alias("neighbour_id"), F.col("other.distance").alias("distance"))
