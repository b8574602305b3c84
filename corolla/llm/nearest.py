"""Approximate nearest neighbours: a small-world graph per shard of the vectors, results merged over shards.

Equal vectors are stored once with their smallest ids, so a vector held by many
rows neither fills a shard nor cuts a graph in two.  Graphs are a table with one row per
vector (its ids, the vector and a flat array of neighbour numbers); searches read it as
often as they like.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corolla.llm.small_world import LINKS, SmallWorld, level_sizes
from corolla.llm.storage import saved
from corolla.session import ship_package

GRAPH = "size int, shard long, number int, ids array<long>, vector array<double>, neighbours array<int>"
FOUND = "query_id long, vec_id long, score double"


def usable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector as doubles) of the rows whose vector is neither null, empty nor zero and holds finite numbers only."""
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy()
    return values.reshape(len(column), -1)


def _scaled(vectors: np.ndarray, like: np.ndarray) -> np.ndarray:
    """``vectors`` moved and scaled so that ``like`` lies around zero and fits single precision."""
    centre = (like / len(like)).sum(0)
    with np.errstate(over="ignore"):
        largest = np.abs(like - centre).max()
        return np.clip((vectors - centre) / (largest or 1), -1e9, 1e9).astype(np.float32)


def _build(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("drawn")
    vectors = _matrix(shard["vector"])
    levels = SmallWorld(_scaled(vectors, vectors)).levels
    # a vector's neighbours in every level that holds it, end to end
    depth = sum((np.arange(len(vectors)) < len(links)).astype(np.int64) for links in levels)
    ends = np.cumsum(depth) * LINKS
    flat = np.empty(ends[-1], np.int32)
    for level, links in enumerate(levels):
        begin = (ends - depth * LINKS)[: len(links)] + level * LINKS
        flat[begin[:, None] + np.arange(LINKS)] = links
    neighbours = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), flat)
    number = pa.array(np.arange(len(vectors), dtype=np.int32))
    return pa.table({"size": shard["size"], "shard": shard["shard"], "number": number, "ids": shard["ids"],
                     "vector": shard["vector"], "neighbours": neighbours})


def build_graphs(rows: DataFrame, id_column: str, vector_column: str, copies: int = 11, shard_vectors: int = 20_000) -> DataFrame:
    """Graphs over all usable vectors, at most about ``shard_vectors`` in each; of equal vectors, the ``copies`` smallest ids.

    Vectors of different lengths never share a graph.
    """
    ship_package(rows.sparkSession)
    first = Window.partitionBy("vector").orderBy("id")
    few = usable(rows, id_column, vector_column).withColumn("place", F.row_number().over(first)).where(F.col("place") <= copies)
    distinct = saved(few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    n_shards = -(-distinct.count() // shard_vectors) or 1
    drawn = F.xxhash64("vector")
    placed = distinct.select(F.size("vector").alias("size"), F.pmod(drawn, F.lit(n_shards)).alias("shard"), drawn.alias("drawn"), "ids", "vector")
    return saved(placed.groupBy("size", "shard").applyInArrow(_build, GRAPH), "graphs")


def _search(k: int, width: int, graph: pa.Table, queries: pa.Table) -> pa.Table:
    if not len(graph) or not len(queries):
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    graph = graph.sort_by("number")
    vectors, asked = _matrix(graph["vector"]), _matrix(queries["vector"])
    neighbours = graph["neighbours"].combine_chunks()
    begin, flat = neighbours.offsets.to_numpy()[:-1], neighbours.values.to_numpy()
    levels = [flat[begin[:size, None] + level * LINKS + np.arange(LINKS)] for level, size in enumerate(level_sizes(len(vectors)))]
    world = SmallWorld(_scaled(vectors, vectors), levels)
    near = world.nearest(_scaled(asked, vectors), max(width, k + 1))
    ids, names = graph["ids"].to_pylist(), queries["id"].to_pylist()
    found = []
    for name, query, at in zip(names, asked, near, strict=True):
        at = at[at >= 0]
        with np.errstate(over="ignore"):
            apart = np.sqrt(((vectors[at] - query) ** 2).sum(1))
        first = np.argsort(apart, kind="stable")
        last = apart[first[min(k, len(at) - 1)]]  # with copies and ties, these hold the k nearest others
        rows = sorted((float(d), i) for d, a in zip(apart, at, strict=True) if d <= last for i in ids[a] if i != name)
        found += [(name, i, d) for d, i in rows[:k]]
    columns = zip(*found, strict=True) if found else ([], [], [])
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)),
                    pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def nearest(
    queries: DataFrame, graphs: DataFrame, id_column: str, vector_column: str, k: int = 10, width: int = 256,
    block_queries: int = 20_000,
) -> DataFrame:
    """The ``k`` rows found nearest to every usable query by Euclidean distance, never the query's own id.

    Returns (query_id, rank, vec_id, score), nearest first and ties by the smaller id;
    fewer than k only where there are fewer others of the same length.  Rows that share
    an id count as one, at the nearest of their vectors.  Queries meet
    every graph, in blocks: no task holds more than one graph and one block.  ``graphs``
    must have been built with ``copies`` above k.  A larger ``width`` misses fewer neighbours.
    """
    asked = usable(queries, id_column, vector_column)
    n_blocks = -(-asked.count() // block_queries) or 1
    shards = graphs.select("size", F.col("shard").alias("graph")).distinct()
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))).withColumn("size", F.size("vector"))
    asked = asked.join(shards, "size").select("size", "graph", "block", "id", "vector")
    blocks = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    pairs = blocks.groupBy("size", "shard", "block").cogroup(asked.groupBy("size", "graph", "block"))
    found = pairs.applyInArrow(partial(_search, k, width), FOUND)
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
