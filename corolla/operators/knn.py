"""Exact k-nearest-neighbour search over DataFrames, partitioned in space.

Neighbour order is ascending squared Euclidean distance rounded to nine
decimals, then ascending training key (``tid``, then ``tid2``).  The search
never forms a cross product:

1. Training rows are folded per distinct vector (and group), keeping only the
   ``k`` lowest keys of each vector, so a vector repeated a billion times
   costs ``k`` rows.  The fold is a map-side partial aggregate.
2. Samples of the folded vectors, some per leaf, fix a KD split of space into
   ``2**depth`` leaves of about ``leaf_size`` vectors each, a few levels at a time and
   each part of space in a task of its own; the exact bounding
   box of every leaf is then aggregated from the data (one row per leaf).
3. Phase one: every query meets the training rows of the leaf it falls in
   (a co-grouped equi-join on the leaf) and takes its local top ``k``.  The
   ``k``-th distance found bounds the search radius.
4. Phase two: a query visits only the other leaves whose bounding box comes
   within that radius, found by descending the KD tree; the local results
   are merged with phase one by a per-query top-``k``.

Leaves with many queries are split by a salt, and their training rows are
replicated once per salt, so no group of work grows with the query count.
Only the split tree and per-leaf boxes (bounded by the leaf count) reach the
driver.  With ``approximate=True`` phase two runs only for queries whose home
leaf held fewer than ``k`` candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corolla.session import checkpoint_root, ship_package

LEAF_SIZE = 1024
#: Sampled vectors per leaf, so that leaves stay even however many there are.
SAMPLE_PER_LEAF = 64
#: Levels of the split tree that one task works out, which bounds its sample.
LEVELS_PER_TASK = 10
MAX_GROUP_QUERIES = 25_000
#: Distances that a task works out together: few enough for a processor's cache.
BLOCK_CELLS = 60_000
#: Queries times leaves that a task routes together.
ROUTED_CELLS = 2_000_000
_SCALE = 1e9  # distances are compared after rounding to nine decimals
_FARTHEST = np.finfo(np.float64).max  # stands for all distances too large for a double, which tie


@dataclass(frozen=True)
class SpatialIndex:
    """A KD split of space: node ``n`` has children ``2n`` and ``2n+1``; leaves are ``2**depth .. 2**(depth+1)-1``."""

    depth: int
    split_dim: np.ndarray
    split_val: np.ndarray
    lo: np.ndarray | None = None
    hi: np.ndarray | None = None
    filled: np.ndarray | None = None
    count: np.ndarray | None = None

    @property
    def n_leaves(self) -> int:
        return 1 << self.depth

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        node = np.ones(len(x), dtype=np.int64)
        rows = np.arange(len(x))
        for _ in range(self.depth):
            d = self.split_dim[node]
            node = 2 * node + (x[rows, d] >= self.split_val[node]).astype(np.int64)
        return node - self.n_leaves

    def with_boxes(self, leaf_lo: np.ndarray, leaf_hi: np.ndarray, leaf_count: np.ndarray) -> "SpatialIndex":
        p = self.n_leaves
        dim = leaf_lo.shape[1]
        lo = np.full((2 * p, dim), np.inf)
        hi = np.full((2 * p, dim), -np.inf)
        count = np.zeros(2 * p, dtype=np.int64)
        lo[p:] = leaf_lo
        hi[p:] = leaf_hi
        count[p:] = leaf_count
        while p > 1:  # one level of the tree at a time
            p //= 2
            children, node = slice(2 * p, 4 * p), slice(p, 2 * p)
            lo[node] = lo[children].reshape(p, 2, dim).min(axis=1)
            hi[node] = hi[children].reshape(p, 2, dim).max(axis=1)
            count[node] = count[children].reshape(p, 2).sum(axis=1)
        return SpatialIndex(self.depth, self.split_dim, self.split_val, lo, hi, count > 0, count)

    def reach(self, x: np.ndarray, leaf: int, k: int) -> np.ndarray:
        """Squared radius around each query in ``leaf`` that surely holds ``k`` rows.

        Among the leaves around the query's own that together hold some times
        ``k`` rows, it takes in whole leaves, nearest far corner first.
        """
        node, height = leaf + self.n_leaves, 0
        while node > 1 and self.count[node] < 16 * k:
            node, height = node // 2, height + 1
        near = np.arange(node << height, (node + 1) << height)
        near = near[self.filled[near]]
        lo, hi, count = self.lo[near], self.hi[near], self.count[near]
        far = (np.maximum(np.abs(x[:, None] - lo), np.abs(hi - x[:, None])) ** 2).sum(axis=2)
        order = np.argsort(far, axis=1)
        enough = (np.cumsum(count[order], axis=1) >= k).argmax(axis=1)
        rows = np.arange(len(x))
        return far[rows, order[rows, enough]]

    def leaves_near(self, x: np.ndarray, r2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query position, leaf) whose box lies within squared radius ``r2`` of the query."""
        qi = np.arange(len(x))
        node = np.ones(len(x), dtype=np.int64)
        keep = self.filled[node] & (_box_dist2(x[qi], self.lo[node], self.hi[node]) <= r2[qi])
        qi, node = qi[keep], node[keep]
        for _ in range(self.depth):
            qi = np.concatenate([qi, qi])
            node = np.concatenate([2 * node, 2 * node + 1])
            keep = self.filled[node] & (_box_dist2(x[qi], self.lo[node], self.hi[node]) <= r2[qi])
            qi, node = qi[keep], node[keep]
        return qi, node - self.n_leaves


def _box_dist2(x: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    gap = np.maximum(np.maximum(lo - x, x - hi), 0.0)
    gap = np.where(np.isfinite(gap), gap, np.inf)
    return (gap * gap).sum(axis=1)


def build_splits(sample: np.ndarray, depth: int) -> SpatialIndex:
    """Median splits on the dimension of widest spread, built from a bounded sample."""
    p = 1 << depth
    split_dim = np.zeros(max(p, 1), dtype=np.int64)
    split_val = np.full(max(p, 1), np.inf)
    stack = [(1, np.arange(len(sample)), 0)]
    while stack:
        node, idx, level = stack.pop()
        if level == depth:
            continue
        pts = sample[idx]
        if len(pts) > 0:
            spread = pts.max(axis=0) - pts.min(axis=0)
            d = int(np.argmax(spread))
            col = pts[:, d]
            v = float(np.median(col))
            if (col >= v).all():
                above = col[col > col.min()]
                v = float(above.min()) if len(above) else np.inf
            split_dim[node] = d
            split_val[node] = v
            right = col >= v
        else:
            right = np.zeros(0, dtype=bool)
        stack.append((2 * node, idx[~right], level + 1))
        stack.append((2 * node + 1, idx[right], level + 1))
    return SpatialIndex(depth, split_dim, split_val)


def _split_space(vectors: DataFrame, n: int, depth: int, fcols: list[str]) -> SpatialIndex:
    """The KD split of ``n`` vectors into ``2**depth`` leaves; only split values leave the tasks."""
    index = build_splits(np.zeros((0, len(fcols))), depth)
    for top in range(0, depth, LEVELS_PER_TASK):
        levels = min(LEVELS_PER_TASK, depth - top)
        sample = vectors.sample(fraction=min(1.0, (SAMPLE_PER_LEAF << (top + levels)) / n), seed=17 + top)
        above = vectors.sparkSession.sparkContext.broadcast(SpatialIndex(top, index.split_dim, index.split_val))
        split = _subtree_splits(fcols, top, levels)
        found = with_leaf(sample, above, fcols).groupBy("leaf").applyInPandas(split, "node long, dim int, value double").toPandas()
        index.split_dim[found["node"]] = found["dim"]
        index.split_val[found["node"]] = found["value"]
    return index


def _subtree_splits(fcols: list[str], top: int, levels: int):
    """Pandas function for the sample of one node of level ``top``: the splits of the ``levels`` below."""

    def split(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        inner = build_splits(part[fcols].to_numpy(dtype=np.float64), levels)
        node = np.arange(1, 1 << levels)
        level = np.frexp(node)[1] - 1
        outer = (((1 << top) + int(key[0]) - 1) << level) + node
        return pd.DataFrame({"node": outer, "dim": inner.split_dim[node], "value": inner.split_val[node]})

    return split


def with_leaf(df: DataFrame, tree, fcols: list[str]) -> DataFrame:
    """Add the KD leaf of (fcols) as column ``leaf``; ``tree`` is the broadcast index, so the plan does not grow with it."""

    @F.pandas_udf("int")
    def leaf(points: pd.DataFrame) -> pd.Series:
        return pd.Series(tree.value.leaf_of(points.to_numpy(dtype=np.float64)).astype(np.int32))

    return df.withColumn("leaf", leaf(F.struct(*fcols)))


def _feature_cols(dim: int) -> list[str]:
    return [f"f{i}" for i in range(dim)]


def _candidate_schema(dim: int) -> str:
    cols = ", ".join(f"f{i} double" for i in range(dim))
    return (
        "kind int, qid long, qid2 long, tid long, tid2 long, label int, sqd double, dist double, "
        f"leaf int, qgrp string, {cols}"
    )


def square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``a`` to every row of ``b``, one dimension at a time."""
    total = np.zeros((len(a), len(b)))
    with np.errstate(over="ignore"):
        for x, y in zip(a.T, b.T, strict=True):
            apart = x[:, None] - y
            apart *= apart
            total += apart
    return total


def _lowest(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and values of the ``k`` lowest of every row, ties in column order; ``values`` is used up."""
    rows = np.arange(len(values))
    found = np.empty((len(values), k), dtype=np.int64)
    lowest = np.empty((len(values), k))
    for i in range(k):  # k passes cost less than a sort of whole rows
        found[:, i] = values.argmin(axis=1)
        lowest[:, i] = values[rows, found[:, i]]
        values[rows, found[:, i]] = np.inf
    return found, lowest


def _local_search(index: SpatialIndex, k: int, dim: int, rule: str | None, route: bool, approximate: bool):
    """Pandas function for one (leaf, salt) group: local top-k, plus routing rows when ``route``."""
    fcols = _feature_cols(dim)
    out_cols = ["kind", "qid", "qid2", "tid", "tid2", "label", "sqd", "dist", "leaf", "qgrp", *fcols]

    def empty() -> pd.DataFrame:
        return pd.DataFrame({c: pd.Series(dtype="float64") for c in out_cols}).astype(
            {"kind": "int32", "qid": "int64", "qid2": "int64", "tid": "int64", "tid2": "int64", "label": "int32",
             "leaf": "int32", "qgrp": "object"}
        )

    def search(key, q: pd.DataFrame, t: pd.DataFrame) -> pd.DataFrame:
        if len(q) == 0:
            return empty()
        home = int(key[0])
        Q = q[fcols].to_numpy(dtype=np.float64)
        qid = q["qid"].to_numpy(dtype=np.int64)
        qid2 = q["qid2"].to_numpy(dtype=np.int64)
        qg = q["qgrp"].to_numpy(dtype=object)
        parts = []
        r2 = np.full(len(q), np.inf)
        if len(t) > 0:
            t = t.sort_values(["tid", "tid2"], kind="stable")
            T = t[fcols].to_numpy(dtype=np.float64)
            tid = t["tid"].to_numpy(dtype=np.int64)
            tid2 = t["tid2"].to_numpy(dtype=np.int64)
            lab = t["label"].to_numpy(dtype=np.int32)
            tg = t["tgrp"].to_numpy(dtype=object)
            kk = min(k, len(T))
            block = max(1, BLOCK_CELLS // len(T))
            for s in range(0, len(Q), block):
                qb = Q[s:s + block]
                with np.errstate(over="ignore"):
                    dist2 = square_distances(qb, T)
                    rkey = dist2 * _SCALE
                rkey += 0.5
                np.minimum(np.floor(rkey, out=rkey), _FARTHEST, out=rkey)
                if rule == "same":
                    rkey = np.where(qg[s:s + block, None] == tg[None, :], rkey, np.inf)
                elif rule == "other":
                    rkey = np.where(qg[s:s + block, None] != tg[None, :], rkey, np.inf)
                idx, sel = _lowest(rkey, kk)
                ok = np.isfinite(sel)  # rows that the group rule leaves out are at infinity
                sel = np.where(sel == _FARTHEST, np.inf, sel)
                n_ok = ok.sum(axis=1)
                if kk >= k:
                    full = n_ok >= k
                    r2[s:s + block][full] = sel[full, k - 1] / _SCALE
                rows, cols = np.nonzero(ok)
                j = idx[rows, cols]
                parts.append(pd.DataFrame({
                    "kind": np.zeros(len(rows), dtype=np.int32),
                    "qid": qid[s:s + block][rows],
                    "qid2": qid2[s:s + block][rows],
                    "tid": tid[j],
                    "tid2": tid2[j],
                    "label": lab[j],
                    "sqd": sel[rows, cols] / _SCALE,
                    "dist": np.sqrt(dist2[rows, j]),
                }))
        if route and index.depth > 0:
            need = np.ones(len(q), dtype=bool) if not approximate else ~np.isfinite(r2)
            if need.any():
                sub = np.nonzero(need)[0]
                if rule is None:
                    short = sub[~np.isfinite(r2[sub])]
                    r2[short] = index.reach(Q[short], home, k)
                radius = r2[sub] * (1 + 1e-12) + 1e-9
                step = max(1, ROUTED_CELLS // max(1, index.n_leaves))
                for s in range(0, len(sub), step):
                    part = sub[s:s + step]
                    qi, leaves = index.leaves_near(Q[part], radius[s:s + step])
                    away = leaves != home
                    qi, leaves = part[qi[away]], leaves[away]
                    if len(qi) == 0:
                        continue
                    frame = {
                        "kind": np.ones(len(qi), dtype=np.int32),
                        "qid": qid[qi],
                        "qid2": qid2[qi],
                        "leaf": leaves.astype(np.int32),
                        "qgrp": qg[qi],
                    }
                    for i, c in enumerate(fcols):
                        frame[c] = Q[qi, i]
                    parts.append(pd.DataFrame(frame))
        if not parts:
            return empty()
        out = pd.concat(parts, ignore_index=True)
        for c in out_cols:
            if c not in out.columns:
                out[c] = None
        return out[out_cols]

    return search


def _salts(counts: dict[int, int]) -> dict[int, int]:
    return {leaf: max(1, math.ceil(n / MAX_GROUP_QUERIES)) for leaf, n in counts.items()}


def _salted(spark, queries: DataFrame, train: DataFrame, salts: dict[int, int]):
    """Give queries a salt in [0, n_salt) of their leaf and replicate each leaf's training rows per salt."""
    if all(v == 1 for v in salts.values()):
        return queries.withColumn("salt", F.lit(0)), train.withColumn("salt", F.lit(0))
    table = F.broadcast(spark.createDataFrame(list(salts.items()), "leaf int, n_salt int"))
    q = queries.join(table, "leaf", "left").withColumn(
        "salt", F.pmod(F.xxhash64("qid", "qid2"), F.coalesce(F.col("n_salt"), F.lit(1))).cast("int")
    ).drop("n_salt")
    t = train.join(table, "leaf", "inner").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1))
    ).drop("n_salt")
    return q, t


def _group_key(c) -> F.Column:
    return F.when(c.isNull(), F.lit("n")).otherwise(F.concat(F.lit("v"), c.cast("string")))


@dataclass(frozen=True)
class IndexedTraining:
    """Folded training rows with their leaf, kept for any number of searches for up to ``k`` neighbours."""

    rows: DataFrame
    index: SpatialIndex
    tree: Broadcast
    dim: int
    k: int
    group_rule: str | None

    def release(self) -> None:
        self.rows.unpersist()


def nearest_neighbours(
    train: DataFrame,
    queries: DataFrame,
    k: int = 1,
    *,
    train_id: str = "specimen_id",
    train_id2: str | None = None,
    label: str = "label",
    features: str = "features",
    query_id: str = "query_id",
    query_id2: str | None = None,
    query_features: str = "features",
    train_group: str | None = None,
    query_group: str | None = None,
    group_rule: str | None = None,
    approximate: bool = False,
    leaf_size: int = LEAF_SIZE,
    dim: int | None = None,
) -> DataFrame:
    """The ``k`` nearest training rows of every query.

    ``train`` holds (train_id[, train_id2], label, features[, train_group]);
    ``queries`` holds (query_id[, query_id2], query_features[, query_group])
    with a unique query key.  ``group_rule`` 'same' keeps only candidates of the query's
    group, 'other' only candidates of another group (null is a group too).

    Returns (qid, qid2, rank, tid, tid2, label, sq_distance, distance): rank 1..k,
    sq_distance rounded to nine decimals, distance the exact Euclidean one.
    """
    indexed = index_training(
        train, k, train_id=train_id, train_id2=train_id2, label=label, features=features,
        train_group=train_group, group_rule=group_rule, leaf_size=leaf_size, dim=dim,
    )
    result = search(
        indexed, queries, query_id=query_id, query_id2=query_id2, query_features=query_features,
        query_group=query_group, approximate=approximate,
    )
    indexed.release()
    return result


def index_training(
    train: DataFrame,
    k: int = 1,
    *,
    train_id: str = "specimen_id",
    train_id2: str | None = None,
    label: str = "label",
    features: str = "features",
    train_group: str | None = None,
    group_rule: str | None = None,
    leaf_size: int = LEAF_SIZE,
    dim: int | None = None,
) -> IndexedTraining:
    """Lay out training rows for :func:`search`; parameters as for :func:`nearest_neighbours`."""
    if k < 1:
        raise ValueError("k must be at least 1")
    if group_rule not in (None, "same", "other"):
        raise ValueError("group_rule must be None, 'same' or 'other'")
    spark = train.sparkSession
    checkpoint_root(spark)
    ship_package(spark)

    t = train.select(
        F.col(train_id).cast("long").alias("tid"),
        (F.col(train_id2).cast("long") if train_id2 else F.lit(0).cast("long")).alias("tid2"),
        F.col(label).cast("int").alias("label"),
        F.col(features).alias("features"),
        (_group_key(F.col(train_group)) if group_rule else F.lit("n")).alias("tgrp"),
    )
    # Fold copies of a vector: only its k lowest keys can ever be returned.
    if k == 1:
        t = (
            t.groupBy("features", "tgrp")
            .agg(F.min(F.struct("tid", "tid2", "label")).alias("m"))
            .select("features", "tgrp", "m.tid", "m.tid2", "m.label")
        )
    else:
        w = Window.partitionBy("features", "tgrp").orderBy("tid", "tid2")
        t = t.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")
    t = t.persist(StorageLevel.MEMORY_AND_DISK)

    sizes = t.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("d")).first()
    n_folded = int(sizes.n)
    if n_folded < k:
        t.unpersist()
        raise ValueError(f"k = {k} is above the number of training rows")
    if dim is None:
        dim = int(sizes.d)
    fcols = _feature_cols(dim)

    depth = 0
    while (n_folded >> depth) > leaf_size:
        depth += 1
    t_flat = t.select("tid", "tid2", "label", "tgrp", *[F.col("features")[i].alias(c) for i, c in enumerate(fcols)])
    index = _split_space(t_flat.select(*fcols), n_folded, depth, fcols)
    tree = spark.sparkContext.broadcast(index)
    t_leaf = with_leaf(t_flat, tree, fcols).persist(StorageLevel.MEMORY_AND_DISK)

    if depth == 0:
        boxes = []
    else:
        boxes = t_leaf.groupBy("leaf").agg(
            *[F.min(c).alias(f"lo{i}") for i, c in enumerate(fcols)],
            *[F.max(c).alias(f"hi{i}") for i, c in enumerate(fcols)],
            F.count(F.lit(1)).alias("n"),
        ).collect()
    leaf_lo = np.full((index.n_leaves, dim), np.inf)
    leaf_hi = np.full((index.n_leaves, dim), -np.inf)
    leaf_count = np.zeros(index.n_leaves, dtype=np.int64)
    for row in boxes:
        leaf_lo[row.leaf] = [row[f"lo{i}"] for i in range(dim)]
        leaf_hi[row.leaf] = [row[f"hi{i}"] for i in range(dim)]
        leaf_count[row.leaf] = row.n
    index = index.with_boxes(leaf_lo, leaf_hi, leaf_count)
    t.unpersist()
    return IndexedTraining(t_leaf, index, tree, dim, k, group_rule)


def search(
    indexed: IndexedTraining,
    queries: DataFrame,
    *,
    query_id: str = "query_id",
    query_id2: str | None = None,
    query_features: str = "features",
    query_group: str | None = None,
    approximate: bool = False,
) -> DataFrame:
    """The nearest indexed training rows of every query, as :func:`nearest_neighbours` returns them."""
    t_leaf, index, tree = indexed.rows, indexed.index, indexed.tree
    dim, k, group_rule = indexed.dim, indexed.k, indexed.group_rule
    spark, depth, fcols = t_leaf.sparkSession, index.depth, _feature_cols(dim)
    q_flat = queries.select(
        F.col(query_id).cast("long").alias("qid"),
        (F.col(query_id2).cast("long") if query_id2 else F.lit(0).cast("long")).alias("qid2"),
        (_group_key(F.col(query_group)) if group_rule else F.lit("n")).alias("qgrp"),
        *[F.col(query_features)[i].cast("double").alias(c) for i, c in enumerate(fcols)],
    )
    q_home = with_leaf(q_flat, tree, fcols).persist(StorageLevel.MEMORY_AND_DISK)
    counts = {r.leaf: r["count"] for r in q_home.groupBy("leaf").count().collect()}

    schema = _candidate_schema(dim)
    q1, t1 = _salted(spark, q_home, t_leaf, _salts(counts))
    phase1 = (
        q1.groupBy("leaf", "salt")
        .cogroup(t1.groupBy("leaf", "salt"))
        .applyInPandas(_local_search(index, k, dim, group_rule, True, approximate), schema)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    candidates = phase1.where(F.col("kind") == 0)
    routes = phase1.where(F.col("kind") == 1).select("qid", "qid2", "qgrp", *fcols, "leaf")
    if depth == 0:
        route_counts = {}
    else:
        route_counts = {r.leaf: r["count"] for r in routes.groupBy("leaf").count().collect()}
    if route_counts:
        q2, t2 = _salted(spark, routes, t_leaf, _salts(route_counts))
        phase2 = (
            q2.groupBy("leaf", "salt")
            .cogroup(t2.groupBy("leaf", "salt"))
            .applyInPandas(_local_search(index, k, dim, group_rule, False, approximate), schema)
        )
        candidates = candidates.unionByName(phase2)
    candidates = candidates.select("qid", "qid2", "tid", "tid2", "label", "sqd", "dist")

    if k == 1:
        best = candidates.groupBy("qid", "qid2").agg(F.min(F.struct("sqd", "tid", "tid2", "label", "dist")).alias("b"))
        result = best.select(
            "qid", "qid2", F.lit(1).alias("rank"), "b.tid", "b.tid2", "b.label",
            F.col("b.sqd").alias("sq_distance"), F.col("b.dist").alias("distance"),
        )
    else:
        w = Window.partitionBy("qid", "qid2").orderBy("sqd", "tid", "tid2")
        result = (
            candidates.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("qid", "qid2", "rank", "tid", "tid2", "label",
                    F.col("sqd").alias("sq_distance"), F.col("dist").alias("distance"))
        )
    result = result.checkpoint(eager=True)
    phase1.unpersist()
    q_home.unpersist()
    return result
