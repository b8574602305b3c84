"""The partitioned neighbour search equals a brute-force search on rows built here."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from corolla.operators import knn


def _frames(spark, train, queries):
    t = spark.createDataFrame(pd.DataFrame(train), "specimen_id long, label int, features array<double>, g string")
    q = spark.createDataFrame(pd.DataFrame(queries), "query_id long, features array<double>, g string")
    return t, q


def _brute(train, queries, k, rule=None):
    T = np.array(train["features"])
    ids = np.array(train["specimen_id"])
    out = []
    for qi, qv in zip(queries["query_id"], queries["features"]):
        d = np.floor(((T - np.array(qv)) ** 2).sum(1) * 1e9 + 0.5)
        qg = queries["g"][list(queries["query_id"]).index(qi)]
        if rule == "same":
            d = np.where(np.array(train["g"], dtype=object) == qg, d, np.inf)
        if rule == "other":
            d = np.where(np.array(train["g"], dtype=object) != qg, d, np.inf)
        order = [j for j in np.lexsort((ids, d)) if np.isfinite(d[j])][:k]
        out += [(int(qi), r + 1, int(ids[j])) for r, j in enumerate(order)]
    return sorted(out)


def _random_case(seed, n=1500, m=300):
    rng = np.random.default_rng(seed)
    tr = np.round(rng.normal(size=(n, 4)) * 1.5, 1)
    tr[100:400] = tr[0]  # a hot vector held by many rows
    ids = rng.permutation(n) + 10
    train = {"specimen_id": ids.tolist(), "label": rng.integers(0, 3, n).tolist(), "features": tr.tolist(),
             "g": [None if i % 7 == 0 else f"s{i % 3}" for i in range(n)]}
    qs = np.round(rng.normal(size=(m, 4)) * 1.5, 1)
    qs[:20] = tr[:20]
    queries = {"query_id": list(range(m)), "features": qs.tolist(), "g": [None if i % 5 == 0 else f"s{i % 3}" for i in range(m)]}
    return train, queries


@pytest.mark.parametrize("k,rule,leaf", [(1, None, 64), (4, None, 50), (1, "same", 80), (3, "other", 64), (1, None, 10**6), (9, None, 4), (1, None, 1)])
def test_matches_brute_force(spark, k, rule, leaf):
    train, queries = _random_case(k * 10 + (rule == "same"))
    t, q = _frames(spark, train, queries)
    res = knn.nearest_neighbours(
        t, q, k, leaf_size=leaf,
        train_group="g" if rule else None, query_group="g" if rule else None, group_rule=rule,
    )
    got = sorted((r.qid, r.rank, r.tid) for r in res.collect())
    assert got == _brute(train, queries, k, rule)


def test_a_query_in_a_small_leaf_does_not_visit_all_leaves():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(20_000, 4))
    index = knn.build_splits(points, 12)
    leaf = index.leaf_of(points)
    counts = np.bincount(leaf, minlength=index.n_leaves)
    low, high = np.full((index.n_leaves, 4), np.inf), np.full((index.n_leaves, 4), -np.inf)
    np.minimum.at(low, leaf, points)
    np.maximum.at(high, leaf, points)
    index = index.with_boxes(low, high, counts)
    query = np.zeros((1, 4))
    home = int(index.leaf_of(query)[0])
    radius = index.reach(query, home, 20)
    assert ((points ** 2).sum(1) <= radius[0]).sum() >= 20
    assert len(index.leaves_near(query, radius)[1]) < index.n_leaves / 4


def test_ties_table(spark):
    # The tie cases of the original service's test notes: ids, 2-D points and labels a=0, b=1, c=2.
    train = {"specimen_id": [1, 2, 3, 4, 5, 6], "label": [0, 0, 1, 1, 2, 2],
             "features": [[0.0, 0.0], [0.0, 1.0], [4.0, 0.0], [4.0, 1.0], [0.0, 6.0], [4.0, 0.0]], "g": [None] * 6}
    queries = {"query_id": [1, 2, 3, 4], "features": [[0.0, 0.0], [2.0, 0.0], [4.0, 0.0], [0.0, 5.0]], "g": [None] * 4}
    t, q = _frames(spark, train, queries)
    res = knn.nearest_neighbours(t, q, 3, dim=2)
    got = {}
    for r in res.collect():
        got.setdefault(r.qid, []).append((r.rank, r.tid))
    assert [tid for _, tid in sorted(got[1])] == [1, 2, 3]
    assert [tid for _, tid in sorted(got[2])] == [1, 3, 6]
    assert [tid for _, tid in sorted(got[3])] == [3, 6, 4]
    assert [tid for _, tid in sorted(got[4])] == [5, 2, 1]


def test_k_above_rows_is_an_error(spark):
    train = {"specimen_id": [1, 2], "label": [0, 1], "features": [[0.0] * 4, [1.0] * 4], "g": [None, None]}
    queries = {"query_id": [1], "features": [[0.5] * 4], "g": [None]}
    t, q = _frames(spark, train, queries)
    with pytest.raises(ValueError):
        knn.nearest_neighbours(t, q, 3)


def test_split_tree_routes_every_point_to_one_leaf():
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(5000, 4))
    index = knn.build_splits(pts, 5)
    leaves = index.leaf_of(pts)
    assert leaves.min() >= 0 and leaves.max() < 32
    counts = np.bincount(leaves, minlength=32)
    assert counts.max() < 3 * counts.mean()


def test_approximate_search_is_mostly_exact(spark):
    train, queries = _random_case(5, n=4000, m=600)
    t, q = _frames(spark, train, queries)
    exact = {r.qid: r.sq_distance for r in knn.nearest_neighbours(t, q, 1, leaf_size=256).collect()}
    approx = {r.qid: r.sq_distance for r in knn.nearest_neighbours(t, q, 1, leaf_size=256, approximate=True).collect()}
    assert set(exact) == set(approx)
    same = sum(abs(exact[k] - approx[k]) <= 1e-9 * max(1.0, exact[k]) for k in exact)
    assert same >= 0.8 * len(exact)
    assert all(approx[k] >= exact[k] - 1e-12 for k in exact)


@pytest.mark.parametrize("leaf", [16, 10**6])
def test_measurements_too_far_away_for_a_distance_tie(spark, leaf):
    train, _ = _random_case(5, n=800)
    huge = {"query_id": [1, 2], "features": [[1e160, 1.0, 1.0, 1.0], [-1e308] * 4], "g": [None, None]}
    t, q = _frames(spark, train, huge)
    found = knn.nearest_neighbours(t, q, 1, leaf_size=leaf).collect()
    assert sorted((r.qid, r.tid, r.sq_distance) for r in found) == [(1, min(train["specimen_id"]), float("inf")), (2, min(train["specimen_id"]), float("inf"))]


def test_search_in_a_leaf_takes_little_memory():
    rng = np.random.default_rng(4)
    frame = lambda n: pd.DataFrame(rng.uniform(size=(n, 4)), columns=["f0", "f1", "f2", "f3"])
    queries = frame(5000).assign(qid=range(5000), qid2=0, qgrp="n")
    train = frame(1000).assign(tid=range(1000), tid2=0, label=0, tgrp="n")
    search = knn._local_search(knn.build_splits(np.zeros((0, 4)), 0), 1, 4, None, False, False)
    tracemalloc.start()
    found = search((0, 0), queries, train)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    apart = ((queries[["f0", "f1", "f2", "f3"]].to_numpy()[:, None] - train[["f0", "f1", "f2", "f3"]].to_numpy()) ** 2).sum(2)
    assert (found["tid"].to_numpy() == np.floor(apart * 1e9 + 0.5).argmin(1)).all()
    assert peak < 50e6
