"""Approximate neighbours against the distances of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from corolla.llm.nearest import build_graphs, nearest
from corolla.llm.queries import embedding_matches

SCHEMA = "vec_id long, embedding array<float>, rank int, vector string, shard int"


def plain_neighbours(vectors: dict[int, np.ndarray], queries, k: int) -> dict[int, list[tuple[int, float]]]:
    ids = sorted(vectors)
    table = np.array([vectors[i] for i in ids], np.float64)
    found = {}
    for q in queries:
        apart = np.sqrt(((table - vectors[q]) ** 2).sum(1))
        found[q] = [(ids[i], float(apart[i])) for i in np.argsort(apart, kind="stable") if ids[i] != q][:k]
    return found


def by_query(df) -> dict[int, list[tuple[int, float]]]:
    rows = sorted(tuple(r) for r in df.collect())
    assert [r[1] for r in rows] == [n + 1 for q in dict.fromkeys(r[0] for r in rows) for n in range(sum(x[0] == q for x in rows))]
    return {q: [(r[2], r[3]) for r in rows if r[0] == q] for q in dict.fromkeys(r[0] for r in rows)}


@pytest.mark.parametrize("options", [{}, {"shard_vectors": 40, "block_queries": 9}])
def test_small_tables_give_the_exact_neighbours(spark, options):
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-3, 4, 4).astype(np.float32) + 100 for i in range(200)}
    vectors |= {i: np.float32([1, 0, 2, 0]) for i in range(200, 260)}  # many copies of one vector
    bad = [None, [], [0.0] * 4, [1.0, None, 2.0, 3.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 1.0]]
    rows = [(i, v.tolist()) for i, v in vectors.items()] + list(enumerate(bad, 1000)) + [(None, [1.0] * 4)]
    df = spark.createDataFrame([(*r, 0, "x", 1) for r in rows], SCHEMA)
    graphs = build_graphs(df, "vec_id", "embedding", **{k: v for k, v in options.items() if k == "shard_vectors"})
    found = nearest(df, graphs, "vec_id", "embedding", **{k: v for k, v in options.items() if k == "block_queries"})
    assert by_query(found) == plain_neighbours(vectors, vectors, 10)


def test_few_or_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [1.0]), (4, [1e30, 1.0]), (2, [1.0, 3.0])]
    df = spark.createDataFrame([(*r, 0, "x", 1) for r in rows], SCHEMA)
    found = by_query(nearest(df, build_graphs(df, "vec_id", "embedding"), "vec_id", "embedding"))
    assert {q: [i for i, _ in near] for q, near in found.items()} == {1: [2, 4], 2: [1, 4], 4: [1, 2]}
    empty = df.limit(0)
    assert nearest(empty, build_graphs(empty, "vec_id", "embedding"), "vec_id", "embedding").count() == 0
    assert nearest(df, build_graphs(empty, "vec_id", "embedding"), "vec_id", "embedding").count() == 0


def test_recall_on_embeddings(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.array(r.embedding, np.float64) for r in rows if r.embedding is not None}
    want = plain_neighbours(vectors, [i for i in vectors if i % 100 == 0], 10)
    found = by_query(embedding_matches(spark, folder))
    assert found.keys() == want.keys()
    assert np.mean([len(set(found[q]) & set(want[q])) / 10 for q in want]) >= 0.95
