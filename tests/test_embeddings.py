"""Neighbours of wide vectors against the distances of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from corolla.operators import cells
from corolla.plans.embeddings import embedding_neighbours


def share_as_near(found, vectors: dict, k: int) -> float:
    """Share of rows that name a neighbour no farther than the true k-th; checks everything else exactly."""
    ids = np.array(sorted(vectors))
    table = np.array([vectors[i] for i in ids])
    near = {}
    for r in sorted(found.collect()):
        near.setdefault(r[0], []).append(r)
    assert near.keys() == vectors.keys()
    good = []
    for i, rows in near.items():
        apart = np.sqrt(((table - vectors[i]) ** 2).sum(1))
        true = np.sort(apart[ids != i])[:k]
        assert [r[1] for r in rows] == list(range(1, len(true) + 1)) and len({r[2] for r in rows} - {i}) == len(rows)
        assert np.allclose([r[3] for r in rows], [apart[np.searchsorted(ids, r[2])] for r in rows], rtol=1e-6, atol=1e-9)
        assert all(a[3] <= b[3] for a, b in zip(rows, rows[1:], strict=False))
        good += [r[3] <= true[-1] * (1 + 1e-9) for r in rows]
    return np.mean(good)


@pytest.mark.parametrize("size", [2000, 60])
def test_groups_of_similar_vectors_and_copies(spark, monkeypatch, size):
    monkeypatch.setattr(cells, "CELL_VECTORS", size)
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(12, 16)) * 3
    vectors = {i: centres[i % 12] + rng.normal(size=16) for i in range(700)}
    vectors |= {i: vectors[0] for i in range(700, 900)}
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "id long, vector array<double>")
    assert share_as_near(cells.similar_vectors(rows, 5), vectors, 5) >= 0.95
    assert cells.similar_vectors(rows.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in cells.similar_vectors(rows.where("id in (3, 4)"), 5).collect()] in (
        [(3, 1, 4), (4, 1, 3)], [(4, 1, 3), (3, 1, 4)])


def test_stored_embeddings(spark, small):
    rows = spark.read.parquet(f"{small}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.array(r.embedding, float) for r in rows
               if r.embedding is not None and len(r.embedding) == 64 and None not in r.embedding and np.isfinite(r.embedding).all()}
    assert share_as_near(embedding_neighbours(spark, small), vectors, 10) >= 0.95
