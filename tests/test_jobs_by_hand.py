"""Jobs on small tables made up for the test, against values worked out by hand or in NumPy."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corolla.operators.self_match import training_hits
from corolla.plans import  requests
from corolla.sources.tables import SCHEMAS

CLASSES = [(0, "rubra", "Rubra"), (1, "lutea", "Lutea"), (2, "nigra", "Nigra")]
CENTRES = np.array([[5.0, 3.4, 1.5, 0.4], [5.9, 2.8, 4.2, 1.3], [6.4, 3.0, 5.3, 1.9]])
PAIRS = list(combinations(range(3), 2))
GAMMA = 0.25


def measured(seed: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    label = np.arange(n) % 3
    return np.abs(np.round(CENTRES[label] + rng.normal(scale=0.35, size=(n, 4)), 1)) + 0.1, label


TRAIN, HELD_OUT = measured(1, 90), measured(2, 45)


def request(values) -> str:
    return '{"sepalLength": %r, "sepalWidth": "%r", "petalLength": %r, "petalWidth": %r}' % tuple(map(float, values))


def write(spark, folder: str, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def tables(spark) -> str:
    folder, at = tempfile.mkdtemp(prefix="corolla-test-"), datetime(2026, 5, 1)
    write(spark, folder, "species_classes", CLASSES)
    for name, (x, label) in (("specimens", TRAIN), ("holdout_specimens", HELD_OUT)):
        write(spark, folder, name, [(i, *map(float, x[i]), CLASSES[label[i]][1], "S", at) for i in range(len(x))])
    bodies = [*map(request, HELD_OUT[0]), '{"sepalLength": 5.10, "petalWidth": null}', "[1]", '{"sepalLength": 1} x']
    write(spark, folder, "predict_requests", [(i, "k", at, at + timedelta(minutes=i), b) for i, b in enumerate(bodies)])
    write(spark, folder, "train_requests", [(i, "k", at, b) for i, b in enumerate(['{"C": 0.5}', "{}", '{"C": "1"}', '{"C": 0}'])])
    return folder


def rbf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.exp(-GAMMA * ((a[:, None] - b[None]) ** 2).sum(2))


def mean_differences(x: np.ndarray) -> np.ndarray:
    similar = rbf(x, TRAIN[0])
    means = np.stack([similar[:, TRAIN[1] == c].mean(1) for c in range(3)], 1)
    return np.stack([means[:, i] - means[:, j] for i, j in PAIRS], 1)


def vote(decisions: np.ndarray) -> np.ndarray:
    wins = np.zeros((len(decisions), 3))
    for p, (i, j) in enumerate(PAIRS):
        wins[:, i] += decisions[:, p] > 0
        wins[:, j] += decisions[:, p] <= 0
    return wins.argmax(1)


HUBER = 1e-3


def huber_hinge(t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hinge loss at margins ``t``, quadratic within HUBER of the kink, and its derivative."""
    z = np.clip(1 - t, 0, HUBER)
    return z * z / (2 * HUBER) + np.maximum(1 - t - HUBER, 0), -z / HUBER


def newton_svm(x: np.ndarray, y: np.ndarray, c: float):
    """The kernel SVM on all its vectors, solved by Newton steps; returns its decision function."""
    points = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(rbf(points, points))
    keep = values > 1e-10 * values.max()
    to_features = vectors[:, keep] / np.sqrt(values[keep])

    def features(q):
        return np.column_stack([rbf(q, points) @ to_features, np.ones(len(q))])

    phi, w = features(x), np.zeros(keep.sum() + 1)
    weight = np.append(np.ones(keep.sum()), 0.0)

    def loss(w):
        return 0.5 * (weight * w * w).sum() + c * huber_hinge(y * (phi @ w))[0].sum()

    for _ in range(200):
        margin = y * (phi @ w)
        gradient = weight * w + c * phi.T @ (huber_hinge(margin)[1] * y)
        curved = ((margin < 1) & (margin > 1 - HUBER)) / HUBER
        step = np.linalg.solve(np.diag(weight + 1e-6) + c * phi.T @ (curved[:, None] * phi), gradient)
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-9:
            size /= 2
        w = w - size * step
    return lambda q: features(q) @ w


def svm_hits(c: float, tested, train=TRAIN) -> int:
    x, label = train
    decisions = []
    for i, j in PAIRS:
        rows = (label == i) | (label == j)
        decisions.append(newton_svm(x[rows], np.where(label[rows] == i, 1.0, -1.0), c)(tested[0]))
    return int((vote(np.stack(decisions, 1)) == tested[1]).sum())


def test_request_fields_are_returned_as_written(spark, tables):
    got = {r.request_id: tuple(r)[1:] for r in requests.json_requests(spark, tables).collect()}
    assert got[45] == (True, "5.10", None, None, None)
    assert got[46] == got[47] == (False, None, None, None, None)
    assert got[0] == (True, *(repr(float(v)) for v in HELD_OUT[0][0]))


def test_training_rows_match_themselves_or_what_touches_them(spark):
    near, edge = 1e-5, 5e-5  # grid cells meet at odd multiples of the latter
    rows = [(5, [1.0, 1.0], 0, "a"), (3, [1.0, 1.0], 1, "a"), (2, [1.0, 1.0], 0, "b"), (7, [2.0 + edge - near / 2, 0.0], 1, None),
            (6, [2.0 + edge + near / 2, 0.0], 0, None), (8, [2.001, 0.0], 1, None)]
    table = spark.createDataFrame(rows, "id long, features array<double>, label int, g string")
    got = {r.g: (r.n, r.n_correct) for r in training_hits(table, "id", "g").collect()}
    assert got == {"a": (2, 1), "b": (1, 1), None: (3, 2)}
    # many groups that share one vector stay apart
    shared = spark.range(3000).select("id", F.array(F.lit(1.0)).alias("features"), (F.col("id") % 2).cast("int").alias("label"),
                                      F.floor(F.col("id") / 3).alias("g"))
    assert training_hits(shared, "id", "g").agg(F.sum("n"), F.sum("n_correct"), F.count("*")).first()[:] == (3000, 2000, 1000)
