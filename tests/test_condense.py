"""The condensed model answers every training row like the full one, and needs each of its rows."""

from __future__ import annotations

import numpy as np
import pytest

from corolla.operators.condense import condensed


def answers(rows, vectors: np.ndarray) -> list[int]:
    rows = sorted(rows, key=lambda r: r.specimen_id)
    table = np.array([r.features for r in rows])
    return [rows[i].label for i in np.round(((vectors[:, None] - table) ** 2).sum(2), 9).argmin(1)]


def check(kept, rows) -> None:
    vectors = np.array([r.features for r in rows])
    want = answers(rows, vectors)
    assert {(r.specimen_id, tuple(r.features), r.label) for r in kept} <= {(r.specimen_id, tuple(r.features), r.label) for r in rows}
    assert answers(kept, vectors) == want
    if len(kept) > 1:
        assert all(answers(kept[:i] + kept[i + 1 :], vectors) != want for i in range(len(kept)))


def test_copies_with_other_labels_and_one_class(spark):
    schema = "specimen_id long, features array<double>, label int"
    rows = [(9 - i, [float(i // 3), 0.0], i % 2) for i in range(9)] + [(20 + i, [i / 3, 1.0], 1) for i in range(6)]
    df = spark.createDataFrame(rows, schema)
    check(condensed(df).collect(), df.collect())
    assert [r.specimen_id for r in condensed(df.where("label = 1 and specimen_id > 19")).collect()] == [20]
    with pytest.raises(ValueError, match="no training row"):
        condensed(df.limit(0))
