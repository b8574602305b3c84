"""Quantiles from stored daily summaries against the ranks of all values."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np

from corolla.functions.validation import MEASUREMENTS
from corolla.plans.inputs import Inputs
from corolla.plans.summaries import SUMMARY, measurement_quantiles_job, span_quantiles, store_daily_summaries


def check(found, rows) -> None:
    """``rows`` are (measured_at, label, features)."""
    groups = {}
    for at, label, features in rows:
        if at is not None:
            for name, value in zip(MEASUREMENTS, features, strict=True):
                for month in (None, date(at.year, at.month, 1)):
                    groups.setdefault((month, label, name), []).append(value)
    got = {(r.month, r.class_index, r.feature, r.q): r for r in found.collect()}
    assert {key[:3] for key in got} == groups.keys() and len(got) == 5 * len(groups)
    for key, values in groups.items():
        values, last = np.array(values), -np.inf
        for q in (0.05, 0.25, 0.5, 0.75, 0.95):
            r = got[*key, q]
            assert r.n == len(values) and (values == r.value).any() and r.value >= last
            assert (values < r.value).mean() <= q + 0.01 and (values <= r.value).mean() >= q - 0.01
            last = r.value


def test_spans_of_the_training_table(spark, medium):
    rows = Inputs(spark, medium).training(keep=("measured_at",)).collect()
    check(measurement_quantiles_job(spark, medium), [(r.measured_at, r.label, r.features) for r in rows])


def test_a_rerun_replaces_its_day_only(spark, scratch):
    rng = np.random.default_rng(1)
    start = datetime(2026, 1, 30, 12)
    rows = [(start + timedelta(days=int(d)), int(c), v.tolist()) for d, c, v in zip(
        rng.integers(0, 4, 9000), rng.integers(0, 2, 9000), rng.normal(size=(9000, 4)), strict=True)] + [(None, 0, [0.0] * 4)]
    frame = lambda rows: spark.createDataFrame(rows, "measured_at timestamp_ntz, label int, features array<double>")
    store_daily_summaries(frame(rows), f"{scratch}/days")
    again = [(at, c, [v + 1 for v in f]) for at, c, f in rows if at and at.day == 31]
    for _ in range(2):
        store_daily_summaries(frame(again), f"{scratch}/days")
    kept = [r for r in rows if r[0] and r[0].day != 31]
    check(span_quantiles(spark.read.schema(SUMMARY).parquet(f"{scratch}/days")), kept + again)
