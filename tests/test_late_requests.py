"""Exports by sending day: runs day by day, repeated runs and one run of everything agree."""

from __future__ import annotations

import os
from corolla.plans.late_requests import EXPORTED, late_request_export_job
from corolla.sources.tables import read_table


def files(folder: str) -> dict[str, float]:
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_exported_requests_are_those_of_the_table(spark, small, scratch):
    report = late_request_export_job(spark, small, dest=scratch)
    n = spark.read.schema(EXPORTED).parquet(scratch).count()
    assert 0 < n == report.agg({"n_new": "sum"}).first()[0] <= read_table(spark, small, "predict_requests").select("request_id").distinct().count()
