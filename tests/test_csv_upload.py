"""Uploaded CSV files made up for the test: header binding by name, line endings and rejects."""

from __future__ import annotations

from corolla.functions.vocabulary import Vocabulary
from corolla.sources.csv_upload import (
    checked_lines, data_lines, file_lines, file_status, first_uploads, read_staged_files, stage_files)

VOCAB = Vocabulary(("A", "B"), ("Alpha", "Beta"))

FILES = [
    (1, "sepal_length,sepal_width,petal_length,petal_width,species\n5.1,3.5,1.4,0.2,A\n6,3,5,2,B"),
    (2, "species,petal_width,petal_length,sepal_width,sepal_length,notes\r\nB,2.0,5.0,3.0,6.0,x\r\n\r\nA,0.2,1.4,3.5,5.1,y\r\n"),
    (3, "5.1,3.5,1.4,0.2,A\n6,3,5,2,B\n"),
    (4, "sepal_length,sepal_width,petal_length,petal_width,species\n5.1,3.5,1.4,A\nabc,3,5,2,B\n5.1,3.5,1.4,0.2,a\n5.10,3.5,1.4,0.2,A\n\n"),
]


def _df(spark):
    return spark.createDataFrame(
        [(i, f"f{i}.csv", None, text) for i, text in FILES],
        "file_id bigint, file_name string, uploaded_at timestamp_ntz, content string",
    )


def test_header_binding_and_reasons(spark):
    got = {(r.file_id, r.line_no): (r.reason, r.features, r.label) for r in checked_lines(_df(spark), VOCAB).collect()}
    assert got[(1, 2)] == (None, [5.1, 3.5, 1.4, 0.2], 0)
    assert got[(1, 3)] == (None, [6.0, 3.0, 5.0, 2.0], 1)
    assert got[(2, 2)] == (None, [6.0, 3.0, 5.0, 2.0], 1)
    assert got[(2, 4)] == (None, [5.1, 3.5, 1.4, 0.2], 0)
    assert (2, 3) not in got
    assert not any(k[0] == 3 for k in got)
    assert got[(4, 2)][0] == "cell_count"
    assert got[(4, 3)][0] == "bad_number"
    assert got[(4, 4)][0] == "unknown_species"
    assert got[(4, 5)] == (None, [5.1, 3.5, 1.4, 0.2], 0)


def test_unusable_header_gives_no_data_lines(spark):
    lines = file_lines(_df(spark))
    usable = {r.file_id: r.usable for r in lines.select("file_id", "usable").distinct().collect()}
    assert usable == {1: True, 2: True, 3: False, 4: True}
    assert data_lines(lines).where("file_id = 3").count() == 0


def test_status_counts_filled_lines(spark):
    status = {r.file_id: (r.usable, r.n_lines) for r in file_status(_df(spark)).collect()}
    assert status == {1: (True, 2), 2: (True, 2), 3: (False, 1), 4: (True, 4)}


def test_staged_files_keep_their_text(spark, scratch):
    texts = {1: "a,b\r", 2: "", 3: "a\r\n\n", 4: "a\nb", 5: "\n"}
    stage_files(spark.createDataFrame(list(texts.items()), "file_id long, content string"), scratch)
    assert {r.file_id: r.content for r in read_staged_files(spark, scratch).collect()} == texts


def test_reuploads_are_skipped(spark):
    df = spark.createDataFrame(
        [(1, "a.csv", "2026-03-02 00:00:00", "x"), (2, "a.csv", "2026-03-01 00:00:00", "x"), (3, "b.csv", "2026-03-01 00:00:00", "y")],
        "file_id bigint, file_name string, uploaded_at string, content string",
    ).selectExpr("file_id", "file_name", "cast(uploaded_at as timestamp_ntz) uploaded_at", "content")
    assert sorted(r.file_id for r in first_uploads(df).collect()) == [2, 3]
