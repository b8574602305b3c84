"""Jobs over uploaded CSV training files: scan, rejects, per-file training and the clean ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corolla.functions.numbers import percent_of_counts
from corolla.operators.knn import nearest_neighbours
from corolla.operators.self_match import training_hits
from corolla.plans.inputs import Inputs
from corolla.session import checkpoint_root, work_dir
from corolla.sources.csv_upload import (
    REQUIRED_COLUMNS,
    bound_cells,
    checked_lines,
    data_lines,
    file_lines,
    file_status,
    first_uploads,
    read_staged_files,
    stage_files,
)


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per data line whose cell count matches its header, cells as text bound by name."""
    files = Inputs(spark, base_dir).table("upload_files")
    data = data_lines(file_lines(files))
    good = data.where(F.col("n_cells") == F.col("n_header"))
    return good.select("file_id", "line_no", *bound_cells(good, REQUIRED_COLUMNS))


def csv_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files without a usable header (one row at line 1) and data lines whose cell count differs from it."""
    files = Inputs(spark, base_dir).table("upload_files")
    lines = file_lines(files)
    bad_header = lines.where(~F.col("usable") & (F.col("line_no") == 1)).select(
        "file_id", "line_no", F.lit("bad_header").alias("reason"), F.col("n_header").cast("int").alias("n_cells")
    )
    data = data_lines(lines)
    bad_count = data.where(F.col("n_cells") != F.col("n_header")).select(
        "file_id", "line_no", F.lit("cell_count").alias("reason"), "n_cells"
    )
    return bad_header.unionByName(bad_count)


def csv_train_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per uploaded file: read it by its header, fit 1-NN on its valid lines and report training accuracy."""
    inputs = Inputs(spark, base_dir)
    checkpoint_root(spark)
    out = out_dir or work_dir(spark, "csv-train")
    stage_files(inputs.table("upload_files"), f"{out}/files")
    files = read_staged_files(spark, f"{out}/files")
    checked = checked_lines(files, inputs.vocab).checkpoint(eager=True)
    checked.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason").write.mode("overwrite").parquet(
        f"{out}/invalid_lines"
    )
    valid = checked.where(F.col("reason").isNull())
    hits = training_hits(valid, "line_no", "file_id").withColumnRenamed("n", "n_valid")
    joined = file_status(files).join(hits, "file_id", "left")
    n_valid = F.coalesce(F.col("n_valid"), F.lit(0)).cast("int")
    return joined.select(
        "file_id",
        F.when(F.col("usable"), F.lit("ok")).otherwise(F.lit("bad_header")).alias("status"),
        "n_lines",
        n_valid.alias("n_valid"),
        F.when(n_valid > 0, percent_of_counts(F.col("n_correct"), n_valid)).alias("accuracy"),
    )


def clean_upload_rows(inputs: Inputs, quarantine_dir: str | None = None) -> DataFrame:
    """Valid data lines of usable, first-uploaded files as (file_id, line_no, features, label)."""
    files = first_uploads(inputs.table("upload_files"))
    checked = checked_lines(files, inputs.vocab)
    if quarantine_dir is not None:
        checkpoint_root(inputs.spark)
        checked = checked.checkpoint(eager=True)
        bad_files = file_status(files).where(~F.col("usable")).select(
            "file_id", F.lit(1).alias("line_no"), F.lit("bad_header").alias("reason"))
        bad_lines = checked.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason")
        bad_files.unionByName(bad_lines).write.mode("overwrite").parquet(quarantine_dir)
    return checked.where(F.col("reason").isNull()).select("file_id", "line_no", "features", "label")


def upload_ingest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All uploads as one clean labelled table: re-uploads skipped, bad files and lines quarantined."""
    inputs = Inputs(spark, base_dir)
    out = out_dir or work_dir(spark, "upload-ingest")
    rows = clean_upload_rows(inputs, f"{out}/quarantine")
    rows.write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.schema("file_id bigint, line_no int, features array<double>, label int").parquet(f"{out}/clean")


def upload_model_predictions(inputs: Inputs, train: DataFrame) -> DataFrame:
    """(specimen_id, label, predicted) of every valid held-out specimen by 1-NN on rows of uploaded files."""
    test = inputs.holdout(keep=())
    neighbours = nearest_neighbours(
        train, test.withColumnRenamed("specimen_id", "query_id"), 1, train_id="file_id", train_id2="line_no"
    )
    return test.join(neighbours.select(F.col("qid").alias("specimen_id"), F.col("label").alias("predicted")), "specimen_id")


def upload_model_holdout_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of 1-NN trained on every clean row of the uploaded files."""
    inputs = Inputs(spark, base_dir)
    train = clean_upload_rows(inputs)
    scored = upload_model_predictions(inputs, train)
    acc = scored.agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("predicted") == F.col("label")).alias("n_correct")
    )
    n_train = train.count()
    return acc.select(
        F.lit(n_train).cast("long").alias("n_train"), "n_test", "n_correct",
        percent_of_counts(F.col("n_correct"), F.col("n_test")).alias("accuracy"),
    )
