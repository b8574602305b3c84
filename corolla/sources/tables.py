"""Declared schemas and readers for the service's input tables.

Every table is read with its schema declared up front, so a file that drifts
from it fails at the scan instead of flowing through with guessed types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "species_classes": "class_index int, label string, display_name string",
    "specimens": (
        "specimen_id bigint, sepal_length double, sepal_width double, petal_length double, "
        "petal_width double, species string, site string, measured_at timestamp_ntz"
    ),
    "holdout_specimens": (
        "specimen_id bigint, sepal_length double, sepal_width double, petal_length double, "
        "petal_width double, species string, site string, measured_at timestamp_ntz"
    ),
    "upload_files": "file_id bigint, file_name string, uploaded_at timestamp_ntz, content string",
    "train_requests": "request_id bigint, client_id string, received_at timestamp_ntz, body string",
    "predict_requests": (
        "request_id bigint, client_id string, sent_at timestamp_ntz, received_at timestamp_ntz, body string"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
