"""Jobs over stored embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corolla.functions.numbers import is_finite
from corolla.operators.cells import similar_vectors
from corolla.sources.tables import read_table

WIDTH = 64


def embedding_neighbours(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Every embedding's ten most similar others; at least 95% of them are as near as the true ones."""
    rows = read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    whole = (F.size("vector") == WIDTH) & F.forall("vector", lambda x: x.isNotNull() & is_finite(x))
    found = similar_vectors(rows.where(whole), k)
    return found.select(F.col("id").alias("vec_id"), "rank", "neighbour_id", "distance")
