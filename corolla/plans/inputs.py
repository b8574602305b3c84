"""Shared inputs of the jobs: tables of one data folder, its vocabulary, and validated labelled rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from corolla.functions.validation import labelled_rows
from corolla.functions.vocabulary import Vocabulary, load_vocabulary
from corolla.session import ship_package
from corolla.sources.tables import read_table


class Inputs:
    """The input tables under ``base_dir`` with declared schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        ship_package(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def vocab(self) -> Vocabulary:
        return load_vocabulary(self.table("species_classes"))

    def training(self, keep=("site",)) -> DataFrame:
        """Valid labelled specimens, one per specimen_id: (specimen_id, features, label, *keep)."""
        return labelled_rows(self.table("specimens"), self.vocab, keep)

    def holdout(self, keep=("site",)) -> DataFrame:
        """Valid held-out specimens under the same rule."""
        return labelled_rows(self.table("holdout_specimens"), self.vocab, keep)
