"""Validation of labelled measurements.

A labelled row is usable when its four measurements are non-null and finite
and its species text equals a vocabulary label exactly (case and white space
count).  Negative or very large values pass: they are measurements, not errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corolla.functions.numbers import is_finite
from corolla.functions.vocabulary import Vocabulary

# Measurement columns in the order every feature vector uses.
MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def features_of(cols=MEASUREMENTS) -> Column:
    """The named measurement columns, in order, as one array<double>."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def specimen_reason(vocab: Vocabulary, cols=MEASUREMENTS, species: str = "species") -> Column:
    """First failing reason of a labelled row, or null when the row is valid."""
    any_null = None
    all_finite = None
    for c in cols:
        n = F.col(c).isNull()
        f = is_finite(F.col(c))
        any_null = n if any_null is None else (any_null | n)
        all_finite = f if all_finite is None else (all_finite & f)
    return (
        F.when(any_null, F.lit("null_measurement"))
        .when(~all_finite, F.lit("nonfinite_measurement"))
        .when(F.col(species).isNull(), F.lit("null_species"))
        .when(vocab.encode(F.col(species)).isNull(), F.lit("unknown_species"))
    )


def checked_specimens(specimens: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One row per specimen_id with its reason (null when valid) and, if valid, features and label.

    Rows sharing a specimen_id are copies, so the check is made per row and
    duplicates are folded afterwards with a map-side partial aggregate.
    """
    checked = specimens.select(
        "specimen_id",
        specimen_reason(vocab).alias("reason"),
        features_of().alias("features"),
        vocab.encode(F.col("species")).alias("label"),
        "site",
    )
    return checked.dropDuplicates(["specimen_id"])


def labelled_rows(specimens: DataFrame, vocab: Vocabulary, keep=("site",)) -> DataFrame:
    """Valid labelled rows: (specimen_id, features, label, *keep), one per specimen_id."""
    valid = specimens.where(specimen_reason(vocab).isNull())
    out = valid.select(
        "specimen_id",
        features_of().alias("features"),
        vocab.encode(F.col("species")).alias("label"),
        *keep,
    )
    return out.dropDuplicates(["specimen_id"])


def rejected_count(specimens: DataFrame, vocab: Vocabulary) -> DataFrame:
    """One row: the number of distinct specimen_ids that fail validation."""
    return (
        specimens.where(specimen_reason(vocab).isNotNull())
        .select("specimen_id")
        .agg(F.count_distinct("specimen_id").alias("n_rejected"))
    )
