"""From neighbours to classes: votes, probabilities, predictions and their reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corolla.functions.numbers import percent_of_counts
from corolla.functions.vocabulary import Vocabulary


def vote_counts(neighbours: DataFrame, n_classes: int, key: str = "qid") -> DataFrame:
    """(key, votes array<int>): per query, how many of its neighbours carry each class."""
    counts = [F.count_if(F.col("label") == c).cast("int") for c in range(n_classes)]
    return neighbours.groupBy(key).agg(F.array(*counts).alias("votes"))


def majority(votes: Column) -> Column:
    """Class with the most votes; ties go to the lowest class index."""
    return (F.array_position(votes, F.array_max(votes)) - 1).cast("int")


def probabilities(votes: Column, k: int) -> Column:
    """Each class's share of the k votes."""
    return F.transform(votes, lambda v: v.cast("double") / F.lit(float(k)))


def class_result(vocab: Vocabulary, predicted: Column) -> Column:
    """Every class in vocabulary order as {name, value}: 100.0 for ``predicted``, 0.0 otherwise."""
    names = vocab.display_array()
    return F.transform(
        F.sequence(F.lit(0), F.lit(vocab.size - 1)),
        lambda i: F.struct(
            F.get(names, i).alias("name"),
            F.when(i == predicted, F.lit(100.0)).otherwise(F.lit(0.0)).alias("value"),
        ),
    )


def percent_result(vocab: Vocabulary, probs: Column) -> Column:
    """Every class in vocabulary order as {name, value = percentage of its probability}."""
    names = vocab.display_array()
    return F.transform(
        F.sequence(F.lit(0), F.lit(vocab.size - 1)),
        lambda i: F.struct(
            F.get(names, i).alias("name"),
            F.round(F.get(probs, i) * F.lit(100.0), 2).alias("value"),
        ),
    )


def accuracy_row(scored: DataFrame, correct: str = "correct") -> DataFrame:
    """One row: n, n_correct and the accuracy percentage of a scored table."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(correct)).alias("n_correct"),
    )
    return agg.withColumn("accuracy", percent_of_counts(F.col("n_correct"), F.col("n")))


def accuracy_by(scored: DataFrame, keys: list[str], correct: str = "correct") -> DataFrame:
    """Per key: n, n_correct and the accuracy percentage."""
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(correct)).alias("n_correct"),
    )
    return agg.withColumn("accuracy", percent_of_counts(F.col("n_correct"), F.col("n")))
