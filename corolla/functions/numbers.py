"""Scalar helpers shared by the jobs: decimal-number text, finiteness, percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as requests may write it: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
REQUEST_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# A cell of an uploaded CSV file: optional sign, digits, optional fraction, no spaces.
CSV_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"

_INF = float("inf")


def is_finite(c: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def trimmed_number(text: Column, pattern: str = REQUEST_NUMBER) -> Column:
    """The double held by ``text`` once surrounding white space is removed, else null."""
    body = F.regexp_extract(text, r"^\s*(" + pattern + r")\s*$", 1)
    return F.nullif(body, F.lit("")).try_cast("double")


def exact_number(text: Column, pattern: str = CSV_NUMBER) -> Column:
    """The double written as ``text`` with no surrounding characters, else null."""
    return F.when(text.rlike("^" + pattern + r"\z"), text.try_cast("double"))


def percent_of_counts(hits: Column, total: Column) -> Column:
    """100 * hits / total rounded to two decimals, halves away from zero.

    Integer arithmetic keeps the ratio exact, so the result never depends on
    how a binary double happens to round.  Null when ``total`` is 0.
    """
    h = hits.cast("long")
    n = total.cast("long")
    num = F.lit(20000).cast("long") * h + n
    den = F.lit(2).cast("long") * n
    whole = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(n > 0, whole / F.lit(100.0))


def percent(p: Column) -> Column:
    """A fraction as a percentage with two decimals, halves away from zero."""
    return F.round(p * F.lit(100.0), 2)
