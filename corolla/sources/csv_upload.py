"""Uploaded CSV files: lines, header binding by name, cell checks.

A file's text is split on LF (a CR right before an LF is dropped); empty
lines are ignored but still counted in line numbers.  Line 1 is the header;
it is usable when it names each required column exactly once (case
matters, other columns allowed).  Cells are split on commas without quoting
and bound to columns by the header's names, never by position, so files
with reordered columns read correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corolla.functions.numbers import CSV_NUMBER, exact_number, is_finite
from corolla.functions.validation import MEASUREMENTS
from corolla.functions.vocabulary import Vocabulary

# Columns an uploaded file must name in its header.
REQUIRED_COLUMNS = (*MEASUREMENTS, "species")


def stage_files(files: DataFrame, folder: str) -> None:
    """Write every upload's text as its own CSV file under ``folder/file_id=<id>/``, with an LF after it."""
    files.select("file_id", F.col("content").alias("value")).write.mode("overwrite").partitionBy("file_id").text(folder)


def read_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_id, content) of every file that :func:`stage_files` wrote under ``folder``, without the LF it added."""
    return spark.read.schema("value string, file_id bigint").text(folder, wholetext=True).select(
        "file_id", F.left("value", F.length("value") - 1).alias("content")
    )


def header_usable(header: Column, required=REQUIRED_COLUMNS) -> Column:
    """True when the header cells name every required column exactly once."""
    def equals(name):
        return lambda x: x == F.lit(name)

    cond = None
    for name in required:
        once = F.size(F.filter(header, equals(name))) == 1
        cond = once if cond is None else (cond & once)
    return cond


def split_lines(content: Column) -> Column:
    return F.split(F.regexp_replace(content, "\r\n", "\n"), "\n", -1)


def file_status(files: DataFrame) -> DataFrame:
    """(file_id, usable, n_lines): whether a file's header is usable, and its non-empty lines after the first."""
    split = files.select("file_id", split_lines(F.col("content")).alias("lines"))
    n_filled = F.size(F.filter("lines", lambda line: line != ""))
    first = F.element_at("lines", 1)
    return split.select(
        "file_id", header_usable(F.split(first, ",", -1)).alias("usable"), (n_filled - (first != "").cast("int")).alias("n_lines"))


def file_lines(files: DataFrame) -> DataFrame:
    """(file_id, header, usable, n_header, line_no, line) for every line of every file."""
    split = files.select("file_id", split_lines(F.col("content")).alias("lines"))
    with_header = split.select(
        "file_id", F.split(F.element_at("lines", 1), ",", -1).alias("header"), "lines"
    ).select("file_id", "header", header_usable(F.col("header")).alias("usable"), F.size("header").alias("n_header"), "lines")
    return with_header.select(
        "file_id", "header", "usable", "n_header", F.posexplode("lines").alias("pos", "line")
    ).select("file_id", "header", "usable", "n_header", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header of usable files, with their cells and cell count."""
    data = lines.where(F.col("usable") & (F.col("line_no") > 1) & (F.col("line") != ""))
    return data.withColumn("cells", F.split("line", ",", -1)).withColumn("n_cells", F.size("cells").cast("int"))


def bound_cells(data: DataFrame, names=REQUIRED_COLUMNS) -> list[Column]:
    """The cell under each header name, as text exactly as written."""
    return [
        F.try_element_at(F.col("cells"), F.array_position(F.col("header"), F.lit(n)).cast("int")).alias(n)
        for n in names
    ]


def line_check(vocab: Vocabulary) -> tuple[Column, Column, Column]:
    """(reason, features, label) of a bound data line: reason null when the line is valid."""
    values = [exact_number(F.col(c), CSV_NUMBER) for c in MEASUREMENTS]
    numbers_ok = None
    for v in values:
        ok = is_finite(v)
        numbers_ok = ok if numbers_ok is None else (numbers_ok & ok)
    label = vocab.encode(F.col("species"))
    reason = (
        F.when(F.col("n_cells") != F.col("n_header"), F.lit("cell_count"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(label.isNull(), F.lit("unknown_species"))
    )
    return reason, F.array(*values), label


def checked_lines(files: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Every data line of usable files: (file_id, line_no, n_cells, reason, features, label)."""
    data = data_lines(file_lines(files))
    bound = data.select("file_id", "line_no", "n_cells", "n_header", *bound_cells(data))
    reason, features, label = line_check(vocab)
    return bound.select(
        "file_id", "line_no", "n_cells", reason.alias("reason"),
        F.when(reason.isNull(), features).alias("features"), F.when(reason.isNull(), label).alias("label"),
    )


def first_uploads(files: DataFrame) -> DataFrame:
    """Files that are not re-uploads: no earlier file (by uploaded_at, then file_id) has the same content."""
    key = files.select("file_id", "uploaded_at", F.sha2("content", 256).alias("digest"), F.length("content").alias("size"))
    first = key.groupBy("digest", "size").agg(F.min(F.struct("uploaded_at", "file_id")).alias("m"))
    keep = first.select(F.col("m.file_id").alias("file_id"))
    return files.join(keep, "file_id", "left_semi")
