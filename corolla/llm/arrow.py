"""Arrow-batched helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corolla.session import ship_package


#: Arrow data handed to a function at a time; working memory is often many times the text.
PART_BYTES = 4_000_000


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], dict | None], schema: str, most_bytes: int = PART_BYTES
) -> DataFrame:
    """Apply ``function`` to every Arrow batch; it returns columns by name (or None for no rows).

    Batches over ``most_bytes`` are passed on in parts, which bounds what a worker holds.
    """
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(in_parts(batch, most_bytes) for batch in batches):
            if (columns := function(batch)) is not None:
                yield pa.RecordBatch.from_arrays(
                    [as_array(columns[f.name], f.type) for f in arrow_schema], schema=arrow_schema
                )
                del columns
        pa.default_memory_pool().release_unused()  # the worker may wait long for its next task

    return df.mapInArrow(run, schema)


def in_parts(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch, halved until each part has up to ``most_bytes`` or one row."""
    if batch.num_rows < 2 or batch.nbytes <= most_bytes:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from in_parts(batch.slice(0, half), most_bytes)
        yield from in_parts(batch.slice(half), most_bytes)


def as_array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, kind)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column end to end, and where each row begins (null: empty)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def with_row_key(df: DataFrame, id_column: str, text_column: str, name: str) -> DataFrame:
    """A key that tells rows apart even where an id is null or repeated; equal rows share it."""
    return df.withColumn(name, F.xxhash64(id_column, text_column))
