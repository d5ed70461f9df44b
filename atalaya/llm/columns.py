"""Column expressions shared by multiple operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    element_at,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
)

_CHUNK_SIZE = 256


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def doc_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` references it, including inside array functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_cumsum(values: Column) -> Column:
    """Return the inclusive cumulative sum of an integer array.

    Appending to an array copies it, so long arrays are processed in small chunks.
    """

    def append_chunk(sums: Column, chunk: Column) -> Column:
        chunk_sums = aggregate(
            chunk,
            F.slice(sums, -1, 1),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )
        return concat(sums, F.slice(chunk_sums, 2, _CHUNK_SIZE))

    def compute_cumsum(items: Column) -> Column:
        starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_CHUNK_SIZE))
        chunks = transform(starts, lambda start: F.slice(items, start, _CHUNK_SIZE))
        return F.slice(aggregate(chunks, array(lit(0)), append_chunk), 2, size(items))

    return let(values, compute_cumsum)
