"""Text column expressions, and helpers that prevent name collisions between input and working columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    zip_with,
)

from farelake.schemas import quoted

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start:int,end:int>>"


def null_as_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(null_as_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text. Null yields zero."""
    return size(words(text)).cast("bigint")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it inside a lambda."""
    return transform(F.array(value), lambda bound_value: func(bound_value))[0]


def exclude_spans(items: Column, spans: Column) -> Column:
    """Return the items that are not covered by any span.

    A span has a zero-based ``start`` and an exclusive ``end``. Spans may overlap, but must be sorted by both fields.
    """

    def slice_gaps(array: Column) -> Column:
        starts = concat(F.array(lit(0)), spans["end"])
        ends = concat(spans["start"], F.array(size(array)))
        return zip_with(
            starts,
            ends,
            lambda start, end: F.slice(array, start + 1, greatest(end - start, lit(0))),
        )

    return flatten(evaluate_once(items, slice_gaps))


def pack_rows(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct alongside the working columns to avoid name collisions."""
    row_struct = struct(*map(quoted, rows.columns)).alias("row")
    return rows.select(
        row_struct, *(column.alias(name) for name, column in working_columns.items())
    )


def unpack(packed: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and add the result columns, replacing any existing columns of the same name."""
    inputs = {
        name.lower() if name.lower() in results else name: col("row")[name]
        for name in _get_packed_columns(packed)
    }
    return packed.select(
        *(column.alias(name) for name, column in (inputs | results).items())
    )


def _get_packed_columns(packed: DataFrame) -> list[str]:
    return packed.schema["row"].dataType.names
