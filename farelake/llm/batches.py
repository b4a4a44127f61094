"""Helpers for applying Python functions to Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from farelake.schemas import quoted

BatchTransform = Callable[[pa.Array], Sequence[pa.Array]]

SLICE_SIZE = 2**21


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``size`` bytes or list elements in ``column``."""
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // size
        for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by integer keys to about ``target_rows`` rows per batch, without splitting groups."""
    pending = []
    for input_batch in batches:
        if not len(input_batch):
            continue
        batch = pa.concat_batches([*pending, input_batch])
        group_starts = find_run_starts(*(batch.column(key).to_numpy() for key in keys))
        split_points = group_starts[find_run_starts(group_starts // target_rows)]
        for start, end in pairwise(split_points):
            yield batch.slice(start, end - start)
        pending = [batch.slice(split_points[-1])]
    yield from pending


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_utf8_values(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, so ``split`` and ``lower`` apply only to ASCII whitespace and letters."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous UTF-8 buffer, with each text's start offset and the final end offset."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def replace_column(
    df: DataFrame,
    column: str,
    result_ddl: str,
    transform: BatchTransform,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Replace a string or array column with the ``transform`` outputs declared in ``result_ddl``, without a shuffle."""
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = [
        name
        for name in df.columns
        if name.lower() not in {column.lower(), *result_schema.names}
    ]
    aliased_df = df.select(
        *(col(quoted(name)).alias(f"_{i}") for i, name in enumerate(passthrough_cols)),
        column,
    )
    schema = StructType([*aliased_df.schema[:-1], *result_schema])

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, size):
            *passthrough_arrays, values = batch.columns
            yield pa.record_batch(
                [*passthrough_arrays, *transform(values)], names=schema.names
            )

    return aliased_df.mapInArrow(transform_batches, schema).toDF(
        *passthrough_cols, *result_schema.names
    )
