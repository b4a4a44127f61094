"""Skew-resistant aggregation, row numbering and cumulative scans for DataFrames of any size."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from farelake.sources.scratch import stage

# monotonically_increasing_id stores the row index in this many low bits, and the partition ID above them.
_ROW_BITS = 33
_BLOCKS_PER_PARTITION = 8


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, so that the result can be joined back to a skewed DataFrame.

    Adaptive query execution splits a skewed join only if both sides come straight from a shuffle. Grouping by a
    struct of the keys hides the output partitioning, which forces the join to reshuffle the small aggregate.
    """
    grouped = df.groupBy(struct(*keys).alias("_keys")).agg(*aggregates)
    return grouped.select("_keys.*", *grouped.columns[1:])


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a 1-based row number using a distributed sort on unique keys. Return the staged DataFrame and row count."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    staged = stage(sorted_df.withColumn(output_col, monotonically_increasing_id()))
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(staged.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return staged.withColumn(
        output_col, partition_offset + col(output_col) % 2**_ROW_BITS
    ), sum(partition_sizes.values())


def with_running_max(
    df: DataFrame, row_number_col: str, row_count: int, value_col: str
) -> DataFrame:
    """Replace ``value_col`` with its running maximum. The input must be staged and numbered 1 to ``row_count``.

    Rows are scanned in a few blocks per shuffle partition, so only the block maxima go through a single task.
    """
    num_blocks = _BLOCKS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    with_block = df.withColumn(
        "_block", expr(f"{row_number_col} div {row_count // num_blocks + 1}")
    )
    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_maxima = with_block.groupBy("_block").agg(F.max(value_col).alias("_most"))
    preceding_maxima = block_maxima.select(
        "_block", F.max("_most").over(preceding_blocks).alias("_carried")
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy(row_number_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    scanned = with_block.withColumn(
        value_col, F.max(value_col).over(running_window)
    ).join(broadcast(preceding_maxima), "_block")
    return scanned.withColumn(value_col, greatest(value_col, "_carried")).select(
        *df.columns
    )
