"""Helpers for efficient joins, windows and parsing on large or skewed inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from farelake.schemas import quoted
from farelake.sources.scratch import checkpoint, stage

BROADCAST_LIMIT_BYTES = 64 * 2**20
WINDOW_LIMIT_ROWS = 250_000
_SAMPLES_PER_LIMIT = 100
_SLOT_BYTES = 48
_MIN_PARTITIONS = 4
_MIN_ROWS_PER_PARTITION = 150_000


def with_pushdown_barrier(rows: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown on the named columns so they are evaluated only once. The rows are unchanged.

    Spark pushes a filter below a projection by inlining the projected expressions, which repeats expensive
    parsing for every reference. It cannot push the filter below a generator, and this one emits each row once.
    """
    other_columns = [quoted(name) for name in rows.columns if name not in names]
    return rows.select(*other_columns, inline(array(struct(*names)))).select(
        *map(quoted, rows.columns)
    )


def spread_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into the configured number of shuffle partitions, regardless of compressed size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def coalesce_small_partitions(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a small training set so that task scheduling overhead does not dominate each iteration."""
    return rows.coalesce(max(_MIN_PARTITIONS, row_count // _MIN_ROWS_PER_PARTITION))


def choose_join_strategy(rows: DataFrame) -> str:
    """Choose a join hint from the estimated size of the smaller side, which should already be materialized.

    Up to ``BROADCAST_LIMIT_BYTES`` it is broadcast. Larger inputs use a sort-merge join, in which
    adaptive query execution splits skewed partitions.
    """
    size_bytes = (
        rows.agg(F.sum(_estimate_broadcast_row_bytes(rows.schema))).first()[0] or 0
    )
    return "broadcast" if size_bytes <= BROADCAST_LIMIT_BYTES else "merge"


def with_join_hint(rows: DataFrame) -> DataFrame:
    """Add a size-based join hint to a materialized DataFrame."""
    return rows.hint(choose_join_strategy(rows))


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join so it is computed once, and add a size-based join hint."""
    return with_join_hint(checkpoint(rows))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def with_rolling_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    aggregates: dict[str, Column],
    preceding: int,
    limit_rows: int = WINDOW_LIMIT_ROWS,
) -> DataFrame:
    """Add each row's ``position`` in its group and rolling aggregates over the current and ``preceding`` rows.

    Equivalent to a window partitioned by ``keys``, except that groups of more than about ``limit_rows`` rows
    are split across tasks. These hot keys are detected by sampling, which only determines a group's execution
    path; both paths produce exact results.
    """
    fraction = min(1.0, _SAMPLES_PER_LIMIT / limit_rows)
    sampled_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_keys = checkpoint(
        sampled_counts.filter(col("count") > limit_rows * fraction).drop("count")
    )
    if hot_keys.isEmpty():
        return _rolling_aggregate_by_group(rows, keys, order, aggregates, preceding)
    hot_keys = with_join_hint(hot_keys)
    non_skewed_rows = null_safe_join(rows, hot_keys, keys, "left_anti")
    skewed_rows = _with_distributed_row_number(
        null_safe_join(rows, hot_keys, keys, "left_semi"), keys, order
    )
    return _rolling_aggregate_by_group(
        non_skewed_rows, keys, order, aggregates, preceding
    ).unionByName(
        _rolling_aggregate_by_block(
            skewed_rows, keys, aggregates, preceding, max(limit_rows // 4, preceding, 1)
        )
    )


def _estimate_broadcast_row_bytes(schema: StructType) -> Column:
    """Estimate a row's broadcast size: fixed overhead, 8 bytes per column, plus variable-length and nested values."""
    size_bytes = lit(_SLOT_BYTES + 8 * len(schema))
    for field in schema:
        value = col(quoted(field.name))
        if isinstance(field.dataType, StringType | BinaryType):
            size_bytes += zeroifnull(octet_length(value))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size_bytes += zeroifnull(octet_length(to_json(value)))
    return size_bytes


def _rolling_aggregate_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    aggregates: dict[str, Column],
    preceding: int,
) -> DataFrame:
    group_window = Window.partitionBy(*keys).orderBy(*order)
    rolling_window = group_window.rowsBetween(-preceding, 0)
    rolling_columns = {
        name: aggregate.over(rolling_window) for name, aggregate in aggregates.items()
    }
    return rows.withColumns(
        {"position": row_number().over(group_window).cast("bigint")} | rolling_columns
    )


def _with_distributed_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Number each group's rows with a distributed sort, offsetting each range partition by the preceding row count."""
    # The source partition ID breaks ties, so even identical rows are distributed across range partitions.
    sorted_rows = stage(
        rows.withColumn("_range", spark_partition_id())
        .repartitionByRange(*keys, *order, "_range")
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_before = coalesce(F.sum("_rows").over(preceding_window), lit(0))
    offsets = (
        sorted_rows.groupBy(*keys, "_range")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(*keys, "_range", (rows_before - col("_first") + 1).alias("_shift"))
    )
    rows_with_offsets = null_safe_join(
        sorted_rows, materialize_lookup(offsets), (*keys, "_range")
    )
    return rows_with_offsets.select(
        *rows.columns, (col("_serial") + col("_shift")).alias("position")
    )


def _rolling_aggregate_by_block(
    numbered_rows: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, Column],
    preceding: int,
    block_rows: int,
) -> DataFrame:
    """Compute rolling aggregates per block, replicating each block's last ``preceding`` rows into the next as overlap."""
    current_block = floor(col("position") / block_rows)
    next_block = floor((col("position") + preceding) / block_rows)
    rolling_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("position")
        .rowsBetween(-preceding, 0)
    )
    return (
        numbered_rows.withColumn("_block", explode(sequence(current_block, next_block)))
        .transform(spread_by, *keys, "_block")
        .withColumns(
            {
                name: aggregate.over(rolling_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(col("_block") == current_block)
        .drop("_block")
    )
