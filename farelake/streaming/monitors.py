"""Streaming metrics for monitoring ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window, zeroifnull

from farelake.functions.text import is_blank
from farelake.operators.records import typed_records
from farelake.sources.day_table import Days, DayTable
from farelake.sources.storage import join_path
from farelake.streaming.sinks import merge_into_table, mirror_aggregate


def watch_api_health(responses: DataFrame, folder: str) -> DataFrame:
    """Count quote service responses by UTC hour and status category in the ``api_health`` table."""
    status = col("http_status")
    hourly_counts_df = responses.groupBy(
        window("received_at", "1 hour").start.alias("hour_start")
    ).agg(
        count("*").alias("responses"),
        count_if(status == 200).alias("answered"),
        count_if(status == 400).alias("invalid"),
        count_if(status == 429).alias("throttled"),
        count_if(status.isNull()).alias("timeouts"),
        count_if(~status.isin(200, 400, 429)).alias("errors"),
    )
    return mirror_aggregate(hourly_counts_df, folder, "api_health")


def monitor_landed_files(lines_df: DataFrame, folder: str) -> DataFrame:
    """Count landed JSON Lines files per day, with their parsed, corrupt, wrong-partition and null-price lines.

    A file may span micro-batches, so per-file counts are stored in ``landed_files`` and rolled up by day in
    ``landings``. In both tables, a batch overwrites only the date partitions that it has lines for.
    """
    is_parsed = ~col("is_corrupt")
    metrics = {
        "records": is_parsed,
        "corrupt_lines": ~is_parsed,
        "misfiled": col("snapshot_date") != col("dt"),
        "unpriced": is_parsed & col("price_usd").isNull(),
    }
    flags_df = typed_records(lines_df.filter(~is_blank(col("line_text")))).select(
        "file_path",
        "dt",
        *(
            zeroifnull(condition.cast("bigint")).alias(name)
            for name, condition in metrics.items()
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in metrics]

    def sum_by_file(df: DataFrame) -> DataFrame:
        return df.groupBy("file_path", "dt").agg(*sum_exprs)

    def sum_by_day(file_counts_df: DataFrame) -> DataFrame:
        return file_counts_df.groupBy("dt").agg(count("*").alias("files"), *sum_exprs)

    def update_report(file_counts_df: DataFrame, _: Days) -> None:
        report.replace_days(sum_by_day(file_counts_df))

    report = DayTable(
        lines_df.sparkSession,
        join_path(folder, "landings"),
        sum_by_day(flags_df).schema.toNullable(),
        "dt",
    )
    merge_into_table(flags_df, folder, "landed_files", "dt", sum_by_file, update_report)
    return report.read()
