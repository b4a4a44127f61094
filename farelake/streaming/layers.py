"""Streaming versions of the silver table and trend report jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.types import StructType

from farelake.functions.money import MONEY_TOTAL_TYPE, rounded_mean
from farelake.operators import cleaning, deliveries, models
from farelake.schemas import ROUTE_KEY
from farelake.sources.day_table import Days, DayTable
from farelake.sources.storage import join_path
from farelake.streaming.sinks import merge_into_table

_TRENDS_SCHEMA = "snapshot_date date, origin string, dest string, avg_price_usd decimal(10,2), samples bigint"


def keep_silver_current(bronze_rows: DataFrame, folder: str) -> DataFrame:
    """Clean incoming bronze rows and merge them into the ``silver`` table, deduplicating by fare key.

    Rows retain ``file_path`` and ``line_no``, so the last record in file order is kept regardless of arrival order.
    """
    fares_df = cleaning.filter_valid_fares(
        cleaning.parse_fare_key(bronze_rows)
    ).withColumn("load_ts", current_timestamp())
    return merge_into_table(
        fares_df, folder, "silver", "snapshot_date", cleaning.dedupe_keep_last
    ).read()


def keep_trends_current(drops: DataFrame, folder: str) -> DataFrame:
    """Update the ``route_price_trends`` table from the latest delivery for each day.

    A delivery may span micro-batches, so its per-route sums and counts are stored in the ``delivery_totals`` table.
    Rows with a null price are kept with 0 samples, so a delivery with no prices still supersedes an older one.
    """
    report = DayTable(
        drops.sparkSession,
        join_path(folder, "route_price_trends"),
        StructType.fromDDL(_TRENDS_SCHEMA),
    )
    totals_df = drops.select(
        *deliveries.DELIVERY_KEY,
        *models.normalized_route_columns(),
        col("price_usd").cast(MONEY_TOTAL_TYPE).alias("total_usd"),
        col("price_usd").isNotNull().cast("bigint").alias("samples"),
    )

    def aggregate_latest_deliveries(df: DataFrame) -> DataFrame:
        return (
            deliveries.filter_by_deliveries(df, deliveries.get_latest_deliveries(df))
            .groupBy(*deliveries.DELIVERY_KEY, *ROUTE_KEY)
            .agg(
                F.sum("total_usd").cast(MONEY_TOTAL_TYPE).alias("total_usd"),
                F.sum("samples").alias("samples"),
            )
        )

    def update_report(df: DataFrame, days: Days) -> None:
        avg_price = rounded_mean(col("total_usd"), col("samples"))
        report.replace_days(
            df.filter(col("samples") > 0).withColumn("avg_price_usd", avg_price), days
        )

    merge_into_table(
        totals_df,
        folder,
        "delivery_totals",
        "snapshot_date",
        aggregate_latest_deliveries,
        update_report,
    )
    return report.read()
