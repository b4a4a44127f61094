"""Delivery operators. A delivery is a full-day snapshot identified by ``snapshot_date`` and ``landed_at``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    least,
    lit,
    log,
    when,
)

from farelake.functions.dates import is_in_dates
from farelake.operators.models import (
    build_facts_from_raw,
    route_key,
    filter_usable_fares,
)
from farelake.operators.price_history import compute_daily_lows, with_last_known_low
from farelake.operators.scaling import with_join_hint
from farelake.schemas import RAW_FARE_SCHEMA, ROUTE_KEY
from farelake.sources.day_table import collect_distinct_dates
from farelake.sources.scratch import checkpoint

DELIVERY_KEY = ("snapshot_date", "landed_at")


def get_latest_deliveries(delivered_fares: DataFrame) -> DataFrame:
    """Return the latest ``landed_at`` and the delivery count per snapshot date, as a checkpointed DataFrame."""
    latest_deliveries = delivered_fares.groupBy("snapshot_date").agg(
        F.max("landed_at").alias("landed_at"),
        count_distinct("landed_at").alias("deliveries"),
    )
    return checkpoint(latest_deliveries)


def filter_by_deliveries(
    delivered_fares: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the rows that belong to the given deliveries."""
    return delivered_fares.join(
        with_join_hint(deliveries), list(DELIVERY_KEY), "left_semi"
    )


def compute_reload_diff(raw: DataFrame, delivered_fares: DataFrame) -> DataFrame:
    """Count the rows that loading each day's latest delivery would leave unchanged, remove and add.

    Rows are compared as multisets on all nine columns. Counting both sides in one aggregation is null-safe
    and avoids a many-to-many join between duplicates.
    """
    latest_deliveries = get_latest_deliveries(delivered_fares)
    existing = raw.filter(
        is_in_dates(
            col("snapshot_date"),
            collect_distinct_dates(latest_deliveries, "snapshot_date"),
        )
    )
    combined = existing.select(
        *RAW_FARE_SCHEMA, lit(False).alias("is_new")
    ).unionByName(
        filter_by_deliveries(delivered_fares, latest_deliveries).select(
            *RAW_FARE_SCHEMA, lit(True).alias("is_new")
        )
    )
    row_counts = combined.groupBy(*RAW_FARE_SCHEMA).agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    daily_counts = row_counts.groupBy("snapshot_date").agg(
        F.sum("old").alias("rows_old"),
        F.sum("new").alias("rows_new"),
        F.sum(least("old", "new")).alias("unchanged"),
    )
    return daily_counts.join(latest_deliveries, "snapshot_date").select(
        "snapshot_date",
        "deliveries",
        "rows_old",
        "rows_new",
        "unchanged",
        (col("rows_old") - col("unchanged")).alias("removed"),
        (col("rows_new") - col("unchanged")).alias("added"),
    )


def compute_price_drift(
    raw: DataFrame, delivered_fares: DataFrame, tolerance: float = 0.2
) -> DataFrame:
    """Compare the itinerary lows in each day's latest delivery with the last known lows in the raw table.

    Individual prices are volatile, but their geometric ``mean_ratio`` stays near 1. A delivery that deviates
    by more than ``tolerance`` is flagged as ``suspect``: it may be in another currency or in cents.
    """
    delivered_lows, historical_lows = (
        compute_daily_lows(filter_usable_fares(build_facts_from_raw(df)))
        for df in (
            filter_by_deliveries(
                delivered_fares, get_latest_deliveries(delivered_fares)
            ),
            raw,
        )
    )
    ratio = col("low_usd").cast("double") / col("known_low_usd").cast("double")
    lows_by_day = with_last_known_low(delivered_lows, historical_lows).groupBy(
        "snapshot_date"
    )
    daily_drift = lows_by_day.agg(
        count("*").alias("itineraries"),
        count("known_low_usd").alias("matched"),
        exp(avg(log(ratio))).alias("mean_ratio"),
    )
    return daily_drift.withColumn(
        "suspect", coalesce(F.abs(col("mean_ratio") - 1) > tolerance, lit(False))
    )


def compute_route_changes(
    route_days_before: DataFrame, route_days_after: DataFrame
) -> DataFrame:
    """Count each route's facts before and after a refresh, and classify the route as added, removed or kept."""
    before = route_days_before.select(
        *ROUTE_KEY, col("facts").alias("before"), lit(0).alias("after")
    )
    after = route_days_after.select(
        *ROUTE_KEY, lit(0).alias("before"), col("facts").alias("after")
    )
    change_type = (
        when(F.sum("before") == 0, "added")
        .when(F.sum("after") == 0, "removed")
        .otherwise("kept")
    )
    return (
        before.unionByName(after)
        .groupBy(*ROUTE_KEY)
        .agg(
            route_key().alias("route_key"),
            F.sum("before").alias("facts_before"),
            F.sum("after").alias("facts_after"),
            change_type.alias("change"),
        )
    )
