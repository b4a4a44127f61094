"""Join bookings to the price history for as-of price lookups and target price alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, last, struct

from farelake.functions.nulls import all_not_null
from farelake.operators.models import normalized_route_columns
from farelake.operators.scaling import materialize_lookup
from farelake.schemas import ITINERARY_KEY

WATCH_COLUMNS = ("booking_id", "traveller_id", "target_usd")


def join_price_as_of(bookings: DataFrame, price_intervals: DataFrame) -> DataFrame:
    """Join bookings to the output of ``build_price_intervals`` as of the booking date, and add ``overpaid_usd``.

    Distinct (itinerary, date) keys are unioned with the intervals, which are then forward-filled. This bounds each
    window partition by the number of calendar days and matches each booking to at most one interval.
    """
    join_key = [*ITINERARY_KEY, "booked_on"]
    normalized = bookings.select(
        "booking_id",
        *normalized_route_columns(),
        "depart_date",
        "booked_on",
        "paid_usd"
    )
    distinct_keys = (
        normalized.filter(all_not_null(*join_key)).select(*join_key).distinct()
    )
    interval = struct("low_usd", "valid_from", "valid_to").alias("starting")
    interval_starts = price_intervals.select(
        *ITINERARY_KEY, col("valid_from").alias("booked_on"), interval
    )
    as_of_window = Window.partitionBy(*ITINERARY_KEY).orderBy(
        "booked_on", isnull("starting")
    )
    matches = (
        distinct_keys.unionByName(interval_starts, allowMissingColumns=True)
        .withColumn("holding", last("starting", ignorenulls=True).over(as_of_window))
        .filter(isnull("starting") & isnotnull("holding"))
        .select(*join_key, "holding")
    )
    joined = normalized.join(materialize_lookup(matches), join_key, "left").select(
        "booking_id", "booked_on", "paid_usd", "holding.*"
    )
    return joined.withColumn("overpaid_usd", col("paid_usd") - col("low_usd"))


def get_price_watches(bookings: DataFrame) -> DataFrame:
    """Return the bookings eligible for price alerts, with airport codes normalized as in staging."""
    eligible = bookings.filter(all_not_null(*ITINERARY_KEY, "booked_on", "target_usd"))
    return eligible.select(
        *WATCH_COLUMNS, *normalized_route_columns(), "depart_date", "booked_on"
    )


def find_target_price_hits(watches: DataFrame, daily_lows: DataFrame) -> DataFrame:
    """Return the daily lows at or below each watch's target, from booking through departure (at most one per day)."""
    snapshot_date = col("snapshot_date")
    candidates = watches.join(
        daily_lows.filter(snapshot_date <= col("depart_date")), list(ITINERARY_KEY)
    )
    is_hit = (snapshot_date >= col("booked_on")) & (col("low_usd") <= col("target_usd"))
    return candidates.filter(is_hit).select(
        *WATCH_COLUMNS, snapshot_date.alias("alert_date"), "low_usd"
    )


def first_hits(hits: DataFrame) -> DataFrame:
    """Return each booking's earliest target price hit, breaking ties by lowest price."""
    return (
        hits.groupBy(*WATCH_COLUMNS)
        .agg(F.min(struct("alert_date", "low_usd")).alias("hit"))
        .select(*WATCH_COLUMNS, "hit.*")
    )
