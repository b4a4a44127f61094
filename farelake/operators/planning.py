"""Fetch planning: the routes for each collector run and the dates for each snapshot request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from farelake.functions.dates import to_utc_date
from farelake.functions.text import airport_code
from farelake.operators.cleaning import normalize_codes
from farelake.operators.scaling import materialize_lookup
from farelake.schemas import ROUTE_KEY

# Used when a run does not specify its airports.
DEFAULT_ORIGINS = ("JFK", "LAX", "SFO", "ATL", "ORD")
DEFAULT_DESTS = ("LHR", "CDG", "DXB", "HND", "SIN")


def build_route_grid(runs: DataFrame) -> DataFrame:
    """Build each run's origin-destination pairs, numbered in fetch order and excluding same-airport pairs."""
    airport_lists = runs.select(
        "run_id",
        _parse_airports(col("origins"), DEFAULT_ORIGINS).alias("origins"),
        _parse_airports(col("dests"), DEFAULT_DESTS).alias("dests"),
    )
    by_origin = airport_lists.select(
        "run_id", "dests", posexplode("origins").alias("place", "origin")
    )
    preceding_window = (
        Window.partitionBy("run_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        by_origin.withColumn("dests", array_remove("dests", col("origin")))
        .withColumn("before", zeroifnull(F.sum(size("dests")).over(preceding_window)))
        .select(
            "run_id", "origin", "before", posexplode("dests").alias("index", "dest")
        )
        .select(
            "run_id",
            (col("before") + col("index") + 1).cast("int").alias("fetch_no"),
            *ROUTE_KEY
        )
    )


def compute_fetch_coverage(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Count each run's distinct routes that were planned, never requested, or requested but not planned.

    A run's summary reports failed fetches, but does not show that the run terminated early.
    """
    is_planned = col("planned")
    is_requested = col("asked")
    planned_routes = build_route_grid(runs).select(
        "run_id", *ROUTE_KEY, lit(True).alias("planned")
    )
    requested_routes = normalize_codes(responses).select(
        "run_id", *ROUTE_KEY, lit(False).alias("planned")
    )
    counts = (
        planned_routes.unionByName(requested_routes)
        .groupBy("run_id", *ROUTE_KEY)
        .agg(bool_or(is_planned).alias("planned"), bool_or(~is_planned).alias("asked"))
        .groupBy("run_id")
        .agg(
            count_if(is_planned).alias("planned_routes"),
            count_if(~is_requested).alias("missed_routes"),
            count_if(~is_planned).alias("unplanned_routes"),
        )
    )
    return (
        runs.select("run_id", "feed_id", "snapshot_date")
        .join(counts, "run_id", "left")
        .fillna(0)
    )


def resolve_request_date_ranges(requests: DataFrame) -> DataFrame:
    """Resolve each request's date range to ``first_day`` and ``days_asked``.

    A request with a ``start_date`` covers ``day_count`` days. Otherwise it covers only ``single_date``,
    falling back to the UTC date of ``requested_at``.
    """
    first_day = coalesce("start_date", "single_date", to_utc_date(col("requested_at")))
    backfill_days = greatest(coalesce("day_count", lit(1)), lit(0))
    num_days = when(col("start_date").isNull(), 1).otherwise(backfill_days)
    return requests.select(
        "request_id",
        "feed_id",
        first_day.alias("first_day"),
        num_days.alias("days_asked"),
    )


def explode_request_dates(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per ``run_date``, with a 1-based ``day_no``."""
    return (
        resolve_request_date_ranges(requests)
        .filter(col("days_asked") > 0)
        .withColumn("day_no", explode(sequence(lit(1), "days_asked")))
        .select(
            "request_id",
            date_add("first_day", col("day_no") - 1).alias("run_date"),
            "day_no",
            "feed_id",
        )
    )


def backfill_dates(requests: DataFrame) -> DataFrame:
    """Return the requested dates, flagged ``asked_again`` if a later request covers the same feed and date."""
    request_dates = explode_request_dates(requests)
    latest_requests = request_dates.groupBy("feed_id", "run_date").agg(
        F.max("request_id").alias("last_request_id")
    )
    is_superseded = col("request_id") < col("last_request_id")
    joined = request_dates.join(
        materialize_lookup(latest_requests), ["feed_id", "run_date"]
    )
    return joined.select(*request_dates.columns, is_superseded.alias("asked_again"))


def _parse_airports(airports_csv: Column, default: Sequence[str]) -> Column:
    codes = array_remove(transform(split(airports_csv, ","), airport_code), "")
    return when(airports_csv != "", codes).otherwise(lit(list(default)))
