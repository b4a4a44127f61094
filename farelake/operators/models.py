"""Star schema models: staging, the fact table and its two dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    dayofweek,
    grouping,
    lit,
    month,
    upper,
    year,
)

from farelake.functions.dates import lead_time_days
from farelake.functions.nulls import all_not_null
from farelake.schemas import ITINERARY_KEY, ROUTE_KEY, quoted

# Staging is defined in SQL because it is published as a view as well as applied to DataFrames.
_STAGING_FILTER = "price_usd IS NOT NULL"
_STAGING_COLUMNS = (
    "CAST(snapshot_date AS DATE) AS snapshot_date",
    "upper(origin) AS origin",
    "upper(dest) AS dest",
    "CAST(depart_date AS DATE) AS depart_date",
    "CAST(price_usd AS DECIMAL(10, 2)) AS price_usd",
    "CAST(scrape_ts AS TIMESTAMP) AS scrape_ts",
    "gate AS provider",
    "trip_class",
    "number_of_changes",
)


def stg_fares(raw: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Stage raw fares: drop null prices, uppercase airport codes and rename ``gate`` to ``provider``.

    Nothing is trimmed or deduplicated, and non-positive prices are kept. ``extra_columns`` are passed through.
    """
    return raw.filter(_STAGING_FILTER).selectExpr(
        *_STAGING_COLUMNS, *map(quoted, extra_columns)
    )


def build_staging_query(raw_table: str, extra_columns: Sequence[str] = ()) -> str:
    """Return the SQL equivalent of ``stg_fares``, for use as a view over the raw table."""
    columns = ", ".join((*_STAGING_COLUMNS, *map(quoted, extra_columns)))
    return f"SELECT {columns} FROM {raw_table} WHERE {_STAGING_FILTER}"


def normalized_route_columns() -> list[Column]:
    """Return the route columns normalized as in staging, for checks that also cover unpriced raw rows."""
    return [upper(name).alias(name) for name in ROUTE_KEY]


def fact_fares(staged: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Build the fact table by adding the date key and booking lead time to each staged fare."""
    return staged.select(
        "snapshot_date",
        col("snapshot_date").alias("date_day"),
        *ITINERARY_KEY,
        lead_time_days().alias("lead_time_days"),
        "price_usd",
        "scrape_ts",
        "provider",
        "trip_class",
        "number_of_changes",
        *extra_columns,
    )


def build_facts_from_raw(raw: DataFrame) -> DataFrame:
    """Transform raw fares into fact rows."""
    return fact_fares(stg_fares(raw))


def count_facts_by_route_day(facts: DataFrame) -> DataFrame:
    """Count ``facts`` per route and day; both dimensions can be built from this small aggregate."""
    return facts.groupBy("date_day", *ROUTE_KEY).agg(count("*").alias("facts"))


def get_dimension_keys(facts: DataFrame) -> DataFrame:
    """Return the distinct routes (flagged ``is_route``) and the distinct dates in a single scan."""
    grouped = facts.groupingSets(
        [list(ROUTE_KEY), ["date_day"]], *ROUTE_KEY, "date_day"
    )
    return grouped.agg((grouping("date_day") == 1).alias("is_route"))


def route_key() -> Column:
    """Return the ``ORIGIN-DEST`` key, or null if either code is null."""
    return concat("origin", lit("-"), "dest")


def dim_route(facts: DataFrame) -> DataFrame:
    """Build the route dimension: one row per distinct route in ``facts``, with its key."""
    return facts.select(*ROUTE_KEY).distinct().withColumn("route_key", route_key())


def dim_date(facts: DataFrame) -> DataFrame:
    """Build the date dimension from the snapshot dates. ``day_of_week`` runs from 0 (Sunday) to 6 (Saturday)."""
    date_parts = {
        "day_of_week": dayofweek("date_day") - 1,
        "month": month("date_day"),
        "year": year("date_day"),
    }
    return facts.select("date_day").distinct().withColumns(date_parts)


def filter_usable_fares(facts: DataFrame) -> DataFrame:
    """Return the facts valid for price analysis: non-null airport codes and dates, and a positive price."""
    return facts.filter(
        all_not_null("snapshot_date", *ITINERARY_KEY) & (col("price_usd") > 0)
    )
