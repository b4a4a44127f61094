"""Warehouse audits: data quality tests, freshness checks, gap detection and load reconciliation."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnull,
    lead,
    least,
    lit,
    posexplode_outer,
    size,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from farelake.functions.dates import timestamp_literal, to_utc_date
from farelake.functions.nulls import all_not_null
from farelake.operators.models import normalized_route_columns
from farelake.operators.scaling import materialize_lookup
from farelake.schemas import FARE_KEY, ROUTE_KEY

# Data tests for a build: the columns of each model that must be non-null or unique.
NOT_NULL_TESTS = {
    "stg_fares": ("snapshot_date", "origin", "dest", "price_usd"),
    "fact_fares": ("date_day", "origin", "dest", "price_usd"),
    "dim_route": ("route_key",),
    "dim_date": ("date_day",),
}
UNIQUE_TESTS = {"dim_route": ("route_key",), "dim_date": ("date_day",)}

WARN_AFTER = timedelta(days=2)
ERROR_AFTER = timedelta(days=7)


def check_not_null(model: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count as ``failures``, using a single scan."""
    counts = model.agg(
        count("*").alias("model_rows"),
        *(count_if(isnull(name)).alias(name) for name in columns),
    )
    return counts.unpivot("model_rows", list(columns), "column_name", "failures")


def check_unique(model: DataFrame, column: str) -> DataFrame:
    """Return one row with the number of duplicated non-null values in the column as ``failures``."""
    is_duplicate = col(column).isNotNull() & (col("count") > 1)
    return (
        model.groupBy(column)
        .count()
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("model_rows"),
            count_if(is_duplicate).alias("failures"),
        )
        .withColumn("column_name", lit(column))
    )


def run_data_tests(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run the data tests on ``models``, keyed by name, and return one row per test."""
    results = [
        (name, "not_null", check_not_null(models[name], columns))
        for name, columns in NOT_NULL_TESTS.items()
    ]
    for name, columns in UNIQUE_TESTS.items():
        results += [
            (name, "unique", check_unique(models[name], column)) for column in columns
        ]
    labelled = (
        df.withColumns({"model": lit(name), "test_name": lit(test)})
        for name, test, df in results
    )
    return reduce(DataFrame.unionByName, labelled).select(
        "model",
        "column_name",
        "test_name",
        "failures",
        "model_rows",
        (col("failures") == 0).alias("passed"),
    )


def duplicate_fare_keys(facts: DataFrame) -> DataFrame:
    """Return duplicated non-null fare keys with their row, distinct seller and distinct scrape counts.

    Two distinct counts shuffle every row three times, so a narrow first pass over the key hashes
    filters out rows that cannot be duplicates, which is most of them.
    """
    hashed = facts.filter(all_not_null(*FARE_KEY)).withColumn(
        "key_hash", xxhash64(*FARE_KEY)
    )
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().filter(col("count") > 1).drop("count")
    )
    return (
        hashed.join(materialize_lookup(duplicate_hashes), "key_hash", "left_semi")
        .groupBy(*FARE_KEY)
        .agg(
            count("*").alias("n"),
            count_distinct("provider").alias("providers"),
            count_distinct("scrape_ts").alias("scrapes"),
        )
        .filter(col("n") > 1)
    )


def source_freshness(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return one row with the latest scrape's age and freshness status at ``as_of`` (default: now)."""
    return _with_freshness_status(
        raw.agg(F.max("scrape_ts").alias("last_scrape_ts")), as_of
    )


def check_route_freshness(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each route's freshness and the number of rows scraped after their snapshot date."""
    is_late = to_utc_date(col("scrape_ts")) > col("snapshot_date")
    routes = raw.groupBy(*normalized_route_columns()).agg(
        F.max("scrape_ts").alias("last_scrape_ts"), count_if(is_late).alias("late_rows")
    )
    return _with_freshness_status(routes, as_of).select(
        *ROUTE_KEY, "last_scrape_ts", "age_seconds", "status", "late_rows"
    )


def find_snapshot_gaps(raw: DataFrame) -> DataFrame:
    """Return the missing date ranges between each route's first and last snapshot, for backfilling."""
    route_dates = (
        raw.filter(all_not_null(*ROUTE_KEY, "snapshot_date"))
        .select(*normalized_route_columns(), "snapshot_date")
        .distinct()
    )
    next_date = lead("snapshot_date").over(
        Window.partitionBy(*ROUTE_KEY).orderBy("snapshot_date")
    )
    return route_dates.select(
        *ROUTE_KEY,
        date_add("snapshot_date", 1).alias("start_date"),
        date_sub(next_date, 1).alias("end_date"),
        (datediff(next_date, "snapshot_date") - 1).alias("day_count"),
    ).filter(col("day_count") > 0)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    counts = (
        table.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def count_model_rows(raw: DataFrame) -> DataFrame:
    """Return one row with ``raw_rows`` and the expected ``facts``, ``routes`` and ``days`` counts, in one scan."""
    has_price = col("price_usd").isNotNull()
    routes = raw.groupBy(*normalized_route_columns()).agg(
        count("*").alias("raw_rows"),
        count_if(has_price).alias("facts"),
        collect_set(when(has_price, col("snapshot_date"))).alias("days"),
        bool_or(has_price & col("snapshot_date").isNull()).alias("undated"),
    )
    is_first_route_row = zeroifnull("index") == 0
    return routes.select("*", posexplode_outer("days").alias("index", "day")).agg(
        *(
            zeroifnull(F.sum(when(is_first_route_row, col(name)))).alias(name)
            for name in ("raw_rows", "facts")
        ),
        count_if(is_first_route_row & (col("facts") > 0)).alias("routes"),
        (size(collect_set("day")) + least(count_if("undated"), lit(1))).alias("days"),
    )


def preview_table(table: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows, with the table's row count in ``total_rows``."""
    return table.limit(num_rows).withColumn(
        "total_rows", lit(table.count()).cast("bigint")
    )


def compute_transfer_totals(raw: DataFrame) -> DataFrame:
    """Compute daily control totals for reconciling a copy of the raw table with its source."""
    return raw.groupBy("snapshot_date").agg(
        count("*").alias("row_count"),
        count("price_usd").alias("with_price"),
        F.sum("price_usd").alias("price_sum"),
        count_distinct("gate").alias("gates"),
        F.max("scrape_ts").alias("last_scrape_ts"),
    )


def compute_source_totals(raw: DataFrame) -> DataFrame:
    """Compute daily control totals per ``source_format``, including counts of successfully parsed values."""
    return raw.groupBy("source_format", "snapshot_date").agg(
        count("*").alias("row_count"),
        count("depart_date").alias("with_departure"),
        count("price_usd").alias("with_price"),
        count("gate").alias("with_gate"),
        F.sum("price_usd").alias("price_sum"),
    )


def _with_freshness_status(df: DataFrame, as_of: datetime | None) -> DataFrame:
    """Add the age of ``last_scrape_ts`` in seconds, rounded up, and a status (``error`` for a null timestamp)."""
    age_micros = unix_micros(timestamp_literal(as_of)) - unix_micros("last_scrape_ts")
    age = col("age_seconds")
    status = when(age <= WARN_AFTER.total_seconds(), "pass").when(
        age <= ERROR_AFTER.total_seconds(), "warn"
    )
    with_age = df.withColumn(
        "age_seconds", ceil(age_micros.cast("decimal(20,0)") / 1_000_000).cast("bigint")
    )
    return with_age.withColumn("status", status.otherwise("error"))
