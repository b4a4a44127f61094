"""Data quality checks on the warehouse tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, map_from_arrays

from farelake.operators import audits
from farelake.queries.inputs import facts
from farelake.queries.sql_terms import FACTS_CTE
from farelake.sources import warehouse
from farelake.sources.tables import read_table

SOURCE_CHECK_TIME = datetime(2026, 2, 3, 12, tzinfo=UTC)
ROUTE_CHECK_TIME = datetime(2026, 2, 2, tzinfo=UTC)

_FRESHNESS_TEMPLATE = """max(scrape_ts) AS last_scrape_ts,
    ceil((epoch_us(TIMESTAMPTZ '{as_of}') - epoch_us(last_scrape_ts)) / 1000000)::BIGINT AS age_seconds,
    CASE WHEN age_seconds <= 2 * 86400 THEN 'pass' WHEN age_seconds <= 7 * 86400 THEN 'warn'
         ELSE 'error' END AS status"""


def duplicate_fare_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate fare keys in the fact table, which bypasses silver's deduplication."""
    return audits.duplicate_fare_keys(facts(spark, data_dir))


DUPLICATE_FARE_KEYS_SQL = f"""
WITH {FACTS_CTE}
SELECT snapshot_date, origin, dest, depart_date, price_usd, count(*) AS n,
       count(DISTINCT provider) AS providers, count(DISTINCT scrape_ts) AS scrapes
FROM facts WHERE origin IS NOT NULL AND dest IS NOT NULL AND lead_time_days IS NOT NULL
GROUP BY ALL HAVING n > 1
"""


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = SOURCE_CHECK_TIME
) -> DataFrame:
    """Return the age of the raw table's latest row at ``as_of``."""
    return audits.source_freshness(read_table(spark, data_dir, "raw_fares"), as_of)


SOURCE_FRESHNESS_SQL = (
    f"SELECT {_FRESHNESS_TEMPLATE.format(as_of=SOURCE_CHECK_TIME)} FROM raw_fares"
)


def route_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = ROUTE_CHECK_TIME
) -> DataFrame:
    """Return each route's freshness at ``as_of`` and its count of late-arriving rows."""
    return audits.check_route_freshness(read_table(spark, data_dir, "raw_fares"), as_of)


ROUTE_FRESHNESS_SQL = f"""
SELECT upper(origin) AS origin, upper(dest) AS dest, {_FRESHNESS_TEMPLATE.format(as_of=ROUTE_CHECK_TIME)},
       count(*) FILTER (make_timestamp(epoch_us(scrape_ts))::DATE > snapshot_date) AS late_rows
FROM raw_fares GROUP BY 1, 2
"""


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the raw table, the staging view and the three marts."""
    count_column_by_table = {
        warehouse.RAW_FARES: "raw_rows",
        warehouse.STG_FARES: "facts",
        warehouse.FACT_FARES: "facts",
        warehouse.DIM_ROUTE: "routes",
        warehouse.DIM_DATE: "days",
    }
    row_count_map = map_from_arrays(
        lit(list(count_column_by_table)), array(*count_column_by_table.values())
    )
    counts = audits.count_model_rows(read_table(spark, data_dir, "raw_fares"))
    return counts.select(explode(row_count_map).alias("table_name", "row_count"))


LAYER_ROW_COUNTS_SQL = f"""
WITH {FACTS_CTE}
SELECT 'raw.fares' AS table_name, count(*) AS row_count FROM raw_fares
UNION ALL
SELECT unnest(['staging.stg_fares', 'marts.fact_fares', 'marts.dim_route', 'marts.dim_date']),
       unnest([count(*), count(*), count(DISTINCT [origin, dest]), count(DISTINCT [snapshot_date])])
FROM facts
"""


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten rows of the raw table along with its total row count."""
    return audits.preview_table(read_table(spark, data_dir, "raw_fares"))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing snapshot dates for each route."""
    return audits.find_snapshot_gaps(read_table(spark, data_dir, "raw_fares"))


SNAPSHOT_GAPS_SQL = """
WITH seen AS (SELECT DISTINCT upper(origin) AS origin, upper(dest) AS dest, snapshot_date FROM raw_fares)
SELECT origin, dest, a.snapshot_date + 1 AS start_date, min(b.snapshot_date) - 1 AS end_date,
       (end_date - a.snapshot_date)::INTEGER AS day_count
FROM seen a JOIN seen b USING (origin, dest) WHERE b.snapshot_date > a.snapshot_date
GROUP BY origin, dest, a.snapshot_date HAVING day_count > 0
"""
