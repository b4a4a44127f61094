"""Queries that build and refresh the star schema."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import models
from farelake.plans import marts
from farelake.queries.inputs import facts, create_warehouse_with_raw_fares
from farelake.queries.sql_terms import LATEST_DELIVERIES_CTE, FACTS_CTE
from farelake.sources.tables import read_table


def stg_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view over the raw table, and return it."""
    return marts.publish_staging(create_warehouse_with_raw_fares(spark, data_dir))


STG_FARES_SQL = f"WITH {FACTS_CTE} SELECT * EXCLUDE (lead_time_days) FROM facts"


def fact_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: every priced fare with its date key and booking lead time."""
    return facts(spark, data_dir)


FACT_FARES_SQL = f"WITH {FACTS_CTE} SELECT snapshot_date, snapshot_date AS date_day, * EXCLUDE (snapshot_date) FROM facts"


def dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route dimension: each route that has a priced fare, with its route key."""
    return models.dim_route(facts(spark, data_dir))


DIM_ROUTE_SQL = f"WITH {FACTS_CTE} SELECT DISTINCT origin, dest, origin || '-' || dest AS route_key FROM facts"


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: each snapshot date that has a priced fare, with day of week, month and year."""
    return models.dim_date(facts(spark, data_dir))


DIM_DATE_SQL = f"""
WITH {FACTS_CTE}
SELECT DISTINCT snapshot_date AS date_day, dayofweek(snapshot_date)::INTEGER AS day_of_week,
       month(snapshot_date)::INTEGER AS month, year(snapshot_date)::INTEGER AS year
FROM facts
"""


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and return the results of the twelve data tests without raising on failures."""
    return marts.build_marts(
        create_warehouse_with_raw_fares(spark, data_dir), must_pass=False
    )


BUILD_MARTS_SQL = f"""
WITH stg_fares AS ({STG_FARES_SQL}), fact_fares AS ({FACT_FARES_SQL}),
dim_route AS ({DIM_ROUTE_SQL}), dim_date AS ({DIM_DATE_SQL}),
tests AS (
    SELECT 'stg_fares' AS model, unnest(['snapshot_date', 'origin', 'dest', 'price_usd']) AS column_name,
           'not_null' AS test_name,
           count(*) - unnest([count(snapshot_date), count(origin), count(dest), count(price_usd)]) AS failures,
           count(*) AS model_rows
    FROM stg_fares
    UNION ALL
    SELECT 'fact_fares', unnest(['date_day', 'origin', 'dest', 'price_usd']), 'not_null',
           count(*) - unnest([count(date_day), count(origin), count(dest), count(price_usd)]), count(*)
    FROM fact_fares
    UNION ALL
    SELECT 'dim_route', 'route_key', unnest(['not_null', 'unique']),
           unnest([count(*) - count(route_key), count(DISTINCT route_key) FILTER (copies > 1)]), count(*)
    FROM (SELECT route_key, count(*) OVER (PARTITION BY route_key) AS copies FROM dim_route)
    UNION ALL
    SELECT 'dim_date', 'date_day', unnest(['not_null', 'unique']),
           unnest([count(*) - count(date_day), count(DISTINCT date_day) FILTER (copies > 1)]), count(*)
    FROM (SELECT date_day, count(*) OVER (PARTITION BY date_day) AS copies FROM dim_date)
)
SELECT *, failures = 0 AS passed FROM tests
"""


def refresh_marts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, refresh them incrementally with the pending deliveries, and return the changes per route."""
    warehouse = create_warehouse_with_raw_fares(spark, data_dir)
    marts.build_models(warehouse)
    return marts.refresh_marts(warehouse, read_table(spark, data_dir, "fare_drops"))


REFRESH_MARTS_INCREMENTAL_SQL = f"""
WITH {LATEST_DELIVERIES_CTE},
versions AS (
    SELECT *, 'before' AS version FROM raw_fares
    UNION ALL SELECT *, 'after' FROM raw_fares ANTI JOIN delivered USING (snapshot_date)
    UNION ALL SELECT *, 'after' FROM delivered
),
routes AS (
    SELECT upper(origin) AS origin, upper(dest) AS dest, count(*) FILTER (version = 'before') AS facts_before,
           count(*) FILTER (version = 'after') AS facts_after
    FROM versions WHERE price_usd IS NOT NULL GROUP BY ALL
)
SELECT origin, dest, origin || '-' || dest AS route_key, facts_before, facts_after,
       CASE WHEN facts_before = 0 THEN 'added' WHEN facts_after = 0 THEN 'removed' ELSE 'kept' END AS change
FROM routes
"""
