"""Standard report queries and report export."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farelake.operators import models, reports
from farelake.plans import exports
from farelake.queries.inputs import facts
from farelake.queries.sql_terms import (
    FACTS_CTE,
    LEAD_TIME_BUCKET_EXPR,
    rounded_mean_expr,
)
from farelake.schemas import ROUTE_KEY
from farelake.sources.scratch import new_scratch_path, stage


def route_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price per route and snapshot date."""
    return reports.route_price_trends(facts(spark, data_dir), limit=None)


ROUTE_PRICE_TRENDS_SQL = f"""
WITH {FACTS_CTE}
SELECT snapshot_date, origin, dest, {rounded_mean_expr()} AS avg_price_usd, count(*) AS samples
FROM facts GROUP BY ALL
"""


def lead_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price per route and lead-time bucket (days before departure)."""
    return reports.lead_time_buckets(facts(spark, data_dir), limit=None)


LEAD_TIME_BUCKETS_SQL = f"""
WITH {FACTS_CTE}
SELECT {LEAD_TIME_BUCKET_EXPR} AS lead_time_bucket, origin, dest, {rounded_mean_expr()} AS avg_price_usd, count(*) AS samples
FROM facts GROUP BY ALL
"""


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price per route for weekday and weekend departures."""
    return reports.weekday_vs_weekend(facts(spark, data_dir), limit=None)


WEEKDAY_VS_WEEKEND_SQL = f"""
WITH {FACTS_CTE}
SELECT origin, dest, CASE WHEN isodow(depart_date) > 5 THEN 'weekend' ELSE 'weekday' END AS day_type,
       {rounded_mean_expr()} AS avg_price_usd, count(*) AS n
FROM facts GROUP BY ALL
"""


def min_avg_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 routes by average price, with their minimum and maximum prices."""
    return reports.min_avg_by_route(facts(spark, data_dir))


MIN_AVG_BY_ROUTE_SQL = f"""
WITH {FACTS_CTE}
SELECT origin, dest, min(price_usd) AS min_price_usd, {rounded_mean_expr()} AS avg_price_usd,
       max(price_usd) AS max_price_usd, count(*) AS n
FROM facts GROUP BY ALL ORDER BY avg_price_usd DESC, origin, dest LIMIT 50
"""


def volatility_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 routes by price standard deviation."""
    return reports.volatility_proxy(facts(spark, data_dir))


VOLATILITY_PROXY_SQL = f"""
WITH {FACTS_CTE}
SELECT origin, dest, (round(stddev_samp(price_usd * 100))::BIGINT * 0.01)::DECIMAL(11, 2) AS price_stddev_usd,
       {rounded_mean_expr()} AS avg_price_usd, count(*) AS n
FROM facts GROUP BY ALL ORDER BY price_stddev_usd DESC, origin, dest LIMIT 50
"""


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five standard reports and return the union of the exported rows in a common schema."""
    column_mapping = {
        "snapshot_date": "label",
        "lead_time_bucket": "label",
        "day_type": "label",
        "samples": "n",
    }

    def read_export(name: str, export: exports.Export) -> DataFrame:
        df = export.read(spark).withColumnsRenamed(column_mapping)
        label = (col("label") if "label" in df.columns else lit(None)).cast("string")
        return df.select(
            lit(name).alias("report"),
            "row_no",
            label.alias("label"),
            *ROUTE_KEY,
            "avg_price_usd",
            "n",
        )

    report_exports = exports.export_reports(
        facts(spark, data_dir), new_scratch_path(spark, "reports")
    )
    return reduce(
        DataFrame.unionByName,
        (read_export(name, export) for name, export in report_exports.items()),
    )


EXPORT_REPORTS_SQL = f"""
WITH numbered AS (
    SELECT 'route_price_trends' AS report, row_number() OVER (ORDER BY snapshot_date, origin, dest) AS row_no,
           snapshot_date::VARCHAR AS label, origin, dest, avg_price_usd, samples AS n
    FROM ({ROUTE_PRICE_TRENDS_SQL})
    UNION ALL
    SELECT 'lead_time_buckets', row_number() OVER (ORDER BY lead_time_bucket, origin, dest),
           lead_time_bucket, origin, dest, avg_price_usd, samples
    FROM ({LEAD_TIME_BUCKETS_SQL})
    UNION ALL
    SELECT 'weekday_vs_weekend', row_number() OVER (ORDER BY origin, dest, day_type),
           day_type, origin, dest, avg_price_usd, n
    FROM ({WEEKDAY_VS_WEEKEND_SQL})
    UNION ALL
    SELECT 'min_avg_by_route', row_number() OVER (ORDER BY avg_price_usd DESC, origin, dest),
           NULL, origin, dest, avg_price_usd, n
    FROM ({MIN_AVG_BY_ROUTE_SQL})
    UNION ALL
    SELECT 'volatility_proxy', row_number() OVER (ORDER BY price_stddev_usd DESC, origin, dest),
           NULL, origin, dest, avg_price_usd, n
    FROM ({VOLATILITY_PROXY_SQL})
)
SELECT * REPLACE (row_no::INTEGER AS row_no) FROM numbered WHERE row_no <= 50
"""


def star_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up prices by month and route over the star schema, with monthly, yearly and grand totals."""
    totals_df = stage(reports.daily_route_totals(facts(spark, data_dir)))
    return reports.star_price_rollup(
        totals_df, models.dim_route(totals_df), models.dim_date(totals_df)
    )


STAR_PRICE_ROLLUP_SQL = f"""
WITH {FACTS_CTE},
keyed AS (
    SELECT year(snapshot_date)::INTEGER AS year, month(snapshot_date)::INTEGER AS month,
           origin || '-' || dest AS route_key, price_usd
    FROM facts WHERE snapshot_date IS NOT NULL AND route_key IS NOT NULL
)
SELECT CASE grouping(year, month, route_key) WHEN 0 THEN 'route' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
       ELSE 'all' END AS level,
       year, month, route_key, count(*) AS n, count(DISTINCT route_key) AS routes,
       min(price_usd) AS min_price_usd, {rounded_mean_expr()} AS avg_price_usd
FROM keyed GROUP BY ROLLUP (year, month, route_key) HAVING count(*) > 0
"""
