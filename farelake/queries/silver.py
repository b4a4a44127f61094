"""Queries for bronze-to-silver cleaning and validating silver against its data contract."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from farelake.operators import cleaning, validation
from farelake.plans import silver
from farelake.queries.inputs import restore_archived_files
from farelake.queries.sql_terms import CLEANED_FARES_CTE, parse_date_expr
from farelake.schemas import FARE_KEY, RAW_FARE_SCHEMA, SOURCE_LINE_KEY
from farelake.sources.day_table import DayTable
from farelake.sources.scratch import new_scratch_path
from farelake.sources.storage import join_path
from farelake.sources.tables import literal_table, read_table, get_table_path

_INVALID_CABIN_PREDICATE = (
    "cabin NOT IN ('economy', 'premium_economy', 'business', 'first')"
)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the bronze CSV files and return the standard columns of the silver output."""
    bronze_root = restore_archived_files(spark, data_dir, "bronze_csv_lines")
    silver_df = silver.bronze_to_silver(
        spark, bronze_root, new_scratch_path(spark, "silver")
    ).table.read()
    return _select_with_null_defaults(silver_df, *RAW_FARE_SCHEMA, "airline", "cabin")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each cleaning step, per bronze date partition."""
    return cleaning.compute_cleaning_funnel(read_table(spark, data_dir, "bronze_rows"))


CLEANING_FUNNEL_SQL = f"""
WITH {CLEANED_FARES_CTE},
steps AS (
    SELECT regexp_extract(file_path, '(?:^|/)dt=(....-..-..)/[^/]*$', 1) AS folder, p.price_usd, c.price_usd AS kept,
           p.origin || p.dest || p.snapshot_date || p.depart_date || p.price_usd IS NOT NULL AS complete
    FROM parsed p LEFT JOIN cleaned c USING (file_path, line_no)
)
SELECT {parse_date_expr("folder")} AS dt, count(*) AS rows_read, count(*) FILTER (complete) AS complete_rows,
       count(*) FILTER (complete AND price_usd > 0) AS positive_rows, count(kept) AS kept_rows
FROM steps GROUP BY dt
"""


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bronze rows dropped by cleaning and return each row's rejection reason."""
    rejected_df = silver.quarantine_rejects(
        read_table(spark, data_dir, "bronze_rows"),
        new_scratch_path(spark, "quarantine"),
    )
    return rejected_df.select(
        *SOURCE_LINE_KEY, "reason", "bad_column", "kept_file_path", "kept_line_no"
    )


SILVER_REJECTS_SQL = f"""
WITH {CLEANED_FARES_CTE},
faults AS (
    SELECT file_path, line_no, price_usd, CASE
        WHEN snapshot_date IS NULL THEN ['snapshot_date', written.snapshot_date]
        WHEN origin IS NULL THEN ['origin', written.origin]
        WHEN dest IS NULL THEN ['dest', written.dest]
        WHEN depart_date IS NULL THEN ['depart_date', written.depart_date]
        WHEN price_usd IS NULL THEN ['price_usd', written.price_usd] END AS fault
    FROM parsed
)
SELECT file_path, line_no,
       CASE WHEN fault IS NULL THEN 'non_positive_price'
            WHEN fault[2] IS NULL THEN 'missing' ELSE 'unparsable' END AS reason,
       coalesce(fault[1], 'price_usd') AS bad_column,
       NULL::VARCHAR AS kept_file_path, NULL::BIGINT AS kept_line_no
FROM faults WHERE fault IS NOT NULL OR price_usd <= 0
UNION ALL
SELECT p.file_path, p.line_no, 'duplicate', NULL, c.file_path, c.line_no
FROM parsed p JOIN cleaned c USING (snapshot_date, origin, dest, depart_date, price_usd)
WHERE p.file_path <> c.file_path OR p.line_no <> c.line_no
"""


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned bronze rows into a copy of silver and return each row with its merge action."""
    silver_copy = DayTable.create(
        new_scratch_path(spark, "silver"), read_table(spark, data_dir, "silver_fares")
    )
    load_ts = datetime.now(UTC)
    merged_df = silver.upsert_silver(
        read_table(spark, data_dir, "bronze_rows"), silver_copy.path, load_ts
    ).read()
    action = when(col("load_ts") == load_ts, col("action")).otherwise("kept")
    return _select_with_null_defaults(
        merged_df.withColumn("action", action), *FARE_KEY, "gate", "cabin", "action"
    )


SILVER_UPSERT_SQL = f"""
WITH {CLEANED_FARES_CTE}
SELECT snapshot_date, origin, dest, depart_date, price_usd, gate, cabin, 'kept' AS action
FROM silver_fares ANTI JOIN cleaned USING (snapshot_date, origin, dest, depart_date, price_usd)
UNION ALL
SELECT snapshot_date, origin, dest, depart_date, price_usd, gate, NULL, 'updated'
FROM cleaned SEMI JOIN silver_fares USING (snapshot_date, origin, dest, depart_date, price_usd)
UNION ALL
SELECT snapshot_date, origin, dest, depart_date, price_usd, gate, NULL, 'inserted'
FROM cleaned ANTI JOIN silver_fares USING (snapshot_date, origin, dest, depart_date, price_usd)
"""


def validate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver validation job and return its report as a single row, even if validation fails."""
    report_path = join_path(
        new_scratch_path(spark, "validation"), "validation_report.json"
    )
    report = silver.validate_silver(
        spark, get_table_path(data_dir, "silver_fares"), report_path, must_pass=False
    )
    row = (report.rows, report.cols, report.issues, report.ok)
    return literal_table(
        spark,
        [row],
        "row_count bigint, column_count int, issues array<string>, ok boolean",
    )


def check_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the null rates of silver's required and optional columns against their thresholds."""
    return validation.null_rates(read_table(spark, data_dir, "silver_fares"))


CHECK_NULL_RATES_SQL = """
WITH counts AS (
    SELECT count(*) AS total,
           unnest(['snapshot_date', 'origin', 'dest', 'depart_date', 'price_usd',
                   'cabin', 'carrier', 'currency']) AS column_name,
           count(*) - unnest([count(snapshot_date), count(origin), count(dest), count(depart_date),
                              count(*) FILTER (NOT isnan(price_usd)),
                              count(cabin), count(carrier), count(currency)]) AS null_rows,
           unnest([0, 0, 0, 0, 0, NULL, NULL, NULL])::DOUBLE AS max_null_rate
    FROM silver_fares
)
SELECT column_name, null_rows, null_rows / nullif(total, 0) AS null_rate, max_null_rate,
       max_null_rate IS NULL OR null_rows = 0 AS passed
FROM counts
"""


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cabin values in silver that violate the data contract."""
    return validation.unaccepted_cabins(read_table(spark, data_dir, "silver_fares"))


CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT cabin, count(*) AS row_count, count(DISTINCT load_ts) AS loads, min(load_ts) AS first_load_ts
FROM silver_fares WHERE {_INVALID_CABIN_PREDICATE} GROUP BY cabin
"""


def validate_silver_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver loads that meet the data contract, quarantine the rest, and return each load's result."""
    silver_df = read_table(spark, data_dir, "silver_fares")
    return silver.publish_valid_loads(
        silver_df,
        new_scratch_path(spark, "published"),
        new_scratch_path(spark, "quarantine"),
    )


VALIDATE_SILVER_LOADS_SQL = f"""
SELECT load_ts, count(*) AS row_count,
       count(*) FILTER (snapshot_date IS NULL OR origin IS NULL OR dest IS NULL OR depart_date IS NULL
                        OR price_usd IS NULL OR isnan(price_usd)) AS incomplete_rows,
       count(*) FILTER (price_usd <= 0) AS non_positive_rows,
       count(*) FILTER ({_INVALID_CABIN_PREDICATE}) AS bad_cabin_rows,
       incomplete_rows + non_positive_rows + bad_cabin_rows = 0 AS ok
FROM silver_fares GROUP BY load_ts
"""


def _select_with_null_defaults(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, adding missing ones as null strings, since silver only has its sources' columns."""
    null_defaults = {
        name: lit(None).cast("string") for name in columns if name not in df.columns
    }
    return df.withColumns(null_defaults).select(*columns)
