"""Queries that plan fetches, fetch fares and ingest them into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelake.operators import planning, quotes, snapshots
from farelake.plans import fetching, ingestion
from farelake.queries.sql_terms import strip_expr
from farelake.sources import bronze
from farelake.sources.scratch import new_scratch_path
from farelake.sources.tables import read_table


def route_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned routes for each collector run, numbered in fetch order."""
    return planning.build_route_grid(read_table(spark, data_dir, "collector_runs"))


ROUTE_GRID_SQL = f"""
WITH lists AS (
    SELECT run_id, 'from' AS side, coalesce(nullif(origins, ''), 'JFK,LAX,SFO,ATL,ORD') AS typed FROM collector_runs
    UNION ALL
    SELECT run_id, 'to', coalesce(nullif(dests, ''), 'LHR,CDG,DXB,HND,SIN') FROM collector_runs
),
entries AS (
    SELECT run_id, side, upper({strip_expr("unnest(string_split(typed, ','))")}) AS code,
           generate_subscripts(string_split(typed, ','), 1) AS place
    FROM lists
)
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY o.place, d.place))::INTEGER AS fetch_no,
       o.code AS origin, d.code AS dest
FROM entries o JOIN entries d USING (run_id)
WHERE o.side = 'from' AND d.side = 'to' AND o.code <> '' AND d.code <> '' AND o.code <> d.code
"""


def fetch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each collector run, count the routes planned but never requested, and those requested but not planned."""
    return planning.compute_fetch_coverage(*_read_runs_and_responses(spark, data_dir))


FETCH_COVERAGE_SQL = f"""
WITH planned AS (SELECT DISTINCT run_id, origin, dest FROM ({ROUTE_GRID_SQL})),
asked AS (SELECT run_id, upper({strip_expr("origin")}), upper({strip_expr("dest")}) FROM quote_responses)
SELECT run_id, feed_id, snapshot_date,
       (SELECT count(*) FROM planned x WHERE x.run_id = r.run_id) AS planned_routes,
       (SELECT count(*) FROM (FROM planned EXCEPT FROM asked) x WHERE x.run_id = r.run_id) AS missed_routes,
       (SELECT count(*) FROM (FROM asked EXCEPT FROM planned) x WHERE x.run_id = r.run_id) AS unplanned_routes
FROM collector_runs r
"""


def backfill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates each snapshot request covers, flagging those also covered by a later request."""
    return planning.backfill_dates(read_table(spark, data_dir, "ingest_requests"))


BACKFILL_DATES_SQL = """
WITH days AS (
    SELECT request_id, feed_id,
           coalesce(start_date, single_date, make_timestamp(epoch_us(requested_at))::DATE) AS first_day,
           unnest(range(CASE WHEN start_date IS NULL THEN 1 ELSE coalesce(day_count, 1) END))::INTEGER AS later
    FROM ingest_requests
)
SELECT request_id, first_day + later AS run_date, later + 1 AS day_no, feed_id,
       request_id < max(request_id) OVER (PARTITION BY feed_id, first_day + later) AS asked_again
FROM days
"""


def fetch_route_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded responses under the retry policy and return each route's fetch outcome."""
    outcomes = fetching.write_fetch_outcomes(
        read_table(spark, data_dir, "quote_responses"),
        new_scratch_path(spark, "fetches"),
    )
    return outcomes.withColumn(
        "backoff_seconds", col("backoff_seconds").cast("decimal(3,1)")
    ).drop("body")


def flatten_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful responses to one row per quote, indicating whether the collector accepts it."""
    return quotes.flatten_quotes(*_read_runs_and_responses(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the routes, rows written, invalid pairs and failed routes for each collector run."""
    runs, responses = _read_runs_and_responses(spark, data_dir)
    return quotes.summarize_runs(
        runs,
        quotes.extract_route_quotes(runs, quotes.resolve_fetch_outcomes(responses)),
    )


def collect_quotes_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the route collector and return the bronze CSV rows it wrote."""
    bronze_root = new_scratch_path(spark, "bronze")
    ingestion.collect_quotes(*_read_runs_and_responses(spark, data_dir), bronze_root)
    return bronze.read_csv_days(spark, bronze_root, bronze.COLLECTED_CSV).drop("dt")


def unwrap_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten snapshot responses to one row per fare record, reporting bodies with an unrecognized structure."""
    responses = read_table(spark, data_dir, "snapshot_responses")
    return ingestion.unwrap_snapshots(
        responses, new_scratch_path(spark, "snapshot-errors")
    )


def backfill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot request's day and record counts, and its resume date if it stopped early."""
    requests, responses = _read_requests_and_responses(spark, data_dir)
    return snapshots.request_summary(
        requests, snapshots.answered_days(requests, responses)
    )


def ingest_snapshots_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest snapshots and return each feed and date partition's record count and the request that wrote it."""
    bronze_root = new_scratch_path(spark, "bronze")
    report = ingestion.ingest_snapshots(
        *_read_requests_and_responses(spark, data_dir), bronze_root
    )
    return ingestion.with_stored_record_counts(report.days, bronze_root)


def _read_runs_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "collector_runs"), read_table(
        spark, data_dir, "quote_responses"
    )


def _read_requests_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ingest_requests"), read_table(
        spark, data_dir, "snapshot_responses"
    )
