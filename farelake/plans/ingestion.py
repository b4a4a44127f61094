"""Jobs that write the bronze layer."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_extract, when

from farelake.functions.text import empty_as_null, file_day
from farelake.operators import quotes, records, snapshots
from farelake.schemas import BRONZE_FARE_SCHEMA, FEED_DAY_KEY, ROUTE_KEY
from farelake.sources import bronze
from farelake.sources.scratch import checkpoint, stage
from farelake.sources.services import RetryPolicy
from farelake.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CollectionReport:
    """Totals for a quote collection. ``runs`` holds the same counts per run."""

    routes: int
    rows_written: int
    invalid_pairs: int
    failed_routes: int
    runs: DataFrame


@dataclass(frozen=True)
class IngestReport:
    """Ingestion totals. ``requests`` shows where each request stopped; ``days`` shows which wrote each partition."""

    failed_requests: int
    days_written: int
    total_records: int
    requests: DataFrame
    days: DataFrame


@dataclass(frozen=True)
class ConversionReport:
    """Counts of lines converted to CSV rows and lines quarantined."""

    converted: int
    set_aside: int


def collect_quotes(
    runs: DataFrame,
    responses: DataFrame,
    bronze_root: str,
    policy: RetryPolicy | None = None,
) -> CollectionReport:
    """Write the latest run per feed and date as CSV under ``feed_id=N/dt=DAY``.

    The run overwrites only that file, even if it yields no fares. Failed routes are counted but do not fail the job.
    """
    runs = stage(quotes.get_latest_runs(runs))
    outcomes = quotes.resolve_fetch_outcomes(
        responses.join(runs, "run_id", "left_semi"), policy
    )
    route_quotes = stage(quotes.extract_route_quotes(runs, outcomes))
    summary = checkpoint(quotes.summarize_runs(runs, route_quotes))

    partition_dir = bronze.feed_folder("snapshot_date").alias("folder")
    fares = quotes.filter_accepted_fares(route_quotes).select("*", partition_dir)
    bronze.write_csv_days(
        fares,
        bronze_root,
        bronze.COLLECTED_CSV,
        also_folders=runs.select(partition_dir),
    )

    totals = _sum_columns(summary, *quotes.RUN_COUNTS)
    log.info(
        "collected %d routes: %d rows written, %d invalid pairs, %d failed routes",
        *totals,
    )
    return CollectionReport(*totals, summary)


def ingest_snapshots(
    requests: DataFrame, responses: DataFrame, bronze_root: str
) -> IngestReport:
    """Write each request's snapshots as JSON Lines under ``feed_id=N/dt=DAY``, stopping at its first bad response.

    If several requests write the same partition, the latest overwrites only that file, even if it has no records.
    """
    day_outcomes = checkpoint(snapshots.answered_days(requests, responses))
    days = stage(snapshots.last_writers(day_outcomes.filter("written")))
    bronze.write_jsonl_days(snapshots.records_to_land(responses, days), bronze_root)

    summary = snapshots.request_summary(requests, day_outcomes)
    failed_flag = col("resume_date").isNotNull().cast("int")
    totals = _sum_columns(
        summary.withColumn("failed", failed_flag),
        "failed",
        "days_written",
        "total_records",
    )
    log.info(
        "ingested snapshots: %d failed requests, %d days written, %d records", *totals
    )
    return IngestReport(*totals, summary, days)


def unwrap_snapshots(responses: DataFrame, errors_path: str) -> DataFrame:
    """Return one row per record. Successful responses without a record array are written to an error table."""
    unwrapped = stage(snapshots.unwrap_snapshots(responses))
    errors = unwrapped.filter(col("problem") == "bad_body").select(
        "request_id", "run_date", "problem"
    )
    if error_count := write_table(errors, errors_path).count():
        log.error(
            "%d successful responses hold no array of records, see %s",
            error_count,
            errors_path,
        )
    return unwrapped.filter(col("problem").isNull()).drop("problem")


def with_stored_record_counts(days: DataFrame, bronze_root: str) -> DataFrame:
    """Add a ``records`` column with the number of records stored in each feed and date partition."""
    lines = bronze.read_jsonl_days(days.sparkSession, bronze_root)
    counts = lines.groupBy(*FEED_DAY_KEY).agg(count("*").alias("records"))
    return days.join(counts, list(FEED_DAY_KEY), "left").fillna({"records": 0})


def convert_jsonl_to_csv(
    spark: SparkSession,
    jsonl_root: str,
    csv_root: str,
    quarantine_path: str,
    file_patterns: Sequence[str] = ("*.jsonl",),
) -> ConversionReport:
    """Convert each ``dt=`` partition's JSON Lines to one nine-column CSV file in the same partition of ``csv_root``.

    Only the output of a previous conversion is overwritten, so both roots may be the same directory.
    Lines that are not JSON objects, or whose file has no partition date, are quarantined in Parquet with the reason.
    """
    reason = when(col("record").isNull(), "not_an_object").when(
        col("dt").isNull(), "no_day"
    )
    lines = stage(
        records.with_typed_fields(
            records.parse_lines(
                bronze.read_jsonl_lines(spark, jsonl_root, file_patterns)
            )
        )
        .withColumns({name: empty_as_null(col(name)) for name in (*ROUTE_KEY, "gate")})
        .withColumn("dt", file_day(col("file_path")))
        .withColumns(
            {"reason": reason, "line_text": when(reason.isNotNull(), col("line_text"))}
        )
        .select("file_path", "line_text", "reason", *BRONZE_FARE_SCHEMA)
    )
    is_valid = col("reason").isNull()
    partition_dir = regexp_extract("file_path", "(?s)^(.*)/", 1)
    bronze.write_csv_days(
        lines.filter(is_valid).withColumn("folder", partition_dir),
        csv_root,
        bronze.CONVERTED_CSV,
    )
    write_table(
        lines.filter(~is_valid).select("file_path", "line_text", "reason"),
        quarantine_path,
    )

    report = ConversionReport(
        *lines.agg(count_if(is_valid), count_if(~is_valid)).first()
    )
    log.info("converted %d lines and set %d aside", report.converted, report.set_aside)
    return report


def _sum_columns(df: DataFrame, *columns: str) -> tuple[int, ...]:
    return tuple(total or 0 for total in df.agg(*map(F.sum, columns)).first())
