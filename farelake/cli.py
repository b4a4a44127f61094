"""Command-line interface with one subcommand per job. Exits with status 1 if the job raises ``JobError``."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.errors import InputError, JobError, QualityError
from farelake.operators import audits, file_profiles
from farelake.plans import (
    exports,
    flows,
    ingestion,
    loads,
    marts,
    publishing,
    silver,
    training,
)
from farelake.plans.fetching import LandingZone
from farelake.queries.catalog import QUERIES
from farelake.schemas import TABLES, to_ddl
from farelake.session import build_session
from farelake.sources.archive import archive_files, restore_files
from farelake.sources.csv_files import CsvFiles
from farelake.sources.jdbc import SqlWarehouse
from farelake.sources.listing import unread_files
from farelake.sources.services import QuoteService, RetryPolicy, SnapshotService
from farelake.sources.tables import literal_table, read_parquet
from farelake.sources.warehouse import FACT_FARES, RAW_FARES, Warehouse
from farelake.streaming import layers, monitors, refresh, serving
from farelake.streaming.inbox import open_bronze_lines, open_inbox

log = logging.getLogger("farelake")

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

# Maps each streaming job name to its function and the table that defines its input schema.
_STREAMING_JOBS = {
    "silver": (layers.keep_silver_current, "bronze_rows"),
    "trends": (layers.keep_trends_current, "fare_drops"),
    "api-health": (monitors.watch_api_health, "quote_responses"),
    "current-fares": (serving.serve_current_fares, "raw_fares"),
    "new-lows": (serving.serve_new_low_alerts, "raw_fares"),
    "signals": (serving.serve_buy_wait_signals, "raw_fares"),
}

# An option is required unless it has a default.
_OPTIONS = {
    "--bronze": {"help": "folder of bronze files, local or in object storage"},
    "--bronze-jsonl": {"help": "folder of bronze JSON Lines files"},
    "--archive": {"help": "Parquet table of the lines of bronze files"},
    "--silver": {"help": "folder of the silver table"},
    "--warehouse": {"help": "folder of the warehouse's tables"},
    "--raw-schema": {"default": "raw", "help": "name of the warehouse's raw schema"},
    "--connections": {
        "type": int,
        "default": SqlWarehouse.connections,
        "help": "tasks that use the database at once",
    },
    "--reports": {"help": "folder for the exported reports"},
    "--report": {"help": "path of the JSON validation report"},
    "--set-aside": {"help": "folder for the lines that are not converted"},
    "--fallback": {
        "default": None,
        "help": "CSV file to load if bronze has no daily file",
    },
    "--deliveries": {
        "help": "Parquet table of delivered days: landed_at and the raw columns"
    },
    "--landing": {"help": "folder in which the service's responses are kept"},
    "--url": {"help": "address of the service"},
    "--callers": {
        "type": int,
        "default": 1,
        "help": "tasks that call the service at once; its rate limit decides",
    },
    "--wave-calls": {
        "type": int,
        "default": LandingZone.wave_calls,
        "help": "calls whose answers land together",
    },
    "--bookings": {"help": "Parquet table of booked and watched itineraries"},
    "--feed": {"type": int, "default": 1, "help": "id of this collecting installation"},
    "--origins": {"default": None, "help": "comma list of airports"},
    "--dests": {"default": None, "help": "comma list of airports"},
    "--days-ahead": {
        "type": int,
        "default": None,
        "help": "latest departure to keep, in days from today",
    },
    "--currency": {"default": QuoteService.currency},
    "--market": {"default": QuoteService.market},
    "--timeout": {
        "type": float,
        "default": QuoteService.timeout_seconds,
        "help": "seconds to wait for a reply",
    },
    "--pause": {
        "type": float,
        "default": QuoteService.pause_seconds,
        "help": "seconds between a caller's routes",
    },
    "--attempts": {
        "type": int,
        "default": RetryPolicy.attempts,
        "help": "attempts per route",
    },
    "--start": {
        "type": date.fromisoformat,
        "default": None,
        "help": "first day to fetch, by default today",
    },
    "--days": {"type": int, "default": 1, "help": "days to fetch from --start"},
    "--inbox": {"help": "folder in which Parquet files arrive"},
    "--state": {"help": "folder for the job's checkpoint and tables"},
    "--files-per-batch": {"type": int, "default": 1000},
    "--job": {"choices": list(_STREAMING_JOBS)},
    "--seed": {"type": int, "default": 42},
    "--name": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "--data-dir": {"help": "folder of Parquet tables"},
    "--output": {
        "default": None,
        "help": "new folder for the whole result; without it the first rows are shown",
    },
}
_WAREHOUSE_OPTIONS = "--warehouse --raw-schema"
_SERVICE_OPTIONS = "--url --landing --callers --wave-calls --feed --bronze"
_INBOX_OPTIONS = "--inbox --state --files-per-batch"

_COMMANDS: dict[str, tuple[Command, list[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.command(spark or build_session(), args)
    except JobError as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farelake", description="Airfare jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(
                option, required="default" not in _OPTIONS[option], **_OPTIONS[option]
            )
    return parser


def _register_command(name: str, options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, options.split())
        return command

    return register


@_register_command(
    "collect",
    f"{_SERVICE_OPTIONS} --origins --dests --days-ahead --currency --market --timeout --pause --attempts",
)
def _collect(spark: SparkSession, args: Arguments) -> None:
    """Fetch today's quotes for all routes into bronze CSV; the token is read from FARELAKE_QUOTE_TOKEN."""
    token = os.environ.get("FARELAKE_QUOTE_TOKEN", "")
    retry_policy = RetryPolicy(args.attempts)
    service = QuoteService(
        args.url,
        token,
        args.currency,
        args.market,
        args.timeout,
        args.pause,
        retry_policy,
    )
    now = datetime.now(UTC)
    started_at = now.replace(microsecond=0)
    run = (
        _timestamp_to_id(now),
        args.feed,
        started_at.date(),
        started_at,
        args.origins,
        args.dests,
        args.days_ahead,
    )
    runs_df = literal_table(spark, [run], to_ddl(TABLES["collector_runs"]))
    responses_df = LandingZone(
        args.landing, args.callers, args.wave_calls
    ).fetch_quotes(runs_df, service)
    ingestion.collect_quotes(runs_df, responses_df, args.bronze, retry_policy)


@_register_command("ingest", f"{_SERVICE_OPTIONS} --start --days")
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Fetch daily snapshots into bronze JSON Lines; the token is read from FARELAKE_SNAPSHOT_TOKEN."""
    service = SnapshotService(args.url, os.environ.get("FARELAKE_SNAPSHOT_TOKEN", ""))
    now = datetime.now(UTC)
    request = (_timestamp_to_id(now), args.feed, now, None, args.start, args.days)
    requests_df = literal_table(spark, [request], to_ddl(TABLES["ingest_requests"]))
    responses_df = LandingZone(
        args.landing, args.callers, args.wave_calls
    ).fetch_snapshots(requests_df, service)
    outcome = ingestion.ingest_snapshots(
        requests_df, responses_df, args.bronze
    ).requests.first()
    if outcome.resume_date:
        raise InputError(
            f"stopped by {outcome.stop_reason}; resume with --start {outcome.resume_date}"
        )


@_register_command("convert", "--bronze-jsonl --bronze --set-aside")
def _convert(spark: SparkSession, args: Arguments) -> None:
    """Convert bronze JSON Lines to bronze CSV."""
    ingestion.convert_jsonl_to_csv(
        spark, args.bronze_jsonl, args.bronze, args.set_aside
    )


@_register_command("archive", "--bronze --archive")
def _archive(spark: SparkSession, args: Arguments) -> None:
    """Archive the lines of all files under the bronze directory in a new Parquet table."""
    archive_files(spark, args.bronze).write.parquet(args.archive)


@_register_command("restore", "--archive --bronze")
def _restore(spark: SparkSession, args: Arguments) -> None:
    """Restore bronze files from an archive."""
    restore_files(read_parquet(spark, args.archive), args.bronze)


@_register_command("inspect", "--bronze")
def _inspect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the CSV files that cannot be read, have no rows, lack required columns or have ragged lines."""
    invalid_files_df = file_profiles.file_shapes(
        CsvFiles.read(spark, args.bronze)
    ).filter("NOT ok OR ragged_rows > 0")
    return invalid_files_df.unionByName(
        unread_files(spark, args.bronze), allowMissingColumns=True
    )


@_register_command("clean", "--bronze --silver")
def _clean(spark: SparkSession, args: Arguments) -> None:
    """Overwrite silver with the cleaned fares from all bronze CSV files."""
    silver.bronze_to_silver(spark, args.bronze, args.silver)


@_register_command("upsert", "--bronze --silver")
def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert the cleaned fares from bronze CSV files into silver."""
    silver.upsert_silver(silver.read_bronze_rows(spark, args.bronze), args.silver)


@_register_command("validate", "--silver --report")
def _validate(spark: SparkSession, args: Arguments) -> None:
    """Validate silver against its data contract and write the report."""
    silver.validate_silver(spark, args.silver, args.report)


@_register_command("load-latest", f"--bronze --fallback {_WAREHOUSE_OPTIONS}")
def _load_latest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recreate the raw table from the latest daily bronze snapshot."""
    return loads.load_latest_snapshot(
        _get_warehouse(spark, args), args.bronze, args.fallback
    ).refusals


@_register_command("load-strict", f"--bronze {_WAREHOUSE_OPTIONS}")
def _load_strict(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append CSV files that pass strict validation to the raw table."""
    return loads.load_csv_strict(_get_warehouse(spark, args), args.bronze).refusals


@_register_command("load-lenient", f"--bronze {_WAREHOUSE_OPTIONS}")
def _load_lenient(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reset the schemas and load all CSV files, tolerating blanks and invalid bytes."""
    return loads.load_csv_lenient(_get_warehouse(spark, args), args.bronze).refusals


@_register_command("load-history", f"--bronze --bronze-jsonl {_WAREHOUSE_OPTIONS}")
def _load_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recreate the raw table from the full bronze history, both CSV and JSON Lines."""
    return loads.refresh_raw_history(
        _get_warehouse(spark, args), args.bronze, args.bronze_jsonl
    )


@_register_command("redeliver", f"--deliveries {_WAREHOUSE_OPTIONS}")
def _redeliver(spark: SparkSession, args: Arguments) -> DataFrame:
    """Overwrite the redelivered dates in the raw table and the marts."""
    warehouse = _get_warehouse(spark, args)
    deliveries_df = read_parquet(spark, args.deliveries)
    loads.replace_raw_days(warehouse, deliveries_df)
    return marts.refresh_marts(warehouse, deliveries_df).filter("change <> 'kept'")


@_register_command("publish", f"--connections {_WAREHOUSE_OPTIONS}")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the raw table and the marts to the SQL warehouse at the JDBC URL in FARELAKE_WAREHOUSE_URL."""
    if not (url := os.environ.get("FARELAKE_WAREHOUSE_URL")):
        raise InputError("FARELAKE_WAREHOUSE_URL is not set")
    database = SqlWarehouse(url, args.raw_schema, connections=args.connections)
    publishing.publish_warehouse(_get_warehouse(spark, args).read(RAW_FARES), database)


@_register_command("build", _WAREHOUSE_OPTIONS)
def _build(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild and test the marts."""
    return marts.build_marts(_get_warehouse(spark, args))


@_register_command("freshness", _WAREHOUSE_OPTIONS)
def _check_freshness(spark: SparkSession, args: Arguments) -> None:
    """Check the freshness of the raw table from its latest row."""
    freshness = audits.source_freshness(
        _get_warehouse(spark, args).read(RAW_FARES)
    ).first()
    message = f"freshness is {freshness.status}: the last scrape was at {freshness.last_scrape_ts}"
    if freshness.status == "error":
        raise QualityError(message)
    log.log(logging.INFO if freshness.status == "pass" else logging.WARNING, message)


@_register_command("export", f"--reports {_WAREHOUSE_OPTIONS}")
def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the five standard reports as CSV."""
    _raise_on_failed_exports(
        exports.export_reports(
            _get_warehouse(spark, args).read(FACT_FARES), args.reports
        )
    )


@_register_command("train", f"--seed {_WAREHOUSE_OPTIONS}")
def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train the buy-or-wait classifier and show its holdout metrics."""
    return training.train_buy_wait(
        _get_warehouse(spark, args).read(FACT_FARES), args.seed
    )


@_register_command("run-all", f"--bronze --silver --reports {_WAREHOUSE_OPTIONS}")
def _run_all(spark: SparkSession, args: Arguments) -> None:
    """Clean, validate, load, build and export."""
    bronze_df = silver.read_bronze_rows(spark, args.bronze)
    _raise_on_failed_exports(
        flows.bronze_to_reports(
            bronze_df, args.silver, _get_warehouse(spark, args), args.reports
        )
    )


@_register_command("run-latest", f"--bronze --fallback --reports {_WAREHOUSE_OPTIONS}")
def _run_latest(spark: SparkSession, args: Arguments) -> None:
    """Load the latest daily bronze snapshot, build and export."""
    warehouse = _get_warehouse(spark, args)
    _raise_on_failed_exports(
        flows.latest_snapshot_to_reports(
            warehouse, args.bronze, args.reports, args.fallback
        )
    )


@_register_command("run-bulk", f"--bronze {_WAREHOUSE_OPTIONS}")
def _run_bulk(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reset, load leniently, build, and show each layer's row count."""
    return flows.load_build_verify(_get_warehouse(spark, args), args.bronze)


@_register_command("run-daily", f"{_INBOX_OPTIONS} --bronze {_WAREHOUSE_OPTIONS}")
def _run_daily(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write new snapshot responses to bronze, load them and rebuild the marts."""
    responses_df = _read_inbox_stream(spark, args, "snapshot_responses")
    return refresh.daily_refresh(
        responses_df, args.bronze, _get_warehouse(spark, args), args.state
    ).tests


@_register_command("stream", f"--job {_INBOX_OPTIONS}")
def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a streaming job on the available input to update its table."""
    job, table = _STREAMING_JOBS[args.job]
    return job(_read_inbox_stream(spark, args, table), args.state)


@_register_command("alert", f"--bookings {_INBOX_OPTIONS}")
def _alert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Match new raw fares against the bookings' target prices."""
    bookings_df = read_parquet(spark, args.bookings)
    return serving.serve_booking_alerts(
        _read_inbox_stream(spark, args, "raw_fares"), bookings_df, args.state
    )


@_register_command("watch", "--bronze-jsonl --state --files-per-batch")
def _watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count landed JSON Lines files and their valid and invalid lines per day."""
    return monitors.monitor_landed_files(
        open_bronze_lines(spark, args.bronze_jsonl, args.files_per_batch), args.state
    )


@_register_command("query", "--name --data-dir --output")
def _query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a named query against a directory of tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    return result.write.parquet(args.output) if args.output else result


def _get_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.raw_schema)


def _read_inbox_stream(spark: SparkSession, args: Arguments, table: str) -> DataFrame:
    return open_inbox(spark, args.inbox, to_ddl(TABLES[table]), args.files_per_batch)


def _timestamp_to_id(timestamp: datetime) -> int:
    return int(timestamp.timestamp() * 1_000_000)


def _raise_on_failed_exports(results: dict[str, exports.Export]) -> None:
    if failed := [name for name, export in results.items() if export.error]:
        raise JobError(f"these reports failed: {', '.join(failed)}")
