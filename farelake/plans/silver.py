"""Jobs that write, upsert into and validate the silver layer."""

import json
import logging
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, regexp_replace, transform

from farelake.errors import QualityError
from farelake.functions.dates import timestamp_literal
from farelake.functions.text import standardize_column_name
from farelake.operators import cleaning, validation
from farelake.operators.scaling import with_join_hint
from farelake.operators.validation import (
    SILVER_CONTRACT,
    DataContract,
    ValidationReport,
)
from farelake.schemas import RAW_FARE_SCHEMA, SOURCE_LINE_KEY
from farelake.sources import storage
from farelake.sources.csv_files import CsvFiles
from farelake.sources.day_table import DayTable, collect_distinct_dates
from farelake.sources.listing import unread_files
from farelake.sources.scratch import checkpoint, stage
from farelake.sources.tables import read_parquet, write_table

log = logging.getLogger(__name__)

_KNOWN_COLUMNS = (*RAW_FARE_SCHEMA, "airline", *SILVER_CONTRACT.optional)
_RESERVED_COLUMNS = (
    "",
    *SOURCE_LINE_KEY,
    "row_no",
    "load_ts",
    "action",
    "price_as_written",
)


@dataclass(frozen=True)
class SilverLoad:
    """A written silver table with its row and column counts."""

    rows: int
    columns: int
    table: DayTable


def read_bronze_rows(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Read the data rows of all CSV files under ``bronze_root``, using the union of their columns.

    Column names that are empty or reserved by the pipeline are prefixed with ``source_``.
    """
    files = CsvFiles.read(spark, bronze_root)
    unread_files(spark, bronze_root)
    header_names = (
        files.headers()
        .select(explode(transform("header", _to_silver_column_name)))
        .distinct()
    )
    source_columns = {name for (name,) in header_names.collect()}
    columns = [
        *(name for name in _KNOWN_COLUMNS if name in source_columns),
        *sorted(source_columns - set(_KNOWN_COLUMNS)),
    ]
    cleaning.require_fare_key(columns)
    return files.by_name(columns, _to_silver_column_name).drop("row_no")


def bronze_to_silver(
    spark: SparkSession,
    bronze_root: str,
    silver_path: str,
    load_ts: datetime | None = None,
) -> SilverLoad:
    """Overwrite silver with the cleaned fares from all CSV files under ``bronze_root``."""
    return write_silver(read_bronze_rows(spark, bronze_root), silver_path, load_ts)


def write_silver(
    bronze_rows: DataFrame, silver_path: str, load_ts: datetime | None = None
) -> SilverLoad:
    """Overwrite silver with the cleaned rows. All share one ``load_ts``, which defaults to the current time."""
    table = DayTable.create(silver_path, _clean_with_load_ts(bronze_rows, load_ts))
    load = SilverLoad(table.read().count(), len(table.schema), table)
    log.info("wrote %d rows and %d columns to %s", load.rows, load.columns, silver_path)
    return load


def upsert_silver(
    bronze_rows: DataFrame, silver_path: str, load_ts: datetime | None = None
) -> DayTable:
    """Upsert cleaned rows into silver on the fare key, rewriting only the affected date partitions.

    Upserted rows get the new ``load_ts`` and an ``action`` of ``inserted`` or ``updated``. Upserting the same
    rows again adds no duplicates, and an interrupted run is completed by the next one.
    """
    cleaned = stage(_clean_with_load_ts(bronze_rows, load_ts))
    table = DayTable.open(
        bronze_rows.sparkSession, silver_path, if_empty=cleaned.schema
    )
    table = replace(table, schema=cleaning.merge_schemas(table.schema, cleaned.schema))
    affected_dates = collect_distinct_dates(cleaned, table.day_column)
    table.rewrite_days(
        uuid4().hex,
        affected_dates,
        lambda existing: cleaning.upsert_fares(existing, cleaned),
    )
    return table


def quarantine_rejects(bronze_rows: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the rows rejected by cleaning, with their raw text and rejection reason, and return the written table."""
    return write_table(cleaning.get_rejected_rows(bronze_rows), quarantine_path)


def validate_silver(
    spark: SparkSession,
    silver_path: str,
    report_path: str,
    contract: DataContract = SILVER_CONTRACT,
    must_pass: bool = True,
) -> ValidationReport:
    """Validate silver against its contract and write the JSON report, then raise on failure if ``must_pass`` is set."""
    report = validation.validate(read_parquet(spark, silver_path), contract)
    storage.write_text(
        spark, report_path, json.dumps(asdict(report) | {"ok": report.ok}, indent=2)
    )
    if must_pass and not report.ok:
        raise QualityError(
            f"silver breaks its contract, see {report_path}: {'; '.join(report.issues)}"
        )
    return report


def publish_valid_loads(
    silver: DataFrame,
    published_path: str,
    quarantine_path: str,
    contract: DataContract = SILVER_CONTRACT,
) -> DataFrame:
    """Publish the loads that meet the contract, quarantine the rest, and return the validation result per load."""
    validation_results = checkpoint(validation.load_verdicts(silver, contract))
    valid_loads = with_join_hint(validation_results.filter("ok").select("load_ts"))
    write_table(
        silver.join(valid_loads, "load_ts", "left_semi").select(*silver.columns),
        published_path,
    )
    write_table(
        silver.join(valid_loads, "load_ts", "left_anti").select(*silver.columns),
        quarantine_path,
    )
    return validation_results


def _clean_with_load_ts(bronze_rows: DataFrame, load_ts: datetime | None) -> DataFrame:
    return (
        cleaning.clean_fares(bronze_rows)
        .drop(*SOURCE_LINE_KEY)
        .withColumn("load_ts", timestamp_literal(load_ts))
    )


def _to_silver_column_name(written: Column) -> Column:
    """Standardize a header name. Reserved names get a ``source_`` prefix, even if they have one, to avoid collisions."""
    return regexp_replace(
        standardize_column_name(written),
        rf"^(?:source_)*(?:{'|'.join(_RESERVED_COLUMNS)})\z",
        "source_$0",
    )
