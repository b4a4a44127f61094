"""Shared query inputs: the fact table, restored bronze files, replayed streams and temporary warehouses."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import models, price_history
from farelake.schemas import TABLES, to_ddl, quoted
from farelake.session import configure
from farelake.sources.archive import restore_files
from farelake.sources.scratch import new_scratch_path
from farelake.sources.storage import absolute_path
from farelake.sources.tables import read_table, get_table_path
from farelake.sources.warehouse import RAW_FARES, Warehouse
from farelake.streaming.inbox import replay

# Models evaluated with a time-based split are trained on data before this date.
TRAINING_CUTOFF = date(2026, 1, 18)


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact rows from the ``raw_fares`` table."""
    return models.build_facts_from_raw(read_table(spark, data_dir, "raw_fares"))


def read_valid_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that have an origin, destination, snapshot date, departure date and positive price."""
    return models.filter_usable_fares(facts(spark, data_dir))


def read_daily_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest valid price per itinerary and snapshot date."""
    return price_history.compute_daily_lows(read_valid_fares(spark, data_dir))


def restore_archived_files(
    spark: SparkSession, data_dir: str, archive_table: str
) -> str:
    """Restore the files stored line by line in ``archive_table`` to a new directory and return its path."""
    output_dir = new_scratch_path(spark, "bronze")
    restore_files(read_table(spark, data_dir, archive_table), output_dir)
    return output_dir


def replay_as_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Replay the entire table as a stream of several micro-batches."""
    return replay(spark, get_table_path(data_dir, table), to_ddl(TABLES[table]))


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with a directory and schemas unique to this run."""
    run_id = uuid4().hex
    return Warehouse(
        configure(spark),
        new_scratch_path(spark, "warehouse"),
        f"raw_{run_id}",
        f"staging_{run_id}",
        f"marts_{run_id}",
    )


def create_warehouse_with_raw_fares(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse whose raw table is a read-only view over ``raw_fares``."""
    warehouse = create_temp_warehouse(spark)
    path = absolute_path(spark, get_table_path(data_dir, "raw_fares"))
    warehouse.replace_view(RAW_FARES, f"SELECT * FROM parquet.{quoted(path)}")
    return warehouse
