"""Test that streaming jobs produce the same tables regardless of arrival order, batching and restarts."""

import json
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif

from farelake.schemas import TABLES
from farelake.sources import keyed_table
from farelake.sources.day_table import DayTable
from farelake.sources.warehouse import FACT_FARES
from tests.helpers import assert_same_rows, inject_failure, fare, jan, rows, table


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    def make_batch(key_range, value):
        return spark.range(*key_range).select(
            nullif("id", lit(3)).alias("key"), lit(value).alias("value")
        )

    target_table = keyed_table.KeyedTable(
        spark, str(tmp_path), make_batch((0,), 0).schema.toNullable(), ["key"]
    )
    for batch_id in range(7):
        target_table.upsert(make_batch((batch_id, batch_id + 3), batch_id))
    assert_same_rows(
        target_table.read(),
        [(None if key == 3 else key, min(key, 6)) for key in range(9)],
    )


def test_journal_restores_missing_partition_after_crash(spark, tmp_path, monkeypatch):
    day_table = DayTable.create(
        str(tmp_path),
        table(spark, "raw_fares", [fare(1, 1), fare(2, 2), fare(None, 3)]),
    )

    def rewrite(fares_df):
        return fares_df.filter(col("price_usd") < 3).withColumn("gate", lit("new"))

    inject_failure(monkeypatch, DayTable, "replace_days")
    with pytest.raises(RuntimeError):
        day_table.rewrite_days("change", [jan(1), None], rewrite, may_empty=True)
    shutil.rmtree(tmp_path / "snapshot_date=2026-01-01")
    assert day_table.recover() == "change"
    assert sorted(rows(day_table.read(), "price_usd", "gate")) == [
        (1, "new"),
        (2, None),
    ]
