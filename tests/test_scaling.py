"""Test that skew handling preserves results and that query plans avoid operations that do not scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from farelake.errors import InputError
from farelake.ml.features import buy_wait_features
from farelake.operators import models, quotes, route_prices, scaling
from farelake.queries import inputs
from farelake.queries.catalog import QUERIES, QUERY_SQL
from farelake.sources import scratch
from farelake.sources.day_table import DayTable
from farelake.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    read_data_files,
    jan,
    get_query_plan,
    rows,
    run_sql,
    settings,
)

SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture(scope="module")
def skewed_facts(spark):
    """Build fare facts where a third of the rows share one itinerary and date, half of them exact duplicates."""
    raw_df = spark.range(60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, DATE '2026-01-05', date_add(DATE '2026-01-01', int(id % 29))) AS snapshot_date",
        "if(id % 3 = 0, 'HOT', concat('A', id % 500)) AS origin",
        "'JFK' AS dest",
        "DATE '2026-02-14' AS depart_date",
        "cast(if(id % 6 = 0, 100, 1 + pmod(hash(id), 90000) / 100) AS decimal(10, 2)) AS price_usd",
        "if(id % 6 = 0, NULL, timestamp_seconds(pmod(hash(id, 1), 5000))) AS scrape_ts",
        "'seller' AS gate",
        "0 AS trip_class",
        "0 AS number_of_changes",
    )
    return models.build_facts_from_raw(raw_df)


def test_skewed_itinerary_is_split_across_tasks_without_changing_features(skewed_facts):
    features_df = buy_wait_features(skewed_facts, limit_rows=2000)
    assert_same_rows(features_df, buy_wait_features(skewed_facts))
    task_counts_df = (
        features_df.withColumn("task", spark_partition_id())
        .groupBy("task", "origin")
        .count()
    )
    assert task_counts_df.agg(F.max("count")).first()[0] < 20_000 / 3


def test_features_are_exact_with_blocks_as_small_as_window_frame(spark, data_dir):
    features_df = buy_wait_features(inputs.facts(spark, data_dir), limit_rows=4).drop(
        "position"
    )
    assert_same_rows(features_df, run_sql(data_dir, QUERY_SQL["buy_wait_features"]))


def test_lookup_over_broadcast_limit_uses_skew_join(spark, skewed_facts, monkeypatch):
    broadcast_df = route_prices.price_outliers(skewed_facts)
    monkeypatch.setattr(scaling, "BROADCAST_LIMIT_BYTES", 100)
    with settings(spark, SMALL_PARTITION_CONF):
        shuffled_df = route_prices.price_outliers(skewed_facts)
        assert_same_rows(shuffled_df.collect(), broadcast_df)
    assert "BroadcastHashJoin" in get_query_plan(broadcast_df)
    assert "skew=true" in get_query_plan(
        shuffled_df
    ) and "Broadcast" not in get_query_plan(shuffled_df)


@pytest.mark.parametrize(
    "name", ["backfill_dates", "silver_rejects", "duplicate_fare_keys"]
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, data_dir, monkeypatch, name
):
    monkeypatch.setattr(scaling, "BROADCAST_LIMIT_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            QUERIES[name](spark, data_dir), run_sql(data_dir, QUERY_SQL[name])
        )


def test_only_skewed_partition_is_written_by_multiple_tasks(
    spark, skewed_facts, tmp_path
):
    small_file_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "150k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, small_file_conf):
        day_table = DayTable.create(str(tmp_path), skewed_facts)
    assert len(read_data_files(tmp_path / "snapshot_date=2026-01-05")) > 1
    assert len(read_data_files(tmp_path / "snapshot_date=2026-01-06")) == 1
    assert len(day_table.read([jan(6), jan(31)]).inputFiles()) == 1


def test_fetch_outcomes_apply_window_group_limit_before_shuffle(spark, data_dir):
    plan = get_query_plan(
        quotes.resolve_fetch_outcomes(read_table(spark, data_dir, "quote_responses"))
    )
    assert re.search(r"row_number\(\), 3, Partial", plan)


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("route_price_trends", 4, 1),
        ("lead_time_buckets", 5, 1),
        ("weekday_vs_weekend", 4, 1),
        ("min_avg_by_route", 3, 1),
        ("volatility_proxy", 3, 1),
        ("buy_wait_features", 6, 1),
        ("price_history_spells", 5, 2),
        ("flexible_date_fares", 5, 2),
        ("rolling_route_volatility", 5, 2),
    ],
)
def test_plans_prune_columns_push_down_filters_and_avoid_python_udfs(
    spark, data_dir, name, columns, shuffles
):
    plan = get_query_plan(QUERIES[name](spark, data_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schema.count(":") == columns
    assert re.search(r"PushedFilters: .*IsNotNull\(price_usd\)", plan)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


def test_scratch_files_are_written_to_configured_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, key, default=None: str(tmp_path)
    )
    assert rows(scratch.stage(spark.range(1))) == [(0,)]
    assert read_data_files(tmp_path)


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default=None: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "stage")
