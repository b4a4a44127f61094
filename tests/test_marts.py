import json
from datetime import timedelta

import pytest

from farelake.errors import InputError
from farelake.operators import audits
from farelake.queries import audits as audit_queries
from farelake.sources.warehouse import (
    DIM_DATE,
    DIM_ROUTE,
    FACT_FARES,
    RAW_FARES,
    STG_FARES,
)
from tests.helpers import (
    facts,
    fare,
    jan,
    get_query_plan,
    read_records,
    rows,
    table,
    utc,
)


@pytest.mark.parametrize(
    ("age", "seconds", "status"),
    [
        (timedelta(seconds=-1.5), -1, "pass"),
        (timedelta(days=2), 172_800, "pass"),
        (timedelta(days=2, microseconds=1), 172_801, "warn"),
        (timedelta(days=7), 604_800, "warn"),
        (timedelta(days=7, seconds=1), 604_801, "error"),
    ],
)
def test_freshness_status_changes_when_threshold_is_exceeded(
    spark, age, seconds, status
):
    raw_df = table(
        spark,
        "raw_fares",
        [fare(scrape_ts=utc(20) - age), fare(scrape_ts=utc(1)), fare()],
    )
    assert rows(audits.source_freshness(raw_df, utc(20)), "age_seconds", "status") == [
        (seconds, status)
    ]


def test_all_layers_are_counted_in_one_scan(spark, data_dir):
    assert (
        get_query_plan(audit_queries.layer_row_counts(spark, data_dir)).count(
            "ReadSchema"
        )
        == 1
    )


def test_preview_returns_ten_rows_with_total_row_count(spark, data_dir):
    source_rows = [
        tuple(record.values()) for record in read_records(data_dir, "raw_fares")
    ]
    preview = rows(audit_queries.table_preview(spark, data_dir))
    assert [row[-1] for row in preview] == [len(source_rows)] * 10
    assert all(preview.count(row) <= source_rows.count(row[:-1]) for row in preview)


def bronze_rows(spark, price, cabin):
    row = {
        "snapshot_date": "2026-01-01",
        "origin": "atl",
        "dest": "JFK",
        "depart_date": "2026-01-20",
    }
    bronze_df = table(
        spark,
        "bronze_rows",
        [row | {"price_usd": price, "file_path": "a.csv", "line_no": 2}],
    )
    return bronze_df.selectExpr("*", f"'{cabin}' AS cabin")
