import json
import shutil

import pytest

from farelake.errors import InputError, QualityError
from farelake.operators import cleaning
from farelake.plans import silver
from farelake.sources.day_table import DayTable
from tests.helpers import (
    assert_same_rows,
    read_data_files,
    inject_failure,
    jan,
    rows,
    table,
    utc,
    write_files,
)

KEY_HEADER = "Snapshot Date,Origin,Dest,Depart-Date,Price USD"


def make_bronze_row(line_no, **overrides):
    defaults = {
        "snapshot_date": "2026-01-01",
        "origin": "ATL",
        "dest": "JFK",
        "depart_date": "2026-01-20",
    }
    return (
        defaults
        | {"price_usd": "9", "file_path": "a.csv", "line_no": line_no}
        | overrides
    )


def make_silver_row(**overrides):
    defaults = {
        "snapshot_date": jan(1),
        "origin": "ATL",
        "dest": "JFK",
        "depart_date": jan(20),
        "price_usd": 9.0,
    }
    return defaults | {"load_ts": utc(1)} | overrides


def test_deduplication_keeps_last_row_by_file_and_line_ignoring_scrape_ts(
    spark, tmp_path
):
    files = {
        "a.csv": f"{KEY_HEADER},scrape_ts\n2026-01-01,\tjfk ,lax,2026-01-20,199.99,newer\n",
        "b.csv": f"scrape_ts,{KEY_HEADER}\nfirst,20260101,JFK,LAX,01/20/2026,199.990\nlast,2026/01/01,JFK,LAX,"
        "2026-01-20,199.99\ncheaper,2026-01-01,JFK,LAX,2026-01-20,0.004\nfree,2026-01-01,JFK,LAX,2026-01-20,0\n",
    }
    result = silver.bronze_to_silver(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out"), utc(9)
    )
    assert (result.rows, result.columns) == (2, 7)
    key_prefix = (jan(1), "JFK", "LAX", jan(20))
    assert_same_rows(
        result.table.read(),
        [
            (*key_prefix, 199.99, "last", utc(9)),
            (*key_prefix, 0.004, "cheaper", utc(9)),
        ],
    )


def test_load_preserves_extra_columns_and_overwrites_existing_silver(spark, tmp_path):
    extra_columns = [
        *(f"extra_{i}" for i in range(100)),
        "fare.basis",
        "währung",
        "line_no",
        "",
        "source_line_no",
    ]
    expected_names = [
        *extra_columns[:-3],
        "source_line_no",
        "source_",
        "source_source_line_no",
    ]
    content = f"{KEY_HEADER},{','.join(extra_columns)}\n2026-01-01,A,B,2026-01-20,9,{','.join(expected_names)}\n"
    silver_dir = str(tmp_path / "out")
    DayTable.create(
        silver_dir,
        table(spark, "silver_fares", [make_silver_row(snapshot_date=jan(2))]),
    )
    silver.bronze_to_silver(
        spark, write_files(tmp_path / "in", {"a.csv": content}), silver_dir
    )
    (row,) = spark.read.parquet(silver_dir).collect()
    assert len(row) == len(extra_columns) + 6 and all(
        row[name] == name for name in expected_names
    )

    updates_dir = write_files(
        tmp_path / "later",
        {"a.csv": f"{KEY_HEADER},fare.basis\n2026-01-01,A,B,2026-01-20,8,Y\n"},
    )
    new_row, old_row = (
        silver.upsert_silver(silver.read_bronze_rows(spark, updates_dir), silver_dir)
        .read()
        .orderBy("price_usd")
        .collect()
    )
    assert new_row["fare.basis"] == "Y" and all(
        old_row[name] == name for name in expected_names
    )


def test_directory_with_unrelated_data_is_not_overwritten(spark, tmp_path):
    bronze_dir = write_files(
        tmp_path,
        {"dt=2026-01-01/fares.csv": f"{KEY_HEADER}\n2026-01-01,A,B,2026-01-20,9\n"},
    )
    with pytest.raises(InputError):
        silver.bronze_to_silver(spark, bronze_dir, bronze_dir)
    assert list(read_data_files(tmp_path)) == ["dt=2026-01-01/fares.csv"]


def test_required_column_missing_from_all_files_raises(spark, tmp_path):
    bronze_dir = write_files(
        tmp_path / "in",
        {"a.csv": "origin,dest\nA,B\n", "b.csv": "snapshot_date,depart_date\n"},
    )
    with pytest.raises(InputError, match=r"\['price_usd'\]"):
        silver.bronze_to_silver(spark, bronze_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_standardize_columns_normalizes_names_and_rejects_collisions(spark):
    df = spark.range(1).selectExpr("id", "id", "id")
    assert cleaning.standardize_columns(df.toDF(" A b", "c--d", "E.f")).columns == [
        "a_b",
        "c__d",
        "e.f",
    ]
    with pytest.raises(InputError):
        cleaning.standardize_columns(df.toDF("a b", "A-B", "c"))


def test_quarantine_preserves_raw_values(spark, tmp_path):
    bronze_rows = [
        make_bronze_row(2, origin=" atl"),
        make_bronze_row(3),
        make_bronze_row(4, price_usd="12d"),
    ]
    quarantined_df = silver.quarantine_rejects(
        table(spark, "bronze_rows", bronze_rows), str(tmp_path)
    )
    actual = rows(
        quarantined_df, "line_no", "origin", "price_usd", "reason", "kept_line_no"
    )
    assert sorted(actual) == [
        (2, " atl", "9", "duplicate", 3),
        (4, "ATL", "12d", "unparsable", None),
    ]


def test_upsert_rewrites_only_affected_partitions_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    existing_rows = [
        make_silver_row(),
        make_silver_row(),
        make_silver_row(dest=None),
        make_silver_row(snapshot_date=jan(2)),
    ]
    DayTable.create(str(tmp_path), table(spark, "silver_fares", existing_rows))
    unaffected_files = read_data_files(tmp_path / "snapshot_date=2026-01-02")
    updates_df = table(
        spark,
        "bronze_rows",
        [make_bronze_row(2, gate="new"), make_bronze_row(3, price_usd="8")],
    )

    inject_failure(monkeypatch, DayTable, "replace_days")
    with pytest.raises(RuntimeError):
        silver.upsert_silver(updates_df, str(tmp_path), utc(8))
    # Simulate the worst-case crash: the old partition is deleted but its replacement is not yet in place.
    shutil.rmtree(tmp_path / "snapshot_date=2026-01-01")

    merged_df = silver.upsert_silver(updates_df, str(tmp_path), utc(9)).read()
    assert_same_rows(
        merged_df.select("snapshot_date", "dest", "price_usd", "gate", "load_ts"),
        [
            (jan(1), "JFK", 9.0, "new", utc(9)),
            (jan(1), "JFK", 8.0, None, utc(9)),
            (jan(1), None, 9.0, None, utc(1)),
            (jan(2), "JFK", 9.0, None, utc(1)),
        ],
    )
    assert read_data_files(tmp_path / "snapshot_date=2026-01-02") == unaffected_files


def test_upsert_creates_missing_table_and_rejects_unpartitioned_table(spark, tmp_path):
    updates_df = table(spark, "bronze_rows", [make_bronze_row(2)])
    assert rows(
        silver.upsert_silver(updates_df, str(tmp_path / "new")).read(), "action"
    ) == [("inserted",)]
    table(spark, "silver_fares", [make_silver_row()]).write.parquet(
        str(tmp_path / "flat")
    )
    with pytest.raises(InputError, match="snapshot_date="):
        silver.upsert_silver(updates_df, str(tmp_path / "flat"))


def test_validation_writes_report_before_raising(spark, tmp_path):
    invalid_rows = [
        make_silver_row(origin=None),
        make_silver_row(price_usd=float("nan")),
        make_silver_row(price_usd=0.0, cabin="ECON"),
    ]
    table(spark, "silver_fares", invalid_rows + [make_silver_row()] * 13).write.parquet(
        str(tmp_path / "silver")
    )
    with pytest.raises(QualityError):
        silver.validate_silver(
            spark, str(tmp_path / "silver"), str(tmp_path / "new/report.json")
        )
    expected_issues = [
        "null_rate_too_high: origin=0.062 > 0.000",
        "null_rate_too_high: price_usd=0.062 > 0.000",
        "price_usd_non_positive_rows: 1",
        "invalid_cabin_values: ['ECON']",
    ]
    report = json.loads((tmp_path / "new/report.json").read_text())
    assert report == {"rows": 16, "cols": 10, "issues": expected_issues, "ok": False}


def test_load_is_published_or_quarantined_as_a_whole(spark, tmp_path):
    invalid_load = [
        make_silver_row(load_ts=utc(2)),
        make_silver_row(load_ts=utc(2), cabin=""),
    ]
    loads_df = table(spark, "silver_fares", [make_silver_row(), *invalid_load])
    silver.publish_valid_loads(loads_df, str(tmp_path / "good"), str(tmp_path / "bad"))
    assert rows(spark.read.parquet(str(tmp_path / "good")), "load_ts") == [(utc(1),)]
    assert rows(spark.read.parquet(str(tmp_path / "bad")), "load_ts") == [(utc(2),)] * 2
