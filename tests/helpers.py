"""Helpers for building small test tables and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from farelake.operators.models import build_facts_from_raw
from farelake.schemas import RAW_FARE_SCHEMA, TABLES, to_ddl
from farelake.sources.tables import literal_table

RAW_HEADER = ",".join(RAW_FARE_SCHEMA)


def jan(day):
    return date(2026, 1, day)


def utc(day, *time):
    return datetime(2026, 1, day, *time, tzinfo=UTC)


def fare(day=1, price="100", **overrides):
    """Build a raw fare record with a snapshot date on the given day of January."""
    defaults = {
        "snapshot_date": day and jan(day),
        "origin": "ATL",
        "dest": "JFK",
        "depart_date": date(2026, 2, 14),
        "price_usd": None if price is None else Decimal(str(price)),
    }
    return defaults | overrides


def table(spark, name, records):
    """Build a DataFrame from dicts using the named table's schema. Missing columns are null."""
    return literal_table(
        spark,
        [tuple(map(record.get, TABLES[name])) for record in records],
        to_ddl(TABLES[name]),
    )


def facts(spark, fares):
    return build_facts_from_raw(table(spark, "raw_fares", fares))


def read_records(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def write_files(root, files):
    """Write text or bytes to the given paths relative to ``root``, and return ``root``."""
    for path, content in files.items():
        target = Path(root, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(root)


def read_data_files(root):
    """Return the contents of the non-hidden files under ``root``, keyed by relative path."""
    root = Path(str(root).removeprefix("file:"))
    paths = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    return {
        str(p): (root / p).read_bytes()
        for p in paths
        if not any(part[0] in "._" for part in p.parts)
    }


def inject_failure(monkeypatch, target, name, on_call=1, after=False):
    """Simulate an interrupted job by raising on the nth call of a function, before or after it runs."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        should_fail = next(call_counter) == on_call
        result = None if should_fail and not after else original(*args, **kwargs)
        if should_fail:
            raise RuntimeError("stopped for the test")
        return result

    monkeypatch.setattr(target, name, wrapper)


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def rows(result, *columns):
    """Return the rows as tuples, preserving order. Timestamps are independent of the local time zone."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    def normalize(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC).isoformat()
        return f"{value + 0:.3f}" if isinstance(value, Decimal | int) else repr(value)

    floats = [value for value in row if isinstance(value, float)]
    non_floats = [normalize(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
