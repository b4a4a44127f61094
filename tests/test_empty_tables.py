"""Empty-input tests for queries whose jobs write data, iterate or eagerly inspect their input."""

import pyarrow.parquet as pq
import pytest
from farelake.queries.catalog import QUERIES, QUERY_SQL
from farelake.schemas import TABLES
from tests.helpers import assert_same_rows, run_sql

NON_EMPTY_RESULT_QUERIES = [
    "build_marts",
    "check_null_rates",
    "classification_report",
    "layer_row_counts",
    "source_freshness",
]


@pytest.fixture(scope="module")
def empty_dir(data_root, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), directory / f"{name}.parquet")
    return str(directory)


@pytest.mark.parametrize("name", NON_EMPTY_RESULT_QUERIES)
def test_check_returns_rows_for_empty_input(spark, empty_dir, name):
    expected = run_sql(empty_dir, QUERY_SQL[name])
    assert len(expected)
    assert_same_rows(QUERIES[name](spark, empty_dir), expected)
