"""Compare every exact query with its DuckDB SQL or pure Python reference implementation."""

from functools import partial

import pytest

from farelake.queries.catalog import QUERIES, QUERY_SQL
from tests import plain_jobs
from tests.helpers import assert_same_rows, read_records, run_sql


@pytest.mark.parametrize("name", sorted(QUERY_SQL))
def test_query_matches_sql_reference(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    expected = run_sql(data_dir, QUERY_SQL[name])
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & vars(plain_jobs).keys()))
def test_query_matches_python_reference(spark, data_dir, name):
    expected = getattr(plain_jobs, name)(partial(read_records, data_dir))
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
