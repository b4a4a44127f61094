import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import get_query_plan


@pytest.fixture(scope="session")
def corpus_dir(request, data_root):
    return str(data_root / (request.config.getoption("--tables", None) or "sf0.001"))


@pytest.fixture
def assert_native(monkeypatch):
    """Assert that the plans of a result and its intermediate writes have no Python execution or cross joins."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    def check_plans(df):
        assert not re.search(
            "Python|Pandas|InArrow|ExistingRDD|Cartesian|NestedLoop",
            "".join(plans) + get_query_plan(df),
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return check_plans
