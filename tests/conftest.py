import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from farelake.queries.inputs import create_temp_warehouse
from farelake.session import configure
from tests import awkward_rows


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder below TEST_DATA_DIR, such as sf0.1",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.stream.error.file={temp_dir}/derby.log",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # Use a large, fractional-hour UTC offset so that code depending on the session time zone fails.
        .config("spark.sql.session.timeZone", "Pacific/Marquesas")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, data_root, tmp_path_factory):
    """Data directory for exact-result tests. Defaults to the smallest dataset plus edge-case rows."""
    if dataset := request.config.getoption("--tables", None):
        return str(data_root / dataset)
    tables_dir = tmp_path_factory.mktemp("tables")
    awkward_rows.write_tables(data_root / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def model_data_dir(request, data_root):
    """Data directory for model and estimator tests, which need enough training rows."""
    return str(data_root / (request.config.getoption("--tables", None) or "sf0.01"))


@pytest.fixture
def warehouse(spark):
    return create_temp_warehouse(spark)
