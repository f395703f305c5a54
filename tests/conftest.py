"""Fixtures for the shared Spark session and the test data directories."""

import os

import pytest

from coppice.session import build_session
from coppice.sources.warehouse import scratch_warehouse
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC to catch results that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small shuffles still exercise cross-partition logic."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def warehouse(spark):
    return scratch_warehouse(spark, "test")


def get_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def no_rows_dir(spark, tmp_path_factory):
    """Data directory with models and environments, but empty passenger, request and history tables."""
    tables = awkward_tables.build_tables()
    filtered_tables = {
        name: rows if name in awkward_tables.FIXED_TABLES else []
        for name, rows in tables.items()
    }
    return awkward_tables.write(tmp_path_factory.mktemp("no_rows"), filtered_tables)


@pytest.fixture(scope="session")
def no_models_dir(spark, tmp_path_factory):
    """Data directory in which only the model, environment and endpoint tables are empty."""
    tables = awkward_tables.build_tables()
    filtered_tables = {
        name: [] if name in awkward_tables.FIXED_TABLES else rows
        for name, rows in tables.items()
    }
    return awkward_tables.write(tmp_path_factory.mktemp("no_models"), filtered_tables)
