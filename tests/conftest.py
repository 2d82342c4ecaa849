"""Shared fixtures: one local Spark session and three sets of source tables."""

import os
from pathlib import Path

import pytest

from starloom.runtime.session import build_session
from starloom.sources.parquet import ParquetSource
from starloom.storage.warehouse import Warehouse
from tests.support import side_by_side
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import write_tables

SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "UTC",
    "spark.driver.memory": "4g",
    # The suite runs thousands of tiny queries, so planning and compilation dominate the runtime.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}

pytest_runtestloop = side_by_side.pytest_runtestloop


@pytest.fixture(scope="session")
def spark():
    session = build_session("starloom-tests", "local[*]", SPARK_CONFIG)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def odd_rows():
    """Generate small edge-case tables with many nulls, duplicates, ties and invalid values."""
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def odd_source(spark, odd_dir):
    return ParquetSource(spark, odd_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
