"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from nichemap.session import build_session
from tests.tables import make_edge_case_rows, write_tables

_BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


def _sample_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to sample tables that are large enough to train on."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    """Return the path to tables with over 10,000 corpus rows, enough to train a model comparable to the supplied one."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables with nulls, duplicates, ties and unusual text, and return their path."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_rows())


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    spark.conf.set(_BROADCAST_THRESHOLD, "-1")
    yield
    spark.conf.unset(_BROADCAST_THRESHOLD)


@pytest.fixture
def no_coalescing(spark: SparkSession) -> Iterator[None]:
    """Disable AQE shuffle partition coalescing to simulate large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
