"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators import skew
from tallyhouse.runtime import build_session
from tallyhouse.sources.warehouse import Warehouse
from tests.odd_shop import generate_edge_case_tables
from tests.support import write_data_folder


def pytest_configure() -> None:
    """Fail fast if the sample data directory is not configured."""
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01."
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local SparkSession in a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(
    configure: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force large-table code paths: disable auto-broadcast and coalescing, and split hot keys."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """Create an empty warehouse whose path contains a space."""
    return Warehouse(spark, str(tmp_path / "sales warehouse"))


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data folder with nulls, ties, duplicates, hot keys and extreme values."""
    return write_data_folder(
        tmp_path_factory.mktemp("odd") / "odd shop", **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data folder in which every table is empty."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))
