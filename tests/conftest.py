"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tillwise import build_session
from tillwise.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
