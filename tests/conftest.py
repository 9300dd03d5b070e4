"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from starmart.plans.star import build_tables
from starmart.session import get_session
from tests.shops import dirty_shop, tiny_shop
from tests.support import make_exports, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to expose unintended local time conversions.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a realistic dataset with a few thousand orders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    """Path to a small dataset with frequent data quality issues of nearly every kind."""
    return write_shop(tmp_path_factory.mktemp("dirty"), dirty_shop())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to a dataset with empty tables."""
    return write_shop(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory) -> str:
    """Path to the six-order dataset."""
    return write_shop(tmp_path_factory.mktemp("tiny"), tiny_shop())


@pytest.fixture(scope="session")
def tiny_tables(spark):
    """The eight tables built from the six-order dataset."""
    return build_tables(make_exports(spark, tiny_shop()))
