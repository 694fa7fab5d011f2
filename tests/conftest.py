"""Shared fixtures for the Spark session and the raw table directories."""

import os
from pathlib import Path

import pytest

from orderloom.session import build_session
from tests.awkward_data import generate_dirty_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Test tables are too small to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving so that any session time zone conversion shows up as a wrong result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("orderloom-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_values = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE coalescing so that even tiny shuffles use multiple partitions, as on a cluster."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def lone_buyer_dir(tmp_path_factory):
    """Write tables containing a single order of 23 products with null prices."""
    return write_tables(
        tmp_path_factory.mktemp("lone-buyer"),
        raw_orders=[
            ("A-1", 1, "1/1/2024 9:00", prod_id, 1.0, "paid") for prod_id in range(23)
        ],
        raw_customers=[(1, *[None] * 6)],
        raw_products=[(prod_id, *[None] * 4) for prod_id in range(23)],
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
