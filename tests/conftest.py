"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pitwall.operators.slices import SKEW_THRESHOLD_CONF, SLICE_ROWS_CONF
from pitwall.session import build_session
from tests.awkward import EdgeCaseGenerator
from tests.tables import make_data_folder

# Disable the optimising JIT compiler: its overhead outweighs the benefit for thousands of tiny queries.
_TEST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:ParallelGCThreads=3"
_TINY_SLICE_SETTINGS = {SLICE_ROWS_CONF: "3", SKEW_THRESHOLD_CONF: "0"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a local Spark session in a daylight-saving time zone; results must not depend on the time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{_TEST_JVM_OPTIONS} -Dderby.system.home={tmp_dir}",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the skew threshold and slice size so that small tables exercise the skew-handling code paths."""
    for name, value in _TINY_SLICE_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in _TINY_SLICE_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def crowded_spark(spark) -> SparkSession:
    """Return a separate Spark session that always uses the ``tiny_slices`` skew settings."""
    session = spark.newSession()
    for name, value in _TINY_SLICE_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to one season of realistic timing data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Create a data directory of small tables with many edge-case rows."""
    return make_data_folder(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Create a data directory in which every table is empty."""
    return make_data_folder(tmp_path_factory.mktemp("empty"))
