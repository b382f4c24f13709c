"""Shared fixtures for Spark sessions and source directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.extracts import write_extract
from tests.messy import generate_dirty_tables
from tillhouse.operators.skew import TINY_TABLE_CONF
from tillhouse.session import build_session

# The test tables are too small to benefit from the optimising JIT compiler.
_FAST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Create a session without small-table optimisations, so jobs use the same code paths as on a cluster."""
    return _disable_broadcast_joins(spark.newSession())


@pytest.fixture(scope="session")
def static_spark(spark: SparkSession) -> SparkSession:
    """Create a session without broadcast joins or AQE, so operators must handle partition skew themselves."""
    session = _disable_broadcast_joins(spark.newSession())
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(params=["small", "at_scale"])
def either_spark(
    request: pytest.FixtureRequest, spark: SparkSession, spark_at_scale: SparkSession
) -> SparkSession:
    return spark if request.param == "small" else spark_at_scale


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("messy"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new source directory, leaving the other tables empty."""
    return lambda **tables: write_extract(tmp_path_factory.mktemp("source"), **tables)


def _disable_broadcast_joins(session: SparkSession) -> SparkSession:
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(TINY_TABLE_CONF, "-1")
    return session
