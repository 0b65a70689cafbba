"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimtrail.session import CHECKPOINT_DIR_KEY, get_local_session
from tests.awkward_data import write_edge_case_tables
from tests.support import NO_BROADCASTS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        CHECKPOINT_DIR_KEY: str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "3g",
        # Many tests create their own session. With artifact isolation on, each would recompile the same code.
        "spark.sql.artifact.isolation.enabled": "false",
        # The tests run many tiny jobs, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = get_local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    """Treat every lookup table as too large to broadcast for the duration of the test."""
    for name, value in NO_BROADCASTS.items():
        spark.conf.set(name, value)
    yield
    for name in NO_BROADCASTS:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Path to a dataset of about 30,000 synthetic claims."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def larger_data() -> str:
    """Path to a dataset of about 300,000 synthetic claims, enough to evaluate model or sketch accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), products=[])
