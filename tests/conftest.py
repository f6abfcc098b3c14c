"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.datasets import generate_edge_case_tables, write_tables
from tests.runs import SCENARIOS, JobRuns, selected_runs
from vaultloom.operators.skew import HOT_KEY_ROWS_CONF
from vaultloom.session import build_session
from vaultloom.sources.tables import Namespace


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local session in a time zone with DST. Results must not depend on the time zone."""
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "vaultloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.checkpoint.dir": str(root / "shared folder"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def at_scale(spark: SparkSession) -> SparkSession:
    """Session that forces large-data plans: no auto-broadcast and a 40-row hot key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS_CONF, "40")
    return session


@pytest.fixture(scope="session")
def small_splits(spark: SparkSession) -> SparkSession:
    """Like `at_scale`, but segments over 16 KB also exceed the input split size for one task."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    session.conf.set(HOT_KEY_ROWS_CONF, "40")
    return session


@pytest.fixture(params=["spark", "at_scale"])
def any_session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def namespace(spark: SparkSession) -> Namespace:
    return Namespace.fresh(spark, "test", segments=2)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=SCENARIOS)
def runs(request: pytest.FixtureRequest) -> Iterator[JobRuns]:
    with selected_runs(request) as job_runs:
        yield job_runs
