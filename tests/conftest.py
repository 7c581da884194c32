"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from tests.tables import make_edge_case_tables, make_trainable_tables, write_tables
from wattloom.session import build_session
from wattloom.settings import MAX_BROADCAST_ROWS, MAX_SERIES_ROWS, MAX_TASK_WINDOWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        "wattloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark):
    """Spark session with size limits low enough that small tables exercise the large-table code paths."""
    session = spark.newSession()
    session.conf.set(MAX_SERIES_ROWS.key, "400")
    session.conf.set(MAX_BROADCAST_ROWS.key, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_tasks(spark):
    """Spark session in which a region of a few hundred rows exceeds the limit for single-task training."""
    session = spark.newSession()
    session.conf.set(MAX_SERIES_ROWS.key, "300")
    session.conf.set(MAX_TASK_WINDOWS.key, "250")
    return session


@pytest.fixture(scope="session")
def sample():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def steady(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("steady"), **make_trainable_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
