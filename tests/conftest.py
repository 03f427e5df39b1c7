"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from fleetlens.session import build_session


# Spark hands timestamps to Python as naive local times; pin the process to
# UTC so expected times can be written as UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="fleetlens-test-")
    session = build_session("fleetlens-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.checkpoint.dir": checkpoints,
        "spark.driver.memory": "4g",
        "spark.sql.ansi.enabled": "true",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def tables_medium() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def table_sets(tables_small, tables_odd) -> list[str]:
    return [tables_small, tables_odd]
