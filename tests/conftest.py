"""Shared fixtures: one local Spark session per test run, and the folder of
the sample snapshots (taken from the TEST_DATA_DIR environment variable)."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    from readerly.session import build_session

    scratch = tempfile.mkdtemp(prefix="readerly-test-")
    session = build_session(
        master="local[4]",
        app_name="readerly-tests",
        shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra_conf={
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="readerly-run-")
