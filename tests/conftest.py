"""Shared fixtures: one local Spark session for the whole run and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable; tests that need it are skipped when it is not set.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from freightlake.session import build_session


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="freightlake-tests-")


@pytest.fixture(scope="session")
def spark(scratch_dir):
    session = build_session(
        master="local[4]", app_name="freightlake-tests", shuffle_partitions=4,
        conf={
            "spark.sql.warehouse.dir": os.path.join(scratch_dir, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch_dir, "checkpoints"),
            "spark.freightlake.lake.dir": os.path.join(scratch_dir, "lake"),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
        })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR")


@pytest.fixture(scope="session")
def data_root():
    root = _data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root):
    return os.path.join(data_root, "sf0.01")
