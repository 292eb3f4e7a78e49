"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from feedmart.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="feedmart-tests-")
    session = build_session(
        "feedmart-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch + "/checkpoints",
               "spark.sql.warehouse.dir": scratch + "/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch_dir(tmp_path) -> str:
    return str(tmp_path)
