"""Shared fixtures: one local session for the whole run and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from comparison import data_root
from sylvan.session import build_session

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package from the repository.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        p for p in [REPO, os.environ.get("PYTHONPATH", "")] if p)
    work = tempfile.mkdtemp(prefix="sylvan-test-", dir="/tmp")
    session = build_session(
        master="local[4]", app="sylvan-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": os.path.join(work, "checkpoints"),
               "spark.sylvan.output.dir": os.path.join(work, "tables"),
               "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")
