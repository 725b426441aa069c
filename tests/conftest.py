"""Shared fixtures: one local Spark session, a fresh warehouse per run, data folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))
# Python workers of the local session import the package from the repository
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (str(ROOT), os.environ.get("PYTHONPATH", "")) if p)


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from candlewick.session import local_session

    session = local_session("candlewick-tests", cores=4, shuffle_partitions=8)
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    session.conf.set("candlewick.warehouse", scratch + "/warehouse")
    session.conf.set("candlewick.as_of", "2025-01-01")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_dir() / "odd")


@pytest.fixture()
def fresh_warehouse(spark):
    """A private warehouse for tests of jobs that keep state between runs."""
    before = spark.conf.get("candlewick.warehouse")
    spark.conf.set("candlewick.warehouse", tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/warehouse")
    yield
    spark.conf.set("candlewick.warehouse", before)
