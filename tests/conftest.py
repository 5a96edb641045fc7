"""Shared fixtures: one local Spark session and the input-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from chatpulse.config import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="chatpulse-tests-")
    session = build_session("local[4]", app_name="chatpulse-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": scratch,
                                   "spark.sql.ansi.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_dir()}/odd"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{data_dir()}/sf0.001"
