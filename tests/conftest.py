"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os

import pytest

from karatflow.session import build_session
from sqlcheck import duck_for


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, app="karatflow-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder() -> str:
    return scale_dir(os.environ.get("KARATFLOW_TEST_SCALE", "sf0.01"))


@pytest.fixture(scope="session")
def duck(folder):
    con = duck_for(folder)
    yield con
    con.close()
