"""Shared fixtures: one local Spark session, the test-data folders, and a
DuckDB connection with the store tables registered as views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from shopfloor.session import local_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="shopfloor-ckpt-"))
    scratch = tempfile.mkdtemp(prefix="shopfloor-out-")
    session.conf.set("shopfloor.output.dir", scratch)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{_data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{_data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{_data_root()}/odd"


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="shopfloor-test-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con
