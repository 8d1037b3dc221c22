"""Shared fixtures: one Spark session, and DuckDB connections over the raw tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from gridlake.session import build_session
from gridlake.sources.raw import SCHEMAS

RAW_TABLES = list(SCHEMAS)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gridlake-test-")
    session = build_session("local[4]", "gridlake-tests", 4, {
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def dataset(request):
    """(folder, duckdb connection) for each data set the comparisons run on."""
    folder = os.path.join(data_root(), request.param)
    con = duck_over(folder)
    yield folder, con
    con.close()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")
