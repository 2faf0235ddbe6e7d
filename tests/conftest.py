"""Shared fixtures: a local Spark session, the test table folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from pricelake.session import build_session

PROJECT_TABLES = ("price_codes", "region_points", "product_catalog", "season_calendar",
                  "market_prices", "region_prices", "eco_prices", "market_docs", "category_docs",
                  "region_docs")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pricelake-test-")
    session = build_session("local[4]", "pricelake-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A fresh folder per test for written tables."""
    return tempfile.mkdtemp(prefix="pricelake-run-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
