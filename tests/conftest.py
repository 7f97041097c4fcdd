"""Shared fixtures: one local Spark session, the test data folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile
import time

import duckdb
import pytest

from rillet.session import build_session

# Collected timestamps become Python datetimes in the process's local zone; the jobs work in
# UTC, so the test process does too.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["access_lines", "ip_ranges", "ua_rules", "log_records", "enriched_events", "device_records",
          "stock_eod_lines", "ohlcv_lines", "cell_changes", "consumer_offsets"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rillet-test-session-")
    session = build_session("local[4]", shuffle_partitions=8, app_name="rillet-tests",
                            extra_conf={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="rillet-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small copies of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(root, t)}.parquet'")
    return con
