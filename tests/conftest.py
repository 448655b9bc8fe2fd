"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` data sets (and the
``odd`` copy with nulls and repeated rows) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from cohortflow.session import build_session

TABLES = ("users", "user_events", "subscriptions", "channel_costs")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="cohortflow-tests",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortflow-ckpt-"))
    yield session


def duckdb_over(folder: str):
    """A DuckDB connection with the raw tables of ``folder`` as views."""
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def duckdb_over_frames(frames: dict):
    """A DuckDB connection with pandas frames registered under their names."""
    con = duckdb.connect()
    for name, frame in frames.items():
        con.register(name, frame)
    return con
