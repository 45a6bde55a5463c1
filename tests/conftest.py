"""Shared test fixtures: one local Spark session and the test data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` (a small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from civicpulse.session import build_session

TABLES = ("police_incidents", "fire_calls", "fire_calls_feed", "service_requests",
          "service_requests_feed")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("civicpulse-tests", master="local[8]", shuffle_partitions=8,
                            conf={"spark.driver.memory": "8g",
                                  "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="civicpulse-tests-"))
    yield session


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's files."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run DuckDB SQL over the data folder's tables, registered as views under their names."""
    con = duckdb.connect()
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con.execute(sql).fetchall()


def normalise(value):
    """Comparable form of a result value: floats to 9 decimals, rows and structs as tuples."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def sort_key(row: tuple):
    return tuple((v is None, str(v)) for v in row)


def as_bag(rows) -> list[tuple]:
    """Rows as an order-free sorted list of normalised tuples."""
    return sorted((normalise(tuple(r)) for r in rows), key=sort_key)
