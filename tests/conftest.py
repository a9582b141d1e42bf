"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("fleetlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else ("num", round(value, 9))
    if value is None:
        return ("null",)
    if isinstance(value, (list, tuple)):
        return ("seq", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("map", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    return ("val", value)


def normalized_rows(rows) -> list:
    """Rows as sortable tuples with NaN and null made comparable."""
    out = []
    for row in rows:
        values = row.asDict(recursive=True).values() if hasattr(row, "asDict") else row
        out.append(tuple(_norm(v) for v in values))
    return sorted(out, key=repr)


def duckdb_rows(tables_dir: str, sql: str, tables=("vehicle_positions",)) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows
