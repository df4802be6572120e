"""Shared fixtures: one local Spark session, a DuckDB connection over the same
tables, and helpers to compare results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

from talkloom.sources.tables import TABLE_NAMES

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[8]").appName("talkloom-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", work)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(work)
    yield session


@pytest.fixture(scope="session")
def root() -> str:
    return data_dir("sf0.01")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    return duck_for(root)


def norm(v):
    """A hashable, order-insensitive-friendly form of a value."""
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df) -> list:
    return sorted((norm(r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list:
    return sorted((norm(r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(actual: list, expected: list) -> None:
    """Equal as multisets of rows."""
    have, want = Counter(actual), Counter(expected)
    missing = list((want - have).elements())[:5]
    extra = list((have - want).elements())[:5]
    assert not missing and not extra, (
        f"{len(actual)} rows, expected {len(expected)}\nmissing {missing}\nextra {extra}")
