"""Shared fixtures: a local Spark session, the test-data folder and a SQL oracle."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("traffic", "bid_log", "bid_events", "tasks", "daily_forecasts", "day_calendar")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("slicecast-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_of_spark(df, key):
    rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    idx = [df.columns.index(k) for k in key]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx)))


def assert_matches_sql(df, sql: str, data_dir: str, key=(), rel=1e-9, skip_cols=()):
    """Spark result equals the DuckDB reference query: same columns, rows and values."""
    con = duck(data_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    ref = [tuple(_norm(x) for x in r) for r in res.fetchall()]
    assert cols == df.columns, (cols, df.columns)
    idx = [cols.index(k) for k in key]
    ref = sorted(ref, key=lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx)))
    got = rows_of_spark(df, key)
    assert len(got) == len(ref), (len(got), len(ref))
    skip = {cols.index(c) for c in skip_cols}
    for g, r in zip(got, ref):
        for i, (a, b) in enumerate(zip(g, r)):
            if i in skip:
                continue
            assert _close(a, b, rel), (cols[i], g, r)
