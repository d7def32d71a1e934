"""Shared fixtures: one local Spark session, the data folder, and an order-insensitive
comparison of a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "bike_trips", "bike_trip_lines", "station_distance", "calendar_days", "taxi_trips",
    "passengers", "credit_file", "score_requests", "documents", "labels",
]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripwright-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tripwright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("sf0.01")


def duck(sf: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 3}g}")
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, cols, digits=6):
    out = [tuple(_norm(r[c], digits) for c in cols) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(df, sql: str, sf: str, digits: int = 6):
    """The Spark frame and the SQL give the same multiset of rows (floats rounded)."""
    cols = df.columns
    got = rows_of([r.asDict() for r in df.collect()], cols, digits)
    con = duck(sf)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_raw = [dict(zip(names, r)) for r in res.fetchall()]
    assert set(cols) <= set(names), f"columns {cols} vs {names}"
    want = rows_of(want_raw, cols, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
