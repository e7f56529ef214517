"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB connection with the raw tables registered as views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ("circuits", "constructors", "drivers", "races", "results", "results_late",
              "lap_times", "lap_times_late", "lap_feed", "pit_stops", "qualifying")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="paddock-tests-")
    session = (SparkSession.builder.master("local[8]")
               .appName("paddock-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, v)
    if hasattr(v, "isoformat"):
        return (1, v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat())
    return (1, v)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _sort_key(row):
    # Exact values first, floats coarsened, so tiny float differences
    # cannot reorder rows that differ elsewhere.
    exact = tuple(repr(v) for v in row if not isinstance(v[1], float))
    coarse = tuple(float(f"{v[1]:.6g}") for v in row if isinstance(v[1], float))
    return exact, coarse


def _same(a, e):
    if len(a) != len(e):
        return False
    for x, y in zip(a, e):
        if isinstance(x[1], float) or isinstance(y[1], float):
            if x[0] != y[0] or not math.isclose(float(x[1]), float(y[1]), rel_tol=1e-9,
                                                abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(actual, expected, ordered=False):
    """Equal as lists (ordered) or as multisets; floats to a relative 1e-9."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert _same(a, e), (a, e)
