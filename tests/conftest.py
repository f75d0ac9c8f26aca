"""Shared fixtures: one local Spark session, the test tables and DuckDB views."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = [
    "records", "record_updates", "class_families", "keyword_lines", "count_lines",
    "passengers", "passengers_unlabeled",
]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("runestat-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="runestat-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    return con


def _split(row):
    """(exact part, float part) of a row; floats inside lists go to the float part."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<f>")
            floats.append(v)
        elif isinstance(v, (list, tuple)) and v and all(isinstance(x, float) for x in v):
            exact.append(("<f>", len(v)))
            floats.extend(v)
        elif isinstance(v, (list, tuple)):
            exact.append(tuple(v))
        else:
            exact.append(v)
    return tuple(exact), floats


def _close(a: float, b: float, tol: float) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def assert_same_rows(spark_df, expected_rows, tol: float = 1e-6) -> None:
    """The DataFrame's rows equal ``expected_rows`` as a multiset, floats within ``tol``."""
    got = [tuple(r) for r in (spark_df.collect() if hasattr(spark_df, "collect") else spark_df)]
    exp = [tuple(r) for r in expected_rows]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    groups: dict = {}
    for r in exp:
        k, f = _split(r)
        groups.setdefault(k, []).append(f)
    unmatched = []
    for r in got:
        k, f = _split(r)
        cands = groups.get(k, [])
        hit = next((i for i, c in enumerate(cands) if all(_close(x, y, tol) for x, y in zip(f, c))), None)
        if hit is None:
            unmatched.append(r)
        else:
            cands.pop(hit)
    assert not unmatched, f"unexpected rows {unmatched[:5]}; left over {[k for k, v in groups.items() if v][:5]}"
