"""Shared fixtures: one local Spark session, data folders and result comparison."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import duckdb
import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers started by Spark import the library from the repository root.
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
if REPO not in sys.path:
    sys.path.insert(0, REPO)

TABLES = [
    "reviews",
    "ratings_feed",
    "user_factors",
    "item_factors",
    "rec_documents",
    "user_requests",
    "als_grid",
    "reviewer_users",
    "asin_products",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows data folder")
    return path


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[*]")
        .appName("shelfrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-test-")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(value):
    if hasattr(value, "asDict"):
        return tuple(_plain(v) for v in value.asDict().values())
    if isinstance(value, dict):
        return tuple(_plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def _key(row):
    return tuple(
        (0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (2, repr(v)) for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-5, abs_tol=1e-4)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual_rows, expected_rows) -> None:
    """Order-insensitive row equality with a float tolerance."""
    a = sorted((_plain(r) for r in actual_rows), key=_key)
    b = sorted((_plain(r) for r in expected_rows), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
