"""Shared fixtures: one local Spark session and the delivered test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("voltlake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def workdir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(source_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{source_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def same_rows(got: list, expected: list, rel: float = 1e-9) -> bool:
    """Multiset equality of row tuples, floats compared with a relative tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or isinstance(x, str) or isinstance(y, str):
                    if x != y:
                        return False
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def assert_matches_sql(df, con, sql: str) -> None:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = res.fetchall()
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols
    assert same_rows(got, expected), f"{len(got)} rows vs {len(expected)} expected"
