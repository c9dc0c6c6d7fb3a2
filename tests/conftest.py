"""Shared fixtures: one local Spark session, the test tables and a comparer.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from urbanlens.session import local_session

TABLES = ["agent_records", "resale_flats", "auction_results", "residents_2000", "residents_2001_2010",
          "residents_2011_2019", "residents_2020", "housing_projects", "housing_outcomes", "fertility_indicators"]


def data_dir(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="urbanlens-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="urbanlens-tests-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return str(v)[:10]
    return v


def frames_match(spark_df, con, sql: str, keys=None, rel: float = 1e-9) -> None:
    """Assert a Spark result equals a DuckDB query's result, ignoring row order."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns) or sorted(got.columns) == sorted(want.columns), (
        f"columns differ: {list(got.columns)} vs {list(want.columns)}")
    want = want[list(got.columns)]
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    cols = list(got.columns)
    g = [tuple(_norm(v) for v in row) for row in got.itertuples(index=False)]
    w = [tuple(_norm(v) for v in row) for row in want.itertuples(index=False)]
    order = keys or cols

    def sort_key(row):
        return tuple((x is None, str(x) if not isinstance(x, (int, float)) else x)
                     for x, c in zip(row, cols) if c in order)

    g.sort(key=sort_key)
    w.sort(key=sort_key)
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            if a is None or b is None:
                assert a is None and b is None, f"{c}: {a!r} vs {b!r} in {rg} / {rw}"
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9), f"{c}: {a} vs {b} in {rg}"
            else:
                assert a == b, f"{c}: {a!r} vs {b!r} in {rg} / {rw}"


@pytest.fixture(scope="session")
def compare():
    return frames_match


@pytest.fixture(scope="session")
def duck():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(folder: str) -> duckdb.DuckDBPyConnection:
        if folder not in cache:
            cache[folder] = duck_for(folder)
        return cache[folder]

    return get


def rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def pandas_of(df) -> pd.DataFrame:
    return df.toPandas()
