"""Shared fixtures: a local session, the table folders and a DuckDB connection over the tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from liftwise.schema import TABLE_SCHEMAS
from liftwise.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="liftwise-test-"))
    yield session


def tables_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return tables_dir("odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="liftwise-run-")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(df, con, sql: str, keys: list[str] | None = None):
    """The Spark result equals the DuckDB result as a multiset of rows (floats within tolerance)."""
    cols = df.columns
    got = [tuple(norm(r[c]) for c in cols) for r in df.collect()]
    quoted = ", ".join(f'"{c}"' for c in cols)
    want = [tuple(norm(x) for x in r) for r in con.execute(f"SELECT {quoted} FROM ({sql})").fetchall()]
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference"
    idx = [cols.index(k) for k in keys] if keys else list(range(len(cols)))

    def key(r):
        return _sort_key([r[i] for i in idx] + list(r))

    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        assert _close(g, w), f"\nSpark:     {g}\nreference: {w}"
