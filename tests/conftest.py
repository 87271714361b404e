"""Shared fixtures: one local Spark session, the test-table folders, and a
comparison of a Spark result with DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import tempfile

import duckdb
import pytest

from seatflow.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.001") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="seatflow-test-ckpt-")
    session = build_session(master="local[4]", shuffle_partitions=8, checkpoint_dir=checkpoints)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def canonical(v):
    if isinstance(v, dict):
        return tuple(canonical(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canonical(x) for x in v.asDict(recursive=True).values())
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v.to_integral() else str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("dec", str(decimal.Decimal(v).normalize()))
    return v


def _row_key(row):
    return tuple(repr(x) for x in row)


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def assert_matches_sql(df, sql: str, folder: str):
    """The Spark result equals the SQL result as a multiset of rows."""
    cols, expected = duckdb_rows(sql, folder)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    actual = [tuple(r) for r in df.collect()]
    exp = sorted((tuple(canonical(x) for x in r) for r in expected), key=_row_key)
    act = sorted((tuple(canonical(x) for x in r) for r in actual), key=_row_key)
    if exp != act:
        missing = [r for r in exp if r not in act][:5]
        extra = [r for r in act if r not in exp][:5]
        raise AssertionError(f"{len(exp)} expected vs {len(act)} actual rows;\n"
                             f"missing {missing}\nextra {extra}")
