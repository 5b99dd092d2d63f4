"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the test tables (``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd``) comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest

from tillbook.session import build_session, shared_dir
from tillbook.sources.schemas import TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tillbook-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    if isinstance(value, float):
        return round(value, 9)
    return value


def normalize_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return normalize_rows(df.collect())


def duck_rows(con, sql):
    return normalize_rows(con.sql(sql).fetchall())


def assert_same_rows(df, con, sql):
    rel = con.sql(sql)
    assert df.columns == list(rel.columns), (df.columns, rel.columns)
    got, want = spark_rows(df), normalize_rows(rel.fetchall())
    assert len(got) == len(want), (len(got), len(want))
    mismatch = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatch, mismatch[:5]
