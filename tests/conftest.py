"""Shared fixtures: one local Spark session, the table folders, and an SQL engine over them."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os
import tempfile

import pytest

from callscope.session import build_session, checkpoint_dir

TABLES = ("calls", "recordings", "agents", "campaigns", "dispositions", "crm", "language_history", "merchant_history", "call_changes")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "callscope-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not checkpoint_dir(session):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="callscope-ckpt-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="callscope-test-")


def duck_over(folder: str):
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    return con


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(normalise(v) for v in r) for r in rows)


def assert_same_bag(spark_rows, sql_rows, label=""):
    a, b = bag(spark_rows), bag(sql_rows)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(f"{label}: {sum(a.values())} vs {sum(b.values())} rows; extra {extra}; missing {missing}")
