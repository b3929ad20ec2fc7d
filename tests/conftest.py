"""Shared fixtures: one local Spark session, the test tables, DuckDB oracles.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events",
          "account_updates"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual_rows, expected_rows, columns=None, limit=5):
    a, e = normalize(actual_rows), normalize(expected_rows)
    if a == e:
        return
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    raise AssertionError(
        f"rows differ: {sum(a.values())} actual vs {sum(e.values())} expected\n"
        f"columns: {columns}\nexpected but missing: {missing}\nunexpected: {extra}")


def compare_with_sql(df, sql: str, folder: str):
    """Run ``sql`` on DuckDB over ``folder`` and compare with ``df`` as bags."""
    con = duck_for(folder)
    rel = con.sql(sql)
    exp_cols = rel.columns
    assert list(df.columns) == list(exp_cols), (list(df.columns), exp_cols)
    expected = rel.fetchall()
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, exp_cols)
