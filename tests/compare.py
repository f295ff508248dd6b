"""Order-insensitive comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["dw_transactions", "dw_wallets", "raw_transactions", "raw_wallets", "explorer_responses",
          "wallet_requests", "sync_marks", "monitor_history"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()], list(df.columns)


def rows_of_sql(con, sql):
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return [tuple(norm(x) for x in r) for r in rel.fetchall()], cols


def _key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _same(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9)
    return x == y


def assert_same(spark_rows, sql_rows):
    """Equal rows in any order; doubles equal to 7 significant digits."""
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} sql {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_same(u, v) for u, v in zip(x, y)), f"first difference:\n spark {x}\n sql   {y}"
