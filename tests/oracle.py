"""Compare a Spark result with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "subscription_fact",
    "campaign_dim",
    "budget_dim",
    "paid_status",
    "discontinuations",
    "order_revenue",
    "outreach_events",
    "economic_indicators",
    "event_weights",
    "appeals",
    "indicator_releases",
    "planned_events",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _sorted(rows, digits: int):
    full = [tuple(_norm(v, 12) for v in r) for r in rows]
    return sorted(full, key=lambda r: repr(tuple(_norm(v, digits) for v in r)))


def rows_of_spark(df, digits: int = 4):
    return _sorted(df.collect(), digits)


def rows_of_sql(data_dir: str, sql: str, digits: int = 4):
    return _sorted(duck(data_dir).execute(sql).fetchall(), digits)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), f"{a} != {b}"


def assert_same(df, data_dir: str, sql: str, digits: int = 4):
    assert_same_rows(rows_of_spark(df, digits), rows_of_sql(data_dir, sql, digits))
