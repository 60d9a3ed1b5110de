"""Typed literals that compare with input columns without casts, so that
comparisons still reach the Parquet scan as pushed filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_ntz(value: str | dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (local time, no zone) for ``value``."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value if " " in value or "T" in value else f"{value} 00:00:00"
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def date_lit(value: str | dt.date) -> Column:
    """A DATE literal."""
    text = value.isoformat() if isinstance(value, dt.date) else value
    return F.expr(f"DATE '{text}'")
