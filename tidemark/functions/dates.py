"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Microseconds of each part of an interval.
_MICROS = {"DAY": 86_400_000_000, "HOUR": 3_600_000_000, "MINUTE": 60_000_000, "SECOND": 1_000_000}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_floor(ts: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def quarter_start(d: Column | str) -> Column:
    """First day of the calendar quarter, as a DATE."""
    return F.trunc(F.to_date(_col(d)), "quarter")


def quarter_label(d: Column | str) -> Column:
    """Quarter named by its first month and year, e.g. ``'Apr 2019'``."""
    return F.date_format(quarter_start(d), "MMM yyyy")


def elapsed_days(start: Column | str, stop: Column | str) -> Column:
    """Signed fractional days from ``start`` to ``stop``, exact to the microsecond.

    Unlike ``datediff`` this keeps the time of day: 14 days and 12 hours is
    14.5, not 14. NULL when either end is NULL.
    """
    begin, end = (_col(x).cast("timestamp_ntz") for x in (start, stop))
    # Wall-clock times are subtracted as they are: no time zone, no daylight saving.
    gap = end - begin
    parts = [(F.extract(F.lit(unit), gap) * F.lit(size).cast("long")).cast("long") for unit, size in _MICROS.items()]
    return sum(parts[1:], parts[0]) / F.lit(float(_MICROS["DAY"]))
