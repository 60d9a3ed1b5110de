"""Monthly series operators.

A series table has one row per (keys..., month). ``keys`` may be empty for a
single series. Windows here are partitioned by the series keys and ordered by
month, so each window task holds whole series of bounded length (months),
never detail rows. With no keys the table is one short series and a single
window partition is what it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_index(month: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    m = F.col(month) if isinstance(month, str) else month
    return (F.year(m) * F.lit(12) + F.month(m) - F.lit(1)).cast("int")


def _window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def calendar_lags(
    df: DataFrame,
    columns: Sequence[str],
    lags: Sequence[int],
    keys: Sequence[str] = (),
    month: str = "month",
    name: str = "lag{n}_{col}",
) -> DataFrame:
    """Add ``lag{n}_{col}``: the value ``n`` calendar months earlier, NULL
    when that month has no row (or a NULL value) in ``df``.

    Uses a RANGE frame on the month index, so a missing month is not skipped
    the way a row shift would skip it.
    """
    idx = "_month_idx"
    out = df.withColumn(idx, month_index(month))
    base = _window(keys).orderBy(idx)
    for col in columns:
        for n in lags:
            frame = base.rangeBetween(-n, -n)
            out = out.withColumn(name.format(n=n, col=col), F.first(F.col(col)).over(frame))
    return out.drop(idx)


def row_lag(df: DataFrame, column: str, n: int, alias: str, keys: Sequence[str] = (), month: str = "month") -> DataFrame:
    """Add the value ``n`` rows earlier within each series (a row shift)."""
    return df.withColumn(alias, F.lag(column, n).over(_window(keys).orderBy(month)))


def regularize(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    month: str = "month",
    fill: int | float = 0,
) -> DataFrame:
    """Put each series on a gap-free monthly calendar from its first to its
    last month.

    Months added get ``fill`` in ``values`` and ``filled = true``; ``t``
    numbers the months from 1. Keys compare NULL-safe, so a NULL key is a
    series of its own.
    """
    bounds = df.groupBy(*keys).agg(F.min(month).alias("_lo"), F.max(month).alias("_hi"))
    calendar = bounds.select(
        *keys,
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 MONTH"))).alias(month),
        F.col("_lo"),
    )
    # The observed side is renamed so the self-join resolves unambiguously.
    right = df.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        F.col(month).alias("_r_month"),
        *[F.col(v).alias(f"_r_{v}") for v in values],
        F.lit(True).alias("_seen"),
    )
    cond = F.col(month) == F.col("_r_month")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    joined = calendar.join(right, cond, "left")
    return joined.select(
        *keys,
        month,
        (month_index(F.col(month)) - month_index(F.col("_lo")) + F.lit(1)).cast("int").alias("t"),
        *[F.coalesce(F.col(f"_r_{v}"), F.lit(fill)).cast(df.schema[v].dataType).alias(v) for v in values],
        F.col("_seen").isNull().alias("filled"),
    )


def holdout_split(
    df: DataFrame,
    keys: Sequence[str],
    holdout: int,
    month: str = "month",
    split: str = "split",
) -> DataFrame:
    """Label the last ``holdout`` months of each series 'test', the rest 'train'."""
    rank = F.row_number().over(_window(keys).orderBy(F.col(month).desc()))
    return df.withColumn(split, F.when(rank <= holdout, F.lit("test")).otherwise(F.lit("train")))


def slice_months(df: DataFrame, first: str, last: str, month: str = "month") -> DataFrame:
    """Rows with ``first <= month <= last`` (both inclusive)."""
    return df.filter(F.col(month).between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))


def month_sequence(first: Column, count: int, start_h: int = 1) -> Column:
    """Array of ``count`` structs (h, month) from ``first`` on."""
    return F.transform(
        F.sequence(F.lit(start_h), F.lit(start_h + count - 1)),
        lambda h: F.struct(h.alias("h"), F.add_months(first, h - F.lit(start_h)).alias("month")),
    )
