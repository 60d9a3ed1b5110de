"""Versioned rows: keep the latest version of each key, rank versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the ``columns`` of its row with the highest ``order``.

    Runs as a hash aggregate with ``max_by``, so each task first reduces its
    own rows (map-side) and only one candidate per key and task is shuffled;
    no sort of all versions is needed. Rows tied on ``order`` must be exact
    copies for the choice to be deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in columns if c not in keys]
    if order not in payload:
        payload = [order, *payload]
    return df.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in payload])


def rank_versions(df: DataFrame, key: str, order: str, name: str = "ranking") -> DataFrame:
    """Number the rows of each ``key`` 1, 2, ... from the highest ``order`` down."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn(name, F.row_number().over(w))


def duplicate_report(df: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row, with the number of copies and whether
    all copies are equal in every column (NULL equal to NULL)."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(row).alias("_variants"))
        .filter(F.col("copies") > 1)
        .select(key, "copies", (F.col("_variants") == 1).alias("identical"))
    )
