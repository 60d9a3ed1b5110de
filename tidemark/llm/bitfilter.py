"""A bit filter of fixed size: which values of a 64-bit column may be in a set.

The set is hashed into ``FILTER_BITS`` bits by Spark, so what reaches the
driver and the tasks never grows. A value of the set always passes; with a
large set more others pass too, which costs time in a later join and changes
no result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25


def bit_filter(values: DataFrame, column: str) -> np.ndarray:
    """The filter of the non-null values of a long column."""
    place = F.col(column).bitwiseAND(FILTER_BITS - 1) + 1
    marks = values.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("at"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect():
        bits[(row["at"] - 1) * 4096 : row["at"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def may_hold(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` pass."""
    spot = values & (FILTER_BITS - 1)
    return (bits[spot >> 3] >> (spot & 7).astype(np.uint8) & 1).astype(bool)
