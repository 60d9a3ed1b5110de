"""Sine and cosine regressors for a seasonal period."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def harmonic_names(pairs: int, period: int = 12) -> list[str]:
    """Names of the columns ``harmonic_terms`` makes, in the same order."""
    return [f"{f}{k}_{period}" for k in range(1, pairs + 1) for f in ("sin", "cos") if f == "cos" or 2 * k != period]


def harmonic_terms(t: Column | str, pairs: int, period: int = 12) -> list[Column]:
    """sin(2 pi k t / period) and cos(2 pi k t / period) for k = 1..pairs.

    ``t`` is the position of the month in one continuous index over training
    and future months, so future terms keep the phase of the training terms.
    Pairs whose sine vanishes at every integer t (k = period / 2) keep only
    the cosine.
    """
    tc = F.col(t) if isinstance(t, str) else t
    out = []
    for k in range(1, pairs + 1):
        angle = F.lit(2.0 * math.pi * k / period) * tc.cast("double")
        if 2 * k != period:
            out.append(F.sin(angle).alias(f"sin{k}_{period}"))
        out.append(F.cos(angle).alias(f"cos{k}_{period}"))
    return out
