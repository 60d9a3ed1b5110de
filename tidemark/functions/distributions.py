"""Distribution tails that Spark has no built-in function for.

``chi2_sf`` is the upper tail of the chi-squared distribution, computed from
the regularized incomplete gamma function (series expansion below ``a + 1``,
continued fraction above). It runs inside an Arrow-batched pandas UDF, one
value per tested series.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-15
_TINY = 1e-300


def _upper_gamma_q(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x)."""
    if x < 0 or a <= 0:
        return float("nan")
    if x == 0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10_000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    b = x + 1 - a
    c = 1 / _TINY
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < _EPS:
            break
    return math.exp(log_front) * h


def chi2_sf(q: float, df: float) -> float:
    """P(X > q) for X chi-squared with ``df`` degrees of freedom."""
    if q is None or df is None or (isinstance(q, float) and math.isnan(q)) or df <= 0:
        return float("nan")
    return _upper_gamma_q(df / 2.0, q / 2.0)


@F.pandas_udf(T.DoubleType())
def chi2_sf_udf(q: pd.Series, df: pd.Series) -> pd.Series:
    out = [
        None if (pd.isna(a) or pd.isna(b)) else chi2_sf(float(a), float(b))
        for a, b in zip(q.to_numpy(), df.to_numpy())
    ]
    return pd.Series(out, dtype="float64")
