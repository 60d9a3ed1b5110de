"""Additive Holt-Winters (level, trend and season) over many series.

The smoothing recursion of one series is inherently sequential, so each
series is handled by one Python task (``applyInPandas`` on the series key);
Spark spreads the series over the cluster. A monthly series has at most a few
hundred points, so a group is always small.

Fitting minimises the sum of squared one-step errors (SSE) over the three
smoothing parameters and the initial states. For fixed parameters the errors
are affine in the initial state vector, so the best initial states follow
from one linear least-squares solve; the parameters are then searched on a
grid (all grid points at once, vectorised) and refined by a shrinking
pattern search around the best grid points.

Forecasts and their intervals are column arithmetic on the model table and
run in the JVM.

Recursion, with m the period and e[t] = y[t] - fitted[t]::

    fitted[t] = l[t-1] + b[t-1] + s[t-m]
    l[t] = l[t-1] + b[t-1] + alpha e[t]
    b[t] = b[t-1] + beta e[t]
    s[t] = s[t-m] + gamma e[t]
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Z80 = 1.281552  # two-sided 80% normal quantile
Z95 = 1.959964  # two-sided 95% normal quantile
_EDGE = 1e-4  # keeps parameters strictly inside their bounds


# ------------------------------------------------------------------ numpy core


def simple_initial_states(y: np.ndarray, m: int) -> tuple[float, float, np.ndarray]:
    """Level = mean of the first cycle, trend = (mean of the second cycle -
    level) / m, seasons = first cycle - level (oldest first)."""
    l0 = float(np.mean(y[:m]))
    b0 = float((np.mean(y[m : 2 * m]) - l0) / m)
    return l0, b0, np.asarray(y[:m], dtype=float) - l0


@dataclass
class Recursion:
    fitted: np.ndarray
    resid: np.ndarray
    level: np.ndarray
    trend: np.ndarray
    season: np.ndarray
    final_level: float
    final_trend: float
    final_seasons: np.ndarray  # s[n-m+1..n], oldest first


def run_recursion(y: np.ndarray, m: int, alpha: float, beta: float, gamma: float, l0: float, b0: float, s0: np.ndarray) -> Recursion:
    """Run the smoothing equations from the given initial states."""
    n = len(y)
    seasons = list(np.asarray(s0, dtype=float))  # s[1-m..0], oldest first
    level, trend = float(l0), float(b0)
    out = np.empty((5, n))
    for t in range(n):
        s_old = seasons[t]
        fit = level + trend + s_old
        e = y[t] - fit
        level, trend = level + trend + alpha * e, trend + beta * e
        s_new = s_old + gamma * e
        seasons.append(s_new)
        out[:, t] = (fit, e, level, trend, s_new)
    return Recursion(out[0], out[1], out[2], out[3], out[4], level, trend, np.asarray(seasons[-m:]))


def _state_matrices(alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray, m: int):
    """Batched transition D = F - g w for the state [l, b, s(t-1) .. s(t-m)]."""
    p = m + 2
    G = alpha.shape[0]
    Fm = np.zeros((p, p))
    Fm[0, 0] = Fm[0, 1] = 1.0
    Fm[1, 1] = 1.0
    Fm[2, p - 1] = 1.0  # the new season starts from s(t-m)
    for i in range(3, p):
        Fm[i, i - 1] = 1.0  # the other seasons age by one
    w = np.zeros(p)
    w[0] = w[1] = w[p - 1] = 1.0
    g = np.zeros((G, p))
    g[:, 0], g[:, 1], g[:, 2] = alpha, beta, gamma
    D = Fm[None, :, :] - g[:, :, None] * w[None, None, :]
    return D, g, w


def _season_basis(m: int) -> np.ndarray:
    """Initial state x0 = C z: level, trend and m seasons summing to zero."""
    p = m + 2
    C = np.zeros((p, m + 1))
    C[0, 0] = C[1, 1] = 1.0
    for j in range(m - 1):
        C[2 + j, 2 + j] = 1.0
        C[p - 1, 2 + j] = -1.0
    return C


def profile_sse(y: np.ndarray, m: int, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray):
    """For each parameter triple, the SSE with the best initial states and
    those states (l0, b0, seasons oldest first).

    e = a - M x0 is affine in the initial state x0, with rows
    M[t] = w D^(t-1) and a[t] = y[t] - w c[t-1], c[t] = D c[t-1] + g y[t].
    """
    _, g, w = _state_matrices(alpha, beta, gamma, m)
    G, p = g.shape
    n = len(y)
    # D = F - g w' is a shift of the seasons plus a rank-one correction, so
    # row D and D c take O(p) per series and step instead of O(p^2).
    ab_g = g[:, :3]
    row = np.broadcast_to(w, (G, p)).copy()
    c = np.zeros((G, p))
    M = np.empty((G, n, p))
    a = np.empty((G, n))
    for t in range(n):
        M[:, t, :] = row
        wc = c[:, 0] + c[:, 1] + c[:, p - 1]
        a[:, t] = y[t] - wc
        rg = np.einsum("gi,gi->g", row[:, :3], ab_g)
        nr = np.empty_like(row)
        nr[:, 0] = row[:, 0] - rg
        nr[:, 1] = row[:, 0] + row[:, 1] - rg
        nr[:, 2 : p - 1] = row[:, 3:p]
        nr[:, p - 1] = row[:, 2] - rg
        row = nr
        nc = np.empty_like(c)
        nc[:, 0] = c[:, 0] + c[:, 1]
        nc[:, 1] = c[:, 1]
        nc[:, 2] = c[:, p - 1]
        nc[:, 3:] = c[:, 2 : p - 1]
        nc[:, :3] += ab_g * (y[t] - wc)[:, None]
        c = nc
    C = _season_basis(m)
    X = M @ C  # (G, n, m+1)
    Xt = np.swapaxes(X, 1, 2)
    XtX = Xt @ X
    Xta = (Xt @ a[..., None])[..., 0]
    ridge = 1e-9 * np.trace(XtX, axis1=1, axis2=2)[:, None, None] * np.eye(m + 1)[None]
    z = np.linalg.solve(XtX + ridge, Xta[..., None])[..., 0]
    resid = a - (X @ z[..., None])[..., 0]
    sse = np.einsum("gn,gn->g", resid, resid)
    x0 = z @ C.T  # (G, p): l0, b0, s(0), s(-1), ..., s(1-m)
    return sse, x0


def _params(u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map u in (0,1)^3 onto 0 < beta < alpha < 1, 0 < gamma < 1 - alpha."""
    u = np.clip(u, _EDGE, 1 - _EDGE)
    alpha = u[..., 0]
    return alpha, u[..., 1] * alpha, u[..., 2] * (1 - alpha)


def _zoom(objective, starts: np.ndarray, step: float, shrinks: int = 9, points: int = 5, shrink: float = 2.5) -> tuple[np.ndarray, float]:
    """Pattern search from each of ``starts`` (k, 3): evaluate a small grid
    around each current best point (all searches in one batch), move there,
    shrink the grid of a search that gains nothing more, and stop when every
    grid was shrunk ``shrinks`` times; return the best point of all searches."""
    offsets = np.linspace(-1.0, 1.0, points)
    cube = np.stack(np.meshgrid(offsets, offsets, offsets, indexing="ij"), -1).reshape(-1, 3)
    best_u = np.array(starts, dtype=float)
    best_v = objective(best_u).astype(float)
    k = len(best_u)
    idx = np.arange(k)
    least = step / shrink**shrinks
    steps = np.full(k, step)
    while (steps > least).any():
        cand = np.clip(best_u[:, None, :] + steps[:, None, None] * cube[None, :, :], _EDGE, 1 - _EDGE)
        vals = objective(cand.reshape(-1, 3)).reshape(k, -1)
        i = np.argmin(vals, axis=1)
        better = vals[idx, i] < best_v
        gains = vals[idx, i] < best_v * (1 - 1e-5)
        best_u[better] = cand[idx, i][better]
        best_v[better] = vals[idx, i][better]
        steps[~gains] /= shrink
    j = int(np.argmin(best_v))
    return best_u[j], float(best_v[j])


@dataclass
class Fit:
    alpha: float
    beta: float
    gamma: float
    l0: float
    b0: float
    s0: np.ndarray  # oldest first, sums to zero
    sse: float


GRID_CHUNK = 2048  # parameter triples evaluated in one batch


def fit_additive(y: np.ndarray, m: int, grid: int = 12, polish: int = 3) -> Fit:
    """Least-squares fit of the smoothing parameters and initial states."""
    y = np.asarray(y, dtype=float)
    ticks = np.concatenate([[0.002], (np.arange(grid) + 0.5) / grid, [0.998]])
    U = np.stack(np.meshgrid(ticks, ticks, ticks, indexing="ij"), -1).reshape(-1, 3)
    best_sse = np.full(len(U), np.inf)
    for lo in range(0, len(U), GRID_CHUNK):
        chunk = U[lo : lo + GRID_CHUNK]
        a, b, g = _params(chunk)
        best_sse[lo : lo + GRID_CHUNK], _ = profile_sse(y, m, a, b, g)

    def objective(u: np.ndarray) -> np.ndarray:
        a, b, g = _params(u)
        sse, _ = profile_sse(y, m, a, b, g)
        return np.where(np.isfinite(sse), sse, np.inf)

    u, _ = _zoom(objective, U[np.argsort(best_sse)[:polish]], step=1.0 / grid)
    a, b, g = _params(u[None, :])
    sse, x0 = profile_sse(y, m, a, b, g)
    seasons_newest_first = x0[0, 2:]
    return Fit(float(a[0]), float(b[0]), float(g[0]), float(x0[0, 0]), float(x0[0, 1]), seasons_newest_first[::-1].copy(), float(sse[0]))


# ------------------------------------------------------------- Spark operators

STATE_SCHEMA = "t int, y double, fitted double, resid double, level double, trend double, season double"


def fixed_states(
    series: DataFrame,
    keys: Sequence[str],
    alpha: float,
    beta: float,
    gamma: float,
    m: int = 12,
    y: str = "y",
    month: str = "month",
    min_length: int = 24,
) -> DataFrame:
    """Per-month states of the recursion with given parameters and simple
    initial states, for every series with at least ``min_length`` months.

    Columns: keys..., month, t, y, fitted, resid, level, trend, season.
    """
    key_fields = [series.schema[k] for k in keys]
    schema = T.StructType(
        [*key_fields, T.StructField(month, T.DateType())]
        + [T.StructField(c.split()[0], T.IntegerType() if c.endswith("int") else T.DoubleType()) for c in STATE_SCHEMA.split(", ")]
    )

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(month)
        values = pdf[y].to_numpy(dtype=float)
        if len(values) < max(min_length, 2 * m):
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        l0, b0, s0 = simple_initial_states(values, m)
        r = run_recursion(values, m, alpha, beta, gamma, l0, b0, s0)
        out = pdf[[*keys, month]].copy()
        out["t"] = np.arange(1, len(values) + 1, dtype="int32")
        out["y"] = values
        out["fitted"], out["resid"] = r.fitted, r.resid
        out["level"], out["trend"], out["season"] = r.level, r.trend, r.season
        return out

    return _grouped(series.select(*keys, month, F.col(y).cast("double").alias(y)), keys, per_series, schema)


MODEL_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("last_month", T.DateType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("l0", T.DoubleType()),
    T.StructField("b0", T.DoubleType()),
    T.StructField("s0", T.ArrayType(T.DoubleType())),
    T.StructField("sse", T.DoubleType()),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("aicc", T.DoubleType()),
    T.StructField("bic", T.DoubleType()),
    T.StructField("level", T.DoubleType()),
    T.StructField("trend", T.DoubleType()),
    T.StructField("seasons", T.ArrayType(T.DoubleType())),
    T.StructField("fitted", T.ArrayType(T.DoubleType())),
    T.StructField("actual", T.ArrayType(T.DoubleType())),
]


def fit_models(
    series: DataFrame,
    keys: Sequence[str],
    m: int = 12,
    y: str = "y",
    month: str = "month",
    min_length: int = 24,
    fixed: tuple[float, float, float] | None = None,
    variance_df: int | None = None,
) -> DataFrame:
    """One model row per series: status, parameters, initial states, SSE,
    error variance, information criteria, final states and the fitted
    values in time order.

    ``fixed`` gives (alpha, beta, gamma) and simple initial states instead of
    estimating them. sigma2 = SSE / (n - variance_df); ``variance_df``
    defaults to the number of estimated values (m + 4) for a fit and 0 for
    fixed parameters. Too short series get status 'too_short', constant
    series 'constant', both with NULL numbers.
    """
    schema = T.StructType([*[series.schema[k] for k in keys], *MODEL_FIELDS])
    names = [f.name for f in schema.fields]
    k_params = m + 5  # smoothing parameters, initial states (m - 1 free seasons) and the variance
    vdf = variance_df if variance_df is not None else (0 if fixed else m + 4)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(month)
        values = pdf[y].to_numpy(dtype=float)
        n = len(values)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update({c: None for c in names if c not in row})
        row["n"] = n
        row["last_month"] = pdf[month].iloc[-1]
        if n < max(min_length, 2 * m) or n - vdf <= 0:
            row["status"] = "too_short"
            return pd.DataFrame([row], columns=names)
        if not fixed and np.all(values == values[0]):
            row["status"] = "constant"
            return pd.DataFrame([row], columns=names)
        if fixed:
            a, b, g = fixed
            l0, b0, s0 = simple_initial_states(values, m)
        else:
            f = fit_additive(values, m)
            a, b, g, l0, b0, s0 = f.alpha, f.beta, f.gamma, f.l0, f.b0, f.s0
        r = run_recursion(values, m, a, b, g, l0, b0, s0)
        sse = float(np.sum(r.resid**2))
        aic = n * np.log(sse) + 2 * k_params if sse > 0 else None
        row.update(
            status="ok",
            alpha=a,
            beta=b,
            gamma=g,
            l0=l0,
            b0=b0,
            s0=list(map(float, s0)),
            sse=sse,
            sigma2=sse / (n - vdf),
            aic=aic,
            aicc=None if aic is None or n - k_params - 1 <= 0 else aic + 2 * k_params * (k_params + 1) / (n - k_params - 1),
            bic=None if aic is None else n * np.log(sse) + k_params * np.log(n),
            level=r.final_level,
            trend=r.final_trend,
            seasons=list(map(float, r.final_seasons)),
            fitted=list(map(float, r.fitted)),
            actual=list(map(float, values)),
        )
        return pd.DataFrame([row], columns=names)

    return _grouped(series.select(*keys, month, F.col(y).cast("double").alias(y)), keys, per_series, schema)


def _grouped(df: DataFrame, keys: Sequence[str], fn, schema: T.StructType) -> DataFrame:
    """Shuffle whole series to tasks and run ``fn`` on each.

    An explicit repartition on the keys spreads series over as many tasks as
    the cluster has cores; adaptive execution would otherwise pack many
    small (but CPU-heavy) groups into one task.
    """
    parts = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parts, *keys).groupBy(*keys).applyInPandas(fn, schema)


def _variance_multiplier(h: Column, alpha: Column, beta: Column, gamma: Column, m: int) -> Column:
    """1 + sum_{j=1}^{h-1} (alpha + j beta + gamma [j mod m = 0])^2."""
    js = F.sequence(F.lit(1), F.greatest(h - F.lit(1), F.lit(1)))
    total = F.aggregate(
        js,
        F.lit(0.0),
        lambda acc, j: acc
        + F.pow(alpha + j * beta + F.when(j % F.lit(m) == 0, gamma).otherwise(F.lit(0.0)), F.lit(2.0)),
    )
    return F.lit(1.0) + F.when(h > 1, total).otherwise(F.lit(0.0))


def forecast(models: DataFrame, keys: Sequence[str], horizon: int = 12, m: int = 12, month: str = "month") -> DataFrame:
    """h = 1..horizon forecasts with 80% and 95% intervals from the model table.

    point = l[n] + h b[n] + s[n - m + 1 + (h - 1) mod m];
    var = sigma2 (1 + sum_{j<h} (alpha + j beta + gamma [j mod m = 0])^2).
    Series without a fit give one row per h with NULL numbers.
    """
    rows = models.select(*keys, "status", "last_month", "alpha", "beta", "gamma", "sigma2", "level", "trend", "seasons",
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    h = F.col("h")
    season = F.element_at(F.col("seasons"), ((h - F.lit(1)) % F.lit(m)) + F.lit(1))
    point = F.col("level") + h * F.col("trend") + season
    sd = F.sqrt(F.col("sigma2") * _variance_multiplier(h, F.col("alpha"), F.col("beta"), F.col("gamma"), m))
    return rows.select(
        *keys,
        h.cast("int").alias("h"),
        F.add_months(F.col("last_month"), h).alias(month),
        "status",
        point.alias("point"),
        (point - F.lit(Z80) * sd).alias("lo80"),
        (point + F.lit(Z80) * sd).alias("hi80"),
        (point - F.lit(Z95) * sd).alias("lo95"),
        (point + F.lit(Z95) * sd).alias("hi95"),
    )


def fitted_rows(models: DataFrame, keys: Sequence[str], month: str = "month") -> DataFrame:
    """The model table's fitted values back as one row per (keys, month)."""
    n = F.size("fitted")
    return models.filter(F.col("status") == "ok").select(
        *keys,
        F.posexplode(F.arrays_zip(F.col("actual").alias("y"), F.col("fitted").alias("fitted"))).alias("_i", "_v"),
        "last_month",
        n.alias("_n"),
    ).select(
        *keys,
        F.add_months(F.col("last_month"), F.col("_i") - F.col("_n") + F.lit(1)).alias(month),
        (F.col("_i") + 1).cast("int").alias("t"),
        F.col("_v.y").alias("y"),
        F.col("_v.fitted").alias("fitted"),
    )
