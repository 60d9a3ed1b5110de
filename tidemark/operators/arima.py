"""Regression with seasonal ARIMA errors, with automatic order selection,
fitted for many series in parallel.

    y[t] = x[t] . b + u[t],   phi(B) PHI(B^m) (1-B)^d (1-B^m)^D u[t] = theta(B) THETA(B^m) e[t]

``x`` holds the covariates and, when a constant is fitted, a column of ones
(no differencing) or the time index (one difference, so the constant is a
drift). ``y`` and ``x`` are differenced alike and the differenced errors are
a stationary, invertible ARMA process.

Estimation maximises the exact Gaussian likelihood of the differenced data.
For given ARMA coefficients the autocovariances of the process are exact
(a small linear system, then the recursion), the covariance matrix of the n
differenced months is Toeplitz, and its Cholesky factor whitens ``y`` and
``x``: b and the innovation variance are then generalised least squares and
are concentrated out. The ARMA coefficients are parametrised by partial
autocorrelations through tanh, so every candidate is stationary and
invertible; Nelder-Mead searches that space.

Order selection follows the stepwise search of Hyndman and Khandakar
(2008): KPSS tests choose d, a seasonal-strength rule chooses D, and the
search moves from four start models to the neighbour with the lowest AICc
until none improves, rejecting fits with roots near the unit circle.
Seasonal strength comes from a classical moving-average decomposition.

Forecasts are the exact best linear predictions of the differenced errors
from the fitted covariances, integrated back to levels; their variance is
the exact prediction-error covariance carried through the integration, so
it ignores uncertainty in b and in future covariates.

Each series is one Python task (``applyInPandas`` on the series key) over a
bounded group: the months of one series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.regression import _nelder_mead, levinson_from_pacf

KPSS_CRITICAL_5PCT = 0.463  # KPSS level-stationarity test, 5% critical value
SEASONAL_STRENGTH_THRESHOLD = 0.64  # seasonal differencing when strength exceeds this
MIN_ROOT_MODULUS = 1.01  # fits with an AR or MA root inside this radius are rejected
MAX_MODELS = 94  # most models one stepwise search may fit
PACF_LIMIT = 1.0 - 1e-9  # largest partial autocorrelation magnitude
NM_ITERATIONS_PER_PARAMETER = 100  # simplex steps per ARMA parameter in one search
NM_RESTARTS = 2  # restarts from the best point while they still improve it
SERIES_PARTITIONS_PER_CORE = 4  # shuffle partitions per core for the per-series fits


@dataclass(frozen=True)
class Order:
    p: int
    d: int
    q: int
    P: int
    D: int
    Q: int
    constant: bool

    def label(self, m: int) -> str:
        base = f"ARIMA({self.p},{self.d},{self.q})"
        if self.P or self.D or self.Q:
            base += f"({self.P},{self.D},{self.Q})[{m}]"
        if self.constant:
            base += " with drift" if self.d + self.D == 1 else " with non-zero mean"
        return base

    @property
    def arma_count(self) -> int:
        return self.p + self.q + self.P + self.Q


# ------------------------------------------------------------------ numpy core


def _ar_from_pacf(r: np.ndarray) -> np.ndarray:
    return levinson_from_pacf(r)[0][-1] if len(r) else np.zeros(0)


def _seasonal_product(a: np.ndarray, s: np.ndarray, m: int, sign: float) -> np.ndarray:
    """Coefficients c[1..] of (1 + sign sum a_i B^i)(1 + sign sum s_j B^mj)
    = 1 + sign sum c_k B^k."""
    left = np.concatenate([[1.0], sign * a])
    right = np.zeros(m * len(s) + 1)
    right[0] = 1.0
    right[m :: m] = sign * s
    return sign * np.convolve(left, right)[1:]


def arma_coefficients(x: np.ndarray, o: Order, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Expanded AR coefficients phi (x[t] = sum phi_k x[t-k] + ...) and MA
    coefficients theta (... + e[t] + sum theta_k e[t-k]) from the unconstrained
    parameter vector, ordered ar, ma, sar, sma."""
    i = 0
    parts = []
    for k in (o.p, o.q, o.P, o.Q):
        # Keep partial autocorrelations strictly inside (-1, 1) where tanh saturates.
        parts.append(np.clip(np.tanh(x[i : i + k]), -PACF_LIMIT, PACF_LIMIT))
        i += k
    ar, ma, sar, sma = (_ar_from_pacf(r) for r in parts)
    # An MA polynomial 1 + sum theta B^k is invertible exactly when
    # 1 - sum (-theta) B^k is stationary, so MA terms are negated AR terms.
    phi = _seasonal_product(ar, sar, m, -1.0)
    theta = _seasonal_product(-ma, -sma, m, 1.0)
    return phi, theta


def arma_acvf(phi: np.ndarray, theta: np.ndarray, nlags: int) -> np.ndarray:
    """Exact autocovariances gamma(0..nlags-1) of a stationary ARMA process
    with unit innovation variance."""
    p, q = len(phi), len(theta)
    th = np.concatenate([[1.0], theta])
    psi = np.zeros(q + 1)
    psi[0] = 1.0
    for j in range(1, q + 1):
        k = min(j, p)
        psi[j] = th[j] + (float(phi[:k] @ psi[j - 1 :: -1][:k]) if k else 0.0)
    # rhs[k] = sum_{j=k..q} theta_j psi_{j-k}
    rhs = np.array([float(th[k:] @ psi[: q + 1 - k]) for k in range(q + 1)])
    size = max(nlags, p + 1, q + 1)
    g = np.zeros(size)
    if p == 0:
        g[: q + 1] = rhs
        return g[:nlags]
    # gamma(k) - sum_i phi_i gamma(|k - i|) = rhs(k) for k = 0..p
    A = np.eye(p + 1)
    rows = np.repeat(np.arange(p + 1), p)
    lags = np.abs(rows - np.tile(np.arange(1, p + 1), p + 1))
    np.add.at(A, (rows, lags), -np.tile(phi, p + 1))
    b = np.zeros(p + 1)
    b[: min(q, p) + 1] = rhs[: min(q, p) + 1]
    g[: p + 1] = np.linalg.solve(A, b)
    for k in range(p + 1, size):
        g[k] = float(phi @ g[k - 1 :: -1][:p]) + (rhs[k] if k <= q else 0.0)
    return g[:nlags]


def _toeplitz(g: np.ndarray, n: int) -> np.ndarray:
    idx = np.arange(n)
    return g[np.abs(idx[:, None] - idx[None, :])]


def difference_poly(d: int, D: int, m: int) -> np.ndarray:
    """Coefficients of (1-B)^d (1-B^m)^D, lowest power first."""
    poly = np.array([1.0])
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    season = np.zeros(m + 1)
    season[0], season[m] = 1.0, -1.0
    for _ in range(D):
        poly = np.convolve(poly, season)
    return poly


def apply_difference(z: np.ndarray, poly: np.ndarray) -> np.ndarray:
    """delta(B) z for the rows where all lags exist (rows in time order)."""
    k = len(poly) - 1
    n = z.shape[0]
    out = np.zeros((n - k,) + z.shape[1:])
    for j, c in enumerate(poly):
        out += c * z[k - j : n - j]
    return out


@dataclass
class ArimaFit:
    order: Order
    params: np.ndarray  # unconstrained ARMA parameters
    phi: np.ndarray
    theta: np.ndarray
    beta: np.ndarray  # on the level design
    sigma2: float
    loglik: float
    n_used: int  # differenced months
    npar: int
    aic: float
    aicc: float
    bic: float
    innovations: np.ndarray  # one per differenced month


def _profile(w: np.ndarray, Xw: np.ndarray, x: np.ndarray, o: Order, m: int):
    phi, theta = arma_coefficients(x, o, m)
    n = len(w)
    try:
        # So close to a unit root the autocovariances may have no solution.
        L = np.linalg.cholesky(_toeplitz(arma_acvf(phi, theta, n), n))
    except np.linalg.LinAlgError:
        return None
    Z = np.linalg.solve(L, np.column_stack([w, Xw]) if Xw.size else w[:, None])
    zw, zx = Z[:, 0], Z[:, 1:]
    if zx.shape[1]:
        beta, *_ = np.linalg.lstsq(zx, zw, rcond=None)
        r = zw - zx @ beta
    else:
        beta, r = np.zeros(0), zw
    sigma2 = float(r @ r) / n
    if not np.isfinite(sigma2) or sigma2 <= 0:
        return None
    logdet = float(np.sum(np.log(np.diag(L))))
    loglik = -0.5 * n * (np.log(2 * np.pi * sigma2) + 1) - logdet
    return loglik, beta, sigma2, phi, theta, L, r


def _min_root(coefs: np.ndarray, sign: float) -> float:
    """Smallest root modulus of 1 + sign sum c_k B^k (inf without roots)."""
    c = np.trim_zeros(np.asarray(coefs, dtype=float), "b")
    if not len(c):
        return np.inf
    poly = np.concatenate([[1.0], sign * c])
    roots = np.roots(poly[::-1])
    return float(np.min(np.abs(roots))) if len(roots) else np.inf


def level_design(X: np.ndarray, t: np.ndarray, o: Order) -> np.ndarray:
    """Covariates plus the constant column in levels: ones without
    differencing, the time index with one difference."""
    cols = [X] if X.size else []
    if o.constant:
        cols.append((np.ones_like(t) if o.d + o.D == 0 else t.astype(float))[:, None])
    return np.column_stack(cols) if cols else np.zeros((len(t), 0))


def fit_arima(y: np.ndarray, X: np.ndarray, o: Order, m: int, max_iter: int | None = None) -> ArimaFit | None:
    """Exact maximum-likelihood fit of one order; None when the model cannot
    be fitted or has a root near the unit circle."""
    n = len(y)
    t = np.arange(1, n + 1, dtype=float)
    Xl = level_design(X, t, o)
    poly = difference_poly(o.d, o.D, m)
    w = apply_difference(y, poly)
    Xw = apply_difference(Xl, poly) if Xl.size else np.zeros((len(w), 0))
    nw = len(w)
    npar = o.arma_count + Xl.shape[1] + 1
    if nw - npar - 1 <= 0 or nw < 3:
        return None
    k = o.arma_count
    if k:

        def neg(x: np.ndarray) -> float:
            r = _profile(w, Xw, x, o, m)
            return -r[0] if r is not None and np.isfinite(r[0]) else np.inf

        iters = max_iter or NM_ITERATIONS_PER_PARAMETER * k + 100
        x, v = _nelder_mead(neg, np.zeros(k), step=0.3, iters=iters, tol=1e-10)
        for _ in range(NM_RESTARTS):
            x2, v2 = _nelder_mead(neg, x, step=0.1, iters=iters, tol=1e-10)
            if v2 >= v - 1e-8:
                break
            x, v = x2, v2
        if not np.isfinite(v):
            return None
    else:
        x = np.zeros(0)
    res = _profile(w, Xw, x, o, m)
    if res is None:
        return None
    loglik, beta, sigma2, phi, theta, L, r = res
    if min(_min_root(phi, -1.0), _min_root(theta, 1.0)) < MIN_ROOT_MODULUS:
        return None
    # r = L^-1 (w - Xw b); scaling row t by L[t, t] gives the one-step
    # prediction error of month t.
    innovations = r * np.diag(L)
    aic = -2 * loglik + 2 * npar
    aicc = aic + 2 * npar * (npar + 1) / (nw - npar - 1)
    bic = -2 * loglik + npar * np.log(nw)
    return ArimaFit(o, x, phi, theta, beta, sigma2, loglik, nw, npar, aic, aicc, bic, innovations)


def forecast_arima(fit: ArimaFit, y: np.ndarray, X: np.ndarray, X_future: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Point forecasts and forecast-error variances for len(X_future) months
    after the end of ``y``."""
    o = fit.order
    n, h = len(y), len(X_future)
    if h == 0:
        return np.zeros(0), np.zeros(0)
    t = np.arange(1, n + h + 1, dtype=float)
    Xl = level_design(np.vstack([X, X_future]) if X.size else np.zeros((n + h, 0)), t, o)
    mean = Xl @ fit.beta if Xl.shape[1] else np.zeros(n + h)
    u = y - mean[:n]
    poly = difference_poly(o.d, o.D, m)
    w = apply_difference(u, poly)
    nw = len(w)
    G = _toeplitz(arma_acvf(fit.phi, fit.theta, nw + h), nw + h) * fit.sigma2
    Gnn, Gfn, Gff = G[:nw, :nw], G[nw:, :nw], G[nw:, nw:]
    A = np.linalg.solve(Gnn, Gfn.T).T
    w_hat = A @ w
    S = Gff - A @ Gfn.T
    k = len(poly) - 1
    u_all = np.concatenate([u, np.zeros(h)])
    for j in range(h):
        i = n + j
        u_all[i] = w_hat[j] - sum(poly[c] * u_all[i - c] for c in range(1, k + 1))
    # Errors of the integrated forecasts: e_u = C e_w with C the inverse of
    # the lower-triangular Toeplitz matrix of the differencing polynomial.
    Dm = np.zeros((h, h))
    for c in range(min(k + 1, h)):
        Dm += poly[c] * np.eye(h, k=-c)
    C = np.linalg.inv(Dm)
    var = np.diag(C @ S @ C.T)
    return mean[n:] + u_all[n:], np.maximum(var, 0.0)


def kpss_level(x: np.ndarray) -> float:
    """KPSS level-stationarity statistic with the short Bartlett window
    trunc(4 (n/100)^(1/4))."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(np.trunc(4 * (n / 100.0) ** 0.25))
    lrv = float(e @ e) / n
    for j in range(1, lags + 1):
        lrv += 2 * (1 - j / (lags + 1)) * float(e[j:] @ e[:-j]) / n
    return float(s @ s) / (n * n * lrv) if lrv > 0 else 0.0


def _is_constant(x: np.ndarray) -> bool:
    return len(x) == 0 or bool(np.ptp(x) == 0)


def choose_d(x: np.ndarray, max_d: int = 2) -> int:
    """Number of first differences: difference while the KPSS test rejects
    level stationarity at 5%."""
    d = 0
    if _is_constant(x):
        return 0
    while d < max_d and len(x) > 3 and kpss_level(x) > KPSS_CRITICAL_5PCT:
        x = np.diff(x)
        d += 1
        if _is_constant(x):
            break
    return d


def seasonal_strength(x: np.ndarray, m: int) -> float:
    """max(0, 1 - var(remainder) / var(season + remainder)) from a classical
    additive decomposition (centred 2 x m moving-average trend)."""
    n = len(x)
    if n < 2 * m or _is_constant(x):
        return 0.0
    if m % 2 == 0:
        wts = np.concatenate([[0.5], np.ones(m - 1), [0.5]]) / m
    else:
        wts = np.ones(m) / m
    half = len(wts) // 2
    trend = np.full(n, np.nan)
    trend[half : n - half] = np.convolve(x, wts, mode="valid")
    detr = x - trend
    pos = np.arange(n) % m
    idx = np.array([np.nanmean(detr[pos == j]) for j in range(m)])
    season = (idx - idx.mean())[pos]
    ok = ~np.isnan(trend)
    rem = detr[ok] - season[ok]
    sr = season[ok] + rem
    v = np.var(sr)
    return float(max(0.0, 1.0 - np.var(rem) / v)) if v > 0 else 0.0


def choose_D(x: np.ndarray, m: int) -> int:
    if m <= 1 or _is_constant(x):
        return 0
    return int(seasonal_strength(x, m) > SEASONAL_STRENGTH_THRESHOLD)


def _any_constant(X: np.ndarray, poly: np.ndarray) -> bool:
    if not X.size:
        return False
    dX = apply_difference(X, poly)
    return bool(np.any(np.ptp(dX, axis=0) < 1e-10 * (1.0 + np.abs(dX).max(axis=0))))


@dataclass
class Search:
    best: ArimaFit | None
    tried: int


def auto_arima(
    y: np.ndarray,
    X: np.ndarray,
    m: int,
    seasonal: bool = True,
    max_p: int = 5,
    max_q: int = 5,
    max_P: int = 2,
    max_Q: int = 2,
) -> Search:
    """Stepwise AICc search over orders for a regression with ARIMA errors."""
    n = len(y)
    if X.size:
        Xi = np.column_stack([np.ones(n), X])
        coef, *_ = np.linalg.lstsq(Xi, y, rcond=None)
        base = y - Xi @ coef
    else:
        base = y.astype(float)
    use_season = seasonal and m > 1 and n >= 2 * m
    D = choose_D(base, m) if use_season else 0
    # A difference that makes a covariate constant would remove it from the
    # model (seasonal differencing cancels yearly harmonics), so it is dropped.
    if D and _any_constant(X, difference_poly(0, D, m)):
        D -= 1
    dx = apply_difference(base, difference_poly(0, D, m)) if D else base
    d = choose_d(dx)
    while d and _any_constant(X, difference_poly(d, D, m)):
        d -= 1
    if not use_season:
        max_P = max_Q = 0
    constant = d + D <= 1
    cache: dict[Order, ArimaFit | None] = {}

    def score(o: Order) -> float:
        if o not in cache:
            cache[o] = fit_arima(y, X, o, m)
        f = cache[o]
        return f.aicc if f is not None else np.inf

    def legal(o: Order) -> bool:
        return 0 <= o.p <= max_p and 0 <= o.q <= max_q and 0 <= o.P <= max_P and 0 <= o.Q <= max_Q and (
            not o.constant or constant
        )

    starts = [
        Order(min(2, max_p), d, min(2, max_q), min(1, max_P), D, min(1, max_Q), constant),
        Order(0, d, 0, 0, D, 0, constant),
        Order(int(max_p > 0), d, 0, int(max_P > 0), D, 0, constant),
        Order(0, d, int(max_q > 0), 0, D, int(max_Q > 0), constant),
    ]
    if constant:
        starts.append(Order(0, d, 0, 0, D, 0, False))
    best, best_v = None, np.inf
    for o in starts:
        v = score(o)
        if v < best_v:
            best, best_v = o, v
    if best is None:
        return Search(None, len(cache))
    moves = [
        (0, 0, -1, 0), (0, 0, 0, -1), (0, 0, 1, 0), (0, 0, 0, 1),
        (0, 0, -1, -1), (0, 0, -1, 1), (0, 0, 1, -1), (0, 0, 1, 1),
        (-1, 0, 0, 0), (0, -1, 0, 0), (1, 0, 0, 0), (0, 1, 0, 0),
        (-1, -1, 0, 0), (-1, 1, 0, 0), (1, -1, 0, 0), (1, 1, 0, 0),
    ]  # changes to (p, q, P, Q) tried in turn from the current best
    improved = True
    while improved and len(cache) < MAX_MODELS:
        improved = False
        cands = [replace(best, p=best.p + a, q=best.q + b, P=best.P + c, Q=best.Q + e) for a, b, c, e in moves]
        cands.append(replace(best, constant=not best.constant))
        for o in cands:
            if not legal(o) or o in cache or len(cache) >= MAX_MODELS:
                continue
            v = score(o)
            if v < best_v:
                best, best_v = o, v
                improved = True
                break
    return Search(cache[best], len(cache))


# ------------------------------------------------------------- Spark operator

MODEL_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("q", T.IntegerType()),
    T.StructField("sp", T.IntegerType()),
    T.StructField("sd", T.IntegerType()),
    T.StructField("sq", T.IntegerType()),
    T.StructField("constant", T.BooleanType()),
    T.StructField("models_tried", T.IntegerType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("estimates", T.ArrayType(T.DoubleType())),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("loglik", T.DoubleType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("aicc", T.DoubleType()),
    T.StructField("bic", T.DoubleType()),
    T.StructField("train_months", T.ArrayType(T.DateType())),
    T.StructField("train_y", T.ArrayType(T.DoubleType())),
    T.StructField("fitted", T.ArrayType(T.DoubleType())),
    T.StructField("resid", T.ArrayType(T.DoubleType())),
    T.StructField("test_months", T.ArrayType(T.DateType())),
    T.StructField("test_y", T.ArrayType(T.DoubleType())),
    T.StructField("point", T.ArrayType(T.DoubleType())),
    T.StructField("var", T.ArrayType(T.DoubleType())),
]


def _arma_estimates(fit: ArimaFit, m: int) -> tuple[list[str], list[float]]:
    """Named coefficients in the usual sign convention: ar, ma, sar, sma."""
    o = fit.order
    names, vals = [], []
    i = 0
    for label, k, is_ma in (("ar", o.p, False), ("ma", o.q, True), ("sar", o.P, False), ("sma", o.Q, True)):
        coefs = _ar_from_pacf(np.clip(np.tanh(fit.params[i : i + k]), -PACF_LIMIT, PACF_LIMIT))
        i += k
        for j, c in enumerate(coefs):
            names.append(f"{label}{j + 1}")
            vals.append(float(-c if is_ma else c))
    return names, vals


def fit_auto_arimas(
    df: DataFrame,
    keys: Sequence[str],
    y: str,
    covariates: Sequence[str],
    period: int = 12,
    seasonal: bool = True,
    order: Order | None = None,
    month: str = "month",
    split: str = "split",
    min_rows: int = 12,
) -> DataFrame:
    """One model row per series: chosen (or given) order, estimates and
    information criteria from its 'train' rows, residuals of the differenced
    months, and forecasts of its other rows in month order, which follow the
    training months without gaps and carry the covariates' values.

    Covariates constant over a series' training rows are dropped for that
    series. A series with fewer than ``min_rows`` training rows gets status
    'too_short'; one where no order can be fitted gets 'no_fit'.
    """
    schema = T.StructType([*[df.schema[k] for k in keys], *MODEL_FIELDS])
    names = [f.name for f in schema.fields]
    cols = list(covariates)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(month)
        train = pdf[pdf[split] == "train"]
        future = pdf[pdf[split] != "train"]
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update({c: None for c in names if c not in row})
        yt = train[y].to_numpy(dtype=float)
        n = len(yt)
        row["n"] = n
        Xall = train[cols].to_numpy(dtype=float) if cols else np.zeros((n, 0))
        keep = [i for i, c in enumerate(cols) if n > 0 and np.ptp(Xall[:, i]) > 0]
        kept = [cols[i] for i in keep]
        if n < max(min_rows, len(kept) + 3):
            row["status"] = "too_short"
            return pd.DataFrame([row], columns=names)
        X = Xall[:, keep] if kept else np.zeros((n, 0))
        if order is None:
            search = auto_arima(yt, X, period, seasonal=seasonal)
            fit, tried = search.best, search.tried
        else:
            fit, tried = fit_arima(yt, X, order, period), 1
        if fit is None:
            row["status"] = "no_fit"
            row["models_tried"] = tried
            return pd.DataFrame([row], columns=names)
        o = fit.order
        Xf = future[kept].to_numpy(dtype=float) if kept else np.zeros((len(future), 0))
        point, var = forecast_arima(fit, yt, X, Xf, period)
        arma_names, arma_vals = _arma_estimates(fit, period)
        const = ["drift" if o.d + o.D == 1 else "intercept"] if o.constant else []
        skip = n - fit.n_used
        row.update(
            status="ok",
            model=o.label(period),
            p=o.p, d=o.d, q=o.q, sp=o.P, sd=o.D, sq=o.Q,
            constant=o.constant,
            models_tried=tried,
            terms=[*arma_names, *kept, *const],
            estimates=[*arma_vals, *map(float, fit.beta)],
            sigma2=fit.sigma2,
            loglik=fit.loglik,
            aic=float(fit.aic),
            aicc=float(fit.aicc),
            bic=float(fit.bic),
            train_months=list(train[month])[skip:],
            train_y=list(map(float, yt[skip:])),
            fitted=list(map(float, yt[skip:] - fit.innovations)),
            resid=list(map(float, fit.innovations)),
            test_months=list(future[month]),
            test_y=[None if pd.isna(v) else float(v) for v in future[y]],
            point=list(map(float, point)),
            var=list(map(float, var)),
        )
        return pd.DataFrame([row], columns=names)

    source = df.select(*keys, month, split, F.col(y).cast("double").alias(y), *[F.col(c).cast("double").alias(c) for c in cols])
    # Several partitions per core: one order search costs seconds, so a few
    # series hashed into the same task would otherwise hold up the stage.
    parts = SERIES_PARTITIONS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return source.repartition(parts, *keys).groupBy(*keys).applyInPandas(per_series, schema)
