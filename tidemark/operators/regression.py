"""Regression of a monthly series on covariates, with white-noise or
stationary AR(p) errors, fitted for many series in parallel.

    y[t] = intercept + x[t] . b + u[t],   u[t] = phi_1 u[t-1] + ... + phi_p u[t-p] + e[t]

Estimates maximise the exact Gaussian likelihood. The AR part is
parametrised by its partial autocorrelations (each in (-1, 1) through tanh),
which keeps every candidate stationary; the Durbin-Levinson recursion turns
them into the one-step prediction coefficients and prediction variances of
each time step, so the exact likelihood is a weighted least-squares problem
in (intercept, b) for fixed phi. The intercept, b and the innovation variance
are concentrated out, and phi is found by Nelder-Mead with restarts. With
p = 0 this is ordinary least squares.

Each series is fitted by one Python task (``applyInPandas`` on the series
key); its rows are the months of one series, a bounded group. The task also
predicts the series' test rows (observed covariates, errors forecast from the
end of training), so a model, its residuals and its forecasts come from one
pass, in one model row per series holding arrays in month order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Z80 = 1.281552
Z95 = 1.959964


# ------------------------------------------------------------------ numpy core


def levinson_from_pacf(pacf: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Prediction coefficients of orders 0..p and prediction variances.

    For a unit-innovation AR process with partial autocorrelations ``pacf``,
    returns coefficient vectors c[k] (predicting from k predecessors) and
    variances v[k] of the k-predecessor prediction error; v[p] = 1.
    """
    p = len(pacf)
    coefs = [np.zeros(0)]
    for k in range(1, p + 1):
        prev = coefs[-1]
        r = pacf[k - 1]
        cur = np.empty(k)
        cur[: k - 1] = prev - r * prev[::-1]
        cur[k - 1] = r
        coefs.append(cur)
    # v[k] = prod_{j > k} 1 / (1 - r_j^2), so v[p] = 1 (the innovation variance).
    v = np.ones(p + 1)
    for k in range(p - 1, -1, -1):
        v[k] = v[k + 1] / (1 - pacf[k] ** 2)
    return coefs, v


def whiten(z: np.ndarray, coefs: list[np.ndarray], v: np.ndarray) -> np.ndarray:
    """One-step prediction errors of each column of ``z`` (rows in time
    order), scaled to unit variance."""
    p = len(coefs) - 1
    n = z.shape[0]
    out = np.empty_like(z, dtype=float)
    for t in range(n):
        k = min(t, p)
        pred = coefs[k] @ z[t - 1 :: -1][:k] if k else 0.0
        out[t] = (z[t] - pred) / np.sqrt(v[k])
    return out


@dataclass
class RegressionFit:
    beta: np.ndarray  # intercept first
    phi: np.ndarray
    sigma2: float
    loglik: float
    innovations: np.ndarray  # one-step prediction errors, unscaled
    fitted: np.ndarray  # y - innovations


def _profile(y: np.ndarray, X: np.ndarray, pacf: np.ndarray):
    coefs, v = levinson_from_pacf(pacf)
    Z = whiten(np.column_stack([y, X]), coefs, v)
    yw, Xw = Z[:, 0], Z[:, 1:]
    beta, *_ = np.linalg.lstsq(Xw, yw, rcond=None)
    rss = float(np.sum((yw - Xw @ beta) ** 2))
    n = len(y)
    sigma2 = rss / n
    loglik = -0.5 * n * (np.log(2 * np.pi * sigma2) + 1) - 0.5 * float(np.sum(np.log(v[np.minimum(np.arange(n), len(pacf))])))
    return loglik, beta, sigma2, coefs, v


def _nelder_mead(f, x0: np.ndarray, step: float = 0.3, iters: int = 2000, tol: float = 1e-12):
    d = len(x0)
    pts = [x0.copy()] + [x0 + step * np.eye(d)[i] for i in range(d)]
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (1 + abs(vals[0])):
            break
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2 * (centroid - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (q - pts[0]) for q in pts[1:]]
                vals = [vals[0]] + [f(q) for q in pts[1:]]
    i = int(np.argmin(vals))
    return pts[i], vals[i]


def sample_pacf(u: np.ndarray, p: int) -> np.ndarray:
    """Sample partial autocorrelations 1..p (Durbin-Levinson on the ACF)."""
    u = u - u.mean()
    den = float(u @ u)
    if den == 0 or p == 0:
        return np.zeros(p)
    r = np.array([float(u[k:] @ u[: len(u) - k]) / den for k in range(p + 1)])
    pacf = np.zeros(p)
    phi = np.zeros(0)
    var = r[0]
    for k in range(1, p + 1):
        num = r[k] - (phi @ r[k - 1 : 0 : -1] if k > 1 else 0.0)
        a = num / var if var > 0 else 0.0
        a = float(np.clip(a, -0.95, 0.95))
        phi = np.concatenate([phi - a * phi[::-1], [a]])
        var *= 1 - a * a
        pacf[k - 1] = a
    return pacf


def fit_regression(y: np.ndarray, X: np.ndarray, p: int) -> RegressionFit:
    """Exact maximum-likelihood regression with AR(p) errors. ``X`` holds
    the covariates without the intercept column."""
    n = len(y)
    Xi = np.column_stack([np.ones(n), X]) if X.size else np.ones((n, 1))
    if p == 0:
        pacf = np.zeros(0)
    else:
        ols, *_ = np.linalg.lstsq(Xi, y, rcond=None)
        start = np.arctanh(sample_pacf(y - Xi @ ols, p))

        def neg(theta: np.ndarray) -> float:
            ll = _profile(y, Xi, np.tanh(theta))[0]
            return -ll if np.isfinite(ll) else np.inf

        best_x, best_v = np.zeros(p), np.inf  # stays for a perfect fit, whose likelihood has no maximum
        for x0 in (start, np.zeros(p)):
            x, v = _nelder_mead(neg, x0)
            # Restart from the optimum until it stops improving.
            for _ in range(10):
                x2, v2 = _nelder_mead(neg, x, step=0.1)
                if v2 >= v - 1e-9:
                    break
                x, v = x2, v2
            if v < best_v:
                best_x, best_v = x, v
        pacf = np.tanh(best_x)
    loglik, beta, sigma2, coefs, vv = _profile(y, Xi, pacf)
    u = y - Xi @ beta
    innov = whiten(u[:, None], coefs, np.ones_like(vv))[:, 0]
    phi = coefs[-1] if p else np.zeros(0)
    return RegressionFit(beta, phi, sigma2, loglik, innov, y - innov)


def forecast_errors(u: np.ndarray, phi: np.ndarray, h: int) -> tuple[np.ndarray, np.ndarray]:
    """AR forecasts of the error h = 1..h steps past the end of ``u`` and the
    psi-weight variance factors sum_{j<h} psi_j^2."""
    p = len(phi)
    hist = list(u[-p:]) if p else []
    preds = []
    for _ in range(h):
        nxt = float(np.dot(phi, hist[::-1][:p])) if p else 0.0
        preds.append(nxt)
        hist.append(nxt)
    psi = [1.0]
    for j in range(1, h):
        psi.append(sum(phi[i - 1] * psi[j - i] for i in range(1, min(j, p) + 1)))
    return np.array(preds), np.cumsum(np.square(psi))


# ------------------------------------------------------------- Spark operator

MODEL_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("estimates", T.ArrayType(T.DoubleType())),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("loglik", T.DoubleType()),
    T.StructField("train_months", T.ArrayType(T.DateType())),
    T.StructField("train_y", T.ArrayType(T.DoubleType())),
    T.StructField("fitted", T.ArrayType(T.DoubleType())),
    T.StructField("resid", T.ArrayType(T.DoubleType())),
    T.StructField("test_months", T.ArrayType(T.DateType())),
    T.StructField("test_y", T.ArrayType(T.DoubleType())),
    T.StructField("point", T.ArrayType(T.DoubleType())),
    T.StructField("var", T.ArrayType(T.DoubleType())),
]


def fit_regressions(
    df: DataFrame,
    keys: Sequence[str],
    y: str,
    covariates: Sequence[str],
    ar_order: int = 0,
    month: str = "month",
    split: str = "split",
    min_rows: int | None = None,
) -> DataFrame:
    """One model row per series, fitted on its 'train' rows and predicting
    its 'test' rows.

    Covariates constant over a series' training rows are dropped for that
    series. ``terms``/``estimates`` list 'intercept', the kept covariates and
    'ar1'..'arp'. A series with fewer training rows than ``min_rows``
    (default: kept terms + 1) gets status 'too_short' and NULL numbers.
    """
    schema = T.StructType([*[df.schema[k] for k in keys], *MODEL_FIELDS])
    names = [f.name for f in schema.fields]
    cols = list(covariates)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(month)
        train = pdf[pdf[split] == "train"]
        test = pdf[pdf[split] == "test"]
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update({c: None for c in names if c not in row})
        yt = train[y].to_numpy(dtype=float)
        n = len(yt)
        row["n"] = n
        Xall = train[cols].to_numpy(dtype=float) if cols else np.zeros((n, 0))
        keep = [i for i, c in enumerate(cols) if n > 0 and np.ptp(Xall[:, i]) > 0]
        kept = [cols[i] for i in keep]
        need = min_rows if min_rows is not None else len(kept) + 2
        if n < need or n <= ar_order + len(kept) + 1:
            row["status"] = "too_short"
            return pd.DataFrame([row], columns=names)
        X = Xall[:, keep]
        fit = fit_regression(yt, X, ar_order)
        Xtest = test[kept].to_numpy(dtype=float) if kept else np.zeros((len(test), 0))
        mean_test = fit.beta[0] + (Xtest @ fit.beta[1:] if kept else 0.0)
        u = yt - (fit.beta[0] + (X @ fit.beta[1:] if kept else 0.0))
        err, psi2 = forecast_errors(u, fit.phi, len(test))
        row.update(
            status="ok",
            terms=["intercept", *kept, *[f"ar{i + 1}" for i in range(ar_order)]],
            estimates=[*map(float, fit.beta), *map(float, fit.phi)],
            sigma2=fit.sigma2,
            loglik=fit.loglik,
            train_months=list(train[month]),
            train_y=list(map(float, yt)),
            fitted=list(map(float, fit.fitted)),
            resid=list(map(float, fit.innovations)),
            test_months=list(test[month]),
            test_y=list(map(float, test[y].to_numpy(dtype=float))),
            point=list(map(float, np.asarray(mean_test) + err)),
            var=list(map(float, fit.sigma2 * psi2)),
        )
        return pd.DataFrame([row], columns=names)

    source = df.select(*keys, month, split, F.col(y).cast("double").alias(y), *[F.col(c).cast("double").alias(c) for c in cols])
    parts = df.sparkSession.sparkContext.defaultParallelism
    return source.repartition(parts, *keys).groupBy(*keys).applyInPandas(per_series, schema)


def estimates(models: DataFrame, keys: Sequence[str], with_variance: bool = True, with_loglik: bool = True) -> DataFrame:
    """(keys..., term, estimate): coefficients, then sigma2 and loglik."""
    ok = models.filter(F.col("status") == "ok")
    extra_t = ([F.lit("sigma2")] if with_variance else []) + ([F.lit("loglik")] if with_loglik else [])
    extra_v = ([F.col("sigma2")] if with_variance else []) + ([F.col("loglik")] if with_loglik else [])
    terms = F.concat(F.col("terms"), F.array(*extra_t)) if extra_t else F.col("terms")
    vals = F.concat(F.col("estimates"), F.array(*extra_v)) if extra_v else F.col("estimates")
    zipped = F.arrays_zip(terms.alias("term"), vals.alias("estimate"))
    return ok.select(*keys, "n", F.inline(zipped))


def residual_rows(models: DataFrame, keys: Sequence[str], month: str = "month") -> DataFrame:
    """(keys..., month, y, fitted, resid) for the training months."""
    z = F.arrays_zip(
        F.col("train_months").alias(month), F.col("train_y").alias("y"), F.col("fitted").alias("fitted"), F.col("resid").alias("resid")
    )
    return models.filter(F.col("status") == "ok").select(*keys, F.inline(z))


def forecast_rows(models: DataFrame, keys: Sequence[str], month: str = "month") -> DataFrame:
    """(keys..., month, h, point, lo80, hi80, lo95, hi95, actual) for the test rows."""
    z = F.arrays_zip(F.col("test_months").alias(month), F.col("point").alias("point"), F.col("var").alias("var"), F.col("test_y").alias("actual"))
    rows = models.filter(F.col("status") == "ok").select(*keys, F.posexplode(z).alias("_i", "_z"))
    sd = F.sqrt(F.col("_z.var"))
    p = F.col("_z.point")
    return rows.select(
        *keys,
        F.col(f"_z.{month}").alias(month),
        (F.col("_i") + 1).cast("int").alias("h"),
        p.alias("point"),
        (p - F.lit(Z80) * sd).alias("lo80"),
        (p + F.lit(Z80) * sd).alias("hi80"),
        (p - F.lit(Z95) * sd).alias("lo95"),
        (p + F.lit(Z95) * sd).alias("hi95"),
        F.col("_z.actual").cast("bigint").alias("actual"),
    )
