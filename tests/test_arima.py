"""Regression with ARIMA errors, automatic order selection, harmonic terms
and residual histograms, against independent formulas and brute force."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from tidemark.functions.harmonics import harmonic_names, harmonic_terms
from tidemark.operators import arima
from tidemark.operators import regression as reg
from tidemark.operators.stats import residual_histogram


def _psi_acvf(phi: np.ndarray, theta: np.ndarray, nlags: int, terms: int = 4000) -> np.ndarray:
    """Autocovariances from the MA(infinity) weights: sum_j psi_j psi_{j+k}."""
    psi = np.zeros(terms)
    psi[0] = 1.0
    for j in range(1, terms):
        acc = theta[j - 1] if j <= len(theta) else 0.0
        for i in range(1, min(j, len(phi)) + 1):
            acc += phi[i - 1] * psi[j - i]
        psi[j] = acc
    return np.array([psi[: terms - k] @ psi[k:] for k in range(nlags)])


def test_arma_autocovariances_match_psi_weights():
    for phi, theta in (
        (np.array([0.5]), np.array([])),
        (np.array([0.3, -0.2]), np.array([0.4])),
        (np.array([]), np.array([0.6, 0.2])),
        (np.array([0.7, 0.0, 0.0, -0.1]), np.array([-0.3, 0.1, 0.2])),
    ):
        got = arima.arma_acvf(phi, theta, 8)
        want = _psi_acvf(phi, theta, 8)
        assert np.allclose(got, want, atol=1e-9), (phi, theta)


def test_ar_errors_fit_equals_the_exact_ar_regression():
    rng = np.random.default_rng(3)
    n = 60
    X = rng.normal(size=(n, 2))
    u = np.zeros(n)
    e = rng.normal(size=n)
    for t in range(n):
        u[t] = (0.6 * u[t - 1] if t else 0.0) + e[t]
    y = 10 + X @ np.array([2.0, -1.0]) + u
    a = arima.fit_arima(y, X, arima.Order(2, 0, 0, 0, 0, 0, True), 12)
    r = reg.fit_regression(y, X, 2)
    assert math.isclose(a.loglik, r.loglik, rel_tol=1e-7)
    # arima keeps (covariates..., intercept); the regression (intercept, covariates...)
    assert np.allclose(a.beta, [r.beta[1], r.beta[2], r.beta[0]], atol=1e-4)
    assert np.allclose(a.phi, r.phi, atol=1e-4)


def test_random_walk_forecast_is_flat_with_linear_variance():
    rng = np.random.default_rng(5)
    y = np.cumsum(rng.normal(size=50)) + 20
    fit = arima.fit_arima(y, np.zeros((50, 0)), arima.Order(0, 1, 0, 0, 0, 0, False), 12)
    point, var = arima.forecast_arima(fit, y, np.zeros((50, 0)), np.zeros((6, 0)), 12)
    assert np.allclose(point, y[-1])
    assert np.allclose(var, fit.sigma2 * np.arange(1, 7))
    # sigma2 of a random walk is the mean squared first difference
    assert math.isclose(fit.sigma2, float(np.mean(np.diff(y) ** 2)), rel_tol=1e-9)


def test_order_search_on_known_processes():
    rng = np.random.default_rng(11)
    noise = 5 + rng.normal(size=80)
    s = arima.auto_arima(noise, np.zeros((80, 0)), 12)
    assert (s.best.order.p, s.best.order.d, s.best.order.q, s.best.order.D) == (0, 0, 0, 0)
    season = np.tile(10 * np.sin(np.arange(12) / 12 * 2 * np.pi), 7)
    walk = 50 + np.cumsum(rng.normal(size=84)) + season
    s2 = arima.auto_arima(walk, np.zeros((84, 0)), 12)
    assert s2.best.order.d + s2.best.order.D >= 1
    assert s2.tried <= arima.MAX_MODELS


def test_seasonal_difference_is_not_taken_when_it_cancels_harmonics():
    rng = np.random.default_rng(2)
    t = np.arange(1, 61)
    X = np.column_stack([np.sin(2 * np.pi * t / 12), np.cos(2 * np.pi * t / 12)])
    y = 30 + 15 * X[:, 0] + rng.normal(size=60)
    s = arima.auto_arima(y, X, 12)
    assert s.best.order.D == 0
    assert s.best.beta[0] > 10


def test_harmonic_terms_match_numpy(spark):
    df = spark.range(1, 25).select(F.col("id").cast("int").alias("t"))
    rows = df.select("t", *harmonic_terms("t", 2, 12)).orderBy("t").collect()
    assert harmonic_names(2, 12) == ["sin1_12", "cos1_12", "sin2_12", "cos2_12"]
    for r in rows:
        for k in (1, 2):
            assert math.isclose(r[f"sin{k}_12"], math.sin(2 * math.pi * k * r.t / 12), abs_tol=1e-12)
            assert math.isclose(r[f"cos{k}_12"], math.cos(2 * math.pi * k * r.t / 12), abs_tol=1e-12)
    # k = period / 2 keeps only the cosine, whose sine is zero at every t
    assert harmonic_names(6, 12)[-1] == "cos6_12" and "sin6_12" not in harmonic_names(6, 12)


def _fd_histogram(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(values)
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    h = 2 * (q3 - q1) if q3 > q1 else 2 * np.median(np.abs(values - med))
    width = h * n ** (-1 / 3)
    lo, hi = values.min(), values.max()
    bins = max(1, math.ceil((hi - lo) / width)) if width > 0 and hi > lo else 1
    return np.histogram(values, bins=bins, range=(lo, hi) if hi > lo else None)


def test_residual_histogram_matches_numpy_with_odd_rows(spark):
    rng = np.random.default_rng(7)
    a = rng.normal(0, 3, 40)
    b = np.array([1.0, 1.0, 1.0, 1.0, 2.0, 9.0])  # zero IQR: the MAD rule applies
    rows = [("a", float(v)) for v in a] + [(None, float(v)) for v in b] + [("c", 4.0), ("c", 4.0)]
    rows += [("a", None), ("a", float("nan"))]  # missing values are left out
    df = spark.createDataFrame(rows, "series string, resid double")
    got = residual_histogram(df, ["series"], "resid").collect()
    by = {}
    for r in got:
        by.setdefault(r.series, []).append(r)
    for key, values in (("a", a), (None, b), ("c", np.array([4.0, 4.0]))):
        counts, edges = _fd_histogram(values)
        mine = sorted(by[key], key=lambda r: r.position)
        assert [int(r.value) for r in mine] == list(counts), key
        assert np.allclose([r.lo for r in mine], edges[:-1]) or len(mine) == 1
        assert sum(r.value for r in mine) == len(values)


def test_grouped_auto_fits_match_single_fits(spark):
    rng = np.random.default_rng(4)
    start = dt.date(2015, 1, 1)
    rows = []
    series = {}
    for key, phi in (("x", 0.7), ("y", -0.4)):
        u = np.zeros(48)
        for t in range(48):
            u[t] = (phi * u[t - 1] if t else 0.0) + rng.normal()
        z = rng.normal(size=48)
        y = 20 + 3 * z + u
        series[key] = (y, z)
        for t in range(48):
            month = dt.date(start.year + (start.month - 1 + t) // 12, (start.month - 1 + t) % 12 + 1, 1)
            rows.append((key, month, "train" if t < 44 else "test", float(y[t]), float(z[t])))
    df = spark.createDataFrame(rows, "k string, month date, split string, y double, z double")
    models = {r.k: r for r in arima.fit_auto_arimas(df, ["k"], "y", ["z"]).collect()}
    for key, (y, z) in series.items():
        single = arima.auto_arima(y[:44], z[:44, None], 12).best
        m = models[key]
        assert m.status == "ok" and m.model == single.order.label(12)
        assert math.isclose(m.loglik, single.loglik, rel_tol=1e-9)
        point, _ = arima.forecast_arima(single, y[:44], z[:44, None], z[44:, None], 12)
        assert np.allclose(m.point, point)
        assert len(m.test_y) == 4


def test_short_series_and_constant_covariate(spark):
    rng = np.random.default_rng(9)
    rows = []
    for t in range(30):
        month = dt.date(2016 + t // 12, t % 12 + 1, 1)
        rows.append(("long", month, "train", float(10 + rng.normal()), 1.0, float(rng.normal())))
    for t in range(5):
        rows.append(("short", dt.date(2016, t + 1, 1), "train", float(t), float(t), 0.0))
    rows.append(("short", dt.date(2016, 6, 1), "test", None, 5.0, 0.0))
    df = spark.createDataFrame(rows, "k string, month date, split string, y double, flat double, z double")
    models = {r.k: r for r in arima.fit_auto_arimas(df, ["k"], "y", ["flat", "z"]).collect()}
    assert models["short"].status == "too_short" and models["short"].model is None
    long = models["long"]
    assert long.status == "ok"
    assert "flat" not in long.terms and "z" in long.terms
    assert len(long.terms) == len(long.estimates)
    assert long.test_months == [] and long.point == []


def test_parameters_without_autocovariances_are_no_fit():
    y = np.sin(np.arange(44.0))
    order = arima.Order(0, 0, 0, 2, 0, 0, True)
    assert arima._profile(y, np.ones((44, 1)), np.array([-30.0, -9.0]), order, 12) is None
