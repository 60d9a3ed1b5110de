"""Estimators against brute force and against seeded series with known
parameters."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from tidemark.operators import holt_winters as hw
from tidemark.operators import regression as reg


def _seasonal_series(seed: int, n: int = 55) -> np.ndarray:
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return 80 + 0.4 * t + 12 * np.sin(2 * np.pi * t / 12) + rng.normal(0, 4, n)


def test_holt_winters_fit_beats_random_search():
    for seed in (1, 2, 3):
        y = _seasonal_series(seed)
        fit = hw.fit_additive(y, 12)
        assert 0 < fit.beta < fit.alpha < 1 and 0 < fit.gamma < 1 - fit.alpha
        assert abs(fit.s0.sum()) < 1e-8
        rng = np.random.default_rng(100 + seed)
        u = rng.uniform(0, 1, (4000, 3))
        a, b, g = hw._params(u)
        sse, _ = hw.profile_sse(y, 12, a, b, g)
        assert fit.sse <= 1.005 * sse.min()
        r = hw.run_recursion(y, 12, fit.alpha, fit.beta, fit.gamma, fit.l0, fit.b0, fit.s0)
        assert math.isclose(float(np.sum(r.resid**2)), fit.sse, rel_tol=1e-8)


def _ar_autocov(phi: np.ndarray, n: int) -> np.ndarray:
    """Autocovariances 0..n-1 of a unit-innovation AR process, by solving
    the Yule-Walker equations and extending them."""
    p = len(phi)
    A = np.zeros((p + 1, p + 1))
    for k in range(p + 1):
        A[k, k] += 1.0
        for i in range(1, p + 1):
            A[k, abs(k - i)] -= phi[i - 1]
    rhs = np.zeros(p + 1)
    rhs[0] = 1.0
    g = list(np.linalg.solve(A, rhs))
    for k in range(p + 1, n):
        g.append(sum(phi[i - 1] * g[k - i] for i in range(1, p + 1)))
    return np.array(g[:n])


def _brute_loglik(y, X, beta, phi, sigma2):
    n = len(y)
    g = _ar_autocov(phi, n)
    S = sigma2 * g[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    u = y - X @ beta
    sign, logdet = np.linalg.slogdet(S)
    return -0.5 * (n * np.log(2 * np.pi) + logdet + u @ np.linalg.solve(S, u))


def _simulate(seed: int, n: int, phi, beta):
    rng = np.random.default_rng(seed)
    X = np.column_stack([rng.normal(0, 1, n), rng.integers(0, 2, n).astype(float)])
    e = rng.normal(0, 1.5, n + 200)
    u = np.zeros(n + 200)
    for t in range(n + 200):
        u[t] = e[t] + sum(phi[i] * u[t - 1 - i] for i in range(len(phi)) if t - 1 - i >= 0)
    y = beta[0] + X @ np.asarray(beta[1:]) + u[200:]
    return y, X


def test_exact_likelihood_matches_dense_gaussian():
    y, X = _simulate(5, 44, [0.5, -0.3], [10.0, 2.0, -1.0])
    fit = reg.fit_regression(y, X, 2)
    Xi = np.column_stack([np.ones(len(y)), X])
    brute = _brute_loglik(y, Xi, fit.beta, fit.phi, fit.sigma2)
    assert math.isclose(fit.loglik, brute, abs_tol=1e-6)


def test_ar5_fit_is_a_maximum():
    y, X = _simulate(9, 44, [0.4, 0.1, -0.2, 0.1, 0.05], [20.0, 1.5, -2.0])
    fit = reg.fit_regression(y, X, 5)
    Xi = np.column_stack([np.ones(len(y)), X])
    base = _brute_loglik(y, Xi, fit.beta, fit.phi, fit.sigma2)
    rng = np.random.default_rng(3)
    for _ in range(200):
        pacf = np.tanh(np.arctanh(np.clip(reg.sample_pacf(y, 5), -0.9, 0.9)) + rng.normal(0, 0.3, 5))
        coefs, _ = reg.levinson_from_pacf(pacf)
        ll, beta, s2, *_ = reg._profile(y, Xi, pacf)
        assert _brute_loglik(y, Xi, beta, coefs[-1], s2) <= base + 0.01


def test_ar_parameters_are_recovered():
    y, X = _simulate(11, 1500, [0.6, -0.25], [10.0, 2.0, -1.0])
    fit = reg.fit_regression(y, X, 2)
    assert np.allclose(fit.phi, [0.6, -0.25], atol=0.06)
    assert np.allclose(fit.beta, [10.0, 2.0, -1.0], atol=0.25)
    assert abs(fit.sigma2 - 2.25) < 0.25


def test_least_squares_equals_lstsq():
    y, X = _simulate(2, 60, [], [3.0, 0.5, 4.0])
    fit = reg.fit_regression(y, X, 0)
    Xi = np.column_stack([np.ones(len(y)), X])
    ref, *_ = np.linalg.lstsq(Xi, y, rcond=None)
    assert np.allclose(fit.beta, ref)
    rss = float(np.sum((y - Xi @ ref) ** 2))
    assert math.isclose(fit.sigma2, rss / len(y))
    assert math.isclose(fit.loglik, -len(y) / 2 * (math.log(2 * math.pi * rss / len(y)) + 1))


def test_grouped_fits_match_single_fits_and_drop_constants(spark):
    rows = []
    fits = {}
    for key, seed in (("a", 21), ("b", 22)):
        y, X = _simulate(seed, 40, [0.5], [5.0, 1.0, 2.0])
        for i in range(40):
            month = dt.date(2015 + i // 12, i % 12 + 1, 1)
            rows.append((key, month, "train", float(y[i]), float(X[i, 0]), float(X[i, 1]), 1.0))
        fits[key] = reg.fit_regression(y, X, 1)
    df = spark.createDataFrame(rows, "k string, month date, split string, y double, x1 double, x2 double, flat double")
    models = reg.fit_regressions(df, ["k"], "y", ["x1", "x2", "flat"], ar_order=1)
    est = {(r.k, r.term): r.estimate for r in reg.estimates(models, ["k"]).collect()}
    for key, fit in fits.items():
        assert ("flat" not in {t for (k, t) in est if k == key})
        assert math.isclose(est[(key, "intercept")], fit.beta[0], rel_tol=1e-6)
        assert math.isclose(est[(key, "ar1")], fit.phi[0], rel_tol=1e-5)
        assert math.isclose(est[(key, "loglik")], fit.loglik, rel_tol=1e-9)


def test_short_and_constant_series_do_not_fail(spark):
    rows = [("short", dt.date(2015, m, 1), 3.0) for m in range(1, 6)]
    rows += [("flat", dt.date(2015 + i // 12, i % 12 + 1, 1), 7.0) for i in range(30)]
    df = spark.createDataFrame(rows, "k string, month date, y double")
    status = {r.k: r.status for r in hw.fit_models(df, ["k"], 12, min_length=24).collect()}
    assert status == {"short": "too_short", "flat": "constant"}
    fc = hw.forecast(hw.fit_models(df, ["k"], 12, min_length=24), ["k"], 12).filter(F.col("k") == "flat").collect()
    assert len(fc) == 12 and all(r.point is None for r in fc)
