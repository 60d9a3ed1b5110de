"""Model reports against values computed here from the same series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from tidemark.operators.series import holdout_split
from tidemark.plans import features, series_models


def test_holdout_takes_the_last_months_of_each_series(spark):
    rows = [(k, dt.date(2019, m, 1)) for k, n in (("a", 5), (None, 3), ("b", 1)) for m in range(1, n + 1)]
    got = holdout_split(spark.createDataFrame(rows, "source string, month date"), ["source"], 2).collect()
    assert {(r["source"], r["month"].month) for r in got if r["split"] == "test"} == {("a", 4), ("a", 5), (None, 2), (None, 3), ("b", 1)}
    assert len(got) == 9


def test_holt_winters_summary(spark, sf001):
    table = features.feature_table(spark, sf001).orderBy("month").collect()
    y = [r["new_spon"] for r in table][:-3]
    found = series_models.holt_winters_model_summary(spark, sf001).first()
    level, trend, season, sse = found["l0"], found["b0"], list(found["s0"]), 0.0
    for value in y:
        error = value - level - trend - season[-12]
        sse += error**2
        season.append(season[-12] + found["gamma"] * error)
        level, trend = level + trend + found["alpha"] * error, trend + found["beta"] * error
    n, k = len(y), 17
    aic = n * math.log(sse) + 2 * k
    want = {"n": n, "sse": sse, "sigma2": sse / (n - 16), "aic": aic, "aicc": aic + 2 * k * (k + 1) / (n - k - 1), "bic": n * math.log(sse) + k * math.log(n)}
    assert all(math.isclose(found[c], v, rel_tol=1e-8) for c, v in want.items())
    assert 0 < found["beta"] < found["alpha"] < 1 and 0 < found["gamma"] < 1 - found["alpha"] and abs(sum(found["s0"])) < 1e-6


def test_autoregressive_forecast_is_the_conditional_normal(spark, sf001):
    """Errors are jointly normal, so their forecast follows from the covariance of all months."""
    terms = {r["term"]: r["estimate"] for r in series_models.arima_ar5_regressors(spark, sf001).collect()}
    phi = [terms[f"ar{i}"] for i in range(1, 6)]
    psi = [1.0]
    for i in range(1, 4000):
        psi.append(sum(p * psi[i - j - 1] for j, p in enumerate(phi) if i > j))
    psi = np.array(psi)
    table = features.feature_table(spark, sf001).orderBy("month").collect()
    train = [r for r in table if dt.date(2015, 10, 1) <= r["month"] <= dt.date(2019, 5, 1)]
    test = [r for r in table if dt.date(2019, 6, 1) <= r["month"] <= dt.date(2019, 10, 1)]
    mean = np.array([terms["intercept"] + sum(terms[c] * float(r[c]) for c in series_models.AR_REGRESSORS if c in terms) for r in (*train, *test)])
    lags = terms["sigma2"] * np.array([psi[: len(psi) - k] @ psi[k:] for k in range(len(mean))])
    cov = lags[abs(np.subtract.outer(np.arange(len(mean)), np.arange(len(mean))))]
    n = len(train)
    weights = np.linalg.solve(cov[:n, :n], cov[:n, n:])
    point = mean[n:] + weights.T @ (np.array([r["new_spon"] for r in train]) - mean[:n])
    spread = np.sqrt(np.diag(cov[n:, n:] - weights.T @ cov[:n, n:]))
    got = series_models.arima_ar5_test_forecast(spark, sf001).orderBy("h").collect()
    assert [(r["month"], r["actual"]) for r in got] == [(r["month"], r["new_spon"]) for r in test]
    assert np.allclose([r["point"] for r in got], point, rtol=1e-5)
    assert np.allclose([r["hi95"] - r["lo95"] for r in got], 2 * 1.959964 * spread, rtol=1e-4)
    assert np.allclose([r["hi80"] - r["lo80"] for r in got], 2 * 1.281552 * spread, rtol=1e-4)
