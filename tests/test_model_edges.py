"""Edge cases of elapsed time, stored tables and model fits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.functions.dates import elapsed_days
from tidemark.operators import holt_winters
from tidemark.operators.regression import fit_regression
from tidemark.plans import series_models
from tidemark.sources.tables import Tables, write_table


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_elapsed_days_ignore_daylight_saving(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        span = "SELECT timestamp_ntz'2019-03-03 12:00:00' a, timestamp_ntz'2019-03-17 12:30:00.000001' b"
        row = spark.sql(span).select(elapsed_days("a", "b").alias("on"), elapsed_days("b", "a").alias("back")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["on"] == pytest.approx(14 + (1800 + 1e-6) / 86400, abs=1e-12) and row["back"] == -row["on"]


def test_large_tables_are_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "64k")
    try:
        write_table(spark.range(100_000).withColumn("x", F.rand(1)), f"{tmp_path}/large", small=True)
    finally:
        spark.conf.unset(size)
    assert len(list((tmp_path / "large").glob("part-*"))) > 1


def test_fixed_parameters_fit_a_constant_series(spark):
    months = pd.date_range("2015-01-01", periods=36, freq="MS").date
    rows = spark.createDataFrame(pd.DataFrame({"k": "a", "month": months, "y": 4.0}))
    assert holt_winters.fit_models(rows, ["k"], 12, fixed=(0.2, 0.1, 0.1)).first()["status"] == "ok"
    assert holt_winters.fit_models(rows, ["k"], 12).first()["status"] == "constant"


def test_search_reaches_smoothing_near_its_limits():
    rng = np.random.default_rng(3)
    y = 50 + np.tile(rng.normal(0, 8, 12), 6) + rng.normal(0, 2, 72)  # fixed seasons: the best alpha is close to 0
    fit = holt_winters.fit_additive(y, 12)
    tries = rng.random((20_000, 3)) * [0.2, 1, 1]
    best = min(holt_winters.profile_sse(y, 12, *holt_winters._params(part))[0].min() for part in np.array_split(tries, 20))
    assert fit.sse <= best * 1.005


def test_regression_of_an_all_zero_series():
    fit = fit_regression(np.zeros(30), np.random.default_rng(1).normal(size=(30, 2)), 5)
    assert np.allclose(fit.beta, 0) and np.allclose(fit.innovations, 0)


def test_every_campaign_has_a_row(spark, sf0001):
    campaigns = {r["campaign_key"] for r in series_models.campaign_series(Tables(spark, sf0001)).select("campaign_key").distinct().collect()}
    found = series_models.campaign_auto_arima(spark, sf0001).collect()
    assert {r["campaign_key"] for r in found} == campaigns
    short = [r for r in found if r["status"] == "too_short"]
    assert short and len({r["campaign_key"] for r in short}) == len(short)
    assert all(r["model"] is None and r["month"] is None and r["point"] is None for r in short)
