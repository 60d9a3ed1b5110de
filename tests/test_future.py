"""Future covariates of the starts regression against a pandas computation
straight from the input files, and the shape of the forecast beyond the data."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest

from tidemark.plans import series_models
from tidemark.sources.tables import Tables


def _add_months(d: dt.date, k: int) -> dt.date:
    i = d.year * 12 + d.month - 1 + k
    return dt.date(i // 12, i % 12 + 1, 1)


def _expected(folder: str) -> dict[dt.date, tuple]:
    ind = pd.read_parquet(os.path.join(folder, "economic_indicators.parquet"))
    ind["month"] = pd.to_datetime(ind["month"]).dt.date
    appeals = pd.read_parquet(os.path.join(folder, "appeals.parquet"))
    appeal_months = {dt.date(d.year, d.month, 1) for d in pd.to_datetime(appeals["date"]).dropna()}
    events = pd.read_parquet(os.path.join(folder, "outreach_events.parquet")).dropna(subset=["event_ts"])
    weights = dict(pd.read_parquet(os.path.join(folder, "event_weights.parquet"))[["event_name", "weight"]].values)
    totals: dict[dt.date, int] = {}
    for name, ts in zip(events["event_name"], pd.to_datetime(events["event_ts"])):
        m = dt.date(ts.year, ts.month, 1)
        totals[m] = totals.get(m, 0) + int(weights.get(name, 0) if name is not None else 0)
    typical = ind[[2016 <= m.year <= 2018 for m in ind["month"]]]
    out = {}
    for k in range(24):
        month = _add_months(dt.date(2019, 11, 1), k)
        prev = _add_months(month, -1)
        values = []
        for col in ("market_index", "employment"):
            seen = ind.loc[ind["month"] == prev, col]
            v = seen.iloc[0] if len(seen) and pd.notna(seen.iloc[0]) else None
            if v is None:
                same = typical.loc[[m.month == prev.month for m in typical["month"]], col].dropna()
                v = float(same.mean()) if len(same) else None
            values.append(v)
        total = totals.get(month, 0)
        out[month] = (int(month in appeal_months), *values, math.log(total) if total > 0 else 0.0)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_future_covariates_match_pandas(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r.month: r for r in series_models.future_covariates(Tables(spark, path)).collect()}
    want = _expected(path)
    assert sorted(got) == sorted(want)
    for month, (appeal, market, employment, reach) in want.items():
        r = got[month]
        assert r.h == (month.year - 2019) * 12 + month.month - 10
        assert r.wc_appeal == appeal
        for mine, theirs in ((r.market_index, market), (r.employment, employment)):
            assert (mine is None and theirs is None) or math.isclose(mine, theirs, rel_tol=1e-9)
        assert math.isclose(r.concerts, reach, rel_tol=1e-12, abs_tol=1e-12)


def test_future_forecast_follows_the_data(spark, sf0001):
    rows = sorted(series_models.future_starts_forecast(spark, sf0001).collect(), key=lambda r: r.h)
    assert [r.h for r in rows] == list(range(1, 25))
    assert rows[0].month == dt.date(2019, 11, 1)
    widths = [r.hi95 - r.lo95 for r in rows]
    assert all(b >= a - 1e-9 for a, b in zip(widths, widths[1:]))
    assert all(r.lo95 <= r.lo80 <= r.point <= r.hi80 <= r.hi95 for r in rows)


def test_channel_backtest_one_row_per_channel_model_and_split(spark, sf0001):
    rows = series_models.channel_forecast_backtest(spark, sf0001).collect()
    keys = [(r.source, r.model, r.split) for r in rows]
    assert len(keys) == len(set(keys))
    assert {r.model for r in rows} <= set(series_models.MODEL_NAMES)
    assert all(r.n <= series_models.TEST_MONTHS for r in rows if r.split == "test")
    assert all(r.spec is not None and r.rmse >= 0 for r in rows)


def test_target_forecasts_equal_single_series_fits(spark, sf0001):
    from pyspark.sql import functions as F

    from tidemark.operators import holt_winters as hw
    from tidemark.plans import features

    got = {r.h: r for r in series_models.holt_winters_target_forecasts(spark, sf0001).filter("target = 'new_spon'").collect()}
    starts = features.feature_frame(Tables(spark, sf0001)).select(F.lit(1).alias("k"), "month", F.col("new_spon").cast("double").alias("y"))
    single = hw.forecast(hw.fit_models(starts, ["k"], 12, min_length=24), ["k"], 12, 12).collect()
    assert len(got) == 12 and len(single) == 12
    for r in single:
        assert got[r.h].month == r.month
        assert math.isclose(got[r.h].point, r.point, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(got[r.h].hi95, r.hi95, rel_tol=1e-9, abs_tol=1e-9)
