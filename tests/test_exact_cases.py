"""Small hand-built inputs whose results follow from the definitions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.channels import classify_channel, lump_channel
from tidemark.functions.dates import elapsed_days, quarter_label
from tidemark.functions.distributions import chi2_sf
from tidemark.operators import holt_winters as hw
from tidemark.operators.series import calendar_lags, regularize, row_lag
from tidemark.operators.stats import accuracy, autocorrelation, ljung_box, mase_scale, pairwise_correlations
from tidemark.operators.versions import latest_per_key
from tidemark.plans import features, lifecycle

D = dt.date
TS = dt.datetime


def test_channel_rules_first_match_and_null(spark):
    df = spark.createDataFrame(
        [("Face to Face", "Door to Door"), ("Face to Face", None), ("Podcast", None), (None, None), ("Inbound Call", None)],
        "g string, b string",
    )
    out = df.select(classify_channel("g", "b").alias("c")).select("c", lump_channel("c").alias("s")).collect()
    assert [r.c for r in out] == ["Door to Door", "Face to Face", "Other Misc", None, "Inbound Call"]
    assert [r.s for r in out] == ["Other", "Face to Face", "Other", None, "Other"]


def test_latest_eligible_version_wins(spark):
    facts = spark.createDataFrame([(1, 10, 2), (2, 10, 3), (3, 10, 4)], "fact_id long, standing_order_id long, x long")
    paid = spark.createDataFrame([(1, "Yes"), (2, "Yes"), (3, "No")], "fact_id long, paid string")
    eligible = facts.join(paid.filter("paid = 'Yes'"), "fact_id", "left_semi")
    out = latest_per_key(eligible, "standing_order_id", "fact_id", ["fact_id", "x"]).collect()
    assert [(r.fact_id, r.x) for r in out] == [(2, 3)]


def _stops_frames(spark, rows):
    """Stops with given (previous_id, days), each on its own order with one
    positive revenue line."""
    base = TS(2015, 1, 1)
    stops, facts, revenue = [], [], []
    for i, (prev, days) in enumerate(rows):
        start = None if days is None else base
        stop = base + dt.timedelta(days=30 if days is None else days)
        stops.append((i, 100 + i, stop, start))
        facts.append((100 + i, i, prev, 2, 7))
        revenue.append((i, 5.0))
    s = spark.createDataFrame(stops, "standing_order_id long, fact_id long, stop_ts timestamp_ntz, allocation_start_ts timestamp_ntz")
    f = spark.createDataFrame(facts, "fact_id long, standing_order_id long, previous_id long, allocation_key int, campaign_key long")
    r = spark.createDataFrame(revenue, "standing_order_id long, giving double").withColumn("giving", F.col("giving").cast("decimal(18,2)"))
    return s, f, r


def test_grace_rule_three_valued(spark):
    rows = [(1, 14), (1, 14.5), (1, -1), (1, None), (2, 3), (2, None), (None, 3), (None, 30)]
    s, f, r = _stops_frames(spark, rows)
    m = lifecycle.matched_stops(s, f, r, since="2000-01-01", until="2100-01-01")
    kept = m.filter(F.coalesce(~F.col("early"), F.lit(False))).select("standing_order_id").collect()
    assert sorted(x.standing_order_id for x in kept) == [1, 4, 5, 7]


def test_revenue_lines_inner_versus_semi(spark):
    s, f, _ = _stops_frames(spark, [(2, 30)])
    r = spark.createDataFrame([(0, "10"), (0, "5"), (0, "0")], "standing_order_id long, giving string").withColumn(
        "giving", F.col("giving").cast("decimal(18,2)")
    )
    f = f.withColumn("allocation_start_ts", F.lit(None).cast("timestamp_ntz"))
    inner = lifecycle.discontinuations_of(s, f, r).collect()
    semi = lifecycle.discontinuations_of(s, f, r, per_revenue_line=False).collect()
    assert inner[0].discontinues == 2 and semi[0].discontinues == 1


def test_net_growth_inner_join_and_regularized(spark):
    starts = spark.createDataFrame([(D(2015, 1, 1), 5), (D(2015, 2, 1), 4), (D(2015, 3, 1), 6)], "month date, new_spon long")
    stops = spark.createDataFrame([(D(2015, 1, 1), 1), (D(2015, 3, 1), 2)], "month date, discontinues long")
    appeals = spark.createDataFrame([(D(2015, 4, 2), 1), (D(2015, 4, 20), 2)], "date date, quantity long")
    net = lifecycle.net_growth_of(starts, stops, appeals).orderBy("month").collect()
    assert [(r.month, r.net) for r in net] == [(D(2015, 1, 1), 4), (D(2015, 3, 1), 4)]
    reg = regularize(stops, [], ["discontinues"]).orderBy("month").collect()
    assert [(r.t, r.discontinues, r.filled) for r in reg] == [(1, 1, False), (2, 0, True), (3, 2, False)]


def test_appeal_month_flag_once(spark):
    months = spark.createDataFrame([(D(2019, 4, 1), 10, 3)], "month date, new_spon long, discontinues long")
    totals = months.select("month", "new_spon")
    stops = months.select("month", "discontinues")
    appeals = spark.createDataFrame([(D(2019, 4, 1), 1), (D(2019, 4, 29), 2)], "date date, quantity long")
    out = lifecycle.net_growth_of(totals, stops, appeals).collect()
    assert len(out) == 1 and out[0].wc_appeal == 1


def test_row_lag_versus_calendar_lag(spark):
    df = spark.createDataFrame([(D(2015, 1, 1), 10.0), (D(2015, 2, 1), 20.0), (D(2015, 4, 1), 40.0)], "month date, r double")
    by_row = row_lag(df, "r", 1, "lag").orderBy("month").collect()
    by_cal = calendar_lags(df, ["r"], [1]).orderBy("month").collect()
    assert [x.lag for x in by_row] == [None, 10.0, 20.0]
    assert [x.lag1_r for x in by_cal] == [None, 10.0, None]


def test_reach_log_scale_and_zero(spark):
    events = spark.createDataFrame(
        [("a", TS(2015, 1, 3, 19)), ("a", TS(2015, 1, 9, 19)), ("c", TS(2015, 1, 20, 19)), ("z", TS(2015, 2, 1, 20)),
         ("unknown", TS(2015, 3, 1, 20)), (None, TS(2015, 3, 2, 20)), ("a", None)],
        "event_name string, event_ts timestamp_ntz",
    )
    weights = spark.createDataFrame([("a", 300000), ("c", 7), ("z", 0)], "event_name string, weight long")
    out = features.event_reach_of(events, weights).orderBy("month").collect()
    assert [r.event_count for r in out] == [3, 1, 2]
    assert math.isclose(out[0].concert_reach, 13.304697, abs_tol=1e-6)
    assert out[1].concert_reach == 0.0 and out[2].concert_reach == 0.0
    assert math.isclose(out[1].lag1_concert_reach, 13.304697, abs_tol=1e-6)


def test_lags_taken_after_trim_then_zero_filled(spark):
    ind = spark.createDataFrame(
        [(D(2014, 12, 1), 1.0), (D(2015, 1, 1), 2.0), (D(2015, 2, 1), 3.0)], "month date, market_index double"
    )
    for c in ["employment", "confidence", "unemployment_rate", "hires", "yield_curve", "house_price_index"]:
        ind = ind.withColumn(c, F.lit(1.0))
    out = features.lagged_indicators_of(ind).fillna(0).orderBy("month").collect()
    assert [r.lag1_market_index for r in out] == [0.0, 2.0]


def test_regime_flag_bounds(spark):
    df = spark.createDataFrame([(D(2016, 1, 1),), (D(2016, 2, 1),), (D(2019, 3, 1),), (D(2019, 4, 1),)], "month date")
    out = df.select(lifecycle.regime_flag(F.col("month")).alias("f")).collect()
    assert [r.f for r in out] == [1, 0, 0, 1]


def test_correlation_exact_and_constant(spark):
    df = spark.createDataFrame([(1.0, 6.0, 5.0), (2.0, 4.0, 5.0), (3.0, 2.0, 5.0)], "x double, y double, z double")
    out = {(r.x, r.y): r.r for r in pairwise_correlations(df, ["x", "y", "z"]).collect()}
    assert math.isclose(out[("x", "y")], -1.0)
    assert out[("x", "z")] is None and out[("y", "z")] is None


def test_quarter_label_of_may(spark):
    df = spark.createDataFrame([(D(2019, 5, 20),)], "d date")
    assert df.select(quarter_label("d").alias("q")).first().q == "Apr 2019"


def test_elapsed_days_keeps_fraction(spark):
    df = spark.createDataFrame([(TS(2015, 1, 1), TS(2015, 1, 15, 12))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(elapsed_days("a", "b").alias("d")).first().d == 14.5


def _series(spark, values, key="s"):
    rows = [(key, D(2015 + i // 12, i % 12 + 1, 1), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, month date, y double")


def test_acf_of_one_to_five(spark):
    out = autocorrelation(_series(spark, [1, 2, 3, 4, 5]), ["k"], "y").orderBy("lag").collect()
    assert [round(r.acf, 6) for r in out] == [0.4, -0.1, -0.4, -0.4]
    assert math.isclose(out[0].bound, 0.876523, abs_tol=1e-6)


def test_acf_constant_series_is_null(spark):
    out = autocorrelation(_series(spark, [3, 3, 3, 3]), ["k"], "y").collect()
    assert out and all(r.acf is None for r in out)


def test_ljung_box_example(spark):
    out = ljung_box(_series(spark, [1, 2, 3, 4, 5]), ["k"], "y", model_df=0, lags=lambda n: F.lit(2)).first()
    assert math.isclose(out.q, 1.516667, abs_tol=1e-6)
    assert math.isclose(out.p_value, 0.468447, abs_tol=1e-6)


def test_chi2_tail_known_values():
    assert math.isclose(chi2_sf(3.841459, 1), 0.05, abs_tol=1e-6)
    assert math.isclose(chi2_sf(18.307038, 10), 0.05, abs_tol=1e-6)
    assert math.isclose(chi2_sf(2.0, 2), math.exp(-1.0), rel_tol=1e-12)


def test_holt_winters_fixed_example(spark):
    df = _series(spark, [10, 14, 12, 16])
    states = hw.fixed_states(df, ["k"], 0.5, 0.1, 0.2, m=2, min_length=4).orderBy("month").collect()
    assert [round(r.fitted, 6) for r in states] == [11.0, 15.4, 11.26, 16.384]
    models = hw.fit_models(df, ["k"], m=2, min_length=4, fixed=(0.5, 0.1, 0.2))
    fc = hw.forecast(models, ["k"], horizon=2, m=2).orderBy("h").collect()
    assert [round(r.point, 4) for r in fc] == [13.2156, 17.7064]
    assert all(r.lo95 <= r.lo80 <= r.point <= r.hi80 <= r.hi95 for r in fc)


def test_accuracy_example(spark):
    rows = [("s", "train", D(2015, m, 1), float(y), float(y)) for m, y in zip(range(1, 5), [10, 12, 16, 18])]
    rows += [("s", "test", D(2015, m, 1), a, p) for m, a, p in zip(range(5, 8), [20.0, 25.0, 40.0], [18.0, 30.0, 34.0])]
    scored = spark.createDataFrame(rows, "k string, split string, month date, y double, pred double")
    scale = mase_scale(scored.filter("split = 'train'"), ["k"], "y", lag=1)
    test = accuracy(scored, ["k"], scale).filter("split = 'test'").first()
    assert math.isclose(test.me, 1.0)
    assert math.isclose(test.rmse, 4.654747, abs_tol=1e-6)
    assert math.isclose(test.mae, 4.333333, abs_tol=1e-6)
    assert math.isclose(test.mpe, 1.666667, abs_tol=1e-6)
    assert math.isclose(test.mape, 15.0, abs_tol=1e-6)
    assert math.isclose(test.mase, 1.625, abs_tol=1e-6)
    assert math.isclose(test.acf1, -0.580645, abs_tol=1e-6)
    assert math.isclose(test.theil_u, 0.533161, abs_tol=1e-6)


def test_series_do_not_affect_each_other(spark):
    a = _series(spark, [1, 5, 2, 8, 3, 9], key="a")
    b = _series(spark, [4, 4, 7, 1, 0, 2], key="b")
    both = autocorrelation(a.unionByName(b), ["k"], "y").filter("k = 'a'").orderBy("lag").collect()
    alone = autocorrelation(a, ["k"], "y").orderBy("lag").collect()
    assert [r.acf for r in both] == pytest.approx([r.acf for r in alone])


def test_profile_sse_matches_recursion():
    rng = np.random.default_rng(7)
    y = 50 + np.arange(40) * 0.3 + 5 * np.sin(np.arange(40) * np.pi / 6) + rng.normal(0, 1, 40)
    a, b, g = np.array([0.4]), np.array([0.05]), np.array([0.2])
    sse, x0 = hw.profile_sse(y, 12, a, b, g)
    seasons_oldest_first = x0[0, 2:][::-1]
    r = hw.run_recursion(y, 12, 0.4, 0.05, 0.2, x0[0, 0], x0[0, 1], seasons_oldest_first)
    assert math.isclose(float(np.sum(r.resid**2)), float(sse[0]), rel_tol=1e-9)
    assert abs(seasons_oldest_first.sum()) < 1e-9
