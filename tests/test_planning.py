"""Planning jobs: reference SQL, and what later entries may not change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import oracle
from tidemark.plans import planning, planning_sql
from tidemark.sources.tables import Tables


@pytest.mark.parametrize("name", ["indicators_as_known", "future_regressor_matrix", "appeal_response"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    got = getattr(planning, name)(spark, data_dir)
    oracle.assert_same(got, data_dir, getattr(planning_sql, name.upper() + "_SQL"))


def test_later_releases_change_nothing_known_before(spark, sf001):
    releases = Tables(spark, sf001).indicator_releases
    date = dt.date(2017, 5, 1)
    early = planning.known_indicators(releases.filter(F.col("released") < F.lit(date)), "2015-01-01", "2017-05-01")
    late = planning.known_indicators(releases, "2015-01-01", "2017-05-01")
    columns = ["month", "indicator", "known_month", "known_value", "lag_months"]
    assert sorted(map(repr, early.select(*columns).collect())) == sorted(map(repr, late.select(*columns).collect()))


def test_later_plan_entries_change_nothing(spark, sf001):
    t = Tables(spark, sf001)
    before = planning.future_regressors_at(t, "2019-11-01").collect()
    changed = t.planned_events.filter("entered_ts < timestamp_ntz'2019-11-01 00:00:00'")
    t.__dict__["planned_events"] = changed.unionByName(
        changed.select((F.col("entry_id") + 10**9).alias("entry_id"), "plan_id", "event_name", F.lit(None).cast("timestamp_ntz").alias("planned_ts"), F.expr("timestamp_ntz'2019-11-01 00:00:00'").alias("entered_ts"))
    )
    assert sorted(planning.future_regressors_at(t, "2019-11-01").collect()) == sorted(before)
    assert sum(r["planned"] for r in planning.future_regressors_at(t, "2019-12-01").collect()) == 0


def test_a_start_counts_for_each_appeal_around_it(spark):
    daily = spark.createDataFrame([(dt.date(2019, 3, 25), None, 2), (dt.date(2019, 3, 26), "Radio", 3), (dt.date(2019, 4, 23), "Radio", 5)], "day date, source string, starts long")
    appeals = spark.createDataFrame([(dt.date(2019, 3, 26), 500), (dt.date(2019, 4, 1), 0)], "date date, quantity long")
    got = {(r["date"].month, r["source"]): tuple(r)[3:] for r in planning.appeal_response_of(daily, appeals).collect()}
    assert got == {(3, None): (2, 0, -2, -4.0), (3, "Radio"): (0, 3, 3, 6.0), (4, None): (2, 0, -2, None), (4, "Radio"): (3, 5, 2, None)}
    assert planning.appeal_response_of(daily.limit(0), appeals).count() == 0
