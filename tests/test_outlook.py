"""The growth outlook adds up and is replaced by a rerun; income against a plain loop."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tidemark.operators.holt_winters import fit_additive
from tidemark.plans import lifecycle, outlook


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("published") / "outlook")


@pytest.fixture(scope="module")
def rows(spark, sf001, folder):
    return outlook.publish_growth_outlook(spark, sf001, folder).collect()


def test_history_and_forecasts_add_up(rows):
    sums, totals, months = defaultdict(float), {}, defaultdict(set)
    for r in rows:
        value = r["point"] if r["actual"] is None else r["actual"]
        months[r["measure"], r["level"], r["source"]].add(r["month"])
        if r["level"] == "total":
            totals[r["measure"], r["month"]] = value
        else:
            sums[r["measure"], r["month"]] += value
    assert totals.keys() == sums.keys() and len(totals) == 2 * 70
    assert all(abs(totals[k] - sums[k]) < 1e-6 for k in totals)
    assert {len(m) for m in months.values()} == {70}
    assert all((r["actual"] is None) == (r["month"].isoformat() > "2019-10-31") == (r["base"] is not None) for r in rows)


def test_counts_and_base_forecasts(spark, sf001, rows):
    starts = {(r["month"], r["source"]): r["new_spon"] for r in lifecycle.monthly_acquisitions(spark, sf001).collect()}
    stops = {(r["month"], r["source"]): r["discontinues"] for r in lifecycle.channel_monthly_stops(spark, sf001).collect()}
    series = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["month"]):
        series[r["measure"], r["level"], r["source"]].append(r)
    for (measure, level, source), own in series.items():
        if level == "channel":
            counts = starts if measure == "new_spon" else stops
            assert [r["actual"] for r in own[:58]] == [counts.get((r["month"], source), 0) for r in own[:58]]
    own = series["discontinues", "total", None]
    y = np.array([r["actual"] for r in own[:58]], float)
    fit = fit_additive(y, 12)
    level, trend, season = fit.l0, fit.b0, list(fit.s0)
    for value in y:
        error = value - (level + trend + season[-12])
        season.append(season[-12] + fit.gamma * error)
        level, trend = level + trend + fit.alpha * error, trend + fit.beta * error
    expected = [level + (h + 1) * trend + season[-12 + h] for h in range(12)]
    assert np.allclose([r["base"] for r in own[58:]], expected, rtol=1e-6)


def test_points_change_the_forecasts_least(rows):
    for measure in ("new_spon", "discontinues"):
        month = [r for r in rows if r["measure"] == measure and r["month"].isoformat() == "2020-03-01"]
        base = np.array([r["base"] for r in month])
        sign = np.array([-1.0 if r["level"] == "total" else 1.0 for r in month])
        expected = base - sign * (sign @ base) / len(base)  # projection on the plane where all adds up
        assert np.allclose([r["point"] for r in month], expected)


def test_a_rerun_replaces_the_outlook(spark, sf001, sf0001, folder, rows):
    table = outlook.published(spark, "growth_outlook", sf001, folder)
    assert table.read("outlook").count() == len(rows)
    assert table.read("quarantined_facts").filter("reason is null").count() == 0
    again = outlook.publish_growth_outlook(spark, sf0001, folder)
    assert {tuple(r) for r in table.read("outlook").collect()} == {tuple(r) for r in again.collect()} != {tuple(r) for r in rows}


def test_a_constant_series_keeps_its_value(spark):
    counts = spark.sql("select 'new_spon' as measure, cast(null as string) as source, explode(sequence(date'2015-01-01', date'2019-10-01', interval 1 month)) as month, 4L as actual")
    series = outlook.series_by_scope(counts)
    models = outlook.hw.fit_models(series, outlook.KEYS, 12, y="actual")
    found = outlook.reconciled(outlook.base_forecasts(models, series)).collect()
    assert len(found) == 24 and {(r["base"], r["point"]) for r in found} == {(4.0, 4.0)}


def number(day):
    return day.year * 12 + day.month - 1
