"""Properties: plans of the relational jobs, additivity of channel counts,
independence from partitioning, and the histogram on random inputs."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.stats import residual_histogram
from tidemark.plans import lifecycle
from tidemark.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda t: lifecycle.acquisitions_of(t.subscription_fact, t.campaign_dim, t.budget_dim, t.paid_status),
        lambda t: lifecycle.acquisition_totals_of(t.subscription_fact, t.paid_status),
        lambda t: lifecycle.discontinuations_of(t.discontinuations, t.subscription_fact, t.order_revenue),
    ],
)
def test_fact_plans_stay_in_the_jvm_and_partitioned(spark, sf001, build):
    plan = _plan(build(Tables(spark, sf001)))
    assert not any(node in plan for node in PYTHON_NODES)
    # no exchange gathers detail rows into one partition
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_channel_counts_add_up_to_totals(spark, request, folder):
    t = Tables(spark, request.getfixturevalue(folder))
    by_channel = lifecycle.acquisitions_of(t.subscription_fact, t.campaign_dim, t.budget_dim, t.paid_status)
    summed = {r.month: r.n for r in by_channel.groupBy("month").agg(F.sum("new_spon").alias("n")).collect()}
    totals = {r.month: r.new_spon for r in lifecycle.acquisition_totals_of(t.subscription_fact, t.paid_status).collect()}
    assert summed == totals


def test_results_do_not_depend_on_partitioning(spark, odd):
    t = Tables(spark, odd)
    base = lifecycle.acquisitions_of(t.subscription_fact, t.campaign_dim, t.budget_dim, t.paid_status)
    shuffled = lifecycle.acquisitions_of(
        t.subscription_fact.repartition(13, "person_id").orderBy(F.rand(5)),
        t.campaign_dim.repartition(3),
        t.budget_dim,
        t.paid_status.repartition(7),
    )
    assert sorted(map(tuple, base.collect()), key=str) == sorted(map(tuple, shuffled.collect()), key=str)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=60))
def test_histogram_counts_every_value_once(spark, values):
    df = spark.createDataFrame([("k", float(v)) for v in values], "k string, v double")
    rows = sorted(residual_histogram(df, ["k"], "v").collect(), key=lambda r: r.position)
    assert sum(r.value for r in rows) == len(values)
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    lo, hi = min(values), max(values)
    assert rows[0].lo == lo and (rows[-1].hi == hi or lo == hi)
    edges = np.array([r.lo for r in rows] + [rows[-1].hi])
    if hi > lo:
        counts, _ = np.histogram(values, bins=edges)
        assert [int(r.value) for r in rows] == list(counts)
