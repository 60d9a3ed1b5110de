"""Replayed order versions and the link audit: reference SQL and laws."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import oracle
from tidemark.plans import audit, audit_sql, history, history_sql
from tidemark.plans.lifecycle import eligible_facts
from tidemark.sources.tables import Tables

CASES = [(history, history_sql, "starts_nowcast"), (history, history_sql, "sponsor_giving_bridge"), (audit, audit_sql, "extract_link_audit")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(("module", "sql", "name"), CASES, ids=[c[2] for c in CASES])
def test_matches_reference_sql(spark, request, module, sql, name, folder):
    data_dir = request.getfixturevalue(folder)
    oracle.assert_same(getattr(module, name)(spark, data_dir), data_dir, getattr(sql, name.upper() + "_SQL"))


def test_the_bridge_closes(spark, sf001):
    months = defaultdict(dict)
    for r in history.sponsor_giving_bridge(spark, sf001).collect():
        months[r["month"]][r["movement"]] = r["amount"]
    assert len(months) == 58
    assert all(m["opening"] + sum(m[k] for k in history.MOVEMENTS) == m["closing"] for m in months.values())


def test_later_versions_change_no_nowcast(spark, sf001):
    t = Tables(spark, sf001)
    versions = eligible_facts(t.subscription_fact, t.paid_status)
    known = versions.filter(F.col("modified_ts") < F.expr("timestamp_ntz'2019-11-01 00:00:00'"))
    assert sorted(history.starts_by_age(versions).collect()) == sorted(history.starts_by_age(known).collect())


def test_unmatched_rows_are_written(spark, sf001, tmp_path):
    counts = audit.audit_links(Tables(spark, sf001), str(tmp_path / "run")).collect()
    for r in counts:
        assert r["total"] == r["null_keys"] + r["matched"] + r["unmatched"]
        assert spark.read.parquet(str(tmp_path / "run" / r["link"])).count() == r["unmatched"]
