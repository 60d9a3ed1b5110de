"""The wide event table holds what the long one does."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tidemark.plans import features


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_wide_and_long_reach_agree(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    long = features.event_reach_by_name(spark, data_dir).collect()
    weights = {(r["month"], r["event_name"]): r["total_weight"] for r in long if r["matched"]}
    unweighted, total = Counter(), Counter()
    for r in long:
        unweighted[r["month"]] += 0 if r["matched"] else r["events"]
        total[r["month"]] += r["total_weight"]
    wide = features.event_reach_pivot(spark, data_dir)
    names = wide.columns[1:-3]
    rows = wide.collect()
    assert {r["month"] for r in rows} == set(total)
    for r in rows:
        assert [r[n] for n in names] == [weights.get((r["month"], n), 0) for n in names]
        assert (r["unweighted_events"], r["total_weight"]) == (unweighted[r["month"]], total[r["month"]])
        assert math.isclose(r["concert_reach"], math.log(total[r["month"]]) if total[r["month"]] else 0)
