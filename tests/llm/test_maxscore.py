"""MaxScore search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import maxscore
from tidemark.llm.maxscore import quantised, top_k


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(7)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(400, 12)))]
    vectors += [(400 + i, vectors[3][1]) for i in range(30)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (None, [1.0])]
    given = spark.createDataFrame([*vectors, (500, [2.0]), *odd], "vec_id long, embedding array<double>")
    found = top_k(quantised(given, "embedding"), "vec_id", "vec_id % 20 = 0", k=5).collect()
    names = np.array([i for i, _ in vectors] + [500])
    table = np.zeros((len(names), 12), int)
    for row, (_, v) in zip(table, [*vectors, (500, [2.0])], strict=True):
        row[: len(v)] = np.floor(64 * np.array(v))
    expected = set()
    for i in np.flatnonzero(names % 20 == 0):
        score = table @ table[i]
        order = [j for j in np.lexsort((names, -score)) if j != i][:5]
        expected |= {(int(names[i]), k + 1, int(names[j]), int(score[j])) for k, j in enumerate(order)}
    assert {tuple(r) for r in found} == expected
    assert top_k(quantised(given.where("false"), "embedding"), "vec_id", "true").count() == 0


@pytest.mark.parametrize("scale", [1, 1000, 10**6])
def test_many_queries_are_scored_together(monkeypatch, scale):
    monkeypatch.setattr(maxscore, "PART", 50)
    rng = np.random.default_rng(9)
    lists = rng.integers(-9, 10, (420, 6)) * np.array([1, 1, 2, 5, 9, scale])
    lists[100:200] = lists[7]
    rows = rng.permutation(len(lists))
    query, place, score = maxscore.best(lists[::3], rows[::3], lists, rows, 4)
    every = lists[::3] @ lists.T
    for i, own in enumerate(every):
        expected = [j for j in np.argsort(-own, kind="stable") if j != 3 * i][:4]
        assert place[query == i].tolist() == expected and score[query == i].tolist() == own[expected].tolist()
