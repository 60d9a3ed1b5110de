"""Vector operators on small tables, against all pairs computed at once."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import forest, hardnegatives
from tidemark.llm.maxscore import quantised

ODD = [(900, 1, None), (901, 1, [1.0, None]), (902, 1, [float("nan")]), (903, 1, [float("inf")]), (None, 1, [1.0]), (905, 1, [])]
SCHEMA = "vec_id long, label int, embedding array<double>, row int, block string"


def table(spark, rows):
    """The rows, with columns named as the operators name their own."""
    return spark.createDataFrame([(i, label, v, 1, "x") for i, label, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 10))
    found = [(i, int(i % 4), [float(x) for x in centres[i % 12] + rng.normal(size=10) / 2]) for i in range(900)]
    found += [(1000 + i, 2, found[3][2]) for i in range(300)]  # one vector many times
    return [*found, (1400, 0, [2.0, 1.0]), found[100], found[100]]


def padded(rows):
    out = np.zeros((len(rows), 10))
    for row, (_, _, v) in zip(out, rows, strict=True):
        row[: len(v)] = v
    return out


def test_forest_finds_the_nearest(spark, rows, monkeypatch):
    monkeypatch.setattr(forest, "SHARD", 100)
    given = table(spark, [*rows, *ODD, (950, 1, [0.0, 0.0])])
    vectors, names = padded(rows), np.array([r[0] for r in rows])

    def exact(i):
        away = np.sqrt(((vectors - vectors[i]) ** 2).sum(1))
        order = [j for j in np.lexsort((names, away)) if j != i][:10]
        return [(k + 1, int(names[j]), away[j]) for k, j in enumerate(order)]

    asked = np.flatnonzero(names % 50 == 0)
    expected = sorted((int(names[i]), *x) for i in asked for x in exact(i))
    found = sorted(tuple(r) for r in forest.nearest(given, "vec_id", "embedding", "vec_id % 50 = 0").collect())
    assert [x[:3] for x in found] == [x[:3] for x in expected]  # a small table is searched whole
    assert np.allclose([x[3] for x in found], [x[3] for x in expected])

    monkeypatch.setattr(forest, "LEAST", 0)
    found = {tuple(r)[:3] for r in forest.nearest(given, "vec_id", "embedding", "vec_id % 50 = 0", share=0.6).collect()}
    near = {(q, name) for q, _, name, _ in expected}
    assert len(near & {(q, name) for q, _, name in found}) >= 0.9 * len(near)
    assert forest.nearest(given.where("false"), "vec_id", "embedding", "true").count() == 0
    assert forest.nearest(given.where("vec_id = 5"), "vec_id", "embedding", "true").count() == 0


def test_a_query_visits_leaves_nearest_first():
    vectors = np.random.default_rng(4).normal(size=(500, 6))
    trees = forest.Forest(vectors, trees=3, depth=4)
    leaves = trees.leaves(vectors)
    sizes = np.bincount(leaves.ravel(), minlength=48)
    order = trees.nearest_leaves(vectors[7], sizes, np.inf)
    assert set(order[:3]) == set(leaves[7]) and len(order) == np.count_nonzero(sizes)
    assert len(trees.nearest_leaves(vectors[7], sizes, 60)) < 8


def test_hilbert_places_follow_neighbours():
    sides = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    place = hardnegatives.hilbert_place(sides, 3)
    assert sorted(place) == list(range(512))
    steps = np.abs(np.diff(sides[np.argsort(place)], axis=0)).sum(1)
    assert (steps == 1).all()


@pytest.mark.parametrize("size", [40, 5000])
def test_hard_negatives_match_all_scores(spark, rows, monkeypatch, size):
    monkeypatch.setattr(hardnegatives, "BLOCK", size)
    given = quantised(table(spark, [*rows, *ODD, (950, None, [1.0])]), "embedding")
    found = sorted(tuple(r) for r in hardnegatives.hard_negatives(given, "vec_id", "label", "vec_id % 50 = 0").collect())
    terms, names, labels = np.floor(64 * padded(rows)).astype(int), np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    terms, names, labels = np.vstack([terms, np.zeros(10, int)]), np.append(names, 905), np.append(labels, 1)
    expected = []
    for i in np.flatnonzero(names % 50 == 0):
        score = terms @ terms[i]
        order = np.array([j for j in np.lexsort((names, -score)) if j != i])
        other = order[labels[order] != labels[i]]
        for positive in order[labels[order] == labels[i]][:5]:
            good = score[positive]
            fits = other[(50 * good <= 100 * score[other]) & (100 * score[other] <= 95 * good)][:3]
            expected += [(names[i], names[positive], k + 1, names[j], good, score[j]) for k, j in enumerate(fits)]
    assert found == sorted(expected)
    assert hardnegatives.hard_negatives(given.where("false"), "vec_id", "label", "true").count() == 0


def test_an_anchor_reads_only_blocks_that_can_matter(spark):
    rng = np.random.default_rng(8)
    rows = [(i, i % 2, [float(x) for x in 10 * np.eye(8)[i % 8] + rng.random(8) / 10]) for i in range(800)]
    given = quantised(table(spark, rows), "embedding").selectExpr("vec_id as row", "vec_id as name", "cast(label as long) as label", "terms")
    blocks = hardnegatives.hilbert_blocks(given, 8, 50)
    zones = hardnegatives.Zones(blocks, 8)
    anchor = np.floor(64 * np.array([rows[0][2]]))
    low, high = zones.bounds(anchor)
    inside = {r["block"]: np.array(r["terms"]) @ anchor[0] for r in blocks.groupBy("block").agg({"terms": "collect_list"}).toDF("block", "terms").collect()}
    for block, least, most in zip(zones.block, low[0], high[0], strict=True):
        assert least <= inside[block].min() and inside[block].max() <= most
    assert (high[0] < 64 * 64 * 50).sum() > len(zones.block) / 2
