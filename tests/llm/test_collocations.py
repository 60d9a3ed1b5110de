"""Collocations against a count of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import collocations as c


def counted(rows, longest):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    phrases, sizes = Counter(), Counter()
    for kind, text in rows:
        kind = "und" if kind is None else kind
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[kind] += len(words)
            phrases.update((kind, tuple(words[i : i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    return phrases, sizes


def expected(rows, longest=3, least=10, covered=50, top=2000):
    phrases, sizes = counted(rows, longest)
    longer, found = Counter(), defaultdict(list)
    for (kind, p), n in phrases.items():
        if n >= least:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[kind, p[i : i + size]] = max(longer[kind, p[i : i + size]], n)
    for (kind, p), a in phrases.items():
        if len(p) > 1 and a >= least and 100 * longer[kind, p] < covered * a:
            score, k = min((1000000 * a * a // (phrases[kind, p[:k]] * phrases[kind, p[k:]]), k) for k in range(1, len(p)))
            found[kind].append((-score, -a, " ".join(p).encode(), phrases[kind, p[:k]], phrases[kind, p[k:]]))
    return {(kind, i + 1, p.decode(), -a, left, right, sizes[kind], -s) for kind, x in found.items() for i, (s, a, p, left, right) in enumerate(sorted(x)[:top])}


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    vocabulary = ["new", "York", "city", "state", "of", "é a", "ß", "a-b", "\x01", *(f"w{i}" for i in range(40))]
    between = [" ", "  ", "\t", ". ", ",", "\n", " "]
    out = []
    for i in range(300):
        text = "".join(w + s for w, s in zip(rng.choice(vocabulary, 60), rng.choice(between, 60), strict=True))
        out.append((["en", "de", None, "und"][i % 4], f"New york CITY {text}new york"))
    return [*out, out[0], ("en", None), ("en", ""), ("xx", "."), ("en", "of the people " * 200_000)]


def spark_rows(spark, rows):
    return spark.createDataFrame([(k, t, 1, "x", 2) for k, t in rows], "lang string, text string, n int, kind string, rank int").repartition(5)


@pytest.mark.parametrize(("longest", "top"), [(3, 2000), (4, 7)])
def test_collocations_match_a_full_count(spark, rows, longest, top):
    found = c.collocations(spark_rows(spark, rows), "lang", "text", longest=longest, top=top).collect()
    want = expected(rows, longest, top=top)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_phrases_with_one_fingerprint_are_told_apart(rows):
    few = [r for r in rows[:120] if r[0] == "en"]
    phrases, _ = counted(few, 2)
    counts = Counter({p: n for (_, p), n in phrases.items() if len(p) == 2})
    (part,) = c.texts(pa.array([t for _, t in few]))
    found = c.Phrases(part, np.zeros(len(part), np.int64))
    first = found.runs(2)
    coarse = found.prints(first, 2) >> np.uint64(58)  # 64 values for hundreds of phrases
    _, check, n, at = c._merged([coarse, found.prints(first, 2, 1), np.ones(len(first), np.int64), first])
    told = Counter()
    for i, k in zip(at.tolist(), n.tolist(), strict=True):
        told[tuple(x.decode() for x in bytes(found.data[found.starts[i] : found.ends[i + 1]]).split())] += k
    assert len(counts) > 64 and told == counts and len(set(check.tolist())) == len(counts)


def test_tables_without_phrases(spark):
    assert c.collocations(spark_rows(spark, [("en", None), (None, "one")]), "lang", "text").count() == 0
    assert c.collocations(spark_rows(spark, [("en", None)]).where("false"), "lang", "text").count() == 0
