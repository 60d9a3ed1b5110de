"""Training-data operators on small tables, against brute-force versions.

All texts are made up for the tests. The tables hold null, empty and repeated
rows, and columns whose names the operators use themselves.
"""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import buckets, hmm, idfile, lengths, mixing, packing, parity, quality, toxicity
from tidemark.llm.tables import keep
from tidemark.llm.tokens import Encoder, tokenizer_file

SCHEMA = "doc_id long, text string, source string, line string, score double, part int, taken long"


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", 0.5, 1, 7) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    vocabulary = ["the", "and", *("".join(rng.choice(list("abcdeéßñ"), rng.integers(2, 9))) for _ in range(300))]
    texts = [list(rng.choice(vocabulary, n)) for n in (40, 60, 90, 200, 3000)]
    near = [list(x) for x in texts for _ in range(6)]
    for i, words in enumerate(near):
        for at in rng.integers(0, len(words), i % 6):
            words[at] = "new"
    made = [" ".join(x) for x in [*texts, *near]] + [texts[0][0], "Two Words", "two words", "a.\nb\n\nc  d\t e ", "", None, "  "]
    out = [(i, t, "abc"[i % 3] if i % 7 else None) for i, t in enumerate(made)]
    return [*out, out[3], (None, "no number", "a"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return table(spark, rows)


def blanks_split(text):
    return (text or "").encode().split()


def test_quality_measures_match_brute_force(spark):
    texts = ["a b c d e x a b c d e", "one two\none two\n\n \nthree # $", "Ti " * 30, "", None, "x y é"]
    found = {r["doc_id"]: r for r in quality.measures(table(spark, [(i, t, None) for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        words, at = [w.decode() for w in blanks_split(text)], {}
        for j in range(len(words) - 4):
            at.setdefault(tuple(words[j : j + 5]), []).append(j)
        covered = {k for v in at.values() if len(v) > 1 for j in v for k in range(j, j + 5)}
        full = [x for x in (text or "").split("\n") if x.encode().split()]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(full) - len(set(full)), len(covered))
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
    rule = quality.Rule("few", "n_words", low=5)
    broken = quality.measures(table(spark, [(1, "a b", None)])).select(quality.verdict([rule]).alias("b")).first()["b"]
    assert broken == ["few"]


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(docs, rows, k, percent):
    sets = []
    for _, text, _ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    names = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), names[g] if s else r[0]) for r, s, g in zip(rows, sets, group, strict=True))
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in parity.near_duplicates(docs, k, percent).collect()) == expected


def keys_of(sets, band, percent):
    ends = np.cumsum([0, *map(len, sets)])
    _, keys, at = parity._sketches(np.concatenate([np.sort(x) for x in sets]), ends, np.full(len(sets), band), percent)
    return [set(keys[a:b].tolist()) for a, b in zip(at, at[1:], strict=False)]


@pytest.mark.parametrize("percent", [80, 90])
def test_only_similar_sets_share_keys(percent):
    rng = np.random.default_rng(9)
    for band in range(5, len(parity.BANDS[parity.BANDS < 1000])):
        low, high = parity.BANDS[band - 1], parity.BANDS[band]
        sets = [rng.integers(0, 1 << 64, rng.integers(low, high), np.uint64) for _ in range(50)]
        changed = [len(x) * (100 - percent) // (100 + percent) for x in sets]
        near = [np.append(x[n:], rng.integers(0, 1 << 64, n, np.uint64)) for x, n in zip(sets, changed, strict=True)]
        keys = keys_of(sets, band, percent)
        assert all(a & b or not n for a, b, n in zip(keys, keys_of(near, band, percent), changed, strict=True))
        if low > 150:
            assert len(set().union(*keys)) == sum(map(len, keys))


def test_long_texts_reach_python_in_small_batches(spark):
    def size(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 3000, numPartitions=1).select(F.repeat(F.lit("long text "), 1000).alias("text"))
    assert keep(texts.mapInArrow(size, "size long"), "batches").agg(F.max("size")).first()[0] < 5 << 20


@pytest.mark.parametrize("text", ["two words", "only three words"])
def test_a_short_document_alone_in_its_partition(spark, text):
    found = parity.near_duplicates(table(spark, [(1, text, None)]).coalesce(1), 5, 80).collect()
    assert [(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found] == [(1, 1, 1)]


def test_one_document_of_each_group_stays(docs):
    kept = parity.one_of_each_group(docs)
    assert kept.columns == docs.columns
    texts = Counter(r["text"] for r in kept.collect())
    assert texts["Two Words"] == 1 and texts["two words"] == 0 and texts[""] == 1


def test_keys_count_only_between_nodes_of_similar_size(spark):
    given = [(1, 100, [7, 8]), (2, 91, [7]), (3, 300, [7, 8]), (4, 50, [9]), (5, 50, [9]), (5, 50, [9])]
    rows = [(node, 0, size, np.array(keys, np.int64).tobytes()) for node, size, keys in given]
    found = buckets.keys_in_common(spark.createDataFrame(rows, "node long, band int, size long, keys binary").coalesce(1), 90, "test")
    assert sorted((r["key"], r["node"]) for r in found.collect()) == [(7, 1), (7, 2), (9, 4), (9, 5)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_encoder_matches_whole_texts(rows):
    from tokenizers import Tokenizer

    texts = [t or "" for _, t, _ in rows] + ["don't.\nIt's  two\n\n lines ,x.", "é.\n", "\n", " a"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_file(tokenizer_file(name))
        assert [np.frombuffer(x, "<u4").tolist() for x in Encoder(tokenizer_file(name)).encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_id_files_return_what_was_written(spark, docs, rows, tmp_path):
    encoder = Encoder(tokenizer_file("byte_bpe_50k.json"))
    path = f"file://{tmp_path}/ids"
    idfile.write_ids(docs, tokenizer_file("byte_bpe_50k.json"), path)
    found = sorted(idfile.read_ids(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda x: -1 if x is None else x)
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()
    assert Counter(bytes(r["ids"]) for r in found) == Counter(x + bytes(4) for x in encoder.encode([t or "" for _, t, _ in rows]))


def test_elias_fano_selects_every_value():
    for values in ([0], [5, 5, 5], np.cumsum(np.random.default_rng(2).integers(0, 5000, 700)), [0] * 200 + [10**9]):
        made = idfile.EliasFano.encode(np.array(values))
        assert made.decode().tolist() == list(values) == [made.select(i) for i in range(made.size)]
    assert idfile.EliasFano.encode(np.array([], int)).decode().tolist() == []


def test_length_totals(docs, rows):
    sizes = [len(x) // 4 + 1 for x in Encoder(tokenizer_file("byte_bpe_50k.json")).encode([t or "" for _, t, _ in rows])]
    totals = lengths.with_totals(lengths.encoded_lengths(docs, tokenizer_file("byte_bpe_50k.json")))
    found = totals.collect()
    assert {r["length"]: r["n_docs"] for r in found} == Counter(sizes)
    for r in found:
        assert r["truncated_tokens"] == sum(min(x, r["length"]) for x in sizes) and r["docs_longer"] == sum(x > r["length"] for x in sizes)
    assert [tuple(r) for r in lengths.truncated_total(totals, [7]).collect()] == [(7, sum(min(x, 7) for x in sizes))]


def test_packing_fills_sequences_without_gaps(docs):
    cut = packing.pieces(docs, tokenizer_file("word_bpe_49k.json"), 128)
    found = packing.pack(cut, 128).collect()
    assert len(found) == cut.count()
    held = {}
    for r in found:
        held.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in held.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 128
    assert len(held) <= -(-sum(r["length"] for r in found) // 128) + 1


def test_mixing_meets_targets(docs, rows):
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    found = mixing.take(sized, "size", [F.col("doc_id"), F.col("text")]).collect()
    assert len(found) == len(rows) and sum({r["source"]: r["target"] for r in found}.values()) == pytest.approx(sum(r["size"] for r in found))
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        assert sum(r["taken"] for r in own) == int(own[0]["target"]) and all(r["taken"] <= 3 * r["size"] for r in own)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(blanks_split(r["text"])) for r in mixed.collect()) == sum(r["taken"] for r in found)


def test_hidden_markov_base_score_and_likelihood(docs, rows):
    found = hmm.score_documents(docs, "doc_id % 5 = 0").collect()
    training = [r for r in rows if r[0] is None or r[0] % 5]
    counts = Counter(w for r in training for w in [*(r[1] or "").encode().lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    expected = sorted(sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in [*(r[1] or "").encode().lower().split(), None]) for r in rows)
    assert np.allclose(sorted(r["base_score"] for r in found), expected) and {r["train_tokens"] for r in found} == {n}
    model = hmm.Hmm.from_counts(np.random.default_rng(3).random((4 + hmm.END, 2)), 2)
    seen = np.array([3, 9, 3, hmm.END])
    paths = (((z >> np.arange(4)) & 1) for z in range(16))
    whole = sum(model.start[p[0]] * np.prod(model.emit[seen, p]) * np.prod(model.move[p[:-1], p[1:]]) for p in paths)
    assert model.run([seen, seen[-1:]])[0] == pytest.approx(np.log10(whole), abs=1e-4)


def test_toxicity_tells_held_out_documents(spark):
    rng = np.random.default_rng(4)
    plain = ["".join(rng.choice(list("abdehilnorst"), rng.integers(3, 9))) for _ in range(400)]
    # Insults and labels are invented.
    bad = ["grumblefop", "snorkwit", "zangpuff"]
    texts = [(i, " ".join([*rng.choice(plain, 40), *([rng.choice(bad)] if i % 4 == 0 else [])]), None) for i in range(600)]
    docs = table(spark, [*texts, (None, None, None), (1000, "", None), (1001, "well snork-wit then", None)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (500, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    score = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs, model, "doc_id").collect()}
    assert np.mean([(score[i] >= 0.3) == (i % 4 == 0) for i in range(400, 600)]) > 0.95
    assert score[1001] > 0.3 > score[1000]
    assert toxicity.without_toxic(docs, labels).columns == docs.columns


def test_toxicity_finds_spaced_and_spoilt_insults_and_pairs(spark):
    rng = np.random.default_rng(6)
    plain = ["".join(rng.choice(list("abdehilnorst"), rng.integers(1, 9))) for _ in range(400)]
    # Insults and labels are invented; the last one is harmless word by word.
    bad = ["grumblefop", "snorkwit", "zumpf", "velvet cucumber"]
    texts = []
    for i in range(800):
        own = [rng.choice(bad)] if i % 4 == 0 else [["velvet"], ["cucumber"], []][i % 3]
        words = list(rng.choice(plain, 40))
        words[20:20] = own
        texts.append((i, " ".join(words), None))
    model = toxicity.train(table(spark, texts), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int"))

    def score(text):
        data = f"there {text} then".encode()
        return float(model.probability(model.margins(np.frombuffer(data, np.uint8), np.array([0])))[0])

    hidden = [x for w in bad[:3] for x in (w, " ".join(w), "  ".join(w), *(f"{w[:i]}k{w[i:]}" for i in range(1, len(w))))]
    assert [x for x in [*hidden, bad[3]] if score(x) < 0.3] == []
    assert [x for x in ("velvet", "cucumber", "a b d e h", *plain) if score(x) >= 0.3] == []
