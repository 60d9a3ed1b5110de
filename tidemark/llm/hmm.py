"""A hidden Markov language model and exact likelihoods of whole texts.

A text is a sequence of words and an end token. Frequent words are classes of
their own, other words share a class with those of the same last three bytes.
Latent states emit classes; a shared class gives each of its words the share
of its smoothed count. States are trained by Baum-Welch: tasks return expected
counts, Spark adds them up. The scaled forward recursion gives the likelihood.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import bucket_of, keep, read

#: Words with a class of their own, classes of other words, and words whose counts every task knows.
OWN, SHARED, KNOWN = 4096, 1024, 65_536
END = OWN + SHARED
SMOOTH = 0.1


@dataclass
class Hmm:
    """Start, transition (state by state) and emission (class by state) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int) -> Hmm:
        """``counts``: rows start, each state's moves, each class's emissions; columns states."""
        emit = counts[1 + states :] + 1e-3
        emit = emit + emit.sum(1, keepdims=True) * 1e-3 / states  # no state rules a class out
        move, start = counts[1 : 1 + states] + 1e-2, counts[0] + 1e-2
        return cls(*(x.astype(np.float32) for x in (start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))))

    def run(self, sequences: list[np.ndarray], counts: np.ndarray | None = None) -> np.ndarray:
        """log10 likelihood of each sequence of classes; with ``counts``, expected counts are added to it.

        Sequences of like length advance together, longest first.
        """
        out = np.zeros(len(sequences))
        order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        lo = 0
        while lo < len(order):
            own = order[lo : lo + max(1, (1 << 19) // len(sequences[order[lo]]))]
            lo += len(own)
            out[own] = self._together([sequences[i] for i in own], counts)
        return out

    def _together(self, sequences: list[np.ndarray], counts: np.ndarray | None) -> np.ndarray:
        size = np.array([len(x) for x in sequences])
        steps, k = int(size[0]), len(self.start)
        seen = np.full((steps, len(size)), END, np.int32)
        for i, x in enumerate(sequences):
            seen[: len(x), i] = x
        live = np.searchsorted(-size, -np.arange(steps), side="left")
        alpha, scale = np.zeros((steps, len(size), k), np.float32), np.ones((steps, len(size)), np.float32)
        for t in range(steps):
            n = live[t]
            now = (self.start if t == 0 else alpha[t - 1, :n] @ self.move) * self.emit[seen[t, :n]]
            scale[t, :n] = now.sum(1)
            alpha[t, :n] = now / scale[t, :n, None]
        total = np.log10(scale.astype(np.float64)).sum(0)
        if counts is not None:
            beta = np.ones((len(size), k), np.float32)
            moves = np.zeros((k, k))
            for t in range(steps - 1, 0, -1):
                n = live[t]
                ahead = self.emit[seen[t, :n]] * beta[:n] / scale[t, :n, None]
                alpha[t, :n] *= beta[:n]
                moves += alpha[t - 1, :n].T @ ahead
                beta[:n] = ahead @ self.move.T
            alpha[0] *= beta
            counts[0] += alpha[0].sum(0)
            counts[1 : 1 + k] += moves * self.move
            flat = seen.ravel()
            for j in range(k):
                counts[1 + k :, j] += np.bincount(flat, alpha[:, :, j].ravel(), minlength=END + 1)
        return total


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (A-Z lower-cased) occurs: word, n. Tasks count before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                found.update((text.as_py() or "").encode().lower().split())
                if len(found) > 400_000:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """What every task knows of the words: places of the most frequent in ``classes`` and ``logs`` (of smoothed counts), and the log sizes of shared classes."""

    words: dict[bytes, int]
    classes: np.ndarray
    logs: np.ndarray
    shared: np.ndarray
    end: float


def shared_class(word: bytes) -> int:
    return OWN + zlib.crc32(word[-3:]) % SHARED


def _vocabulary(counts: DataFrame, documents: int) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN).collect()
    words = {bytes(r["word"]): i for i, r in enumerate(top)}
    classes = np.array([i if i < OWN else shared_class(w) for w, i in words.items()] + [0], np.uint16)
    logs = np.log10(np.array([r["n"] for r in top] + [0]) + SMOOTH)
    logs[-1] = 0  # stands for a word that is not among these
    group = F.crc32(F.substring("word", -3, 3)) % SHARED
    sums = counts.groupBy(group.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    tokens, types = np.zeros(SHARED), np.zeros(SHARED)
    for r in sums:
        tokens[r["class"]], types[r["class"]] = r["n"], r["words"]
    for r in top[:OWN]:
        at = shared_class(bytes(r["word"])) - OWN
        tokens[at] -= r["n"]
        types[at] -= 1
    return Vocabulary(words, classes, logs, np.log10(tokens + SMOOTH * (types + 1)), float(np.log10(documents + SMOOTH)))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Class sequences of ``docs`` (doc_id, held_out, text), and the words whose counts are still to be joined.

    Columns: row (a number of its own), doc_id, held_out, n_tokens, n_known,
    counted (sum of the known log counts), within (log shares of known words in
    shared classes, less the log sizes of all shared classes met), classes
    (16-bit integers), rare (words beyond ``KNOWN``, repeated as they occur).
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "held_out", "n_tokens", "n_known", "counted", "within", "classes", "rare"]

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sizes, end = shared.value.words, shared.value.shared, shared.value.end
        absent = len(known)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part, rows = batch.slice(lo, 500), []
                for text in part.column(2):
                    words = (text.as_py() or "").encode().lower().split()
                    place = np.fromiter(map(known.get, words, repeat(absent)), np.int32, len(words))
                    at = np.flatnonzero(place == absent)
                    rare = [words[i] for i in at.tolist()]
                    classes, logs = np.append(shared.value.classes[place], np.uint16(END)), np.append(shared.value.logs[place], end)
                    classes[at] = list(map(shared_class, rare))
                    inside = (classes >= OWN) & (classes < END)
                    rows.append((len(words) + 1, len(words) + 1 - len(rare), logs.sum(), logs[inside].sum() - sizes[classes[inside] - OWN].sum(), classes.tobytes(), rare))
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds))], names)

    made = docs.select("doc_id", "held_out", "text").mapInArrow(make, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, counted double, within double, classes binary, rare array<binary>")
    return made.withColumn("row", F.monotonically_increasing_id())


def _expected(sequences: DataFrame, model: Hmm) -> np.ndarray:
    """Expected counts over all ``sequences`` (classes), added up by Spark."""
    shared, states = sequences.sparkSession.sparkContext.broadcast(model), len(model.start)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((1 + states + END + 1, states))
        for batch in batches:
            for lo in range(0, batch.num_rows, 4000):
                shared.value.run([np.frombuffer(x.as_py(), np.uint16) for x in batch.column(0).slice(lo, 4000)], counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), *(pa.array(counts[:, j].copy()) for j in range(states))], ["at", *(f"s{j}" for j in range(states))])

    kinds = ", ".join(f"s{j} double" for j in range(states))
    sums = sequences.select("classes").mapInArrow(count, f"at long, {kinds}").groupBy("at").agg(*(F.sum(f"s{j}").alias(f"s{j}") for j in range(states)))
    return sums.orderBy("at").toPandas().iloc[:, 1:].to_numpy(float)


def train(sequences: DataFrame, states: int = 8, rounds: int = 2, warm: int = 1500) -> Hmm:
    """Baum-Welch over all ``sequences`` (row, n_tokens, classes).

    ``rounds`` passes go over the whole corpus. They start from a model fitted to
    at most ``warm`` sequences of at most 1000 tokens, which only sets where the
    states begin.
    """
    picked = sequences.where("n_tokens <= 1000").orderBy(F.xxhash64("row")).limit(warm).select("classes").collect()
    first = [np.frombuffer(r["classes"], np.uint16) for r in picked]
    counts = np.random.default_rng(5).random((1 + states + END + 1, states)) + 0.5
    counts[1 : 1 + states] += 10 * states * np.eye(states)
    for _ in range(15 if first else 0):
        model = Hmm.from_counts(counts, states)
        counts = np.zeros_like(counts)
        model.run(first, counts)
    for _ in range(rounds):
        more = _expected(sequences, Hmm.from_counts(counts, states))
        counts = more if len(more) else counts
    return Hmm.from_counts(counts, states)


def score_documents(docs: DataFrame, held_out: str) -> DataFrame:
    """log10 likelihoods of all ``docs`` (doc_id, text) under a model of those where ``held_out`` is false.

    Returns doc_id, held_out, n_tokens (end included), n_known (tokens met in
    training), train_tokens, base_score (of smoothed word frequencies) and
    score. A null text is empty and has just its end. Without training
    documents every word is unknown.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    counts = keep(word_counts(docs.where("not held_out")), "hmm")
    documents = docs.where("not held_out").count()
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, types = tokens + documents, types + (documents > 0)
    rows = keep(encode(docs, _vocabulary(counts, documents)), "hmm")
    model = docs.sparkSession.sparkContext.broadcast(train(rows.where("not held_out")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 4000):
                part = batch.slice(lo, 4000)
                found = model.value.run([np.frombuffer(x.as_py(), np.uint16) for x in part.column(1)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], ["row", "likelihood"])

    rare = rows.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    rare = rare.join(counts, "word", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("_logs"),
    )
    found = rows.select("row", "classes").mapInArrow(score, "row long, likelihood double")
    out = rows.drop("classes", "rare").join(found, "row").join(rare, "row", "left").fillna(0, ["_known", "_logs"])
    end_known = 0 if documents else 1
    return out.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") - end_known + F.col("_known")).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + F.col("_logs") - F.col("n_tokens") * float(np.log10(tokens + SMOOTH * (types + 1)))).alias("base_score"),
        (F.col("likelihood") + F.col("within") + F.col("_logs")).alias("score"),
    )


def hidden_markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihoods of all documents; a tenth, by a checksum of doc_id, is held out of training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", (bucket_of("doc_id", 10) == 0).alias("_held"))
    return score_documents(docs.select("doc_id", "text", "_held"), "_held")
