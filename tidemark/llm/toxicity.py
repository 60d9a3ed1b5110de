"""Toxicity by a support vector machine with a gapped subsequence kernel.

The kernel compares short windows, one word or two neighbours, by the
four-letter subsequences that their words share, where one letter may be
skipped (at half the weight), so an insult with inserted characters still
resembles itself. Characters other than letters are left out first, and single
letters with blanks between them make one word. Landmark windows give a Nyström approximation in which a linear
support vector machine is trained. As the kernel has finitely many features,
the trained function folds into one weight per subsequence, and a text of any
length is scored in one pass. A text is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.flat import texts
from tidemark.llm.tables import BLANKS, bucket_of, keep, read

SKIP = np.float32(0.5)
#: Numbers that subsequences are hashed to.
SIZE = 1 << 16
#: Letters a-z are 1 to 26, bytes of other letters 27 to 30, a word's start is 31, all else is left out.
START = 31
CODES = np.zeros(256, np.int32)
CODES[97:123] = CODES[65:91] = np.arange(1, 27)
CODES[128:] = 27 + np.arange(128) % 4
CODES[[9, 10, 11, 12, 13, 32]] = START
#: Score of a text without a word of three letters.
NOTHING = -3.0


def _code(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of texts that begin at ``begins``, each after a word start (31), and where each text's codes begin."""
    code = np.insert(CODES[data], begins, START)
    solid = code > 0
    first = (np.cumsum(solid) - 1)[begins + np.arange(len(begins))]
    code = code[solid]
    fixed = np.zeros(len(code), bool)
    fixed[first] = True
    starts = np.flatnonzero(code == START)
    letters = np.diff(np.append(starts, len(code))) - 1
    stay = np.ones(len(code), bool)
    full = fixed[starts] | (letters > 0)
    stay[starts[~full]] = False
    starts, letters = starts[full], letters[full]
    spaced = starts[1:][(letters[1:] == 1) & (letters[:-1] <= 1)]
    stay[spaced[~fixed[spaced]]] = False
    return np.append(code[stay], [START] * 4).astype(np.int32), (np.cumsum(stay) - 1)[first]


def _features(code: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Subsequences of four that begin at each code, as numbers, and their weights: without a gap, and with one at each place."""
    a, b, c, d, e = (code[i : len(code) - 4 + i] for i in range(5))
    near = (b < START) & (c < START) & (d < START)
    far = (near & (e < START)) * SKIP

    def number(*letters: np.ndarray) -> np.ndarray:
        joined = letters[0] << 15 | letters[1] << 10 | letters[2] << 5 | letters[3]
        return (joined * np.int64(0x9E3779B1) >> 12) & (SIZE - 1)

    return [(number(a, b, c, d), near.astype(np.float32)), (number(a, c, d, e), far), (number(a, b, d, e), far), (number(a, b, c, e), far)]


def _square(letters: np.ndarray) -> np.ndarray:
    """Squared length of a word's feature vector, taken as if no subsequence came twice."""
    return (np.maximum(letters - 2, 0) + 3 * SKIP**2 * np.maximum(letters - 3, 0)).astype(np.float32)


def _letters(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its number of letters."""
    starts = np.flatnonzero(code[:-4] == START)
    return starts, np.diff(np.append(starts, len(code) - 4)) - 1


def _vectors(windows: list[str]) -> np.ndarray:
    """Feature vectors of windows, of about unit length."""
    out = np.zeros((len(windows), SIZE), np.float32)
    for row, window in zip(out, windows, strict=True):
        code, _ = _code(np.frombuffer(window.encode(), np.uint8), np.array([0]))
        for number, weight in _features(code):
            np.add.at(row, number, weight)
        row /= max(1.0, float(np.sqrt(_square(_letters(code)[1]).sum())))
    return out


def _spoilt(word: str) -> list[str]:
    """``word`` with one more letter, at each place inside it."""
    return [f"{word[:i]}{chr(97 + 7 * i % 26)}{word[i:]}" for i in range(1, len(word))]


@dataclass
class Model:
    """``weights`` per subsequence and ``bias`` score a window; ``slope`` and ``shift`` turn a text's score into a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The score of the worst window of each text."""
        code, first = _code(data, begins)
        value = sum(self.weights[number] * weight for number, weight in _features(code))
        starts, letters = _letters(code)
        use = letters >= 3
        word, square = np.add.reduceat(value, starts)[use], _square(letters[use])
        text = np.searchsorted(first, starts[use], side="right") - 1
        out = np.full(len(begins), NOTHING, np.float32)
        np.maximum.at(out, text, word / np.sqrt(square) + np.float32(self.bias))
        both = np.flatnonzero(text[1:] == text[:-1])
        np.maximum.at(out, text[both], (word[both] + word[both + 1]) / np.sqrt(square[both] + square[both + 1]) + np.float32(self.bias))
        return out

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * margin.astype(float) + self.shift)))


def _newton(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; the last column of ``x`` is the constant 1."""
    w = np.zeros(x.shape[1])
    penalty = np.eye(len(w))
    penalty[-1, -1] = 1e-6
    active = None
    for _ in range(50):
        now = y * (x @ w) < 1
        if active is not None and (now == active).all():
            break
        active = now
        root = np.sqrt(weight[now])
        part = x[now]
        part *= root[:, None]
        w = np.linalg.solve(penalty + cost * part.T @ part, cost * part.T @ (root * y[now]))
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through (x, y), held back from a hard step where x separates y."""
    ridge = np.diag([1.0, 1e-3])
    z, w = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ w))
        w += np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + ridge, z.T @ (y - p) - ridge @ w)
    return float(w[0]), float(w[1])


def score_texts(docs: DataFrame, model: Model, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` with the margin and the score (0 to 1) of its text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [*columns, "margin", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(len(names) - 2)):
                margin = shared.value.margins(part.data, part.offsets[:-1])
                kept = [batch.column(i).slice(part.first, len(part)) for i in range(len(names) - 2)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(margin.astype(float)), pa.array(shared.value.probability(margin))], names)

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)
    return docs.select(*columns, F.col("text").alias("_text")).mapInArrow(score, f"{kinds}margin double, score double")


def train(docs: DataFrame, labels: DataFrame, sample: int = 12_000, words: int = 4_000, landmarks: int = 400) -> Model:
    """A model from labelled documents.

    ``labels``: doc_id, toxic (0 or 1; null rows are left out). At most
    ``sample`` labelled documents are used, picked by a hash of doc_id. Spark
    counts for each of their words and pairs of neighbouring words how many toxic
    and clean documents hold it; those that mark toxic documents, also with a
    letter inserted, and clean ones that come close to them (at most ``words``
    at a time), train the machine. Without both labels all texts score alike.
    """
    picked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    share = rows.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < share < 1:
        return Model(np.zeros(SIZE, np.float32), 0.0, 0.0, 20.0 if share else -20.0)
    split = rows.select("toxic", F.filter(F.split(F.lower("text"), BLANKS), lambda w: F.length(w).between(3, 64)).alias("words"))
    less = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, less), F.slice("words", 2, less), lambda a, b: F.concat(a, F.lit(" "), b))
    found = split.select("toxic", F.explode(F.array_distinct(F.concat("words", pairs))).alias("text"))
    counts = found.groupBy("text").agg(F.sum("toxic").cast("double").alias("bad"), F.count("*").cast("double").alias("n"))
    counts = keep(counts.where((F.col("n") >= 3) | ~F.contains("text", F.lit(" "))), "toxicity")
    telling = (F.col("bad") - share * F.col("n")) / F.sqrt(share * F.col("n") + 0.5)
    toxic = counts.where((telling > 3) & (F.col("bad") >= 3) & (F.col("bad") > 0.7 * F.col("n")))
    clean = counts.where((F.col("n") > F.col("bad")) & (telling <= 3))
    table = {r["text"]: (1.0, r["bad"]) for r in toxic.orderBy(telling.desc(), "text").limit(words).collect()}
    worst = list(table)[: landmarks // 2]
    table = {x: (1.0, table[w][1]) for w in worst if " " not in w for x in _spoilt(w)} | table
    marks = _vectors([*worst, *(r["text"] for r in clean.orderBy(F.desc("n"), "text").limit(landmarks // 2).collect())])
    value, vector = np.linalg.eigh((marks @ marks.T).astype(float))
    root = vector[:, value > 1e-3] / np.sqrt(value[value > 1e-3])
    held = np.flatnonzero(marks.any(0))  # a few of all subsequences
    marks = marks[:, held]
    hard = clean.orderBy(F.xxhash64("text"), "text")
    for _ in range(3):
        # Each round adds the clean words that the machine so far takes for the most toxic.
        table |= {r["text"]: (-1.0, r["n"]) for r in hard.limit(words).collect()}
        order = list(table)
        x = np.ones((len(order), root.shape[1] + 1))
        for i in range(0, len(order), 50):
            x[i : i + 50, :-1] = _vectors(order[i : i + 50])[:, held] @ marks.T @ root
        sign, n = np.array([table[w] for w in order]).T
        w = _newton(x, sign, np.sqrt(n), 10.0)
        weights = np.zeros(SIZE, np.float32)
        weights[held] = marks.T @ (root @ w[:-1])
        model = Model(weights, float(w[-1]))
        hard = score_texts(clean, model, "text", "n").orderBy(F.desc("margin"), "text")
    seen = score_texts(rows, model, "toxic").select("margin", "toxic").toPandas()
    model.slope, model.shift = _logistic(seen["margin"].to_numpy(float), seen["toxic"].to_numpy(float))
    return model


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) that score below ``limit`` under a model of ``labels``."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        margins = [model.value.margins(part.data, part.offsets[:-1]) for part in texts(text)]
        return pa.array(model.value.probability(np.concatenate([np.zeros(0), *margins])))

    return docs.where(score("text") < limit)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents: doc_id, held_out, score, predicted (1 from a score of 0.3 on).

    Labels of held-out documents (a quarter, by a checksum of doc_id) are not used.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read(spark, data_dir, "labels").where(bucket_of("doc_id", 4) != 2))
    scored = score_texts(docs, model, "doc_id")
    return scored.select("doc_id", (bucket_of("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
