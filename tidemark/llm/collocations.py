"""Phrase collocation mining with Rabin-Karp fingerprints.

Prefix polynomials over the characters of a text give the fingerprint of any
run of words in one step. A first scan counts single words and word pairs in
small cells and keeps the cells that reach the wanted frequency, a second one
does so for longer phrases of such pairs. The last scan counts what is left:
fingerprints are summed up together with a pointer to a document that holds the
phrase. Only frequent
phrases are then read from those documents, and scored by how often their
parts occur without each other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.bitfilter import bit_filter, may_hold
from tidemark.llm.flat import LOWER, Texts, mix, texts, words
from tidemark.llm.tables import keep, read

#: Bytes that end a piece of text: no phrase crosses them.
BREAKS = np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)
#: Words of a text in Spark's own pattern.
WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
#: Bytes scanned at a time, and phrases that a task gathers before it passes them on.
SLICE, HELD = 1 << 20, 1 << 20
#: Ranges of 2^24 cells each, in which the first scan counts.
RANGES = 256
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_CODES = np.random.default_rng(20260109).integers(1, 1 << 63, (2, 256), dtype=np.uint64)


class Phrases:
    """All runs of words in some texts, with two independent 64-bit fingerprints each.

    ``seeds`` (one for each text) keep equal phrases of different kinds of text apart.
    """

    def __init__(self, part: Texts, seeds: np.ndarray) -> None:
        data = LOWER[part.data]
        data[np.isin(data, BREAKS)] = 10
        found = words(Texts(data, part.offsets, part.first), lower=False)
        self.data, self.starts, self.ends = data, found.starts, found.ends
        self.text = np.repeat(np.arange(len(part)), np.diff(found.bounds))
        breaks = np.cumsum(data == 10)
        self.piece = breaks[self.starts] + self.text if len(self.starts) else self.text
        self._seeds = seeds.view(np.uint64)[self.text]
        # Words one after another with one space between them.
        used = np.append((data != 10) & (data != 32) & (data != 9), False)
        used[self.ends] = True
        before = np.cumsum(used) - used
        self._from = before[self.starts]
        self._to = self._from + self.ends - self.starts
        chars = np.append(data, np.uint8(32))[used]
        chars[chars < 33] = np.where(np.isin(chars[chars < 33], (9, 10, 32)), 32, chars[chars < 33])
        self._sums, self._back = [], []
        for base, codes in zip(_BASES, _CODES, strict=True):
            powers = np.full(len(chars) + 1, base, np.uint64)
            powers[0] = 1
            np.cumprod(powers, out=powers)
            self._sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[chars] * powers[:-1])]))
            back = np.full(len(chars) + 1, pow(base, -1, 1 << 64), np.uint64)
            back[0] = 1
            self._back.append(np.cumprod(back))

    def runs(self, size: int) -> np.ndarray:
        """First words of all runs of ``size`` words within a piece."""
        n = len(self.starts) - size + 1
        return np.flatnonzero(self.piece[: max(n, 0)] == self.piece[size - 1 :]) if n > 0 else np.zeros(0, np.int64)

    def prints(self, first: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        """Fingerprints of the runs of ``size`` words from ``first`` on."""
        a, b = self._from[first], self._to[first + size - 1]
        return mix((self._sums[which][b] - self._sums[which][a]) * self._back[which][a] + self._seeds[first])

    def cells(self, first: np.ndarray, size: int) -> np.ndarray:
        """The upper 32 bits of the fingerprints."""
        return (self.prints(first, size) >> np.uint64(32)).astype(np.int64)

    def of_pairs(self, size: int, cells: np.ndarray) -> np.ndarray:
        """Those ``runs`` whose word pairs are all in ``cells``."""
        first = self.runs(size)
        for k in range(size - 1):
            first = first[may_hold(cells, self.cells(first + k, 2))]
        return first


def frequent_cells(docs: DataFrame, sizes: Sequence[int], least: int, pairs: Broadcast | None = None) -> DataFrame:
    """Cells (``cell``: 32 bits of the fingerprint) of phrases that occur ``least`` times or more.

    Phrases have one of ``sizes`` words, and only word pairs in the bit filter
    ``pairs`` if it is given. Tasks send their counts in packed arrays. Each
    range of cells is summed up in one array of fixed size, so memory does not
    grow with the text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            cells, n = _summed(held)
            ends = np.searchsorted(cells, np.arange(1, RANGES, dtype=np.uint32) << 24)
            # Sorted cells share their upper bytes, which then take next to no room in a shuffle.
            parts = (cells >> np.uint32(16)).astype(np.uint8), cells.astype(np.uint16), np.minimum(n, least).astype(np.uint32)
            columns = [pa.array([x.tobytes() for x in np.split(y, ends)], pa.binary()) for y in parts]
            return pa.RecordBatch.from_arrays([pa.array(np.arange(RANGES, dtype=np.int32)), *columns], ["range", "high", "low", "n"])

        for batch in batches:
            for part in texts(batch.column("text"), SLICE):
                found = Phrases(part, batch.column("seed").to_numpy()[part.first : part.first + len(part)])
                for size in sizes:
                    cells = found.cells(found.runs(size) if pairs is None else found.of_pairs(size, pairs.value), size).astype(np.uint32)
                    cells, n = np.unique(cells, return_counts=True)
                    held.append((cells, n.astype(np.int32)))
                if sum(len(x[0]) for x in held) > 4 * HELD:
                    held = [_summed(held)]
                    if len(held[0][0]) > 2 * HELD:
                        yield packed()
                        held = []
        if held:
            yield packed()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = -1, np.zeros(1 << 24, np.uint32)

        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(sums >= least) + (current << 24))], ["cell"])

        for batch in batches:
            for at, high, low, n in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if at != current:
                    if current >= 0:
                        yield full()
                    current = at
                    sums[:] = 0
                place = np.frombuffer(high, np.uint8).astype(np.int64) << 16 | np.frombuffer(low, np.uint16)
                sums[place] = np.minimum(sums[place] + np.frombuffer(n, np.uint32), least)
        if current >= 0:
            yield full()

    counts = docs.select("text", "seed").mapInArrow(count, "range int, high binary, low binary, n binary")
    return counts.repartition("range").sortWithinPartitions("range").mapInArrow(add, "cell long")


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Counts (cells, n) of several slices as one."""
    cells, n = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.argsort(cells, kind="stable")
    cells, n = cells[order], n[order]
    at = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])) if len(cells) else order
    return cells[at], np.add.reduceat(n, at, dtype=n.dtype) if len(at) else n


def _merged(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Rows (print, check, n, doc) with equal fingerprints as one: the sum of n, the least doc."""
    order = np.argsort(columns[0], kind="stable")
    key, check, n, doc = (x[order] for x in columns)
    at = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (check[1:] != check[:-1])])) if len(key) else order
    return [key[at], check[at], np.add.reduceat(n, at, dtype=n.dtype), np.minimum.reduceat(doc, at)] if len(key) else columns


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """Words and phrases of up to ``longest`` words that occur ``least`` times or more in texts of one kind.

    ``docs``: kind, text. Returns kind, phrase (one space between words), words
    (their number) and n. Phrases whose first fingerprints are equal are told
    apart by a second one.
    """
    docs = docs.select("kind", "text", F.xxhash64("kind").alias("seed"), F.hash("kind", "text").alias("doc")).where("text is not null")
    spark = docs.sparkSession
    cells = bit_filter(frequent_cells(docs, (1, 2), least), "cell")
    if longest > 2:
        cells |= bit_filter(frequent_cells(docs, range(3, longest + 1), least, spark.sparkContext.broadcast(cells)), "cell")
    shared = spark.sparkContext.broadcast(cells)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def gathered() -> list[np.ndarray]:
            return _merged([np.concatenate(x) for x in zip(*held, strict=True)])

        def out(columns: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(columns[0].view(np.int64)), pa.array(columns[1].view(np.int64)), *map(pa.array, columns[2:])], ["print", "check", "n", "doc"])

        for batch in batches:
            doc, seed = batch.column("doc").to_numpy(), batch.column("seed").to_numpy()
            for part in texts(batch.column("text"), SLICE):
                found = Phrases(part, seed[part.first : part.first + len(part)])
                for size in range(1, longest + 1):
                    first = found.of_pairs(size, shared.value) if size > 2 else found.runs(size)
                    first = first[may_hold(shared.value, found.cells(first, size))]
                    held.append(_merged([found.prints(first, size), found.prints(first, size, 1), np.ones(len(first), np.int32), doc[part.first + found.text[first]]]))
                if sum(len(x[0]) for x in held) > 2 * HELD:
                    held = [gathered()]
                    if len(held[0][0]) > HELD:
                        yield out(held[0])
                        held = []
        if held:
            yield out(gathered())

    counts = docs.select("text", "seed", "doc").mapInArrow(count, "print long, check long, n int, doc int")
    counts = keep(counts.groupBy("print", "check").agg(F.sum("n").alias("n"), F.min("doc").alias("doc")).where(F.col("n") >= least), "phrases")

    pointed = spark.sparkContext.broadcast(bit_filter(counts, "doc"))

    @F.pandas_udf("boolean")
    def is_pointed(doc: pd.Series) -> pd.Series:
        return pd.Series(may_hold(pointed.value, doc.to_numpy()))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column("text"), SLICE):
                rows = slice(part.first, part.first + len(part))
                found = Phrases(part, batch.column("seed").to_numpy()[rows])
                wanted = np.unique(batch.column("prints").slice(part.first, len(part)).flatten().to_numpy().view(np.uint64))
                raw = found.data.tobytes()
                for size in range(1, longest + 1):
                    first = found.runs(size)
                    prints = found.prints(first, size)
                    use = np.flatnonzero(np.isin(prints, wanted))
                    check = found.prints(first[use], size, 1)
                    once = np.unique(np.stack([prints[use], check]), axis=1, return_index=True)[1]
                    first, prints, check = first[use][once], prints[use][once], check[once]
                    phrase = [b" ".join(raw[a:b].split()).decode() if size > 1 else raw[a:b].decode() for a, b in zip(found.starts[first].tolist(), found.ends[first + size - 1].tolist(), strict=True)]
                    kind = batch.column("kind").take(pa.array(part.first + found.text[first]))
                    yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(check.view(np.int64)), kind, pa.array(phrase, pa.string()), pa.array(np.full(len(first), size, np.int32))], ["print", "check", "kind", "phrase", "words"])

    asked = counts.groupBy("doc").agg(F.collect_list("print").alias("prints"))
    spelled = docs.where(is_pointed("doc")).join(asked, "doc").select("kind", "text", "seed", "prints")
    spelled = spelled.mapInArrow(spell, "print long, check long, kind string, phrase string, words int").dropDuplicates(["print", "check"])
    return counts.join(spelled, ["print", "check"]).select("kind", "phrase", "words", "n")


def _part(start: int | Column, size: int | Column) -> Column:
    """Words of the phrase from ``start`` (from 1) on."""
    return F.array_join(F.slice("_words", start, size), " ")


def collocations(docs: DataFrame, kind: str, text: str, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each ``kind`` of text whose words belong together most.

    A-Z count as a-z; phrases do not cross punctuation or line breaks. A
    candidate has 2 to ``longest`` words and occurs ``least`` times or more.
    Its score is its squared frequency (a) by the frequencies of two parts (l
    and r), in millionths rounded down, for the cut with the lowest score.
    Candidates inside a longer one that has ``covered`` per cent of their
    occurrences are left out. Ties go by frequency, then by phrase. n is the
    number of words in all texts of the kind. Null texts count as empty, a null
    kind as ``und``; repeated rows count as often as they occur. Returns kind,
    rank (from 1), phrase, a, l, r, n and score; no rows without a candidate.
    """
    given = docs.select(F.coalesce(F.col(kind).cast("string"), F.lit("und")).alias("kind"), F.col(text).alias("text"))
    found = keep(frequent_phrases(given, longest, least), "phrases")
    long = found.where("words > 1").withColumn("_words", F.split("phrase", " "))

    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(k.alias("k"), _part(1, k).alias("left"), _part(k + 1, F.col("words") - k).alias("right")))
    cut = long.select("kind", "phrase", F.col("n").alias("a"), F.inline(cuts))
    part = found.select("kind", F.col("phrase").alias("left"), F.col("n").alias("l"))
    cut = cut.join(part, ["kind", "left"]).join(part.toDF("kind", "right", "r"), ["kind", "right"])
    score = F.expr("1000000 * cast(a as decimal(19, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cut.groupBy("kind", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    starts = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: _part(at, size))))
    inside = long.where("words > 2").select("kind", F.explode(starts).alias("phrase"), "n").groupBy("kind", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(inside, ["kind", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a")

    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    sizes = given.groupBy("kind").agg(F.sum(F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))).alias("n"))
    return best.join(sizes, "kind").select("kind", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2,000 collocations of two or three words in the documents of each language."""
    return collocations(read(spark, data_dir, "documents"), "lang", "text").withColumnRenamed("kind", "lang")
