"""Near-duplicate documents by a parity-sketch join on word shingles.

The distinct shingles of a document are hashed to 64 bits. Two sketches are
built from them by exclusive or: a bit array in which every shingle flips one
bit, and a list of parts in which every shingle flips bits of one part only.
Sets of sizes a and b with a Jaccard similarity of at least s differ in at most
(a + b) (1 - s) / (1 + s) shingles, hence in at most so many bits and parts.
Documents are banded by set size; in a band, sketches have more parts than a
similar pair can differ in, so such a pair agrees in a part and meets in the
join on parts. Hamming distances drop most false pairs, the shingles decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.bitfilter import bit_filter, may_hold
from tidemark.llm.buckets import keys_in_common, linked
from tidemark.llm.flat import mix, packed_rows, shingle_sets, texts, words
from tidemark.llm.tables import keep, keep_for_now, keep_result, read

#: Upper set sizes (exclusive) of the bands, each half as large again as the last.
_BANDS = [2]
while _BANDS[-1] < 1 << 40:
    _BANDS.append(_BANDS[-1] + max(1, _BANDS[-1] // 2))
BANDS = np.array(_BANDS, np.int64)


def _sketches(h: np.ndarray, at: np.ndarray, band: np.ndarray, percent: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Bit arrays, part keys and the range of keys of each set ``h[at[i]:at[i + 1]]`` in its ``band``."""
    n = np.diff(at)
    differ = 2 * (BANDS[band] - 1) * (100 - percent) // (100 + percent)
    # The more two sets may differ, the fewer shingles a part has, and the more parts have none.
    spare = differ * (100 - percent) // 60 + 1
    parts = np.where(differ > 0, differ + 1 + spare, 0)
    width = 1 << np.maximum(6, np.ceil(np.log2(BANDS[band])).astype(np.int64))
    row = np.repeat(np.arange(len(n)), n)
    start = np.concatenate([[0], np.cumsum(width)])
    flips = np.bincount(start[row] + (h & (width[row] - 1).astype(np.uint64)).astype(np.int64), minlength=int(start[-1])) & 1
    packed = np.packbits(flips.astype(np.uint8)).tobytes()
    bits = [packed[a:b] for a, b in zip((start[:-1] // 8).tolist(), (start[1:] // 8).tolist(), strict=True)]
    # Shingles are sorted, and a part is a range of hashes: its shingles stand together.
    part = ((h >> np.uint64(32)) * parts[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (part[1:] != part[:-1])])) if len(h) else np.zeros(0, np.int64)
    held = np.diff(np.append(first, len(h)))
    value = np.bitwise_xor.reduceat(h, first) if len(h) else h
    owner, where = row[first], part[first]
    strong = held > 1
    # A similar pair agrees in more than ``spare`` parts - so in one with two shingles if at most ``spare`` parts
    # have fewer. A set with more of them joins on its parts with one shingle too. Only if more than ``spare``
    # parts are empty are those keys as well: all sets of a band with the same empty part share one.
    weak = parts - np.bincount(owner[strong], minlength=len(n)) > spare
    whole = (parts - np.bincount(owner, minlength=len(n)) > spare) & (parts > 0)
    use = (strong | weak[owner]) & (parts[owner] > 0)
    owner, where, value = owner[use], where[use], value[use]
    first = np.cumsum(np.where(whole, parts, 0)) - parts
    bare = np.ones(int(parts[whole].sum()), bool)
    bare[(first[owner] + where)[whole[owner]]] = False
    empty = np.flatnonzero(bare)
    holder = np.repeat(np.flatnonzero(whole), parts[whole])[empty]
    owner, where, value = np.append(owner, holder), np.append(where, empty - first[holder]), np.append(value, np.zeros(len(empty), np.uint64))
    order = np.argsort(owner, kind="stable")
    owner, where, value = owner[order], where[order], value[order]
    keys = mix(value ^ mix((where << 8 | band[owner]).astype(np.uint64) + np.uint64(1)))
    return bits, keys.view(np.int64), np.searchsorted(owner, np.arange(len(n) + 1))


def _nodes(h: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each set; 0 for an empty one."""
    n = np.diff(at)
    out = np.zeros(len(n), np.uint64)
    if len(h):
        out[n > 0] = mix(np.add.reduceat(mix(h), at[:-1][n > 0]) + n[n > 0].astype(np.uint64))
    return out.view(np.int64)


def sketches(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Sketches of the ``k``-word shingle sets of ``docs`` (doc_id, text).

    One row (doc_id, n_shingles, node, own, band, bits, keys) per document with
    ``own`` true, and a second one if a larger similar document can be in the
    next band. ``node`` is a fingerprint of the set.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in texts(batch.column(1)):
                h, at = shingle_sets(words(piece), k)
                n, node = np.diff(at), _nodes(h, at)
                band = np.searchsorted(BANDS, n, side="right")
                up = np.flatnonzero((n * 100 // percent >= BANDS[band]) & (n > 0))
                moved = np.concatenate([np.arange(a, b) for a, b in zip(at[up].tolist(), at[up + 1].tolist(), strict=True)]) if len(up) else np.zeros(0, np.int64)
                for rows, own, sets, ends, bands in ((np.arange(len(n)), True, h, at, band), (up, False, h[moved], np.concatenate([[0], np.cumsum(n[up])]), band[up] + 1)):
                    if len(rows):
                        bits, keys, ranges = _sketches(sets, ends, bands, percent)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(piece.first + rows)), pa.array(n[rows]), pa.array(node[rows]), pa.array(np.full(len(rows), own)), pa.array(bands.astype(np.int32)), pa.array(bits, pa.binary()), packed_rows(keys, ranges)],
                            ["doc_id", "n_shingles", "node", "own", "band", "bits", "keys"],
                        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(make, f"doc_id {kind}, n_shingles long, node long, own boolean, band int, bits binary, keys binary")


def _sets_of(docs: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """The shingle set (node, shingles) of each of ``nodes``.

    A bit filter keeps the sets of most other documents out of the shuffle.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(bit_filter(nodes, "node"))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in texts(batch.column(0)):
                h, at = shingle_sets(words(piece), k)
                node = _nodes(h, at)
                use = np.flatnonzero(may_hold(wanted.value, node) & (np.diff(at) > 0))
                yield pa.RecordBatch.from_arrays([pa.array(node[use]), pa.array([h[at[i] : at[i + 1]].view(np.int64) for i in use.tolist()], pa.list_(pa.int64()))], ["node", "shingles"])

    sets = docs.select("text").mapInArrow(make, "node long, shingles array<long>")
    return sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.any_value("shingles").alias("shingles"))


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents with a shingle similarity of at least ``percent`` / 100.

    ``docs`` needs doc_id and text; words are lower-cased (A-Z). Returns one row
    per row of ``docs``: doc_id, n_shingles, node (the same for equal sets) and
    component_id, the smallest doc_id reachable over links, its own included. A
    text with fewer than ``k`` words has its whole sequence as one shingle;
    without words, or a null text, a document is linked with nothing. Equal
    sets share a node, so copies are compared once. No documents give no rows.
    """
    return keep_result(lambda: _near_duplicates(docs, k, percent), "near_duplicates")


def _near_duplicates(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """``near_duplicates``, read from the tables kept on the way."""
    made, remove = keep_for_now(sketches(docs, k, percent), "near_duplicates")
    seen = keys_in_common(made.withColumnRenamed("n_shingles", "size"), percent, "near_duplicates")
    nodes = seen.select("node").distinct()
    bits = made.join(nodes, "node", "left_semi").groupBy("node", "band").agg(F.any_value("bits").alias("bits"), F.any_value("n_shingles").alias("size"))
    bits = keep(bits, "near_duplicates")
    rows = keep(made.where("own").select("doc_id", "n_shingles", "node"), "near_duplicates")
    remove()

    def verify(candidates: DataFrame, sets: DataFrame) -> DataFrame:
        both = candidates.join(sets.toDF("a", "_a"), "a").join(sets.toDF("b", "_b"), "b")
        both = both.withColumn("_same", F.size(F.array_intersect("_a", "_b")))
        return both.where(100 * F.col("_same") >= percent * (F.size("_a") + F.size("_b") - F.col("_same"))).select("a", "b")

    def limit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(100 * np.minimum(a, b) >= percent * np.maximum(a, b), (a + b) * (100 - percent) // (100 + percent), -1)

    groups = linked(seen, bits, limit, lambda nodes: _sets_of(docs, nodes, k), verify, "near_duplicates").withColumnRenamed("component", "_group")
    least = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("_least")).join(groups, "node", "left")
    least = least.withColumn("_group", F.coalesce("_group", "node"))
    first = least.groupBy("_group").agg(F.min("_least").alias("component_id"))
    names = least.join(first, "_group").select("node", "component_id")
    return rows.join(names, "node", "left").withColumn("component_id", F.coalesce("component_id", "doc_id")).select("doc_id", "n_shingles", "node", "component_id")


def one_of_each_group(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the first by doc_id, of each group of near duplicates.

    Repeated rows count as copies. Documents without words all stay.
    """
    groups = near_duplicates(docs, k, percent)
    kept = groups.where("n_shingles = 0 or doc_id <=> component_id").select("doc_id", (F.col("n_shingles") == 0).alias("_blank")).distinct()
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    rows = rows.join(kept.withColumnRenamed("doc_id", "_kept"), F.col("doc_id").eqNullSafe(F.col("_kept"))).drop("_kept")
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return rows.withColumn("_copy", F.row_number().over(same)).where("_blank or _copy = 1").select("row.*")


def parity_sketch_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 3-word shingles at a similarity of 0.9: doc_id, n_shingles, component_id."""
    return near_duplicates(read(spark, data_dir, "documents"), k=3, percent=90).select("doc_id", "n_shingles", "component_id")
