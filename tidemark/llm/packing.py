"""Best-fit packing of documents into sequences, planned on the length histogram.

Documents are cut into pieces of at most one sequence. Best-fit by decreasing
length then runs on the number of pieces of each length, never on the pieces:
its plan says which ranks of a length go to which sequences. Pieces take their
slots by their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import keep, read
from tidemark.llm.tokens import encoded, tokenizer_file

#: Parts that the pieces of one length are ranked in.
PARTS = 256


def plan(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Slots for ``counts[length]`` pieces of each length.

    Each row is one run: length, first rank, first sequence, pieces of this run
    per sequence, offset of the first of them. The piece at ``first rank + j``
    goes to sequence ``first + j // per`` at ``offset + j % per * length``. Runs
    number a few per length, however many pieces there are.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    free: dict[int, list[tuple[int, int]]] = {}  # free space: (first sequence, number of them)
    spaces: list[int] = []
    sequences = 0

    def give(space: int, first: int, n: int) -> None:
        if space and n:
            if space not in free:
                free[space] = []
                insort(spaces, space)
            free[space].append((first, n))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, n = free[space].pop()
                if not free[space]:
                    del free[space], spaces[at]
            else:
                space, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            per = min(space // length, left)
            used = min(n, left // per)
            runs.append((length, rank, first, per, capacity - space))
            give(space, first + used, n - used)
            give(space - per * length, first, used)
            rank, left = rank + used * per, left - used * per
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int = 0) -> DataFrame:
    """Encoded documents cut to ``capacity``: doc_id, piece, start, length, ids_crc32.

    The id ``end`` closes each document. A null text is empty. ``ids_crc32`` is
    the checksum of the piece's ids as little-endian unsigned 32-bit integers.
    """
    close = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids in encoded(batch.column(1), tokenizer):
                rows = [(first + i, k, own[k * 4 * capacity : (k + 1) * 4 * capacity]) for i, x in enumerate(ids) for own in [x + close] for k in range(-(-len(own) // (4 * capacity)))]
                k = np.array([x[1] for x in rows], np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([x[0] for x in rows])), pa.array(k), pa.array(k.astype(np.int64) * capacity), pa.array([len(x[2]) // 4 for x in rows], pa.int64()), pa.array([zlib.crc32(x[2]) for x in rows], pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(cut: DataFrame, capacity: int) -> DataFrame:
    """``cut`` (a stored table with doc_id, piece and length) with sequence_id and offset.

    Every piece gets its own place: sequences hold their pieces without gaps
    from 0. Repeated rows are pieces of their own; no rows give no rows. Only
    the number of pieces of each length, ``capacity`` numbers at most, reaches
    the driver.
    """
    rows = cut.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)))
    counts = rows.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    slots = plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}, capacity)
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    rows = rows.withColumn("_rank", F.row_number().over(within) - 1).join(counts, ["length", "_part"])
    rows = rows.withColumn("_rank", F.col("_rank") + F.col("_before")).select(*cut.columns, "_rank")

    names = [*cut.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = slots[:, 0] << 44 | slots[:, 1]
        for batch in batches:
            length, rank = (batch.column(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in ("length", "_rank"))
            run = slots[np.searchsorted(starts, length << 44 | rank, side="right") - 1]
            j = rank - run[:, 1]
            arrays = [*batch.columns[:-1], pa.array(run[:, 2] + j // run[:, 3]), pa.array(run[:, 4] + j % run[:, 3] * length)]
            yield pa.RecordBatch.from_arrays(arrays, names)

    kinds = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in cut.schema)
    return rows.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids: one row per piece with its place."""
    docs = read(spark, data_dir, "documents")
    return pack(keep(pieces(docs, tokenizer_file("word_bpe_49k.json"), 2048), "packing"), 2048)
