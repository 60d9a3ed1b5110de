"""Token ids of a corpus as files, with Elias-Fano encoded document boundaries.

A file set is a table of segments. A segment holds the ids of consecutive
documents as one array of the narrowest integers that fit, and the documents'
ends in that array as an Elias-Fano sequence: low bits packed, high bits in
unary, and the position of every 64th end in the unary part, from which
``select`` finds any end without a table of 64-bit offsets. Documents are in
ascending order of their ids over all segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read
from tidemark.llm.tokens import encoded, tokenizer_file
from tidemark.session import run_dir

SAMPLE = 64
#: Ids after which a segment is closed.
SEGMENT = 1 << 20


@dataclass
class EliasFano:
    """A non-decreasing sequence of ``size`` integers in about 2 + log2(last / size) bits each."""

    size: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode non-negative, non-decreasing integers."""
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"", b"")
        values = values.astype(np.int64)
        bits = max(0, (int(values[-1]) // n).bit_length() - 1)
        low = (values[:, None] >> np.arange(bits)) & 1
        ones = (values >> bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, np.uint8)
        high[ones] = 1
        return cls(n, bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLE].astype("<u4").tobytes())

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i[:, None] * self.low_bits + np.arange(self.low_bits)
        raw = np.frombuffer(self.low, np.uint8)
        return (((raw[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(1) if self.low_bits else np.zeros(len(i), np.int64)

    def select(self, i: int) -> int:
        """The ``i``-th value, from its sample on."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        one = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE])
        left, byte = i % SAMPLE, one >> 3
        word = self.high[byte] >> (one & 7) << (one & 7)
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        one = byte * 8 + (word & -word).bit_length() - 1
        return (one - i) << self.low_bits | int(self._low(np.array([i]))[0])

    def decode(self) -> np.ndarray:
        """All values."""
        i = np.arange(self.size)
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[: self.size]
        return (ones - i) << self.low_bits | self._low(i)


def write_ids(docs: DataFrame, tokenizer: str, path: str, end: int = 0, wide: bool = False) -> None:
    """Encode the texts of ``docs`` and write their ids to the new folder ``path``.

    Each document is closed by the id ``end``; a null text is empty. Documents
    with a null id come first, those with equal ids follow each other by text.
    ``wide`` stores 32-bit ids instead of 16-bit ones, for vocabularies of more
    than 65,536 ids. No documents give a file set without segments.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"part int, start long, doc_ids array<{kind}>, size int, low_bits int, low binary, high binary, samples binary, n_ids long, ids binary"

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done, names, ids, held = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum([len(x) for x in ids]))
            values = [part, done, pa.concat_arrays(names).to_pylist(), ends.size, ends.low_bits, ends.low, ends.high, ends.samples, held, np.concatenate(ids).tobytes()]
            kinds = [pa.int32(), pa.int64(), pa.list_(names[0].type), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(values, kinds, strict=True)], [x.split()[0] for x in schema.split(", ")])

        for batch in batches:
            for first, found in encoded(batch.column(1), tokenizer):
                names.append(batch.column(0).slice(first, len(found)))
                own = [np.append(np.frombuffer(x, "<u4"), np.uint32(end)).astype("<u4" if wide else "<u2") for x in found]
                ids += own
                held += sum(map(len, own))
                if held >= SEGMENT:
                    yield close()
                    done, names, ids, held = done + held, [], [], 0
        if ids:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(segments, schema).write.option("compression", "zstd").parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: doc_id, start (ids of all documents before), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    parts = parts.select("part", F.coalesce(F.sum("_n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_part_start"))
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i] for k in ("size", "low_bits", "low", "high", "samples", "n_ids", "ids", "part", "start")}
                row = {k: v.as_py() for k, v in row.items()}
                ends = EliasFano(row["size"], row["low_bits"], row["low"], row["high"], row["samples"]).decode()
                starts = np.append(0, ends[:-1])
                part = np.full(len(ends), row["part"], np.int32)
                ids = np.frombuffer(row["ids"], f"<u{len(row['ids']) // row['n_ids']}").astype("<u4").tobytes()
                names = batch.column("doc_ids")[i].values
                for lo in range(0, len(ends), 256):
                    a, b = starts[lo : lo + 256], ends[lo : lo + 256]
                    own = [ids[4 * x : 4 * y] for x, y in zip(a.tolist(), b.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(part[lo : lo + 256]), names.slice(lo, 256), pa.array(a + row["start"]), pa.array(b - a), pa.array(own, pa.binary())], ["part", "doc_id", "_start", "n_tokens", "ids"])

    found = files.mapInArrow(documents, f"part int, doc_id {kind}, _start long, n_tokens long, ids binary")
    # One row per writing task is small enough to broadcast whatever the corpus.
    return found.join(F.broadcast(parts), "part").select("doc_id", (F.col("_start") + F.col("_part_start")).alias("start"), "n_tokens", "ids")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to files, read them back and describe each document.

    Returns doc_id, start, n_tokens and ids_crc32, the checksum of its ids as
    little-endian unsigned 32-bit integers.
    """
    path = run_dir(spark, "token_ids")
    write_ids(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
