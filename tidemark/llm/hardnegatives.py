"""Hard-negative mining over Hilbert-ordered blocks with zone maps.

Candidates are sorted along a Hilbert curve and written as blocks of rows that
lie near each other. A zone map keeps the least and greatest value of every
dimension of a block. By interval arithmetic it bounds every inner product with
the rows of the block, so an anchor reads only blocks that can still give it a
better row in one of its score windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import keep
from tidemark.llm.vectors import matched, matrix

#: Rows of a block at least, and values in all zone maps at most: larger tables get larger blocks.
BLOCK, ZONE_VALUES = 4096, 1 << 20
#: Dimensions that the curve runs through, and its bits for each.
SIDES, BITS = 12, 5


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points (rows) with coordinates of ``bits`` bits; 63 bits in all at most."""
    x = cells.astype(np.int64).T.copy()
    high = 1 << (bits - 1)
    step = high
    while step > 1:  # undo the turns of each subcube, from the largest to the smallest
        low = step - 1
        for side in x:
            turned = (side & step) != 0
            swap = np.where(turned, 0, (x[0] ^ side) & low)
            x[0] ^= np.where(turned, low, swap)
            side ^= swap
        step >>= 1
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    step = high
    while step > 1:
        flips ^= np.where(x[-1] & step, step - 1, 0)
        step >>= 1
    x ^= flips
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for side in x:
            place = place << 1 | side >> bit & 1
    return place


def _ranges(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """Least and greatest value of every dimension."""
    each = rows.select(F.posexplode("terms").alias("side", "x")).groupBy("side").agg(F.min("x"), F.max("x"))
    return {side: (low, high) for side, low, high in each.collect()}


def hilbert_blocks(rows: DataFrame, width: int, size: int) -> DataFrame:
    """``rows`` (label, terms, ...) with their ``block``: at most ``size`` neighbours on a Hilbert curve, label by label.

    The curve runs through the dimensions with the widest range. The result is
    kept, as blocks computed again may be cut elsewhere.
    """
    ranges = _ranges(rows)
    sides = sorted(ranges, key=lambda i: ranges[i][0] - ranges[i][1])[:SIDES]
    low = np.array([ranges[i][0] for i in sides], float)
    span = np.array([ranges[i][1] for i in sides], float) - low + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (matrix(batch.column("terms"), width)[:, sides] - low) / span * (1 << BITS)
            yield batch.append_column("place", pa.array(hilbert_place(cells, BITS) if sides else np.zeros(len(batch), np.int64)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = TaskContext.get().partitionId() << 32
        seen = 0
        for batch in batches:
            yield batch.append_column("block", pa.array(start + (seen + np.arange(len(batch))) // size))
            seen += len(batch)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    placed = rows.mapInArrow(place, f"{fields}, place long")
    parts = max(1, -(-rows.count() // (8 * size)))
    ordered = placed.repartitionByRange(parts, "label", "place", "row").sortWithinPartitions("label", "place", "row")
    return keep(ordered.mapInArrow(cut, f"{fields}, place long, block long"), "negatives")


class Zones:
    """The zone map of every block: labels from and to, and the range of each dimension."""

    def __init__(self, blocks: DataFrame, width: int) -> None:
        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block, label, terms = batch.column("block").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("terms"), width, np.int64)
                order = np.argsort(block, kind="stable")
                names, at = np.unique(block[order], return_index=True)
                columns = [names]
                for least in (np.minimum, np.maximum):
                    columns += [least.reduceat(label[order], at), least.reduceat(terms[order], at)]
                yield pa.RecordBatch.from_arrays([pa.array(list(x)) for x in columns], ["block", "label_from", "low", "label_to", "high"])

        parts = blocks.select("block", "label", "terms").mapInArrow(measure, "block long, label_from long, low array<long>, label_to long, high array<long>")
        ends = [F.array(*(f(F.col(c)[i]) for i in range(width))).alias(c) for c, f in (("low", F.min), ("high", F.max))]
        found = parts.groupBy("block").agg(F.min("label_from").alias("label_from"), F.max("label_to").alias("label_to"), *ends).toArrow()
        self.block, self.label_from, self.label_to = (found.column(c).to_numpy() for c in ("block", "label_from", "label_to"))
        self.low, self.high = (matrix(found.column(c), width) for c in ("low", "high"))

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each anchor (row) and block (column) the least and greatest inner product there can be."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


def _first(k: int, width: int, same_label: bool) -> Callable[[pa.Table], Callable[[pa.Table], pa.RecordBatch]]:
    """The ``k`` first rows of a block in every window of each anchor that reads it."""

    def begin(block: pa.Table) -> Callable[[pa.Table], pa.RecordBatch]:
        block = block.sort_by([("name", "ascending"), ("row", "ascending")])
        terms, label, names, rows = matrix(block.column("terms"), width, np.int64), *(block.column(c).to_numpy() for c in ("label", "name", "row"))

        def serve(asked: pa.Table) -> pa.RecordBatch:
            found: list[tuple[int, int, int, int, int]] = []
            for lo in range(0, len(asked), 256):
                part = asked.slice(lo, 256)
                anchors = matrix(part.column("terms"), width, np.int64)
                exact = float(abs(terms).max(initial=0)) * abs(anchors).max(initial=0) * width < 2**52  # then doubles are exact, and faster
                scores = (anchors.astype(float) @ terms.T.astype(float)).astype(np.int64) if exact else anchors @ terms.T
                for score, row, own, windows in zip(scores, part.column("row").to_pylist(), part.column("label").to_pylist(), part.column("windows").to_pylist(), strict=True):
                    least, most = min(w["low"] for w in windows), max(w["high"] for w in windows)
                    fits = np.flatnonzero(((label == own) == same_label) & (rows != row) & (score >= least) & (score <= most))
                    fits = fits[np.argsort(-score[fits], kind="stable")]
                    value = score[fits]
                    for w in windows:
                        at = np.searchsorted(-value, -w["high"])
                        found += [(row, w["number"], int(rows[i]), int(names[i]), int(s)) for i, s in zip(fits[at : at + k], value[at : at + k], strict=True) if s >= w["low"]]
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in range(5)], ["asked", "number", "row", "name", "score"])

        return serve

    return begin


def first_in_windows(blocks: DataFrame, zones: Zones, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` rows with the greatest scores in every score window of each anchor, ties to the smaller name.

    ``anchors``: row, label, terms, windows (array of number, low, high; the
    bounds count as inside). Candidates have the anchor's label, or another one
    if not ``same_label``. An anchor first reads its most promising block. What
    that holds raises the bar for all others. Returns asked (the anchor's row),
    number, row, name, score and rank.
    """
    spark, width = blocks.sparkSession, zones.low.shape[1]
    shared = spark.sparkContext.broadcast(zones)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in anchors.schema)

    def choose(first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            zone = shared.value
            for whole in batches:
                for lo in range(0, whole.num_rows, 256):
                    batch = whole.slice(lo, 256)
                    low, high = zone.bounds(matrix(batch.column("terms"), width))
                    label = batch.column("label").to_numpy()[:, None]
                    may = (zone.label_from <= label) & (label <= zone.label_to) if same_label else (zone.label_from != label) | (label != zone.label_to)
                    windows = batch.column("windows").to_pylist()
                    wanted = np.array([np.any([(h >= w["low"]) & (l <= w["high"]) for w in own], axis=0) for own, l, h in zip(windows, low, high, strict=True)]) & may
                    best = np.where(wanted, high, -np.inf).argmax(1)
                    is_best = np.arange(len(zone.block)) == best[:, None]
                    at, block = np.nonzero(wanted & (is_best if first else ~is_best))
                    yield pa.RecordBatch.from_arrays([*(x.take(pa.array(at)) for x in batch.columns), pa.array(zone.block[block])], [*batch.schema.names, "block"])

        return run

    def read_blocks(asking: DataFrame, first: bool) -> DataFrame:
        wants = asking.mapInArrow(choose(first), f"{fields}, block long")
        return keep(matched(blocks.select("block", "row", "name", "label", "terms"), wants, "block", _first(k, width, same_label), "asked long, number long, row long, name long, score long"), "negatives")

    found = read_blocks(anchors, first=True)
    # A later row must beat the k-th one found. Equal scores count, as the smaller name wins.
    bars = found.groupBy("asked", "number").agg(F.min("score").alias("bar"), F.count("*").alias("n")).where(F.col("n") >= k)
    bars = bars.groupBy(F.col("asked").alias("row")).agg(F.map_from_entries(F.collect_list(F.struct("number", "bar"))).alias("bars"))
    raised = F.transform("windows", lambda w: w.withField("low", F.greatest(w["low"], F.try_element_at("bars", w["number"]))))
    rest = read_blocks(anchors.join(bars, "row", "left").withColumn("windows", raised).select(*anchors.columns), first=False)
    rank = F.row_number().over(Window.partitionBy("asked", "number").orderBy(F.desc("score"), "name", "row"))
    return found.unionByName(rest).withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, name: str, label: str, is_anchor: str, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """Rows of other labels that score almost as high as an anchor's positives.

    ``vectors``: ``name`` (long), ``label`` (whole number) and terms (array of
    long); ``is_anchor`` is a condition on them. A score is an inner product.
    An anchor's positives are the first other rows of its label by score, its
    negatives for each of them the first rows of other labels with a score
    within ``percent`` of the positive's, both bounds included. Equal scores go
    by name. Repeated rows are rows of their own, and rows without a name,
    label or terms take no part. Shorter vectors count as padded with zeros.
    Scores are exact while they fit a 64-bit integer. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score;
    positives without a negative, and empty tables, give no rows.
    """
    rows = vectors.where(F.col(name).isNotNull() & F.col(label).isNotNull() & F.col("terms").isNotNull())
    rows = rows.select(F.col(name).cast("long").alias("name"), F.col(label).cast("long").alias("label"), "terms", F.coalesce(F.expr(is_anchor), F.lit(False)).alias("asks"))
    rows = keep(rows.withColumn("row", F.monotonically_increasing_id()), "negatives")
    n, width = rows.agg(F.count("*"), F.greatest(F.max(F.size("terms")), F.lit(1))).first()
    width = width or 1
    blocks = hilbert_blocks(rows, width, max(BLOCK, -(-n * width // ZONE_VALUES)))
    zones = Zones(blocks, width)

    anchors = blocks.where("asks").select("row", "name", "label", "terms")
    window = "struct(cast({} as long) as number, cast({} as long) as low, cast({} as long) as high)"
    everything = anchors.withColumn("windows", F.array(F.expr(window.format(0, -(2**62), 2**62))))
    near = keep(first_in_windows(blocks, zones, everything, positives, same_label=True), "negatives")

    def share(part: int) -> str:
        """``part`` per cent of the score, rounded down."""
        return f"(score * {part} - pmod(score * {part}, 100)) div 100"

    low = f"-(({share(-percent[0])}))"  # rounded up
    windows = near.select(F.col("asked").alias("row"), F.expr(window.format("rank", low, share(percent[1]))).alias("w")).where("w.low <= w.high")
    windows = windows.groupBy("row").agg(F.collect_list("w").alias("windows"))
    hard = first_in_windows(blocks, zones, anchors.join(windows, "row"), negatives, same_label=False)
    near = near.select("asked", F.col("rank").alias("number"), F.col("name").alias("positive_id"), F.col("score").alias("positive_score"))
    hard = hard.select("asked", "number", "rank", F.col("name").alias("negative_id"), F.col("score").alias("negative_score"))
    named = anchors.select(F.col("row").alias("asked"), F.col("name").alias("anchor_id"))
    return hard.join(near, ["asked", "number"]).join(named, "asked").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
