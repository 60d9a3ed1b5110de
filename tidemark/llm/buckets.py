"""Candidate pairs of a pigeonhole join, without emitting all pairs of a bucket.

Rows that share a key form a bucket. Inside a bucket, bit sketches are compared
first: their Hamming distance never exceeds the real difference, so a pair too
far apart in its sketches can be left out. Of the others, a first pass returns
just enough pairs to connect what looks connected. When these are verified and
the components are known, a second pass returns every remaining pair between
different components, from the buckets that have any left. Together they lose no
link, yet a large group of near copies yields about one pair per member and key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.flat import mix
from tidemark.llm.tables import keep, keep_for_now, keep_result

#: Members of one bucket that one task compares at a time.
BLOCK = 4096
#: Keys that a task looks through at a time, about.
RANGE = 1 << 20
#: Buckets of up to so many members are compared many at a time, in steps of so many 64-bit words.
FEW, STEP = 128, 1 << 19
#: Tables of more rows (or keys) than ``LARGE`` are worked through in so many slices.
LARGE, SLICES = 1 << 20, 4
#: Size classes that the largest and the smallest size of a similar pair can be apart.
REACH = 2


def in_slices(rows: DataFrame, column: str, work: Callable[[DataFrame], DataFrame], job: str) -> DataFrame:
    """``work(rows)``, kept; a large table is dealt into slices by ``column``, one after another.

    ``work`` must treat every value of ``column`` by itself. Its shuffle files
    take several times the space of its input, and only one slice has them at a
    time.
    """
    if rows.count() <= LARGE:
        return keep(work(rows), job)
    slice_of = F.pmod(F.xxhash64(column), F.lit(SLICES))
    return reduce(DataFrame.unionByName, [keep(work(rows.where(slice_of == i)), job) for i in range(SLICES)])


def keys_in_common(lists: DataFrame, percent: int, job: str) -> DataFrame:
    """``shared_keys`` of the ``repeated_keys`` of ``lists``, kept; many keys are compared one slice at a time."""
    total = (lists.agg(F.sum(F.octet_length("keys"))).first()[0] or 0) // 8
    slices = SLICES if total > LARGE else 1
    out = []
    for i in range(slices):
        repeated, remove = keep_for_now(repeated_keys(lists, percent, total, i, slices), job)
        out.append(keep(shared_keys(repeated), job))
        remove()
    return reduce(DataFrame.unionByName, out)


def _classes(size: np.ndarray, percent: int) -> np.ndarray:
    """Size classes: if one size is at least ``percent`` per cent of another, they are at most ``REACH`` classes apart."""
    width = max(math.log(100 / percent) / REACH, 0.01) * 1.0001
    return np.minimum(np.log(np.maximum(size, 1)) / width, 255).astype(np.uint8)


def repeated_keys(lists: DataFrame, percent: int, total: int, part: int = 0, parts: int = 1) -> DataFrame:
    """Rows (key, node, band) of the keys that nodes of similar size have in common, of one of ``parts`` equal parts of all ``total`` keys.

    ``lists``: node, band, size, keys (64-bit numbers one after another); a key
    belongs to one band. A node whose size is not within ``percent`` per cent of
    that of another one with the key can have no link there and is left out.
    Most keys have one node, so they are compared before they become rows: each
    batch sends its keys in packed arrays to the range of hashes that they
    belong to. A batch sends no more than two nodes of a key and size class
    there. It knows already that the key is shared, so the others are dealt out
    evenly and pass as they are. There are as many ranges as the number of keys
    asks for, and a task holds one.
    """
    ranges = max(int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // (parts * RANGE)))
    names, kinds = ("key", "node", "band", "class"), (np.int64, np.int64, np.uint8, np.uint8)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, band, size = (batch.column(x).to_numpy() for x in ("node", "band", "size"))
            once = np.sort(np.unique(mix(node.view(np.uint64)) + band.astype(np.uint64), return_index=True)[1])
            chosen = batch.column("keys").take(pa.array(once))
            n = pc.binary_length(chosen).to_numpy() // 8
            if not n.any():
                continue
            key, rows = np.frombuffer(chosen.buffers()[2], np.int64, int(n.sum())), np.repeat(once, n)
            if parts > 1:
                # Neither the highest bits, which are low in a least hash, nor the lowest, which choose the range.
                use = np.flatnonzero((key >> 30) % parts == part)
                key, rows = key[use], rows[use]
            if not len(key):
                continue
            node, band, kind = node[rows], band.astype(np.uint8)[rows], _classes(size, percent)[rows]
            cell = key.view(np.uint64) + mix(kind.astype(np.uint64) + np.uint64(1))
            order = np.argsort(cell, kind="stable")
            known = np.zeros(len(key), bool)
            known[order[2:]] = cell[order[2:]] == cell[order[:-2]]
            place = (np.where(known, node, key).view(np.uint64) % np.uint64(ranges)).astype(np.int64) * 2 + known
            order = np.argsort(place, kind="stable")
            place = place[order]
            at = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            ends = np.append(at, len(place)).tolist()
            packed = [pa.array([x[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)], pa.binary()) for x in (y[order] for y in (key, node, band, kind))]
            yield pa.RecordBatch.from_arrays([pa.array(place[at]), *packed], ["place", *names])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[bytes, ...]] = []
        now = None
        for batch in batches:
            for place, *row in zip(*(batch.column(x).to_pylist() for x in ("place", *names)), strict=True):
                if held and place != now:
                    yield unpack(held, every=bool(now & 1))
                    held = []
                now = place
                held.append(row)
        if held:
            yield unpack(held, every=bool(now & 1))

    def unpack(rows: list[tuple[bytes, ...]], every: bool) -> pa.RecordBatch:
        key, node, band, size = (np.frombuffer(b"".join(x), kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True))
        if not every:
            order = np.argsort(key)
            twice = np.flatnonzero(key[order[1:]] == key[order[:-1]])
            use = order[np.union1d(twice, twice + 1)]
            use = use[np.lexsort((node[use], size[use], key[use]))]
            again = (key[use[1:]] == key[use[:-1]]) & (node[use[1:]] == node[use[:-1]])
            use = np.delete(use, np.flatnonzero(again) + 1)
            near = np.flatnonzero((key[use[1:]] == key[use[:-1]]) & (size[use[1:]] - size[use[:-1]] <= REACH))
            use = use[np.union1d(near, near + 1)]
            key, node, band = key[use], node[use], band[use]
        return pa.RecordBatch.from_arrays([pa.array(key), pa.array(node), pa.array(band.astype(np.int32))], ["key", "node", "band"])

    sent = lists.select("node", "band", "size", "keys").mapInArrow(send, "place long, key binary, node binary, band binary, class binary")
    return sent.repartition("place").sortWithinPartitions("place").mapInArrow(compare, "key long, node long, band int")


def shared_keys(rows: DataFrame) -> DataFrame:
    """Rows (key, node, ...) whose key has at least two different nodes, each once.

    Keys with many nodes are split: every two blocks of a key's nodes meet in a
    group of their own, so no task holds more than two blocks of a hot key.
    """
    counts = rows.groupBy("key").agg(F.min("node").alias("_a"), F.max("node").alias("_b"), F.count("*").alias("_n"))
    counts = counts.where("_a != _b").select("key", F.ceil(F.col("_n") / BLOCK).cast("int").alias("_blocks"))
    out = rows.join(counts, "key").distinct()
    own = F.pmod(F.xxhash64("node"), "_blocks").cast("int")
    out = out.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    pair = F.xxhash64("key", F.least("_own", "_other"), F.greatest("_own", "_other"))
    return out.withColumn("key", F.when(F.col("_blocks") == 1, F.col("key")).otherwise(pair)).drop("_own", "_other", "_blocks")


def _pairs(bits: list[bytes], size: np.ndarray, part: np.ndarray, limit: Callable, every: bool) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) of one bucket; see ``pairs``."""
    if len(bits) == 2:
        if part[0] != part[1] and (int.from_bytes(bits[0]) ^ int.from_bytes(bits[1])).bit_count() <= limit(size[0], size[1]):
            yield 0, 1
        return
    table = np.frombuffer(b"".join(bits), np.uint64).reshape(len(bits), -1)
    part = np.unique(part, return_inverse=True)[1]
    for i in range(len(bits) - 1):
        rest = np.flatnonzero(part[i + 1 :] != part[i]) + i + 1
        most = limit(size[i], size[rest])
        rest, most = rest[most >= 0], most[most >= 0]
        if not len(rest):
            continue
        away = np.bitwise_count(table[rest] ^ table[i]).sum(1)
        near = away <= most
        if every:
            yield from ((i, j) for j in rest[near].tolist())
            continue
        order = np.argsort(away[near], kind="stable")
        found = rest[near][order]
        for j in found[np.sort(np.unique(part[found], return_index=True)[1])].tolist():
            yield i, j
            part[part == part[j]] = part[i]


def _few(bits: pa.Array, size: np.ndarray, part: np.ndarray, first: np.ndarray, n: int, limit: Callable) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Near pairs of different parts in the buckets that begin at rows ``first`` and have ``n`` members each: bucket, i, j."""
    _, ends, data = bits.buffers()
    at = np.frombuffer(ends, np.int32)[bits.offset : bits.offset + len(bits) + 1] // 8
    table = np.frombuffer(data, np.uint64, int(at[-1]))
    width = np.diff(at)[first]
    i, j = np.triu_indices(n, 1)
    for words in np.unique(width).tolist():
        alike = np.flatnonzero(width == words)
        step = max(1, STEP // (words * len(i)))
        for lo in range(0, len(alike), step):
            bucket = np.repeat(alike[lo : lo + step], len(i))
            a, b = (np.add.outer(first[alike[lo : lo + step]], x).ravel() for x in (i, j))
            most = limit(size[a], size[b])
            other = (part[a] != part[b]) & (most >= 0)
            bucket, a, b, most = bucket[other], a[other], b[other], most[other]
            away = np.bitwise_count(table[at[a, None] + np.arange(words)] ^ table[at[b, None] + np.arange(words)]).sum(1, dtype=np.int64)
            near = away <= most
            yield bucket[near], a[near], b[near]


def pairs(members: DataFrame, limit: Callable, every: bool) -> DataFrame:
    """Pairs (a, b) of nodes in one bucket whose sketches are at most ``limit(size, size)`` apart (negative: never a pair).

    ``members``: key, node, size, bits (of one length per key, a multiple of 8
    bytes), part. Nodes of one ``part`` are known to be connected and give no
    pair. With ``every`` all other pairs are returned, else only enough to
    connect them; ``more`` is then the key of a bucket that may have others, and
    null if there are none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def emit(table: pa.Table) -> pa.RecordBatch:
            key, node, size, part = (table.column(x).to_numpy() for x in ("key", "node", "size", "part"))
            bits = table.column("bits").combine_chunks()
            edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
            first, n = edges[:-1], np.diff(edges)
            rows = [np.zeros((2, 0), np.int64)]
            left = first[n > FEW].tolist()
            for count in np.unique(n[(n > 1) & (n <= FEW)]).tolist():
                start = first[n == count]
                for bucket, a, b in _few(bits, size, part, start, count, limit):
                    whole = np.ones(len(a), bool) if every else np.bincount(bucket, minlength=len(start))[bucket] == 1
                    rows.append(np.stack([a[whole], b[whole]]))
                    left += start[np.unique(bucket[~whole])].tolist()
            ends = dict(zip(first.tolist(), edges[1:].tolist(), strict=True))
            more = [(a + i, a + j) for a in left for i, j in _pairs(bits[a : ends[a]].to_pylist(), size[a : ends[a]], part[a : ends[a]], limit, every)]
            some = np.array(more, np.int64).reshape(-1, 2).T
            known = np.arange(sum(x.shape[1] for x in rows) + some.shape[1]) < sum(x.shape[1] for x in rows)
            found = np.concatenate([*rows, some], axis=1)
            a, b = np.sort(node[found], axis=0)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(key[found[0]], mask=known | every)], ["a", "b", "more"])

        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column("key").to_numpy()
            last = int(np.searchsorted(key, key[-1]))  # the last bucket may go on in the next batch
            if last:
                yield emit(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
            if len(held) > 1 and held[0].column("key")[0] != held[-1].column("key")[0]:
                yield emit(pa.Table.from_batches(held[:-1]))
                held = held[-1:]
        if held:
            yield emit(pa.Table.from_batches(held))

    rows = members.select("key", "node", "size", "bits", "part").repartition("key").sortWithinPartitions("key", "node")
    return rows.mapInArrow(find, "a long, b long, more long").distinct()


def linked(members: DataFrame, sketches: DataFrame, limit: Callable, fetch: Callable[[DataFrame], DataFrame], verify: Callable[[DataFrame, DataFrame], DataFrame], job: str) -> DataFrame:
    """Components (node, component) of the verified links between the ``members`` of shared buckets.

    ``members`` has key and node, ``sketches`` the bits and size of each node, by
    band if it has bands. A node is in many buckets, so its sketch is only
    joined to the members that are being compared.

    ``fetch`` takes nodes and returns what is needed to compare them; ``verify``
    takes candidate pairs (a, b) and that table, and returns the pairs that are
    links. A node that is near any other one is in a pair of the first pass, so
    nothing is fetched for the second. Nodes without a link have no row.
    """
    by = [c for c in sketches.columns if c not in ("bits", "size")]
    found = in_slices(members, "key", lambda rows: pairs(rows.join(sketches, by).withColumn("part", F.col("node")), limit, every=False), job)
    near = keep(found.select("a", "b").distinct(), job)
    content = keep(fetch(near.select(F.explode(F.array("a", "b")).alias("node")).distinct()), job)
    first = keep_result(lambda: connected_components(verify(near, content), job), job)
    open_keys = found.where("more is not null").select(F.col("more").alias("key")).distinct()
    unfinished = keep(members.join(open_keys, "key", "left_semi"), job)

    def between(rows: DataFrame) -> DataFrame:
        again = rows.join(first.withColumnRenamed("component", "part"), "node", "left").withColumn("part", F.coalesce("part", "node"))
        mixed = again.groupBy("key").agg(F.min("part").alias("_a"), F.max("part").alias("_b")).where("_a != _b").select("key")
        return pairs(again.join(mixed, "key", "left_semi").join(sketches, by), limit, every=True)

    rest = in_slices(unfinished, "key", between, job).select("a", "b").distinct().join(near, ["a", "b"], "left_anti")
    return connected_components(verify(keep(rest, job), content).unionByName(first.select(F.col("node").alias("a"), F.col("component").alias("b"))), job)
