"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
direction. The forest is fitted to a sample, and then every vector gets its
leaf in each tree. A query walks all trees with one priority queue, nearest
leaves first, until the leaves taken hold a given share of the table. All
vectors in those leaves are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import keep, read
from tidemark.llm.vectors import matched, matrix

#: About how many vectors the forest is fitted to, at most.
SAMPLE = 65_536
#: Vectors that a leaf should hold, and splits from root to leaf at most.
LEAF, DEPTH = 16, 12
#: Random directions tried for each split; the one with the greatest spread is used.
TRIES = 8
#: Vectors that one task compares at a time.
SHARD = 8192
#: Vectors that a query meets at least, if there are so many; few leaves of a small table tell little.
LEAST = 4096


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """``vectors`` without those that are null, zero, or hold a null or a number that is not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector).isNotNull()).where(~F.coalesce(bad, F.lit(True))).where(F.exists(vector, lambda x: x != 0))


class Forest:
    """Splits of all trees. Node ``i`` of a tree has the children ``2 i + 1`` and ``2 i + 2``."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.depth, self.inner = depth, (1 << depth) - 1
        self.directions = np.zeros((trees, self.inner, sample.shape[1]))
        self.medians = np.zeros((trees, self.inner))
        for tree in range(trees):
            members = [np.arange(len(sample))]
            for node in range(self.inner):
                own = members[node]
                members += [own, own[:0]]
                if len(own) < 2:
                    continue
                tried = rng.normal(size=(TRIES, sample.shape[1]))
                tried /= np.linalg.norm(tried, axis=1, keepdims=True)
                along = sample[own] @ tried.T
                best = along.std(0).argmax()
                self.directions[tree, node] = tried[best]
                self.medians[tree, node] = np.median(along[:, best])
                right = along[:, best] > self.medians[tree, node]
                members[-2:] = own[~right], own[right]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree; leaves are numbered through all trees."""
        out = np.empty((len(vectors), len(self.medians)), np.int32)
        for tree, (directions, medians) in enumerate(zip(self.directions, self.medians, strict=True)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, directions[node]) > medians[node])
            out[:, tree] = node - self.inner + tree * (self.inner + 1)
        return out

    def nearest_leaves(self, query: np.ndarray, sizes: np.ndarray, enough: float) -> list[int]:
        """Leaves in the order of the shared queue, until they hold ``enough`` vectors.

        A node is as far away as the splits between it and the query, squared and summed.
        """
        beyond = (self.directions @ query - self.medians).tolist()
        queue = [(0.0, tree, 0) for tree in range(len(beyond))]
        heapify(queue)
        found, held = [], 0
        while queue and held < enough:
            away, tree, node = heappop(queue)
            while node < self.inner:
                side = beyond[tree][node]
                near = 2 * node + 1 + (side > 0)
                heappush(queue, (away + side * side, tree, 4 * node + 3 - near))
                node = near
            leaf = node - self.inner + tree * (self.inner + 1)
            if sizes[leaf]:
                found.append(leaf)
                held += sizes[leaf]
        return found


def _shards(sizes: np.ndarray, trees: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each leaf's vectors go: its first shard and how many.

    Small leaves of one tree share a shard, large ones are split. So no shard has a vector twice.
    """
    first, parts = np.zeros(len(sizes), np.int64), np.maximum(1, -(-sizes // SHARD))
    shard, held = 0, 0
    for leaf, size in enumerate(sizes.tolist()):
        if leaf % (len(sizes) // trees) == 0 or (held and held + size > SHARD):
            shard, held = shard + 1, 0
        first[leaf] = shard
        held += size
        if parts[leaf] > 1:
            shard, held = shard + int(parts[leaf]), 0
    return first, parts


def _closest(k: int, width: int) -> Callable[[pa.Table], Callable[[pa.Table], pa.RecordBatch]]:
    """The ``k`` nearest vectors of a shard for each query that comes by, among the leaves that it takes."""

    def begin(shard: pa.Table) -> Callable[[pa.Table], pa.RecordBatch]:
        shard = shard.sort_by("name")
        given, leaf, names, rows = matrix(shard.column("vector"), width), shard.column("leaf").to_numpy(), shard.column("name").to_numpy(), shard.column("row").to_numpy()
        lengths = (given**2).sum(1)
        places, leaf = np.unique(leaf, return_inverse=True)

        def serve(asked: pa.Table) -> pa.RecordBatch:
            found: list[tuple[np.ndarray, ...]] = []
            for lo in range(0, len(asked), 256):
                part = asked.slice(lo, 256)
                queries = matrix(part.column("vector"), width)
                # Good to a rounding error; whatever may be among the nearest is then measured exactly.
                rough = lengths - 2 * queries @ given.T + (queries**2).sum(1)[:, None]
                for query, away, row, name, taken in zip(queries, rough, part.column("row").to_pylist(), part.column("name").to_pylist(), part.column("leaves").to_pylist(), strict=True):
                    near = np.flatnonzero(np.isin(places, taken)[leaf] & (rows != row))
                    if len(near) > k:
                        bar = np.partition(away[near], k - 1)[k - 1]
                        near = near[away[near] <= bar + 1e-9 * (abs(bar) + query @ query + lengths[near])]
                    exact = np.sqrt(((given[near] - query) ** 2).sum(1))
                    best = np.argsort(exact, kind="stable")[:k]
                    near = near[best]
                    found.append((np.full(len(near), row), np.full(len(near), name), rows[near], names[near], exact[best]))
            columns = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["asked", "query_id", "row", "name", "score"])

        return serve

    return begin


def nearest(vectors: DataFrame, name: str, vector: str, is_query: str, k: int = 10, trees: int = 4, share: float = 0.85) -> DataFrame:
    """The ``k`` nearest rows by Euclidean distance that the forest finds for every query row.

    ``is_query`` is a condition on ``vectors``; all rows but the query's own are
    candidates. A query takes leaves until they hold ``share`` times as many
    vectors as the table (``LEAST`` at least), counting those again that
    several trees lead to.
    Vectors that fill their space evenly need such a share for nine neighbours in ten; with
    clustered ones a small share will do. Repeated rows are candidates of their own. Shorter vectors count as padded with
    zeros; see ``usable`` for those that take no part, as do rows without a
    name. Returns query_id, rank (from 1), ``name`` and score (the distance);
    equal distances go by name. An empty table gives no rows.
    """
    rows = usable(vectors.where(F.col(name).isNotNull()), vector)
    rows = rows.select(F.col(name).cast("long").alias("name"), F.col(vector).alias("vector"), F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"))
    rows = keep(rows.withColumn("row", F.monotonically_increasing_id()), "forest")
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    depth = min(DEPTH, max(0, int(np.ceil(np.log2(max(1, n) / LEAF)))))
    chosen = rows.where(F.pmod(F.xxhash64("row"), F.lit(max(n, 1))) < SAMPLE).select("vector").toArrow()
    spark = vectors.sparkSession
    forest = spark.sparkContext.broadcast(Forest(matrix(chosen.column("vector"), width), trees, depth))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.value.leaves(matrix(batch.column("vector"), width))
            ends = pa.array(np.arange(0, leaves.size + 1, trees, dtype=np.int32))
            yield batch.append_column("leaves", pa.ListArray.from_arrays(ends, pa.array(leaves.ravel())))

    kind = rows.schema["vector"].dataType.simpleString()
    columns = f"name long, vector {kind}, asks boolean, row long, leaves array<int>"
    placed = keep(rows.mapInArrow(place, columns), "forest")
    sizes = np.zeros(trees << depth, np.int64)
    for leaf, size in placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():
        sizes[leaf] = size
    first, parts = _shards(sizes, trees)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = batch.column("leaves").flatten().to_numpy()
            row = np.repeat(batch.column("row").to_numpy(), trees)
            at = pa.array(np.repeat(np.arange(len(batch)), trees))
            yield pa.RecordBatch.from_arrays([pa.array(first[leaves] + row % parts[leaves]), pa.array(leaves), *(batch.column(c).take(at) for c in ("name", "vector", "row"))], ["shard", "leaf", "name", "vector", "row"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, shards, taken = [], [], []
            for i, query in enumerate(matrix(batch.column("vector"), width)):
                by_shard: dict[int, list[int]] = {}
                for leaf in forest.value.nearest_leaves(query, sizes, max(share * n, LEAST)):
                    for shard in range(first[leaf], first[leaf] + parts[leaf]):
                        by_shard.setdefault(shard, []).append(leaf)
                at += [i] * len(by_shard)
                shards += by_shard
                taken += by_shard.values()
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int64()), pa.array(taken, pa.list_(pa.int32())), *(batch.column(c).take(pa.array(at, pa.int64())) for c in ("name", "vector", "row"))], ["shard", "leaves", "name", "vector", "row"])

    held = placed.mapInArrow(spread, f"shard long, leaf int, name long, vector {kind}, row long")
    asked = rows.where("asks").repartition(spark.sparkContext.defaultParallelism).mapInArrow(walk, f"shard long, leaves array<int>, name long, vector {kind}, row long")
    found = matched(held, asked, "shard", _closest(k, width), "asked long, query_id long, row long, name long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("asked").orderBy("score", "name", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("name").alias(name), "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every 100th vector, by vec_id."""
    return nearest(read(spark, data_dir, "embeddings"), "vec_id", "embedding", "vec_id % 100 = 0")
