"""Exact top-k search by inner product with MaxScore.

Vectors are integer, and each component is a query term with a posting list.
Candidates are split into shards, queries into blocks, and every block meets
every shard in a task of its own. There, the terms of a query are split by
their score bounds: those whose bounds together cannot lift a candidate over
the k-th best score so far are non-essential. The essential lists are traversed
for all candidates of the shard; the others are only probed for candidates that
can still compete for one of the queries at hand. Many queries are scored at a
time, as products of matrices. The best of each shard are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import keep, read

#: Vectors of a shard, and queries of a block.
SHARD, BLOCK = 8192, 4096
#: Candidates and queries that are multiplied at a time; their scores fit a processor's cache.
PART, TOGETHER = 1024, 256


def quantised(vectors: DataFrame, vector: str, scale: int = 64) -> DataFrame:
    """``vectors`` with ``terms``: each component x as floor(scale * x).

    Vectors that are null or hold a null or a number that is not finite are left out.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col(vector).isNotNull()).where(~F.coalesce(bad, F.lit(True)))
    return usable.withColumn("terms", F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, padded with zeros."""
    column = column.combine_chunks()
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy()
    return out


def best(asks: np.ndarray, own: np.ndarray, lists: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of ``lists`` for each of ``asks``, ties to the earlier one: query, place in ``lists``, score.

    ``own`` and ``rows`` number queries and candidates alike; a query is no
    candidate of its own.
    """
    ends = asks * lists.min(0), asks * lists.max(0)
    least, most = np.minimum(*ends), np.maximum(*ends)
    lowest = least.sum(1)
    order = np.argsort(most - least, axis=1)
    reach = np.cumsum(np.take_along_axis(most - least, order, 1), axis=1)
    bar = lowest - 1
    query, place, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, asks.dtype)
    for lo in range(0, len(lists), PART):
        part = lists[lo : lo + PART]
        others = np.zeros(asks.shape, bool)
        np.put_along_axis(others, order, reach <= (bar - lowest)[:, None], 1)
        # A term of weight 0 stands for a list that is not traversed; the lists themselves are not copied.
        essential = np.where(others, 0, asks)
        found = part @ essential.T
        going = np.flatnonzero((found > bar - np.where(others, most, 0).sum(1)).any(1))
        found = found[going] + part[going] @ (asks - essential).T
        near = found > bar
        if not lo and len(found) > k + 1:  # one more, as the query itself may be among them
            near = found >= np.partition(found, -k - 1, axis=0)[-k - 1]
        i, j = np.nonzero(near)
        other = rows[lo + going[i]] != own[j]
        i, j = i[other], j[other]
        query, place, score = np.append(query, j), np.append(place, lo + going[i]), np.append(score, found[i, j])
        first = np.lexsort((place, -score, query))
        rank = np.arange(len(first)) - np.searchsorted(query[first], query[first])
        first, rank = first[rank < k], rank[rank < k]
        query, place, score = query[first], place[first], score[first]
        bar[query[rank == k - 1]] = score[rank == k - 1]
    return query, place, score


def top_k(vectors: DataFrame, name: str, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` rows with the greatest inner product for every query row.

    ``vectors``: ``name`` (long) and terms (array of long); ``is_query`` is a
    condition on them. All rows but the query's own are candidates; of equal
    scores the smaller name wins. Shorter vectors count as padded with zeros.
    Scores are exact while they fit a 64-bit integer. Returns query_id, rank
    (from 1), ``name`` and score; fewer than ``k`` rows where there are fewer
    candidates, none for an empty table. Rows without a name take no part.
    """
    rows = vectors.where(F.col(name).isNotNull()).select(F.col(name).cast("long").alias("name"), "terms", F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"))
    rows = keep(rows.withColumn("row", F.monotonically_increasing_id()), "maxscore")
    n, queries, width = rows.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("terms")), F.lit(0))).first()
    shards, blocks = max(1, -(-n // SHARD)), max(1, -(-queries // BLOCK))
    asked = rows.where("asks").withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    given = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), np.int64)]
        if len(asked) and len(given):
            given = given.sort_by("name")
            asks, lists = _matrix(asked.column("terms"), width), _matrix(given.column("terms"), width)
            (own, query_id), (row, names) = ([x.column(c).to_numpy() for c in ("row", "name")] for x in (asked, given))
            bound = 4 * width * max(1, abs(asks).max(initial=0)) * max(1, abs(lists).max(initial=0))
            if bound < 2**53:  # then floating-point numbers are exact, and faster
                asks, lists = (x.astype(np.float32 if bound < 2**24 else float) for x in (asks, lists))
            for lo in range(0, len(asks), TOGETHER):
                query, place, score = best(asks[lo : lo + TOGETHER], own[lo : lo + TOGETHER], lists, row, k)
                found.append(np.stack([own[lo + query], query_id[lo + query], names[place], score.astype(np.int64)]))
        return pa.table(dict(zip(("row", "query_id", "name", "score"), np.concatenate(found, axis=1), strict=True)))

    each = asked.groupBy("block", "shard").cogroup(given.groupBy("block", "shard"))
    found = each.applyInArrow(search, "row long, query_id long, name long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "name"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("name").alias(name), "score")


def maxscore_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every 20th vector, by vec_id."""
    vectors = quantised(read(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    return top_k(vectors, "vec_id", "vec_id % 20 = 0")
