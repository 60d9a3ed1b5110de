"""Exact histogram of encoded lengths, and what it answers for every context limit."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import keep, read
from tidemark.llm.tokens import encoded, tokenizer_file

#: Lengths summed up by one task.
SPAN = 1024


def encoded_lengths(docs: DataFrame, tokenizer: str, end: int = 1) -> DataFrame:
    """Documents per encoded length: (length, n_docs).

    ``end`` tokens are added to each document. A null text is empty. Each task
    counts its own documents, so only counts are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids in encoded(batch.column(0), tokenizer):
                length, n = np.unique(np.array([len(x) // 4 + end for x in ids], np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(length), pa.array(n.astype(np.int64))], ["length", "n_docs"])

    counts = docs.select("text").mapInArrow(count, "length long, n_docs long")
    return counts.groupBy("length").agg(F.sum("n_docs").alias("n_docs"))


def with_totals(histogram: DataFrame) -> DataFrame:
    """Totals of a histogram (length, n_docs) for a context limit at each of its lengths.

    Adds n_tokens (of the documents of this length), docs_longer,
    tokens_longer, truncated_tokens (all tokens if every document is cut at
    this length) and share_within (of documents that fit). Suffix sums run over
    spans of lengths, each then shifted by what the longer spans hold. For a
    limit between two lengths, ``truncated_total`` needs only the rows above it.
    An empty histogram gives no rows.
    """
    rows = histogram.withColumn("n_tokens", F.col("length") * F.col("n_docs")).withColumn("_span", F.floor(F.col("length") / SPAN))
    spans = rows.groupBy("_span").agg(F.sum("n_docs").alias("_docs"), F.sum("n_tokens").alias("_tokens"))
    every, above = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing), Window.orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "_span", F.sum("_docs").over(every).alias("_all_docs"), F.sum("_tokens").over(every).alias("_all_tokens"),
        F.coalesce(F.sum("_docs").over(above), F.lit(0)).alias("_docs_above"), F.coalesce(F.sum("_tokens").over(above), F.lit(0)).alias("_tokens_above"),
    )
    longer = Window.partitionBy("_span").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"docs_longer": F.coalesce(F.sum("n_docs").over(longer), F.lit(0)), "tokens_longer": F.coalesce(F.sum("n_tokens").over(longer), F.lit(0))})
    rows = rows.join(spans, "_span").withColumns({"docs_longer": F.col("docs_longer") + F.col("_docs_above"), "tokens_longer": F.col("tokens_longer") + F.col("_tokens_above")})
    return rows.select(
        "length", "n_docs", "n_tokens", "docs_longer", "tokens_longer",
        (F.col("_all_tokens") - F.col("tokens_longer") + F.col("length") * F.col("docs_longer")).alias("truncated_tokens"),
        (1 - F.col("docs_longer") / F.col("_all_docs")).alias("share_within"),
    )


def truncated_total(totals: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Tokens left if documents are cut at each of ``limits``: (context_limit, truncated_tokens)."""
    cut = [F.struct(F.lit(int(x)).cast("long").alias("context_limit"), F.coalesce(F.sum(F.least("length", F.lit(int(x))) * F.col("n_docs")), F.lit(0)).alias("truncated_tokens")) for x in limits]
    return totals.agg(F.array(*cut).alias("_cut")).select(F.inline("_cut"))


def quantile(totals: DataFrame, share: float) -> DataFrame:
    """The least length (one row, one column) that at least ``share`` of the documents do not exceed; null without documents."""
    return totals.where(F.col("share_within") >= share).agg(F.min("length").alias("length"))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded lengths of all documents, end token included, with the totals for every context limit."""
    docs = read(spark, data_dir, "documents")
    return with_totals(keep(encoded_lengths(docs, tokenizer_file("byte_bpe_50k.json")), "lengths"))
