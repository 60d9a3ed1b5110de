"""Mixing sources to target weights with built-in DataFrame functions only.

Every row gets a hash-random key. Rows are sorted by it within their source,
sizes are summed up along that order, and the mix takes each source from the
start until its budget is spent, in as many epochs as the budget needs. Equal
ranges of the key split the order, so the running sum of one large source is
spread over many tasks: each range is summed on its own and then shifted by
the total of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import WORD, keep, read

#: Ranges of the random key that a source is split into.
RANGES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The target of every source.

    ``sizes`` has one row (source, source_size) per source. Sources in code
    point order, null last, take ``weights`` in turn and share the sum of all
    sizes by weight. A target stops at ``most`` times its source's size; what
    that leaves is shared among the others by weight until none is above its
    limit. Solved at once: with sources in order of limit / weight, those up to
    some place stop at their limit and the rest share by weight.
    Returns ``sizes`` with the column target.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    table = sizes.withColumn("_weight", pick).withColumn("_limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The level a weight of 1 would get if just the sources before this one stopped at their limits.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    table = table.withColumn("_level", level)
    table = table.withColumn("_level", F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))).over(everything))
    target = F.least("_limit", F.coalesce(F.col("_level"), F.lit(0.0)) * F.col("_weight"))
    return table.select(*sizes.columns, target.cast("double").alias("target"))


def take(df: DataFrame, size: str, key: Sequence[Column], weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 17) -> DataFrame:
    """``df`` with how much of each row the mix takes.

    Adds source_size, target and taken (long): the row's share of its source's
    budget, counted in units of ``size``. A budget of 2.4 times its source takes
    every row twice and a random 40 % once more; the row at the cut is taken in
    part, so a source's taken sizes add up to its target, rounded down. ``key``
    identifies rows; its hash with ``seed`` orders them, so reruns agree. Rows
    of size 0 or null are never taken. Columns of ``df`` named like the added
    ones are replaced; repeated rows count once each.
    """
    rows = df.drop("source_size", "target", "taken").withColumn("_size", F.coalesce(F.col(size).cast("long"), F.lit(0)))
    # One column that is never null stands for the source, so that windows and joins share a shuffle.
    rows = rows.withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
    rows = rows.withColumn("_key", F.xxhash64(F.lit(seed), *key)).withColumn("_range", F.shiftrightunsigned("_key", 52) % RANGES)
    parts = rows.groupBy("_source", "_range").agg(F.sum("_size").alias("_part"))
    budgets = parts.groupBy("_source").agg(F.sum("_part").alias("source_size"))
    budgets = budgets.withColumn("source", F.when(F.col("_source") != "", F.substr("_source", F.lit(2))))
    budgets = source_targets(budgets, weights, most).drop("source")
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_part").over(earlier), F.lit(0))).drop("_part").join(budgets, "_source")
    within = Window.partitionBy("_source", "_range").orderBy("_key", "_size", *key).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_start", F.coalesce(F.sum("_size").over(within), F.lit(0))).join(parts, ["_source", "_range"])
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("_start") - F.col("_before")
    taken = epochs * F.col("_size") + F.greatest(F.lit(0), F.least(F.col("_size"), rest))
    rows = rows.withColumn("taken", taken.cast("long"))
    return rows.drop("_size", "_key", "_range", "_before", "_start", "_source")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document taken in full k times comes as k rows. Of a document at its
    source's cut, one more row holds the words that the budget still takes,
    with the blanks between them. Columns text, source and doc_id must exist;
    others are kept as they are. No documents give no rows.
    """
    sized = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"), word_count(F.col("text")).alias("_words"))
    mixed = take(sized, "_words", [F.col("doc_id"), F.xxhash64("text")], weights, most)
    whole, part = F.floor(F.col("taken") / F.col("_words")), F.col("taken") % F.col("_words")
    mixed = mixed.where("taken > 0").withColumn("_copy", F.explode(F.expr("sequence(0L, (taken - 1) div _words)")))
    pieces = F.split(F.ltrim(F.col("text")), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    cut = F.array_join(F.slice(pieces, 1, part.cast("int")), "")
    text = F.when(F.col("_copy") < whole, F.col("text")).otherwise(F.rtrim(cut))
    return mixed.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def mixing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes.

    One row per row of ``documents``: doc_id, size (words), source_size, target
    (of its source), taken (words, repeats counted).
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return take(keep(docs, "mixing"), "size", [F.col("doc_id")]).select("doc_id", "size", "source_size", "target", "taken")
