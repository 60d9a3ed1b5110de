"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import keep


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """The component of every node of ``edges`` (columns a, b of one type).

    Returns one row (node, component) per node; ``component`` is the smallest
    node of its component. Alternates two steps until nothing changes: each
    node links its larger neighbours to its smallest neighbour, then its smaller
    ones. The number of steps grows with the logarithm of the graph, every
    step is a grouped minimum and a join, and each result is written to the
    shared folder. Loops and repeated edges are allowed, edges with a null are
    ignored; no edges give no rows.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = keep(links, job)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
        links = keep(small.select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).where("u != v").distinct(), job)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
