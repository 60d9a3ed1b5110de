"""Audit of the links between the warehouse extracts, before a monthly run."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.tables import Tables, write_table


@dataclass(frozen=True)
class Link:
    """Rows of ``table`` should find their ``keys`` in one row of ``partner``."""

    table: str
    partner: str
    keys: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.table}-{self.partner}"


LINKS = (
    Link("subscription_fact", "campaign_dim", ("campaign_key",)),
    Link("campaign_dim", "budget_dim", ("budget_group_id",)),
    Link("subscription_fact", "paid_status", ("fact_id",)),
    Link("paid_status", "subscription_fact", ("fact_id",)),
    Link("discontinuations", "subscription_fact", ("standing_order_id", "fact_id")),
    Link("order_revenue", "subscription_fact", ("standing_order_id",)),
    Link("outreach_events", "event_weights", ("event_name",)),
)


def unmatched_rows(table: DataFrame, partner: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows with full keys that occur in no row of ``partner``."""
    return table.dropna(subset=list(keys)).join(partner.select(*keys), list(keys), "left_anti")


def link_counts(table: DataFrame, unmatched: DataFrame, link: Link) -> DataFrame:
    """One row: link, total, null_keys, matched and unmatched rows."""
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in link.keys])
    rows = table.agg(F.count(F.lit(1)).alias("total"), F.count_if(missing).alias("null_keys"), F.lit(0).cast("bigint").alias("unmatched"))
    rows = rows.unionByName(unmatched.agg(F.lit(0).cast("bigint").alias("total"), F.lit(0).cast("bigint").alias("null_keys"), F.count(F.lit(1)).alias("unmatched")))
    total = rows.agg(*[F.sum(c).alias(c) for c in rows.columns])
    matched = F.col("total") - F.col("null_keys") - F.col("unmatched")
    return total.select(F.lit(link.name).alias("link"), "total", "null_keys", matched.alias("matched"), "unmatched")


def audit_links(t: Tables, out: str) -> DataFrame:
    """Counts of every link; its unmatched rows are written to ``out``/<link> for follow-up."""
    counts = []
    for link in LINKS:
        table = getattr(t, link.table)
        unmatched = write_table(unmatched_rows(table, getattr(t, link.partner), link.keys), f"{out}/{link.name}", small=True)
        counts.append(link_counts(table, unmatched, link))
    return reduce(DataFrame.unionByName, counts)


def extract_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each extract find no partner in the table they are
    joined to."""
    return audit_links(Tables(spark, data_dir), f"{run_dir(spark, 'extract_link_audit')}/unmatched")
