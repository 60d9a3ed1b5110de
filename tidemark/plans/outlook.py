"""The published outlook: starts and stops per channel and in total, with
twelve months of forecasts that add up, and the giving to expect from them.

A published table lives in a folder of its own. A run writes new snapshots and
then names them in the table's commit log, so a rerun replaces what readers see
and a run that stops half-way changes nothing.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import date_lit
from tidemark.operators import holt_winters as hw
from tidemark.operators.series import month_index
from tidemark.plans import retention
from tidemark.plans.lifecycle import acquisitions_of, channel_stops_of
from tidemark.plans.loads import clean_facts, clean_stops
from tidemark.session import run_dir, shared_dir
from tidemark.sources.tables import Tables, write_table
from tidemark.sources.versioned import VersionedTable

PERIOD = HORIZON = 12
HISTORY = ("2015-01-01", "2019-10-01")  # months that the models learn from, both inclusive
KEYS = ["measure", "scope", "source"]


def published(spark: SparkSession, job: str, data_dir: str, folder: str | None = None) -> VersionedTable:
    """The published table of ``job``: in ``folder``, or in one under the shared folder for each data folder."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return VersionedTable(spark, folder or f"{shared_dir(spark)}/tidemark/published/{job}/{name}")


def series_by_scope(counts: DataFrame, history: tuple[str, str] = HISTORY) -> DataFrame:
    """Monthly counts (measure, source, month, actual) as gap-free series.

    Each source with a count in the ``history`` is a series of scope 'channel'.
    Their sum is the series of scope 'total'. Absent months count 0.
    """
    first, last = map(date_lit, history)
    inside = counts.filter(F.col("month").between(first, last))
    channels = inside.select("measure", F.lit("channel").alias("scope"), "source", "month", "actual")
    total = inside.select("measure", F.lit("total").alias("scope"), F.lit(None).cast("string").alias("source"), "month", "actual")
    months = F.map_from_entries(F.collect_list(F.struct("month", "actual")))
    rows = channels.unionByName(total).groupBy(*KEYS, "month").agg(F.sum("actual").alias("actual"))
    # A series holds one count per month, so its map has a fixed size.
    series = rows.groupBy(*KEYS).agg(months.alias("_counts"))
    calendar = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    series = series.select(*KEYS, "_counts", F.explode(calendar).alias("month"))
    return series.select(*KEYS, "month", F.coalesce(F.try_element_at("_counts", F.col("month")), F.lit(0)).cast("bigint").alias("actual"))


def base_forecasts(models: DataFrame, series: DataFrame) -> DataFrame:
    """Forecasts of every series by its own model; a constant series keeps its value."""
    last = series.groupBy(*KEYS).agg(F.max("actual").cast("double").alias("_value"))
    ahead = hw.forecast(models, KEYS, HORIZON, PERIOD).alias("f")
    same = F.lit(True)
    for key in KEYS:
        same = same & F.col(f"f.{key}").eqNullSafe(F.col(f"v.{key}"))
    value = F.when(F.col("f.status") == "constant", F.col("v._value")).otherwise(F.col("f.point"))
    return ahead.join(last.alias("v"), same).select(*[F.col(f"f.{k}").alias(k) for k in KEYS], F.col("f.month").alias("month"), value.alias("base"))


def reconciled(base: DataFrame) -> DataFrame:
    """Add ``point``: forecasts changed as little as possible (least squares) so
    that the channels of a measure and month add up to its total."""
    is_total = F.col("scope") == "total"
    gap = base.groupBy("measure", "month").agg(
        ((F.sum(F.when(is_total, F.col("base"))) - F.sum(F.when(~is_total, F.col("base")))) / F.count(F.lit(1))).alias("_share")
    )
    point = F.when(is_total, F.col("base") - F.col("_share")).otherwise(F.col("base") + F.col("_share"))
    return base.join(gap, ["measure", "month"]).select(*KEYS, "month", "base", point.alias("point"))


def publish_growth_outlook(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run from raw extracts to the published outlook in ``folder``.

    Undated facts and stops are quarantined with a reason. The monthly starts
    and stops, the fitted models and the outlook are tables of one commit:
    quarantined_facts, quarantined_stops, starts, stops, models and outlook.
    A later run replaces them all.
    """
    t, target = Tables(spark, data_dir), published(spark, "growth_outlook", data_dir, folder)
    facts, undated_facts = clean_facts(t.subscription_fact)
    stops, undated_stops = clean_stops(t.discontinuations)
    facts, stops = facts.drop("month"), stops.select(*t.discontinuations.columns)
    parts = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        parts[name] = target.write_snapshot(name, df, small=True)
        return spark.read.schema(df.schema).parquet(parts[name])

    save("quarantined_facts", undated_facts)
    save("quarantined_stops", undated_stops)
    started = save("starts", acquisitions_of(facts, t.campaign_dim, t.budget_dim, t.paid_status))
    stopped = save("stops", channel_stops_of(stops, facts, t.order_revenue, t.campaign_dim, t.budget_dim))
    counts = [df.select(F.lit(name).alias("measure"), "source", "month", F.col(name).alias("actual")) for df, name in ((started, "new_spon"), (stopped, "discontinues"))]
    series = series_by_scope(counts[0].unionByName(counts[1]))
    models = save("models", hw.fit_models(series, KEYS, PERIOD, y="actual", min_length=2 * PERIOD))
    ahead = reconciled(base_forecasts(models, series))
    past = series.withColumns({"base": F.lit(None).cast("double"), "point": F.lit(None).cast("double")})
    outlook = save("outlook", past.unionByName(ahead.withColumn("actual", F.lit(None).cast("bigint"))).select("measure", F.col("scope").alias("level"), "source", "month", "actual", "base", "point"))
    target.commit(uuid.uuid4().hex, parts)
    return outlook


def growth_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts and stops per channel and in total, 2015 to October 2019, with
    forecasts for the twelve months after that add up."""
    return publish_growth_outlook(spark, data_dir)


# ------------------------------------------------------------------ income


def income_of(lives: DataFrame, rates: DataFrame, new_starts: DataFrame) -> DataFrame:
    """Monthly giving to expect: from orders now running and from new ones.

    ``rates``: see ``retention.stop_rates``; ``new_starts``: month, new_starts.
    Running orders are summed up by age, new ones by the month they start in.
    New orders give the mean price of the last year's starts.
    """
    spark, until = lives.sparkSession, date_lit(retention.OBSERVED_UNTIL)
    price = F.coalesce("price_point", F.lit(0))
    begun = lives.filter(F.col("month") <= until)
    runs = F.col("end_ts").isNull() | (month_index(F.col("end_ts")) > month_index(until))
    by_age = begun.filter(runs).groupBy((month_index(until) - month_index("month")).alias("age")).agg(F.sum(price).cast("double").alias("giving"))
    running = retention.survival_ahead(by_age, rates).groupBy("h").agg(F.sum(F.col("giving") * F.col("kept")).alias("from_running"))

    last_year = begun.filter(F.col("month") > F.add_months(until, -HORIZON))
    mean_price = last_year.agg(F.coalesce(F.avg(price.cast("double")), F.lit(0.0))).first()[0]
    months = retention.months_ahead(spark).join(new_starts, "month", "left").withColumn("new_starts", F.greatest(F.coalesce("new_starts", F.lit(0.0)), F.lit(0.0)))
    # Orders of the k-th month have passed the ages 0 to h - k by the end of the h-th.
    fresh = retention.survival_ahead(spark.range(1).select(F.lit(-1).alias("age")), rates).select(F.col("h").alias("months"), "kept")
    starts = months.select(F.col("h").alias("k"), "new_starts", F.explode(F.sequence("h", F.lit(HORIZON))).alias("h"))
    new = starts.withColumn("months", F.col("h") - F.col("k") + 1).join(fresh, "months").groupBy("h").agg((F.lit(mean_price) * F.sum(F.col("new_starts") * F.col("kept"))).alias("from_new"))
    out = months.join(running, "h", "left").join(new, "h").withColumn("from_running", F.coalesce("from_running", F.lit(0.0)))
    return out.select("month", "h", "from_running", "new_starts", "from_new", (F.col("from_running") + F.col("from_new")).alias("income"))


def income_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring giving expected in each of the next twelve months, from
    sponsorships now running and from those the growth outlook expects."""
    lives = write_table(retention.order_lives(Tables(spark, data_dir)), f"{run_dir(spark, 'income_outlook')}/lives")
    outlook = growth_outlook(spark, data_dir)
    ahead = outlook.filter("measure = 'new_spon' and level = 'total' and point is not null")
    return income_of(lives, retention.stop_rates(retention.retention_of(lives)), ahead.select("month", F.col("point").alias("new_starts")))
