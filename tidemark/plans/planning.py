"""What was known when: published indicators, event plans, and what appeals brought.

A forecast may only use what was known on its date. These jobs replay the
releases of indicators and the log of event plans up to such a date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import month_floor
from tidemark.functions.literals import date_lit, ts_ntz
from tidemark.operators.series import month_index, month_sequence
from tidemark.plans.features import LAGGED, indicator_profile_of, log_reach
from tidemark.plans.retention import order_lives
from tidemark.session import run_dir
from tidemark.sources.tables import Tables, write_table

MODEL_MONTHS = ("2015-01-01", "2019-10-01")  # both inclusive
FORECAST_DATE = "2019-11-01"
FORECAST_MONTHS = 24
APPEAL_DAYS = 28  # days before an appeal, and from it on


# -------------------------------------------------------------- indicators


def known_indicators(releases: DataFrame, first: str, last: str, indicators: tuple[str, ...] = LAGGED) -> DataFrame:
    """For every month from ``first`` to ``last`` and indicator, the newest value
    published before the month began, and how it was revised later.

    A release is known from the first month that begins after its day and after
    the month it describes. The newest known one is therefore a running maximum
    over those months, so releases and months need no range join.
    """
    dated = releases.filter(F.col("indicator").isin(*indicators) & F.col("value").isNotNull() & F.col("released").isNotNull())
    start = F.greatest(F.add_months("month", 1), F.add_months(F.trunc("released", "month"), 1), date_lit(first))
    newest = dated.filter(start <= date_lit(last)).groupBy("indicator", start.alias("at")).agg(
        F.max(F.struct(F.col("month").alias("of"), "released", "release_id", "value")).alias("_newest")
    )
    months = F.sequence(date_lit(first), date_lit(last), F.expr("INTERVAL 1 MONTH"))
    names = F.array(*[F.lit(i) for i in indicators])
    every = releases.sparkSession.range(1).select(F.explode(names).alias("indicator")).select("indicator", F.explode(months).alias("at"))
    # One row per month and indicator.
    so_far = Window.partitionBy("indicator").orderBy("at")
    known = every.join(newest, ["indicator", "at"], "left").withColumn("_known", F.max("_newest").over(so_far))
    final = dated.groupBy("indicator", F.col("month").alias("known_month")).agg(F.max_by("value", F.struct("released", "release_id")).alias("final_value"))
    known = known.select(F.col("at").alias("month"), "indicator", F.col("_known.of").alias("known_month"), F.col("_known.value").alias("known_value"))
    return known.join(final, ["indicator", "known_month"], "left").select(
        "month", "indicator", "known_month", "known_value",
        (month_index("month") - month_index("known_month")).alias("lag_months"),
        "final_value",
        (F.col("final_value") - F.col("known_value")).alias("revision"),
    )


def indicators_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market index, employment and confidence as known at the start of every
    modelling month, with their later revision."""
    return known_indicators(Tables(spark, data_dir).indicator_releases, *MODEL_MONTHS)


# ------------------------------------------------------------- event plans


def plans_at(entries: DataFrame, date: str) -> DataFrame:
    """The plans (plan_id, event_name, planned_ts) that stood at ``date``.

    Of the entries made before it, a plan's latest one holds; plans called off
    by then are left out.
    """
    made = entries.filter(F.col("entered_ts") < ts_ntz(date))
    holds = made.groupBy("plan_id").agg(F.max_by(F.struct("event_name", "planned_ts"), "entry_id").alias("_p"))
    return holds.select("plan_id", "_p.event_name", "_p.planned_ts").filter(F.col("planned_ts").isNotNull())


def future_regressors_at(t: Tables, date: str, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Regression covariates for the ``horizon`` months from ``date`` (a first day of a month) on.

    Appeals come from the calendar, indicators from the typical year (lagged by
    a month), and event reach from the plans known at ``date``.
    """
    months = t.spark.range(1).select(F.inline(month_sequence(date_lit(date), horizon))).select("month", F.month(F.add_months("month", -1)).alias("mo"))
    appeals = t.appeals.select(month_floor("date").alias("month"), F.lit(1).alias("wc_appeal")).distinct()
    profile = indicator_profile_of(t.economic_indicators).select("mo", "market_index", "employment")
    planned = plans_at(t.planned_events, date).join(t.event_weights, "event_name", "left").groupBy(month_floor("planned_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("planned"), F.sum("weight").alias("reach")
    )
    return months.join(appeals, "month", "left").join(profile, "mo", "left").join(planned, "month", "left").select(
        "month", F.coalesce("wc_appeal", F.lit(0)).alias("wc_appeal"), "market_index", "employment",
        F.coalesce("planned", F.lit(0)).cast("bigint").alias("planned"), log_reach(F.col("reach")).alias("concerts"),
    )


def future_regressor_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four covariates of the starts regression for the 24 months after the
    data, with event reach from the plans known then."""
    return future_regressors_at(Tables(spark, data_dir), FORECAST_DATE)


# ----------------------------------------------------------------- appeals


def appeal_response_of(daily: DataFrame, appeals: DataFrame, days: int = APPEAL_DAYS) -> DataFrame:
    """Starts in the ``days`` before each appeal and in those from it on, per source.

    ``daily``: day, source, starts. Each appeal looks up the days of its own two
    windows, so overlapping windows share the daily counts. Every source
    in ``daily`` has a row for every appeal.
    """
    # Sources are channels, a short fixed list.
    sources = F.array(*[F.struct(F.lit(r["source"]).cast("string").alias("source")) for r in daily.select("source").distinct().collect()])
    if not daily.take(1):
        sources = F.expr("cast(array() as array<struct<source: string>>)")
    offsets = F.sequence(F.lit(-days), F.lit(days - 1))
    windows = appeals.select("date", "quantity", F.explode(offsets).alias("_offset")).withColumn("day", F.date_add("date", F.col("_offset")))
    counted = windows.join(daily, "day").select("date", "quantity", "source", "_offset", "starts")
    empty = appeals.select("date", "quantity", F.inline(sources), F.lit(0).alias("_offset"), F.lit(0).cast("bigint").alias("starts"))
    starts = [F.coalesce(F.sum(F.when(side, F.col("starts"))), F.lit(0)).alias(name) for side, name in ((F.col("_offset") < 0, "starts_before"), (F.col("_offset") >= 0, "starts_after"))]
    gain = F.col("starts_after") - F.col("starts_before")
    found = counted.unionByName(empty).groupBy("date", "quantity", "source").agg(*starts).withColumn("gain", gain)
    return found.withColumn("gain_per_1000", F.when(F.col("quantity") != 0, 1000 * F.col("gain") / F.col("quantity")))


def appeal_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts per channel in the four weeks from each appeal against the four
    weeks before it, and the gain per thousand pieces sent."""
    t = Tables(spark, data_dir)
    daily = order_lives(t).groupBy(F.to_date("allocation_start_ts").alias("day"), "source").agg(F.count(F.lit(1)).alias("starts"))
    return appeal_response_of(write_table(daily, f"{run_dir(spark, 'appeal_response')}/daily", small=True), t.appeals)
