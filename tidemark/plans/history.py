"""Standing orders through time, replayed from their versions.

An order's version in force at a month's end is its latest one written by then.
So every version holds for a spell of months. Jobs turn spells into changes at
their first and last month and sum those up. No job makes a row per order and
month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.literals import date_lit
from tidemark.operators.series import month_index
from tidemark.plans.lifecycle import SPONSORSHIP_CODES, eligible_facts
from tidemark.sources.tables import Tables

FIRST_MONTH, LAST_MONTH = "2015-01-01", "2019-10-01"  # months reported, both inclusive


def version_spells(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The months in which each version of an order is its latest: ``columns``,
    ``since`` and ``until`` (month indexes, the latter exclusive and NULL for the last).

    Versions count from the month they were written in. Copies change nothing.
    """
    latest = F.max(F.struct("fact_id", *columns)).alias("_v")
    monthly = versions.groupBy("standing_order_id", month_index("modified_ts").alias("since")).agg(latest)
    # An order has a few versions.
    own = Window.partitionBy("standing_order_id").orderBy("since")
    spells = monthly.select("since", F.lead("since").over(own).alias("until"), F.max("_v").over(own).alias("_v"))
    return spells.select("since", "until", *[F.col(f"_v.{c}").alias(c) for c in columns])


def _months() -> Column:
    return F.sequence(date_lit(FIRST_MONTH), date_lit(LAST_MONTH), F.expr("INTERVAL 1 MONTH"))


def _changes(value: Column) -> Column:
    """``value`` at the first month of a spell, and its opposite at the end."""
    end = F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("at"), (-value).alias("change")))
    return F.array_compact(F.array(F.struct(F.col("since").alias("at"), value.alias("change")), end))


# ----------------------------------------------------------------- nowcast


def starts_by_age(versions: DataFrame) -> DataFrame:
    """Start counts as they stood: month, age (months later), counted, for every age up to ``LAST_MONTH``."""
    spells = version_spells(versions, ["allocation_start_ts"]).withColumn("_m", month_index("allocation_start_ts"))
    # What was known before the month began counts from the month itself.
    spells = spells.withColumns({"since": F.greatest("since", "_m"), "until": F.greatest("until", F.when(F.col("until").isNotNull(), F.col("_m")))})
    changes = spells.select("_m", F.inline(_changes(F.lit(1).cast("bigint")))).groupBy("_m", "at").agg(F.sum("change").alias("change"))
    months = versions.sparkSession.range(1).select(F.explode(_months()).alias("month")).withColumn("_m", month_index("month"))
    grid = months.select("month", "_m", F.explode(F.sequence(F.col("_m"), month_index(date_lit(LAST_MONTH)))).alias("at"))
    counted = F.coalesce(F.sum("change").over(Window.partitionBy("_m").orderBy("at")), F.lit(0))
    return grid.join(changes, ["_m", "at"], "left").select("month", (F.col("at") - F.col("_m")).alias("age"), counted.alias("counted"))


def nowcast_of(by_age: DataFrame, final: DataFrame) -> DataFrame:
    """Newest start counts raised by how earlier months' counts grew with age.

    ``by_age``: see ``starts_by_age``; ``final``: month, new_spon.
    """
    later = F.lead("counted").over(Window.partitionBy("month").orderBy("age"))
    growth = by_age.withColumn("_next", later).filter(F.col("_next").isNotNull()).groupBy("age").agg(F.sum("_next").alias("_next"), F.sum("counted").alias("_now"))
    growth = growth.select("age", F.when(F.col("_now") > 0, F.col("_next") / F.col("_now")).otherwise(1.0).alias("factor"))
    # One row per age; those to come multiply up.
    ahead = F.collect_list("factor").over(Window.orderBy(F.desc("age")))
    growth = growth.select("age", F.aggregate(ahead, F.lit(1.0), lambda product, factor: product * factor).alias("factor"))
    newest = by_age.groupBy("month").agg(F.max("age").alias("age"), F.max_by("counted", "age").alias("counted"))
    return newest.join(growth, "age", "left").join(final, "month", "left").select(
        "month", "counted", (F.col("counted") * F.coalesce("factor", F.lit(1.0))).alias("expected"), F.coalesce("new_spon", F.lit(0)).cast("bigint").alias("final_count")
    )


def starts_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly starts as counted at the end of the data, what they will come to
    once late order versions are written, and what they did come to."""
    t = Tables(spark, data_dir)
    versions = eligible_facts(t.subscription_fact, t.paid_status)
    final = version_spells(versions, ["allocation_start_ts"]).filter("until is null")
    final = final.groupBy(F.trunc("allocation_start_ts", "month").alias("month")).agg(F.count(F.lit(1)).alias("new_spon"))
    return nowcast_of(starts_by_age(versions), final)


# ------------------------------------------------------------------ giving

MOVEMENTS = ("new", "returned", "raised", "lowered", "lost")


def giving_bridge_of(facts: DataFrame, stops: DataFrame) -> DataFrame:
    """Sponsors and promised giving at each month's start and end, and the five
    kinds of change between them.

    A sponsor's giving is summed over their orders, and only months in which it
    changes make a row. Opening and closing are running totals of all changes.
    """
    money = "decimal(28,2)"
    columns = ["standing_order_id", "person_id", "price_point", "allocation_key", "allocation_start_ts"]
    spells = version_spells(facts, columns).filter(F.col("allocation_key").isin(*SPONSORSHIP_CODES) & (F.col("price_point") > 0) & F.col("allocation_start_ts").isNotNull())
    ends = stops.groupBy("standing_order_id").agg(month_index(F.min("stop_ts")).alias("_end"))
    spells = spells.join(ends, "standing_order_id", "left").withColumns({"since": F.greatest("since", month_index("allocation_start_ts")), "until": F.least("until", "_end")})
    spells = spells.filter("until is null or since < until")
    changes = spells.select("person_id", F.inline(_changes(F.col("price_point").cast(money)))).groupBy("person_id", "at").agg(F.sum("change").cast(money).alias("change"))

    # One row per sponsor and month with a change.
    own = Window.partitionBy("person_id").orderBy("at")
    now = changes.withColumn("now", F.sum("change").over(own).cast(money)).withColumn("before", (F.col("now") - F.col("change")).cast(money))
    gave = F.coalesce(F.max("now").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) > 0
    kind = (
        F.when((F.col("before") == 0) & (F.col("now") > 0), F.when(gave, "returned").otherwise("new"))
        .when((F.col("before") > 0) & (F.col("now") == 0), "lost")
        .when(F.col("change") > 0, "raised")
        .when(F.col("change") < 0, "lowered")
    )
    moves = now.withColumn("movement", kind).filter("movement is not null").groupBy("at", "movement").agg(F.count(F.lit(1)).alias("sponsors"), F.sum("change").cast(money).alias("amount"))

    # From here on there are at most five rows per month.
    joined = F.when(F.col("movement").isin("new", "returned"), F.col("sponsors")).when(F.col("movement") == "lost", -F.col("sponsors")).otherwise(0)
    first, last = month_index(date_lit(FIRST_MONTH)), month_index(date_lit(LAST_MONTH))
    moves = moves.filter(F.col("at") <= last).withColumn("joined", joined)
    earlier = moves.withColumn("at", F.greatest("at", first - 1))
    months = facts.sparkSession.range(1).select(F.explode(F.concat(F.array(F.add_months(date_lit(FIRST_MONTH), -1)), _months())).alias("month")).withColumn("at", month_index("month"))
    totals = earlier.groupBy("at").agg(F.sum("joined").alias("sponsors"), F.sum("amount").alias("amount"))
    running = Window.orderBy("at")
    closing = months.join(totals, "at", "left").select("month", F.coalesce(F.sum("sponsors").over(running), F.lit(0)).alias("sponsors"), F.coalesce(F.sum("amount").over(running), F.lit(0)).cast(money).alias("amount"))
    opening = closing.select(F.add_months("month", 1).alias("month"), F.lit("opening").alias("movement"), "sponsors", "amount")
    kinds = months.select("month", "at", F.explode(F.array(*map(F.lit, MOVEMENTS))).alias("movement")).join(moves, ["at", "movement"], "left")
    kinds = kinds.select("month", "movement", F.coalesce("sponsors", F.lit(0)).alias("sponsors"), F.coalesce("amount", F.lit(0)).cast(money).alias("amount"))
    every = kinds.unionByName(opening).unionByName(closing.withColumn("movement", F.lit("closing")))
    return every.filter(F.col("month").between(date_lit(FIRST_MONTH), date_lit(LAST_MONTH))).select("month", "movement", "sponsors", "amount")


def sponsor_giving_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in promised monthly giving, by sponsors who are new,
    returned, gave more, gave less or were lost."""
    t = Tables(spark, data_dir)
    return giving_bridge_of(t.subscription_fact, t.discontinuations)
