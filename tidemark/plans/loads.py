"""Cleaned, typed loads of the raw feeds.

Each load reads its feed with the declared schema, removes delivery
duplicates, sends rows that cannot be placed in time to a quarantine table
with a reason, and writes the result as a table (month-partitioned where the
rows have a month). The job returns the written table, read back.

Large feeds (facts, stops) are rebalanced on the month before writing, so
each month folder gets a few well-sized files; small results are gathered
into one file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import elapsed_days, month_floor
from tidemark.plans import lifecycle
from tidemark.plans.features import weighted_events
from tidemark.session import run_dir
from tidemark.sources.files import read_csv, write_csv
from tidemark.sources.schemas import INDICATORS, SCHEMAS
from tidemark.sources.tables import Tables, write_table
from tidemark.sources.versioned import VersionedTable
from tidemark.sources.workbooks import read_workbooks

QUARANTINE_REASON = "reason"


def split_undated(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """(rows with ``column`` set, quarantined rows with a reason)."""
    good = df.filter(F.col(column).isNotNull())
    bad = df.filter(F.col(column).isNull()).withColumn(QUARANTINE_REASON, F.lit(f"missing {column}"))
    return good, bad


# ------------------------------------------------------------------ facts


def clean_facts(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct fact rows with their allocation month, and the quarantine."""
    distinct = facts.distinct()
    good, bad = split_undated(distinct, "allocation_start_ts")
    return good.withColumn("month", month_floor("allocation_start_ts")), bad


def load_subscription_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, dated fact versions written partitioned by allocation month;
    undated rows go to a quarantine table beside it."""
    out = run_dir(spark, "load_subscription_facts")
    good, bad = clean_facts(Tables(spark, data_dir).subscription_fact)
    write_table(bad, f"{out}/quarantine", small=True)
    return write_table(good, f"{out}/result", partition_by=["month"])


# ------------------------------------------------------------- paid status


def paid_flags(paid: DataFrame) -> DataFrame:
    """One row per fact: paid exactly 'Yes' anywhere, row count, and whether
    the rows disagree (NULL counts as a value of its own)."""
    p = F.col("paid")
    return paid.groupBy("fact_id").agg(
        F.coalesce(F.bool_or(p == F.lit("Yes")), F.lit(False)).alias("paid_yes"),
        F.count(F.lit(1)).alias("rows"),
        (
            F.coalesce(F.min(p) != F.max(p), F.lit(False))
            | (F.bool_or(p.isNull()) & F.bool_or(p.isNotNull()))
        ).alias("conflicting"),
    )


def load_paid_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment feed reduced to one row per fact, written keyed by fact_id."""
    df = paid_flags(Tables(spark, data_dir).paid_status)
    return write_table(df, f"{run_dir(spark, 'load_paid_status')}/result", sort_within=["fact_id"])


# ------------------------------------------------------------------ stops


def clean_stops(stops: DataFrame) -> tuple[DataFrame, DataFrame]:
    distinct = stops.distinct()
    good, bad = split_undated(distinct, "stop_ts")
    good = good.withColumn("month", month_floor("stop_ts")).withColumn(
        "days", elapsed_days("allocation_start_ts", "stop_ts")
    )
    return good, bad


def load_discontinuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, dated stops with stop month and tenure days, written
    partitioned by month; undated stops are quarantined."""
    out = run_dir(spark, "load_discontinuations")
    good, bad = clean_stops(Tables(spark, data_dir).discontinuations)
    write_table(bad, f"{out}/quarantine", small=True)
    return write_table(good, f"{out}/result", partition_by=["month"])


# ----------------------------------------------------------------- events


def load_outreach_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed events with audience weight by exact name and a matched flag.

    Undated events go to quarantine; names without a weight are reported
    with their event counts; the result is written partitioned by month.
    """
    t = Tables(spark, data_dir)
    out = run_dir(spark, "load_outreach_events")
    _, bad = split_undated(t.outreach_events, "event_ts")
    write_table(bad, f"{out}/quarantine", small=True)
    weighted = weighted_events(t.outreach_events, t.event_weights)
    unmatched = weighted.filter(~F.col("matched")).groupBy("event_name").agg(F.count(F.lit(1)).alias("events"))
    write_table(unmatched, f"{out}/unweighted_names", small=True)
    return write_table(weighted, f"{out}/result", partition_by=["month"], small=True)


def ingest_event_workbooks(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Planned events from a folder of spreadsheet workbooks as one typed
    table.

    Every ``.xlsx`` file under ``workbook_dir`` is parsed by a Spark task
    (first sheet, header row matched to the event schema by name); each
    event gets its month, the file it came from and its sheet row. Every row
    is kept, undated ones with a NULL month and also listed in a quarantine
    table; the result is written partitioned by month.
    """
    events = read_workbooks(spark, workbook_dir, SCHEMAS["outreach_events"])
    typed = events.withColumn("month", month_floor("event_ts"))
    out = run_dir(spark, "ingest_event_workbooks")
    _, bad = split_undated(typed, "event_ts")
    write_table(bad, f"{out}/quarantine", small=True)
    return write_table(typed, f"{out}/result", partition_by=["month"])


def ingest_indicator_workbooks(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Monthly economic indicators from a folder of spreadsheet workbooks.

    Columns are found by their header, whatever their order; an empty cell is
    NULL. The result is written as one table with the schema of the feed.
    """
    schema = SCHEMAS["economic_indicators"]
    rows = read_workbooks(spark, workbook_dir, schema).select(*schema.fieldNames())
    return write_table(rows, f"{run_dir(spark, 'ingest_indicator_workbooks')}/result", small=True)


# ------------------------------------------------------------- indicators


def indicator_calendar(indicators: DataFrame) -> DataFrame:
    """The feed on a gap-free monthly calendar from its first to last month,
    with ``present`` marking months the feed reported."""
    bounds = indicators.agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
    calendar = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    feed = indicators.withColumn("_present", F.lit(True))
    joined = calendar.join(feed, "month", "left")
    return joined.select("month", F.coalesce("_present", F.lit(False)).alias("present"), *INDICATORS)


def indicator_violations(indicators: DataFrame) -> DataFrame:
    """Rows that break the one-row-per-month, first-day rule."""
    dup = indicators.groupBy("month").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    not_first = indicators.filter(F.dayofmonth("month") != 1).select("month", F.lit(1).cast("bigint").alias("rows"))
    return dup.withColumn("problem", F.lit("repeated month")).unionByName(
        not_first.withColumn("problem", F.lit("not the first day"))
    )


def load_economic_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators on a gap-free calendar with a ``present`` flag; rule
    violations and missing months are written as reports."""
    ind = Tables(spark, data_dir).economic_indicators
    out = run_dir(spark, "load_economic_indicators")
    write_table(indicator_violations(ind), f"{out}/violations", small=True)
    cal = indicator_calendar(ind)
    result = write_table(cal, f"{out}/result", small=True, sort_within=["month"])
    write_table(result.filter(~F.col("present")).select("month"), f"{out}/missing_months", small=True)
    return result


# ---------------------------------------------------------------- appeals


def appeal_calendar(appeals: DataFrame) -> DataFrame:
    return appeals.groupBy(month_floor("date").alias("month")).agg(
        F.count(F.lit(1)).alias("appeal_count"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.min("date").alias("first_date"),
    )


def load_appeal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per appeal month with appeal count, pieces sent and first date."""
    return appeal_calendar(Tables(spark, data_dir).appeals)


# ----------------------------------------------------------------- export

NET_GROWTH_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("new_spon", T.LongType()),
        T.StructField("discontinues", T.LongType()),
        T.StructField("net", T.LongType()),
        T.StructField("wc_appeal", T.IntegerType()),
        T.StructField("f2f", T.IntegerType()),
    ]
)


def export_net_growth_csv(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write monthly net growth as one CSV folder with a header row; return
    the rows read back with the same schema.

    ``folder`` keeps the exports and a log that names the current one (default:
    a new folder). A later export replaces the one before for all who read
    through the log: see ``exported_net_growth``.
    """
    table = VersionedTable(spark, folder or run_dir(spark, "export_net_growth_csv"))
    name = uuid.uuid4().hex
    path = f"{table.root}/{name}/net_growth_csv"
    write_csv(lifecycle.net_growth_table(Tables(spark, data_dir)).orderBy("month"), path)
    table.commit(name, {"net_growth_csv": path})
    return exported_net_growth(spark, table.root)


def exported_net_growth(spark: SparkSession, folder: str) -> DataFrame:
    """The current export in ``folder``."""
    return read_csv(spark, VersionedTable(spark, folder).latest().parts["net_growth_csv"], NET_GROWTH_SCHEMA)
