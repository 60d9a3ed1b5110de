"""Sponsorship lifecycle: monthly starts, stops and net growth.

A *start* is a paid, first-time sponsorship version; each standing order is
counted once, through its latest eligible version, in the month its
allocation began. A *stop* is a discontinuation of a sponsorship-type order
that has positive revenue; first-time sponsorships stopped within a grace
period are not counted. Net growth is starts minus stops per month.

Each report has a DataFrame-level function (inputs in, result out) and a job
function ``name(spark, data_dir)`` that reads the input tables.

Plan shape (what runs where):

* Fact filters (dates, codes, text) are pushed into the Parquet scan.
* The paid check is a left-semi join on ``fact_id``; the latest version per
  standing order is a ``max_by`` hash aggregate (map-side partial reduce).
* Starts are counted per (month, campaign) *before* the channel lookup, so
  the join to campaigns sees a few rows per month and campaign, however
  many facts one campaign holds.
* Revenue lines are counted per standing order before they meet the stops,
  so an order with many lines does not multiply stop rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.channels import CHANNEL_RULES, LUMPED_CHANNELS, ChannelRule, classify_channel, lump_channel
from tidemark.functions.dates import elapsed_days, month_floor, quarter_label, quarter_start
from tidemark.functions.literals import date_lit, ts_ntz
from tidemark.operators.versions import duplicate_report, latest_per_key, rank_versions
from tidemark.session import run_dir
from tidemark.sources.tables import Tables, write_table

# Business parameters of the reports.
STARTS_FROM = "2012-10-01"  # first allocation date counted as a start
STOPS_FROM = "2012-10-01"  # stop window, start inclusive
STOPS_UNTIL = "2019-11-01"  # stop window, end exclusive
SPONSORSHIP_CODES = (2, 5)  # allocation codes that are sponsorships
FIRST_TIME_PREVIOUS_ID = 1  # previous_id value meaning "no predecessor"
GRACE_DAYS = 14  # first-time stops within this many days are not counted
REGIME_GAP = ("2016-01-01", "2019-04-01")  # f2f is 0 strictly between these months


# ---------------------------------------------------------------- channels


def campaign_channel_table(
    campaigns: DataFrame,
    budgets: DataFrame,
    rules: Sequence[ChannelRule] = CHANNEL_RULES,
    lumped: Sequence[str] = LUMPED_CHANNELS,
) -> DataFrame:
    """Every campaign with its budget group, channel and lumped channel.

    Columns: campaign_key, campaign_id, source_group, campaign_source (the
    campaign's free-text source), budget_source_group, channel, source.
    """
    b = budgets.select("budget_group_id", "budget_source_group")
    joined = campaigns.join(b, "budget_group_id", "left")
    channel = classify_channel("source_group", "budget_source_group", rules)
    return joined.select(
        "campaign_key",
        "campaign_id",
        "source_group",
        F.col("source").alias("campaign_source"),
        "budget_source_group",
        channel.alias("channel"),
        lump_channel(channel, lumped).alias("source"),
    )


def campaign_channels_of(campaigns: DataFrame, budgets: DataFrame) -> DataFrame:
    return campaign_channel_table(campaigns, budgets).select(
        "campaign_key", "source_group", "budget_source_group", "channel", "source"
    )


# ------------------------------------------------------------------ starts


def eligible_facts(
    facts: DataFrame,
    paid: DataFrame,
    since: str = STARTS_FROM,
    codes: Sequence[int] = SPONSORSHIP_CODES,
) -> DataFrame:
    """Fact rows that are paid first-time sponsorship starts.

    Text is compared exactly ('no', 'No ' and 'yes' do not qualify) and a
    NULL never qualifies. A fact with several 'Yes' payment rows is kept once
    (left-semi join).
    """
    paid_yes = paid.filter(F.col("paid") == F.lit("Yes")).select("fact_id")
    return facts.filter(
        (F.col("allocation_start_ts") >= ts_ntz(since))
        & (F.col("previous_id") == F.lit(FIRST_TIME_PREVIOUS_ID))
        & F.col("allocation_key").isin(*codes)
        & (F.col("reallocated") == F.lit("No"))
    ).join(paid_yes, "fact_id", "left_semi")


def counted_starts(facts: DataFrame, paid: DataFrame) -> DataFrame:
    """One row per standing order with an eligible start: its latest eligible
    version's fact_id, person_id, campaign_key and start month."""
    latest = latest_per_key(
        eligible_facts(facts, paid),
        "standing_order_id",
        "fact_id",
        ["fact_id", "person_id", "campaign_key", "allocation_start_ts"],
    )
    return latest.select(
        "standing_order_id",
        "fact_id",
        "person_id",
        "campaign_key",
        month_floor("allocation_start_ts").alias("month"),
    )


def starts_by_campaign(starts: DataFrame) -> DataFrame:
    """Starts per (month, campaign_key); a NULL campaign is its own group."""
    return starts.groupBy("month", "campaign_key").agg(F.count(F.lit(1)).alias("new_spon"))


def acquisitions_by_source(by_campaign: DataFrame, channels: DataFrame) -> DataFrame:
    """Roll per-campaign start counts up to lumped channels; unmatched or
    NULL campaigns give a NULL source."""
    return (
        by_campaign.join(channels.select("campaign_key", "source"), "campaign_key", "left")
        .groupBy("month", "source")
        .agg(F.sum("new_spon").cast("bigint").alias("new_spon"))
    )


def acquisitions_of(facts: DataFrame, campaigns: DataFrame, budgets: DataFrame, paid: DataFrame) -> DataFrame:
    by_campaign = starts_by_campaign(counted_starts(facts, paid))
    return acquisitions_by_source(by_campaign, campaign_channel_table(campaigns, budgets))


def acquisition_totals_of(facts: DataFrame, paid: DataFrame) -> DataFrame:
    starts = counted_starts(facts, paid)
    return starts.groupBy("month").agg(F.count(F.lit(1)).alias("new_spon"))


# ------------------------------------------------------------------- stops


def matched_stops(
    stops: DataFrame,
    facts: DataFrame,
    revenue: DataFrame,
    since: str = STOPS_FROM,
    until: str = STOPS_UNTIL,
    codes: Sequence[int] = SPONSORSHIP_CODES,
) -> DataFrame:
    """Distinct stop rows in the window, matched to their sponsorship-type
    fact, with the number of positive revenue lines of the standing order
    (stops whose order has none are dropped), tenure days and the grace rule.

    Columns: standing_order_id, fact_id, stop_ts, allocation_start_ts,
    previous_id, campaign_key, revenue_lines, days, early (the grace
    condition under SQL three-valued logic: true, false or NULL), month.
    """
    in_window = stops.filter((F.col("stop_ts") >= ts_ntz(since)) & (F.col("stop_ts") < ts_ntz(until))).distinct()
    # Rows with equal fact_id are copies, so one row per (order, fact) is the
    # distinct fact; grouping on the join keys lets the join reuse it.
    fact_keys = (
        facts.filter(F.col("allocation_key").isin(*codes))
        .groupBy("standing_order_id", "fact_id")
        .agg(F.first("previous_id").alias("previous_id"), F.first("campaign_key").alias("campaign_key"))
    )
    revenue_lines = (
        revenue.filter(F.col("giving") > 0)
        .groupBy("standing_order_id")
        .agg(F.count(F.lit(1)).alias("revenue_lines"))
    )
    days = elapsed_days("allocation_start_ts", "stop_ts")
    return (
        in_window.join(fact_keys, ["standing_order_id", "fact_id"], "inner")
        .join(revenue_lines, "standing_order_id", "inner")
        .withColumn("days", days)
        .withColumn(
            "early",
            (F.col("previous_id") == F.lit(FIRST_TIME_PREVIOUS_ID)) & (F.col("days") <= F.lit(float(GRACE_DAYS))),
        )
        .withColumn("month", month_floor("stop_ts"))
    )


def _kept(early: Column) -> Column:
    # NOT early is true only when early is false; unknown drops the row.
    return F.coalesce(~early, F.lit(False))


def discontinuations_of(stops: DataFrame, facts: DataFrame, revenue: DataFrame, per_revenue_line: bool = True) -> DataFrame:
    """Counted stops per stop month.

    With ``per_revenue_line`` (the warehouse query's behaviour) a stop counts
    once per positive revenue line of its order; otherwise once.
    """
    m = matched_stops(stops, facts, revenue).filter(_kept(F.col("early")))
    weight = F.col("revenue_lines") if per_revenue_line else F.lit(1)
    return m.groupBy("month").agg(F.sum(weight).cast("bigint").alias("discontinues"))


def channel_stops_of(
    stops: DataFrame, facts: DataFrame, revenue: DataFrame, campaigns: DataFrame, budgets: DataFrame
) -> DataFrame:
    """Counted stops per stop month and lumped channel of the stopped version."""
    per_campaign = (
        matched_stops(stops, facts, revenue)
        .filter(_kept(F.col("early")))
        .groupBy("month", "campaign_key")
        .agg(F.sum("revenue_lines").alias("discontinues"))
    )
    channels = campaign_channel_table(campaigns, budgets).select("campaign_key", "source")
    return (
        per_campaign.join(channels, "campaign_key", "left")
        .groupBy("month", "source")
        .agg(F.sum("discontinues").cast("bigint").alias("discontinues"))
    )


def grace_rule_label(early: Column) -> Column:
    return F.when(early.isNull(), F.lit("unknown")).when(early, F.lit("removed")).otherwise(F.lit("kept"))


# -------------------------------------------------------------- net growth


def appeal_months(appeals: DataFrame) -> DataFrame:
    return appeals.select(month_floor("date").alias("month")).distinct()


def regime_flag(month: Column, gap: tuple[str, str] = REGIME_GAP) -> Column:
    """0 strictly inside the gap between two months, 1 elsewhere."""
    inside = (month > date_lit(gap[0])) & (month < date_lit(gap[1]))
    return F.when(inside, F.lit(0)).otherwise(F.lit(1)).cast("int")


def net_growth_of(totals: DataFrame, discontinues: DataFrame, appeals: DataFrame) -> DataFrame:
    """Join starts and stops on shared months; add net and the two flags."""
    flagged = appeal_months(appeals).withColumn("_appeal", F.lit(1))
    joined = totals.join(discontinues, "month", "inner").join(flagged, "month", "left")
    return joined.select(
        "month",
        F.col("new_spon").cast("bigint").alias("new_spon"),
        F.col("discontinues").cast("bigint").alias("discontinues"),
        (F.col("new_spon") - F.col("discontinues")).cast("bigint").alias("net"),
        F.coalesce(F.col("_appeal"), F.lit(0)).cast("int").alias("wc_appeal"),
        regime_flag(F.col("month")).alias("f2f"),
    )


def stack_series(series: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Stack (df, value column, label) series into (month, value, var)."""
    parts = [
        df.select("month", F.col(col).cast("bigint").alias("value"), F.lit(label).alias("var"))
        for df, col, label in series
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ================================================================== jobs


def _publish(spark: SparkSession, job: str, df: DataFrame, partition_by: Sequence[str] = (), small: bool = True) -> DataFrame:
    """Write a job's result as a table in a new run folder; return it read back."""
    return write_table(df, f"{run_dir(spark, job)}/result", partition_by=partition_by, small=small)


def campaign_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every campaign labelled with its channel before and after lumping."""
    t = Tables(spark, data_dir)
    return campaign_channels_of(t.campaign_dim, t.budget_dim)


def monthly_acquisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid first-time starts per allocation month and lumped channel,
    written as a table keyed by (month, source)."""
    t = Tables(spark, data_dir)
    df = acquisitions_of(t.subscription_fact, t.campaign_dim, t.budget_dim, t.paid_status)
    return _publish(spark, "monthly_acquisitions", df)


def monthly_acquisition_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid first-time starts per allocation month over all channels."""
    t = Tables(spark, data_dir)
    return acquisition_totals_of(t.subscription_fact, t.paid_status)


def monthly_discontinuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted stops per stop month, written as a table keyed by month."""
    t = Tables(spark, data_dir)
    df = discontinuations_of(t.discontinuations, t.subscription_fact, t.order_revenue)
    return _publish(spark, "monthly_discontinuations", df)


def monthly_discontinuations_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted stops per month, each stop once however many revenue lines."""
    t = Tables(spark, data_dir)
    return discontinuations_of(t.discontinuations, t.subscription_fact, t.order_revenue, per_revenue_line=False)


def net_growth_table(t: Tables) -> DataFrame:
    totals = acquisition_totals_of(t.subscription_fact, t.paid_status)
    stops = discontinuations_of(t.discontinuations, t.subscription_fact, t.order_revenue)
    return net_growth_of(totals, stops, t.appeals)


def monthly_net_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly starts, stops, net growth, appeal flag and regime flag,
    written as a table keyed by month."""
    return _publish(spark, "monthly_net_growth", net_growth_table(Tables(spark, data_dir)))


def starts_stops_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly starts and stops stacked into one long table for charting."""
    t = Tables(spark, data_dir)
    totals = acquisition_totals_of(t.subscription_fact, t.paid_status)
    stops = discontinuations_of(t.discontinuations, t.subscription_fact, t.order_revenue)
    return stack_series([(totals, "new_spon", "New Sponsorships"), (stops, "discontinues", "Discontinued Sponsorships")])


def appeal_flag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many net-growth months are appeal months and how many are not."""
    net = net_growth_table(Tables(spark, data_dir))
    return net.filter(F.col("wc_appeal").isNotNull()).groupBy("wc_appeal").agg(F.count(F.lit(1)).alias("months"))


def quarter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every net-growth month with its quarter start and 'Apr 2019'-style label."""
    net = net_growth_table(Tables(spark, data_dir))
    return net.select("month", quarter_start("month").alias("quarter_start"), quarter_label("month").alias("label"))


def eligible_start_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows of paid first-time starts with campaign, budget, channel
    and version rank (1 = latest eligible version of the standing order)."""
    t = Tables(spark, data_dir)
    eligible = eligible_facts(t.subscription_fact, t.paid_status).dropDuplicates(["fact_id"])
    channels = campaign_channel_table(t.campaign_dim, t.budget_dim)
    detail = eligible.join(channels, "campaign_key", "left")
    ranked = rank_versions(detail, "standing_order_id", "fact_id")
    return ranked.select(
        "fact_id",
        "standing_order_id",
        "subscription_id",
        "person_id",
        "beneficiary_id",
        "allocation_start_ts",
        "start_ts",
        "initial_payment_ts",
        "price_point",
        "campaign_id",
        "source_group",
        F.col("campaign_source").alias("source"),
        "budget_source_group",
        "channel",
        F.col("ranking").cast("int").alias("ranking"),
    )


def current_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current (highest fact_id) version of every standing order, with its
    number of distinct versions."""
    facts = Tables(spark, data_dir).subscription_fact
    cols = [
        "fact_id",
        "subscription_id",
        "campaign_key",
        "previous_id",
        "allocation_key",
        "reallocated",
        "allocation_start_ts",
        "modified_ts",
    ]
    agg = facts.groupBy("standing_order_id").agg(
        F.max_by(F.struct(*cols), F.col("fact_id")).alias("_v"),
        F.count_distinct("fact_id").alias("versions"),
    )
    return agg.select(
        "standing_order_id",
        F.col("_v.fact_id").alias("fact_id"),
        "versions",
        *[F.col(f"_v.{c}").alias(c) for c in cols[1:]],
    )


def duplicate_fact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact ids delivered more than once, with copies and whether the copies
    are identical; written as a report table."""
    report = duplicate_report(Tables(spark, data_dir).subscription_fact, "fact_id")
    return _publish(spark, "duplicate_fact_report", report)


def channel_monthly_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted stops per stop month and lumped channel of the stopped version."""
    t = Tables(spark, data_dir)
    return channel_stops_of(t.discontinuations, t.subscription_fact, t.order_revenue, t.campaign_dim, t.budget_dim)


def channel_net_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly starts, stops and net per channel (NULL channel matches NULL)."""
    t = Tables(spark, data_dir)
    starts = acquisitions_of(t.subscription_fact, t.campaign_dim, t.budget_dim, t.paid_status).alias("a")
    stops = channel_stops_of(
        t.discontinuations, t.subscription_fact, t.order_revenue, t.campaign_dim, t.budget_dim
    ).alias("d")
    cond = (F.col("a.month") == F.col("d.month")) & F.col("a.source").eqNullSafe(F.col("d.source"))
    return starts.join(stops, cond, "inner").select(
        F.col("a.month").alias("month"),
        F.col("a.source").alias("source"),
        F.col("a.new_spon").alias("new_spon"),
        F.col("d.discontinues").alias("discontinues"),
        (F.col("a.new_spon") - F.col("d.discontinues")).cast("bigint").alias("net"),
    )


def campaign_monthly_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts per campaign and allocation month, with campaign code and channel."""
    t = Tables(spark, data_dir)
    by_campaign = starts_by_campaign(counted_starts(t.subscription_fact, t.paid_status))
    channels = campaign_channel_table(t.campaign_dim, t.budget_dim).select("campaign_key", "campaign_id", "source")
    return by_campaign.join(channels, "campaign_key", "left").select(
        "campaign_key", "month", "campaign_id", "source", F.col("new_spon").cast("bigint").alias("new_spon")
    )


def channel_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of the month's starts."""
    t = Tables(spark, data_dir)
    acq = acquisitions_of(t.subscription_fact, t.campaign_dim, t.budget_dim, t.paid_status)
    # One row per (month, source): the month partitions hold a handful of rows.
    total = F.sum("new_spon").over(Window.partitionBy("month")).cast("bigint")
    return acq.withColumn("month_total", total).withColumn("share", F.col("new_spon") / F.col("month_total"))


def quarterly_channel_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts per calendar quarter and channel, labelled like 'Apr 2019'."""
    t = Tables(spark, data_dir)
    acq = acquisitions_of(t.subscription_fact, t.campaign_dim, t.budget_dim, t.paid_status)
    q = acq.groupBy(quarter_start("month").alias("quarter_start"), "source").agg(
        F.sum("new_spon").cast("bigint").alias("new_spon")
    )
    return q.select("quarter_start", F.date_format("quarter_start", "MMM yyyy").alias("label"), "source", "new_spon")


def discontinuation_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revenue-bearing stop with its tenure days and the grace rule's verdict."""
    t = Tables(spark, data_dir)
    m = matched_stops(t.discontinuations, t.subscription_fact, t.order_revenue)
    return m.select(
        "standing_order_id",
        "fact_id",
        "stop_ts",
        "allocation_start_ts",
        "previous_id",
        "days",
        grace_rule_label(F.col("early")).alias("rule"),
    )


def early_cancellation_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stop month, how many stop-revenue rows the grace rule keeps,
    removes or cannot decide."""
    t = Tables(spark, data_dir)
    m = matched_stops(t.discontinuations, t.subscription_fact, t.order_revenue)
    e = F.col("early")
    w = F.col("revenue_lines")

    def _sum(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("bigint")

    return m.groupBy("month").agg(
        _sum(e == F.lit(False)).alias("kept"),
        _sum(e == F.lit(True)).alias("removed"),
        _sum(e.isNull()).alias("unknown"),
    )


def approx_monthly_sponsors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sponsors with a counted start per (month, channel).

    HyperLogLog++ sketches merge map-side, so a dominant channel does not
    gather its sponsors in one task.
    """
    t = Tables(spark, data_dir)
    starts = counted_starts(t.subscription_fact, t.paid_status)
    channels = campaign_channel_table(t.campaign_dim, t.budget_dim).select("campaign_key", "source")
    return (
        starts.join(channels, "campaign_key", "left")
        .groupBy("month", "source")
        .agg(F.approx_count_distinct("person_id", rsd).cast("bigint").alias("sponsors"))
    )


def approx_tenure_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of tenure days per stop year,
    over counted stops (one per stop and revenue line)."""
    t = Tables(spark, data_dir)
    m = matched_stops(t.discontinuations, t.subscription_fact, t.order_revenue).filter(_kept(F.col("early")))
    # One row per stop and positive revenue line, as the counts define them.
    rows = m.filter(F.col("days").isNotNull()).withColumn("_line", F.explode(F.sequence(F.lit(1), F.col("revenue_lines"))))
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return rows.groupBy(F.year("stop_ts").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("stops"), q.alias("_q")
    ).select("year", "stops", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))
