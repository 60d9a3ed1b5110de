"""Covariates and the monthly modelling table.

* Event reach: outreach events weighted by their audience, per month, on a
  log scale, with last month's reach.
* Lagged indicators: monthly economic indicators with one- and two-month
  calendar lags.
* The feature table: net growth with its flags, indicators and reach for the
  modelling years, missing values zero-filled.
* Correlations and autocorrelations of the table, and per-channel variants.

Monthly covariate tables hold one row per month; joining them to a target
series is a join of a few hundred rows, which Spark broadcasts on its own
size estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import month_floor
from tidemark.functions.literals import date_lit
from tidemark.operators.series import calendar_lags, month_sequence, regularize, row_lag, slice_months
from tidemark.operators.stats import autocorrelation, pairwise_correlations, pearson
from tidemark.plans import lifecycle
from tidemark.session import run_dir
from tidemark.sources.schemas import INDICATORS
from tidemark.sources.tables import Tables, write_table

MODEL_FROM = "2015-01-01"  # first month of the modelling table
MODEL_UNTIL = "2020-01-01"  # modelling table ends before this month
INDICATORS_FROM = "2015-01-01"  # indicators are trimmed to this month before lagging
LAGGED = ("market_index", "employment", "confidence")
PROFILE_YEARS = (2016, 2018)  # typical-year profile years, inclusive
FUTURE_FROM = "2019-11-01"
FUTURE_HORIZON = 24
REGRESSION_WINDOW = ("2015-10-01", "2019-10-01")
REGRESSION_TEST_FROM = "2019-06-01"
CHANNEL_COVARIATES = (
    "wc_appeal",
    "f2f",
    "lag1_market_index",
    "lag1_employment",
    "lag1_confidence",
    "concert_reach",
    "lag1_concert_reach",
)


# ------------------------------------------------------------ event reach


def weighted_events(events: DataFrame, weights: DataFrame) -> DataFrame:
    """Timed events with their audience weight (0 when the exact name has
    none) and whether a weight was found."""
    w = weights.select("event_name", F.col("weight").alias("_w"), F.lit(True).alias("_m"))
    timed = events.filter(F.col("event_ts").isNotNull())
    return timed.join(w, "event_name", "left").select(
        "event_name",
        "event_ts",
        month_floor("event_ts").alias("month"),
        F.coalesce(F.col("_w"), F.lit(0)).cast("bigint").alias("weight"),
        F.coalesce(F.col("_m"), F.lit(False)).alias("matched"),
    )


def log_reach(total):
    """ln(total audience); 0 when the total is 0."""
    return F.when(total > 0, F.log(total.cast("double"))).otherwise(F.lit(0.0))


def reach_by_month(weighted: DataFrame) -> DataFrame:
    agg = weighted.groupBy("month").agg(
        F.count(F.lit(1)).alias("event_count"), F.sum("weight").cast("bigint").alias("total_weight")
    )
    return agg.withColumn("concert_reach", log_reach(F.col("total_weight")))


def event_reach_of(events: DataFrame, weights: DataFrame) -> DataFrame:
    monthly = reach_by_month(weighted_events(events, weights))
    lagged = calendar_lags(monthly, ["concert_reach"], [1], name="lag1_concert_reach")
    return lagged.select("month", "event_count", "total_weight", "concert_reach", "lag1_concert_reach")


# -------------------------------------------------------------- indicators


def lagged_indicators_of(indicators: DataFrame, since: str = INDICATORS_FROM) -> DataFrame:
    trimmed = indicators.filter(F.col("month") >= date_lit(since))
    lagged = calendar_lags(trimmed, list(LAGGED), [1, 2])
    order = ["month", *INDICATORS]
    for col in LAGGED:
        order += [f"lag1_{col}", f"lag2_{col}"]
    return lagged.select(*order)


# ------------------------------------------------------------ feature table

FEATURE_COLUMNS = [
    "month",
    "new_spon",
    "discontinues",
    "net",
    "wc_appeal",
    "f2f",
    *INDICATORS,
    "lag1_market_index",
    "lag2_market_index",
    "lag1_employment",
    "lag2_employment",
    "lag1_confidence",
    "lag2_confidence",
    "concert_reach",
    "lag1_concert_reach",
]


def feature_table_of(net: DataFrame, indicators: DataFrame, events: DataFrame, weights: DataFrame) -> DataFrame:
    """Net growth for the modelling years with lagged indicators and event
    reach attached by month (left), every numeric NULL set to 0.

    The reach lag is taken from the event table by calendar month, so a month
    without events still gets the previous month's reach.
    """
    target = net.filter((F.col("month") >= date_lit(MODEL_FROM)) & (F.col("month") < date_lit(MODEL_UNTIL)))
    lagged = lagged_indicators_of(indicators)
    reach = reach_by_month(weighted_events(events, weights)).select("month", "concert_reach")
    prev = reach.select(F.add_months("month", 1).alias("month"), F.col("concert_reach").alias("lag1_concert_reach"))
    joined = target.join(lagged, "month", "left").join(reach, "month", "left").join(prev, "month", "left")
    numeric = [c for c in FEATURE_COLUMNS if c != "month"]
    return joined.select(*FEATURE_COLUMNS).fillna(0, subset=numeric)


def feature_frame(t: Tables) -> DataFrame:
    return feature_table_of(lifecycle.net_growth_table(t), t.economic_indicators, t.outreach_events, t.event_weights)


def regressor_matrix_of(features: DataFrame) -> DataFrame:
    """Target and the four covariates of the starts regression, with the
    train/test split of the backtest window."""
    lo, hi = REGRESSION_WINDOW
    rows = slice_months(features, lo, hi)
    return rows.select(
        "month",
        F.when(F.col("month") < date_lit(REGRESSION_TEST_FROM), F.lit("train")).otherwise(F.lit("test")).alias("split"),
        F.col("new_spon").alias("y"),
        "wc_appeal",
        F.col("lag1_market_index").alias("market_index"),
        F.col("lag1_employment").alias("employment"),
        F.col("concert_reach").alias("concerts"),
    )


def channel_series_of(acquisitions: DataFrame) -> DataFrame:
    """Every channel's starts on a gap-free monthly calendar with index t."""
    reg = regularize(acquisitions.select("source", "month", "new_spon"), ["source"], ["new_spon"])
    return reg.select("source", "month", "t", F.col("new_spon").cast("bigint").alias("new_spon"), "filled")


def indicator_profile_of(indicators: DataFrame, years: tuple[int, int] = PROFILE_YEARS) -> DataFrame:
    lo, hi = years
    rows = indicators.filter(
        (F.col("month") >= date_lit(f"{lo}-01-01")) & (F.col("month") < date_lit(f"{hi + 1}-01-01"))
    )
    return rows.groupBy(F.month("month").cast("int").alias("mo")).agg(*[F.avg(c).alias(c) for c in INDICATORS])


def future_regressors_of(profile: DataFrame, spark: SparkSession, first: str = FUTURE_FROM, horizon: int = FUTURE_HORIZON) -> DataFrame:
    months = spark.range(1).select(F.inline(month_sequence(date_lit(first), horizon))).select(
        F.col("month"), F.col("h").cast("int").alias("h"), F.month("month").cast("int").alias("mo")
    )
    return months.join(profile, "mo", "left").select("month", "h", "mo", *INDICATORS)


# =================================================================== jobs


def event_reach_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly event count, total audience, log reach and last month's reach."""
    t = Tables(spark, data_dir)
    return event_reach_of(t.outreach_events, t.event_weights)


def event_reach_row_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reach with the previous event month's reach (a row shift)."""
    t = Tables(spark, data_dir)
    monthly = reach_by_month(weighted_events(t.outreach_events, t.event_weights))
    return row_lag(monthly, "concert_reach", 1, "lag1_row_reach").select("month", "concert_reach", "lag1_row_reach")


def reach_by_name(weighted: DataFrame) -> DataFrame:
    """Events and summed audience per month and event name, weighted or not."""
    return weighted.groupBy("month", "event_name").agg(
        F.count(F.lit(1)).alias("events"), F.sum("weight").cast("bigint").alias("total_weight"), F.bool_or("matched").alias("matched")
    )


def event_reach_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly events and audience of every event name, one row each: the long
    form of ``event_reach_pivot`` for any number of names.

    Names without an audience weight have ``matched`` false and audience 0; events without a name are one group.
    """
    t = Tables(spark, data_dir)
    return reach_by_name(weighted_events(t.outreach_events, t.event_weights))


def event_reach_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide monthly table: one summed audience-weight column per weighted
    event name (0 when the name had no event that month), plus the number of
    events whose name has no weight, the total and the log reach.

    The columns come from the weight lookup. Names without a weight, which may
    differ from others in case only, are rows of ``event_reach_by_name``.
    """
    t = Tables(spark, data_dir)
    names = sorted(r.event_name for r in t.event_weights.select("event_name").distinct().collect())
    weighted = weighted_events(t.outreach_events, t.event_weights)
    wide = weighted.filter(F.col("matched")).groupBy("month").pivot("event_name", names).agg(F.sum("weight"))
    totals = weighted.groupBy("month").agg(
        F.sum(F.when(~F.col("matched"), 1).otherwise(0)).cast("bigint").alias("unweighted_events"),
        F.sum("weight").cast("bigint").alias("total_weight"),
    )
    out = totals.join(wide, "month", "left").fillna(0, subset=names)
    return out.select(
        "month",
        *[F.col(f"`{n}`").cast("bigint").alias(n) for n in names],
        "unweighted_events",
        "total_weight",
        log_reach(F.col("total_weight")).alias("concert_reach"),
    )


def lagged_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators from 2015 on with one- and two-month calendar lags."""
    return lagged_indicators_of(Tables(spark, data_dir).economic_indicators)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly modelling table for 2015-2019, written keyed by month."""
    df = feature_frame(Tables(spark, data_dir))
    return write_table(df, f"{run_dir(spark, 'feature_table')}/result", small=True)


def covariate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric feature-table columns."""
    df = feature_frame(Tables(spark, data_dir))
    return pairwise_correlations(df, [c for c in FEATURE_COLUMNS if c != "month"])


def _long_targets(features: DataFrame, targets: Sequence[str]) -> DataFrame:
    stacked = F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).cast("double").alias("y")) for c in targets])
    return features.select("month", F.inline(stacked))


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF of monthly starts, stops and net growth with white-noise bounds."""
    df = _long_targets(feature_frame(Tables(spark, data_dir)), ["new_spon", "discontinues", "net"])
    return autocorrelation(df, ["series"], "y").select("series", "lag", "acf", "bound")


def latest_months(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The last six months of the modelling table (a top-n check of its end)."""
    df = feature_frame(Tables(spark, data_dir))
    return df.orderBy(F.col("month").desc()).limit(n).select("month", "new_spon", "discontinues", "net", "wc_appeal", "f2f")


def indicator_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each indicator by calendar month over 2016-2018."""
    return indicator_profile_of(Tables(spark, data_dir).economic_indicators)


def future_indicator_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator values for 24 future months from the typical-year profile."""
    profile = indicator_profile_of(Tables(spark, data_dir).economic_indicators)
    return future_regressors_of(profile, spark)


def arima_regressor_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target and four covariates for the regression's train and test windows."""
    return regressor_matrix_of(feature_frame(Tables(spark, data_dir)))


def channel_series_frame(t: Tables) -> DataFrame:
    acq = lifecycle.acquisitions_of(t.subscription_fact, t.campaign_dim, t.budget_dim, t.paid_status)
    return channel_series_of(acq)


def regular_channel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every channel's monthly starts on a gap-free calendar, ready for models."""
    return channel_series_frame(Tables(spark, data_dir))


def channel_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF of every channel's regular start series (series of 3+ months)."""
    series = channel_series_frame(Tables(spark, data_dir))
    return autocorrelation(series, ["source"], "new_spon", min_length=3).select("source", "lag", "acf", "bound")


def channel_covariate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, r between monthly starts and each covariate over the
    feature-table months."""
    t = Tables(spark, data_dir)
    series = channel_series_frame(t)
    features = feature_frame(t).select("month", *CHANNEL_COVARIATES)
    rows = series.join(features, "month", "inner")
    stacked = F.array(
        *[F.struct(F.lit(c).alias("covariate"), F.col(c).cast("double").alias("_x")) for c in CHANNEL_COVARIATES]
    )
    long = rows.select("source", F.col("new_spon").cast("double").alias("_y"), F.inline(stacked))
    return long.groupBy("source", "covariate").agg(
        F.count(F.lit(1)).alias("n"), pearson("_y", "_x").alias("r")
    )
