"""Statistics over many series at once, as Spark aggregations.

* ``pairwise_correlations`` -- Pearson r of column pairs in one pass
* ``autocorrelation``       -- sample ACF with white-noise bounds
* ``ljung_box``             -- portmanteau test on a residual series
* ``accuracy``              -- forecast error measures per split

Each takes ``keys`` (possibly empty) naming the series; one series never
affects another's values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.distributions import chi2_sf_udf

WHITE_NOISE_Z = 1.959964  # two-sided 95% normal quantile for ACF bounds


def _window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def pearson(x: str, y: str) -> Column:
    """Sample Pearson r; NULL for zero variance or fewer than two rows."""
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    # Clamp rounding just outside [-1, 1]; least/greatest skip NULLs, so
    # only clamp values that exist.
    return F.when(r.isNotNull(), F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))


def pairwise_correlations(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., x, y, r) for every pair of ``columns`` with x before y.

    Each row emits one (x, y, value of x, value of y) entry per pair, and a
    grouped aggregation on (keys, x, y) reduces them; partial aggregation
    keeps one small state per pair and task, whatever the row count.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    entries = F.array(
        *[
            F.struct(
                F.lit(a).alias("x"),
                F.lit(b).alias("y"),
                F.col(a).cast("double").alias("_vx"),
                F.col(b).cast("double").alias("_vy"),
            )
            for a, b in pairs
        ]
    )
    long = df.select(*keys, F.inline(entries))
    return long.groupBy(*keys, "x", "y").agg(pearson("_vx", "_vy").alias("r"))


def default_acf_lags(n: Column, period: int = 12) -> Column:
    """min(max(floor(10 log10 n), 2 * period), n - 1)."""
    return F.least(F.greatest(F.floor(F.lit(10.0) * F.log10(n)), F.lit(2 * period)), n - F.lit(1)).cast("int")


def autocorrelation(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order: str = "month",
    max_lag: Callable[[Column], Column] = default_acf_lags,
    min_length: int = 2,
) -> DataFrame:
    """Sample autocorrelation r[k] of each series for k = 1..max_lag(n).

    r[k] = sum_{t>k} (y[t] - mean)(y[t-k] - mean) / sum_t (y[t] - mean)^2,
    with the mean and denominator over the whole series. Each row is paired
    with its k-th predecessor by an equi-join on (keys, t - k), so work is
    n * L per series and runs in parallel over series. NULL for a constant
    series. Columns: keys..., lag, acf, bound, n.
    """
    w = _window(keys)
    base = (
        df.select(*keys, order, F.col(value).cast("double").alias("_y"))
        .withColumn("_t", F.row_number().over(w.orderBy(order)))
        .withColumn("_n", F.count(F.lit(1)).over(w))
        .withColumn("_d", F.col("_y") - F.avg("_y").over(w))
        .withColumn("_const", F.min("_y").over(w) == F.max("_y").over(w))
        .filter(F.col("_n") >= min_length)
    )
    base = base.withColumn("_den", F.sum(F.col("_d") * F.col("_d")).over(w)).withColumn("_L", max_lag(F.col("_n")))
    lead = base.filter(F.col("_L") >= 1).select(
        *keys, "_t", "_d", "_n", "_den", "_const", F.explode(F.sequence(F.lit(1), F.col("_L"))).alias("lag")
    )
    lag_side = base.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_t").alias("_t2"), F.col("_d").alias("_d2"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & lead[k].eqNullSafe(lag_side[f"_k_{k}"])
    cond = cond & (lag_side["_t2"] == lead["_t"] - lead["lag"])
    pairs = lead.join(lag_side, cond, "inner")
    acf = pairs.groupBy(*keys, "lag").agg(
        F.sum(F.col("_d") * F.col("_d2")).alias("_num"),
        F.first("_den").alias("_den"),
        F.first("_n").alias("n"),
        F.first("_const").alias("_const"),
    )
    return acf.select(
        *keys,
        F.col("lag").cast("int").alias("lag"),
        F.when(F.col("_const"), F.lit(None).cast("double")).otherwise(F.try_divide(F.col("_num"), F.col("_den"))).alias("acf"),
        (F.lit(WHITE_NOISE_Z) / F.sqrt(F.col("n").cast("double"))).alias("bound"),
        F.col("n").cast("int").alias("n"),
    )


def ljung_box_lags(model_df: int = 0, period: int = 12) -> Callable[[Column], Column]:
    """L = max(model_df + 3, min(2 * period, round(n / 5)))."""

    def lags(n: Column) -> Column:
        return F.greatest(F.lit(model_df + 3), F.least(F.lit(2 * period), F.round(n / F.lit(5.0), 0))).cast("int")

    return lags


def ljung_box(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order: str = "month",
    model_df: int = 0,
    lags: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Ljung-Box Q = n(n+2) sum_{k=1..L} r[k]^2 / (n-k) per series, with the
    upper chi-squared tail at L - model_df degrees of freedom.

    Columns: keys..., n, q, lags, df, p_value.
    """
    lag_rule = lags or ljung_box_lags(model_df)
    # The test may use more lags than the series can pair (k >= n); those
    # contribute nothing, as in the definition with r[k] over t > k.
    r = autocorrelation(df, keys, value, order, max_lag=lambda n: F.least(lag_rule(n), n - F.lit(1)), min_length=2)
    n_rows = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    per = r.groupBy(*keys).agg(
        F.sum(F.col("acf") * F.col("acf") / (F.col("n") - F.col("lag"))).alias("_s"),
        F.first("n").alias("_nn"),
    )
    joined = n_rows.join(per, _null_safe(n_rows, per, keys), "left").select(
        *[n_rows[k].alias(k) for k in keys], n_rows["_n"].alias("_n"), per["_s"].alias("_s")
    )
    n = F.col("_n").cast("double")
    L = lag_rule(F.col("_n"))
    out = joined.select(
        *keys,
        F.col("_n").cast("int").alias("n"),
        (n * (n + F.lit(2.0)) * F.col("_s")).alias("q"),
        L.alias("lags"),
        (L - F.lit(model_df)).cast("int").alias("df"),
    )
    return out.withColumn("p_value", chi2_sf_udf(F.col("q"), F.col("df").cast("double")))


def mase_scale(train: DataFrame, keys: Sequence[str], y: str = "y", order: str = "month", lag: int = 1) -> DataFrame:
    """avg |y[t] - y[t-lag]| over training t > lag, per series (keys..., scale)."""
    prev = F.lag(F.col(y), lag).over(_window(keys).orderBy(order))
    return (
        train.withColumn("_prev", prev)
        .groupBy(*keys)
        .agg(F.avg(F.abs(F.col(y) - F.col("_prev"))).alias("scale"))
    )


def accuracy(
    scored: DataFrame,
    keys: Sequence[str],
    scale: DataFrame,
    y: str = "y",
    pred: str = "pred",
    split: str = "split",
    order: str = "month",
) -> DataFrame:
    """Error measures per (keys..., split) from rows of actual ``y`` and
    prediction ``pred``.

    me, rmse, mae, mpe, mape, mase (mae over ``scale``), acf1 (lag-1
    autocorrelation of errors) and theil_u (test split only). Any zero
    denominator makes that measure NULL.
    """
    gkeys = [*keys, split]
    w = _window(gkeys)
    wo = w.orderBy(order)
    e = F.col(y).cast("double") - F.col(pred)
    rows = (
        scored.withColumn("_e", e)
        .withColumn("_y", F.col(y).cast("double"))
        .withColumn("_dev", F.col("_e") - F.avg("_e").over(w))
        .withColumn("_dev_prev", F.lag("_dev", 1).over(wo))
        .withColumn("_y_prev", F.lag("_y", 1).over(wo))
        .withColumn("_e_prev_ratio", F.try_divide(F.col("_e"), F.col("_y_prev")))
        .withColumn("_naive_ratio", F.try_divide(F.col("_y") - F.col("_y_prev"), F.col("_y_prev")))
    )
    zero_y = F.max(F.when(F.col("_y") == 0, 1).otherwise(0)) == 1
    pct = F.lit(100.0) * F.col("_e") / F.when(F.col("_y") != 0, F.col("_y"))
    prev_zero = F.max(F.when(F.col("_y_prev") == 0, 1).otherwise(0)) == 1
    agg = rows.groupBy(*gkeys).agg(
        F.avg("_e").alias("me"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        F.avg(F.abs("_e")).alias("mae"),
        F.when(~zero_y, F.avg(pct)).alias("mpe"),
        F.when(~zero_y, F.avg(F.abs(pct))).alias("mape"),
        F.try_divide(F.sum(F.col("_dev") * F.col("_dev_prev")), F.sum(F.col("_dev") * F.col("_dev"))).alias("acf1"),
        F.when(
            ~prev_zero,
            F.sqrt(F.try_divide(F.sum(F.col("_e_prev_ratio") ** 2), F.sum(F.col("_naive_ratio") ** 2))),
        ).alias("_u"),
    )
    joined = agg.join(scale, _null_safe(agg, scale, keys), "left")
    return joined.select(
        *[agg[k].alias(k) for k in keys],
        agg[split].alias(split),
        "me",
        "rmse",
        "mae",
        "mpe",
        "mape",
        F.try_divide(F.col("mae"), F.col("scale")).alias("mase"),
        "acf1",
        F.when(agg[split] == F.lit("test"), F.col("_u")).alias("theil_u"),
    )


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys that may be NULL (a NULL key is its own series); the
    result keeps the left side's key columns once. Safe when both sides
    derive from the same table."""
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_rk_{k}"))
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def residual_histogram(df: DataFrame, keys: Sequence[str], value: str, max_bins: int = 500) -> DataFrame:
    """Equal-width histogram of ``value`` per series over its range.

    The number of bins follows the Freedman-Diaconis rule,
    ceil(range / (2 IQR n^(-1/3))), with twice the median absolute deviation
    in place of a zero IQR, at least 1 and at most ``max_bins``; quantiles
    interpolate linearly. Every bin from 1 to that number gets a row, empty
    ones with count 0. Columns: keys..., panel ('histogram'), position (bin
    number), lo, hi (bin edges) and value (the count).

    The quantiles are exact, so one task holds the values of one series
    while it computes them: meant for per-series residuals and similar
    tables whose groups are bounded (months of a series), not for detail
    rows of a hot key.
    """
    keys = list(keys)
    if not keys:
        one = residual_histogram(df.withColumn("_series", F.lit(0)), ["_series"], value, max_bins)
        return one.drop("_series")
    rows = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    spread = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_lo"),
        F.max("_v").alias("_hi"),
        F.percentile("_v", F.lit(0.25)).alias("_q1"),
        F.percentile("_v", F.lit(0.5)).alias("_med"),
        F.percentile("_v", F.lit(0.75)).alias("_q3"),
    )
    mad = (
        join_on_keys(rows, spread.select(*keys, "_med"), keys)
        .groupBy(*keys)
        .agg(F.percentile(F.abs(F.col("_v") - F.col("_med")), F.lit(0.5)).alias("_mad"))
    )
    sized = join_on_keys(spread, mad, keys)
    h = F.when(F.col("_q3") > F.col("_q1"), F.lit(2.0) * (F.col("_q3") - F.col("_q1"))).otherwise(F.lit(2.0) * F.col("_mad"))
    width = h * F.pow(F.col("_n").cast("double"), F.lit(-1.0 / 3.0))
    bins = F.when(
        (width > 0) & (F.col("_hi") > F.col("_lo")),
        F.least(F.lit(max_bins), F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo")) / width).cast("int"))),
    ).otherwise(F.lit(1))
    sized = sized.withColumn("_bins", bins).select(*keys, "_lo", "_hi", "_bins")
    # width_bucket puts the maximum in bin _bins + 1; it belongs to the last bin.
    bucket = F.least(F.col("_bins"), F.greatest(F.lit(1), F.width_bucket(F.col("_v"), F.col("_lo"), F.col("_hi"), F.col("_bins")).cast("int")))
    counts = (
        join_on_keys(rows, sized, keys)
        .select(*keys, F.when(F.col("_hi") > F.col("_lo"), bucket).otherwise(F.lit(1)).alias("position"))
        .groupBy(*keys, "position")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    grid = sized.select(*keys, "_lo", "_hi", "_bins", F.explode(F.sequence(F.lit(1), F.col("_bins"))).alias("position"))
    joined = join_on_keys(grid, counts, [*keys, "position"], "left")
    step = (F.col("_hi") - F.col("_lo")) / F.col("_bins")
    return joined.select(
        *keys,
        F.lit("histogram").alias("panel"),
        F.col("position").cast("int").alias("position"),
        (F.col("_lo") + (F.col("position") - F.lit(1)) * step).alias("lo"),
        # the last edge is the maximum itself, not lo + bins * step rounded
        F.when(F.col("position") == F.col("_bins"), F.col("_hi")).otherwise(F.col("_lo") + F.col("position") * step).alias("hi"),
        F.coalesce(F.col("_c"), F.lit(0)).cast("double").alias("value"),
    )
