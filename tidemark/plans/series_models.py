"""Model jobs: Holt-Winters, least squares, regression with AR errors
and with automatically chosen ARIMA errors, for the single monthly-starts
series and for every channel or campaign series at once; a backtest that
scores the models on one split, and residual histograms and autocorrelation.

Series are reduced from the fact tables by Spark first (a few hundred months
per series); each series is then fitted by one Python task, and forecasts,
residual tests and accuracy scores are Spark aggregations over the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.harmonics import harmonic_names, harmonic_terms
from tidemark.operators import arima
from tidemark.operators import holt_winters as hw
from tidemark.operators import regression as reg
from tidemark.operators import stats
from tidemark.operators.series import holdout_split, month_index, month_sequence, regularize
from tidemark.operators.stats import accuracy, join_on_keys, ljung_box, ljung_box_lags, mase_scale
from tidemark.plans import features, lifecycle
from tidemark.session import run_dir
from tidemark.sources.tables import Tables, write_table

PERIOD = 12
FIXED_PARAMETERS = (0.3, 0.05, 0.1)  # alpha, beta, gamma of the fixed-parameter run
MIN_MONTHS = 24  # shortest series a Holt-Winters model is fitted to
CAMPAIGN_MIN_MONTHS = 36
HOLDOUT = 3
HORIZON = 12
FORECAST_COLUMNS = ["h", "month", "point", "lo80", "hi80", "lo95", "hi95"]


# ----------------------------------------------------------------- inputs


def _reusing(t: Tables) -> Tables:
    """Mark ``t`` as the input of a job that fits several models or reads a
    model table more than once: such a job writes the modelling table and its
    model tables once under the shared folder and reads them back, instead
    of re-deriving them from the fact tables for every use."""
    t.__dict__["_reuse"] = True
    return t


def _model_table(t: Tables) -> DataFrame:
    """The monthly modelling table (written once when ``t`` is reused)."""
    if not t.__dict__.get("_reuse"):
        return features.feature_frame(t)
    saved = t.__dict__.get("_model_table")
    if saved is None:
        saved = write_table(features.feature_frame(t), f"{run_dir(t.spark, 'feature_table')}/table", small=True)
        t.__dict__["_model_table"] = saved
    return saved


def _kept(t: Tables, models: DataFrame, job: str) -> DataFrame:
    """``models`` written once when ``t`` is reused, else as it is."""
    return _saved(models, job) if t.__dict__.get("_reuse") else models


def _channel_series(t: Tables) -> DataFrame:
    return features.channel_series_frame(t).select("source", "month", "t", F.col("new_spon").alias("y"))


def _starts_series(t: Tables) -> DataFrame:
    """feature_table.new_spon as the single series 'new_spon'."""
    return _model_table(t).select(F.lit("new_spon").alias("series"), "month", F.col("new_spon").alias("y"))


def _train_test(series: DataFrame, keys: list[str], holdout: int = HOLDOUT) -> tuple[DataFrame, DataFrame]:
    split = holdout_split(series, keys, holdout)
    return split.filter(F.col("split") == "train").drop("split"), split.filter(F.col("split") == "test").drop("split")


def _with_length(series: DataFrame, keys: list[str], min_length: int) -> DataFrame:
    n = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_length)
    cond = F.lit(True)
    s = series.alias("s")
    nn = n.alias("n")
    for k in keys:
        cond = cond & F.col(f"s.{k}").eqNullSafe(F.col(f"n.{k}"))
    return s.join(nn, cond, "left_semi")


def _scored(train_fit: DataFrame, test: DataFrame, fc: DataFrame, keys: list[str]) -> DataFrame:
    """Rows (keys, split, month, y, pred): fitted values on training months,
    forecasts on held-out months (matched by month)."""
    tr = train_fit.select(*keys, F.lit("train").alias("split"), "month", "y", F.col("fitted").alias("pred"))
    te_rows = test.alias("te")
    f = fc.alias("f")
    cond = F.col("te.month") == F.col("f.month")
    for k in keys:
        cond = cond & F.col(f"te.{k}").eqNullSafe(F.col(f"f.{k}"))
    te = te_rows.join(f, cond, "inner").select(
        *[F.col(f"te.{k}").alias(k) for k in keys],
        F.lit("test").alias("split"),
        F.col("te.month").alias("month"),
        F.col("te.y").alias("y"),
        F.col("f.point").alias("pred"),
    )
    return tr.unionByName(te)


# ------------------------------------------------- fixed-parameter channel run


def holt_winters_fixed_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holt-Winters with alpha 0.3, beta 0.05, gamma 0.1 and simple initial
    states over every channel series of 24+ months: per-month states."""
    a, b, g = FIXED_PARAMETERS
    states = hw.fixed_states(_channel_series(Tables(spark, data_dir)), ["source"], a, b, g, PERIOD, min_length=MIN_MONTHS)
    return states.select("source", "month", "t", F.col("y").cast("bigint").alias("y"), "fitted", "resid", "level", "trend", "season")


def _fixed_models(series: DataFrame, keys: list[str], min_length: int) -> DataFrame:
    return hw.fit_models(series, keys, PERIOD, min_length=min_length, fixed=FIXED_PARAMETERS)


def holt_winters_fixed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month forecasts with intervals from the fixed-parameter run."""
    models = _fixed_models(_channel_series(Tables(spark, data_dir)), ["source"], MIN_MONTHS)
    fc = hw.forecast(models.filter(F.col("status") == "ok"), ["source"], HORIZON, PERIOD)
    return fc.select("source", *FORECAST_COLUMNS)


def channel_fixed_holt_winters_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each channel's last three months, run the fixed-parameter
    recursion on the rest, forecast the three months and score both splits."""
    keys = ["source"]
    series = _with_length(_channel_series(Tables(spark, data_dir)), keys, MIN_MONTHS + HOLDOUT)
    train, test = _train_test(series, keys)
    models = _fixed_models(train, keys, MIN_MONTHS).filter(F.col("status") == "ok")
    fc = hw.forecast(models, keys, HOLDOUT, PERIOD)
    scored = _scored(hw.fitted_rows(models, keys), test, fc, keys)
    scale = mase_scale(train, keys, "y", lag=PERIOD)
    return accuracy(scored, keys, scale)


def channel_holt_winters_ljung_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ljung-Box test of the fixed-parameter run's residuals per channel."""
    a, b, g = FIXED_PARAMETERS
    states = hw.fixed_states(_channel_series(Tables(spark, data_dir)), ["source"], a, b, g, PERIOD, min_length=MIN_MONTHS)
    return ljung_box(states, ["source"], "resid", model_df=0).select("source", "n", "q", "lags", "df", "p_value")


# ------------------------------------------------------- estimated channel fits


def channel_holt_winters_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated Holt-Winters per channel (24+ months) and twelve-month
    forecasts; the model table and the forecasts are written as tables."""
    out = run_dir(spark, "channel_holt_winters_forecasts")
    models = hw.fit_models(_channel_series(Tables(spark, data_dir)), ["source"], PERIOD, min_length=MIN_MONTHS)
    models = write_table(models, f"{out}/models", small=True)
    fc = hw.forecast(models.filter(F.col("status") == "ok"), ["source"], HORIZON, PERIOD)
    return write_table(fc.select("source", *FORECAST_COLUMNS), f"{out}/forecasts", small=True)


def campaign_series(t: Tables) -> DataFrame:
    """Starts per non-NULL campaign on a gap-free calendar."""
    starts = lifecycle.starts_by_campaign(lifecycle.counted_starts(t.subscription_fact, t.paid_status))
    starts = starts.filter(F.col("campaign_key").isNotNull())
    reg = regularize(starts, ["campaign_key"], ["new_spon"])
    return reg.select("campaign_key", "month", F.col("new_spon").alias("y"))


def campaign_holt_winters_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated Holt-Winters per campaign with 36+ months of history and
    twelve-month forecasts; constant series get status 'constant'."""
    keys = ["campaign_key"]
    series = _with_length(campaign_series(Tables(spark, data_dir)), keys, CAMPAIGN_MIN_MONTHS)
    models = hw.fit_models(series, keys, PERIOD, min_length=CAMPAIGN_MIN_MONTHS)
    out = run_dir(spark, "campaign_holt_winters_forecasts")
    models = write_table(models, f"{out}/models", small=True)
    fc = hw.forecast(models, keys, HORIZON, PERIOD)
    return fc.select("campaign_key", "h", "month", "status", "point", "lo80", "hi80", "lo95", "hi95")


TARGETS = ("new_spon", "discontinues", "net")  # starts, stops and net growth in the modelling table


def holt_winters_target_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated Holt-Winters for each of monthly starts, stops and net growth
    over the modelling years, fitted in parallel as three series, with
    twelve-month forecasts and 80% and 95% intervals."""
    table = _model_table(Tables(spark, data_dir))
    pairs = ", ".join(f"'{c}', cast({c} as double)" for c in TARGETS)
    series = table.select("month", F.expr(f"stack({len(TARGETS)}, {pairs}) as (target, y)"))
    models = hw.fit_models(series, ["target"], PERIOD, min_length=MIN_MONTHS)
    fc = hw.forecast(models, ["target"], HORIZON, PERIOD)
    return fc.select("target", "status", *FORECAST_COLUMNS)


# ------------------------------------------------------ the monthly starts fit


def _starts_models(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    series = _starts_series(t)
    train, test = _train_test(series, ["series"])
    models = _kept(t, hw.fit_models(train, ["series"], PERIOD, min_length=2 * PERIOD), "holt_winters_starts")
    return models, train, test


def holt_winters_starts_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated Holt-Winters on monthly starts without the last three months;
    twelve-month forecasts with 80% and 95% intervals."""
    models, _, _ = _starts_models(Tables(spark, data_dir))
    fc = hw.forecast(models.filter(F.col("status") == "ok"), ["series"], HORIZON, PERIOD)
    return fc.select("month", "h", "point", "lo80", "hi80", "lo95", "hi95")


def holt_winters_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters, initial states, SSE, variance and information criteria of
    the monthly-starts fit."""
    models, _, _ = _starts_models(Tables(spark, data_dir))
    return models.select("n", "alpha", "beta", "gamma", "l0", "b0", "s0", "sse", "sigma2", "aic", "aicc", "bic")


def holt_winters_residual_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ljung-Box test on the training residuals of the monthly-starts fit."""
    models, _, _ = _starts_models(Tables(spark, data_dir))
    resid = hw.fitted_rows(models, ["series"]).withColumn("resid", F.col("y") - F.col("fitted"))
    lb = ljung_box(resid, ["series"], "resid", model_df=0, lags=ljung_box_lags(0, PERIOD))
    return lb.select("q", "lags", "df", "p_value")


def holt_winters_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the monthly-starts fit on training and held-out months."""
    models, train, test = _starts_models(_reusing(Tables(spark, data_dir)))
    keys = ["series"]
    fc = hw.forecast(models.filter(F.col("status") == "ok"), keys, HORIZON, PERIOD)
    scored = _scored(hw.fitted_rows(models, keys), test, fc, keys)
    scale = mase_scale(train, keys, "y", lag=PERIOD)
    return accuracy(scored, keys, scale).select("split", "me", "rmse", "mae", "mpe", "mape", "mase", "acf1", "theil_u")



# ------------------------------------------------- regressions on covariates

REGRESSORS = ["wc_appeal", "market_index", "employment", "concerts"]  # names in the regressor matrix
AR_REGRESSORS = ["wc_appeal", "lag1_market_index", "lag1_employment", "concert_reach"]  # feature-table names
AR_ORDER = 5
TRAIN_WINDOW = ("2015-10-01", "2019-05-01")
TEST_WINDOW = ("2019-06-01", "2019-10-01")
CHANNEL_AR_MIN_ROWS = 20


def _split_by_window(df: DataFrame) -> DataFrame:
    m = F.col("month")
    train = m.between(F.to_date(F.lit(TRAIN_WINDOW[0])), F.to_date(F.lit(TRAIN_WINDOW[1])))
    test = m.between(F.to_date(F.lit(TEST_WINDOW[0])), F.to_date(F.lit(TEST_WINDOW[1])))
    return df.withColumn("split", F.when(train, F.lit("train")).when(test, F.lit("test"))).filter(F.col("split").isNotNull())


def _ls_models(t: Tables) -> DataFrame:
    matrix = features.regressor_matrix_of(_model_table(t)).withColumn("series", F.lit("new_spon"))
    return _kept(t, reg.fit_regressions(matrix, ["series"], "y", REGRESSORS, ar_order=0), "starts_least_squares")


def _ar_models(t: Tables) -> DataFrame:
    rows = _split_by_window(_model_table(t)).withColumn("series", F.lit("new_spon"))
    return _kept(t, reg.fit_regressions(rows, ["series"], "new_spon", AR_REGRESSORS, ar_order=AR_ORDER), "arima_ar5_regressors")


def starts_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares regression of monthly starts on the four covariates."""
    return reg.estimates(_ls_models(Tables(spark, data_dir)), ["series"]).select("term", "estimate")


def starts_least_squares_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for the five test months from observed covariates."""
    fc = reg.forecast_rows(_ls_models(Tables(spark, data_dir)), ["series"])
    return fc.select("month", "h", "point", "lo80", "hi80", "lo95", "hi95", "actual")


def least_squares_residual_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ljung-Box test on the least-squares training residuals."""
    resid = reg.residual_rows(_ls_models(Tables(spark, data_dir)), ["series"])
    return ljung_box(resid, ["series"], "resid", model_df=0).select("q", "lags", "df", "p_value")


def least_squares_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test accuracy of the least-squares starts regression."""
    keys = ["series"]
    models = _ls_models(_reusing(Tables(spark, data_dir)))
    train = reg.residual_rows(models, keys)
    fc = reg.forecast_rows(models, keys)
    scored = train.select(*keys, F.lit("train").alias("split"), "month", "y", F.col("fitted").alias("pred")).unionByName(
        fc.select(*keys, F.lit("test").alias("split"), "month", F.col("actual").cast("double").alias("y"), F.col("point").alias("pred"))
    )
    scale = mase_scale(train, keys, "y", lag=1)
    return accuracy(scored, keys, scale).select("split", "me", "rmse", "mae", "mpe", "mape", "mase", "acf1", "theil_u")


def arima_ar5_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly starts on four covariates with AR(5) errors, exact maximum
    likelihood over 2015-10 to 2019-05."""
    return reg.estimates(_ar_models(Tables(spark, data_dir)), ["series"]).select("term", "estimate")


def arima_ar5_residual_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ljung-Box test on the AR(5) regression's one-step innovations."""
    resid = reg.residual_rows(_ar_models(Tables(spark, data_dir)), ["series"])
    lb = ljung_box(resid, ["series"], "resid", model_df=AR_ORDER, lags=ljung_box_lags(AR_ORDER, PERIOD))
    return lb.select("q", "lags", "df", "p_value")


def arima_ar5_test_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR(5) regression forecasts for 2019-06 to 2019-10 from the months'
    observed covariates (an ex-post test), with intervals and actuals."""
    fc = reg.forecast_rows(_ar_models(Tables(spark, data_dir)), ["series"])
    return fc.select("month", "h", "point", "lo80", "hi80", "lo95", "hi95", "actual")


def _channel_regression_rows(t: Tables) -> DataFrame:
    """Channel starts for the training months present in each series, with
    the starts regression's covariates by month."""
    series = features.channel_series_frame(t).select("source", "month", "new_spon")
    matrix = features.regressor_matrix_of(_model_table(t)).filter(F.col("split") == "train")
    return series.join(matrix.drop("y"), "month", "inner")


def channel_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, least squares of monthly starts on the four covariates
    over the training window."""
    models = reg.fit_regressions(_channel_regression_rows(Tables(spark, data_dir)), ["source"], "new_spon", REGRESSORS, 0)
    est = reg.estimates(models, ["source"], with_loglik=False)
    return est.select("source", "term", F.col("n").cast("bigint").alias("n"), "estimate")


def channel_ar5_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, the four-covariate regression with AR(5) errors by exact
    maximum likelihood, fitted in parallel over channels."""
    rows = _channel_regression_rows(Tables(spark, data_dir)).select(
        "source",
        "month",
        "split",
        "new_spon",
        "wc_appeal",
        F.col("market_index").alias("lag1_market_index"),
        F.col("employment").alias("lag1_employment"),
        F.col("concerts").alias("concert_reach"),
    )
    models = reg.fit_regressions(rows, ["source"], "new_spon", AR_REGRESSORS, AR_ORDER, min_rows=CHANNEL_AR_MIN_ROWS)
    ok = reg.estimates(models, ["source"]).select("source", "term", F.lit("ok").alias("status"), "estimate")
    short = models.filter(F.col("status") != "ok").select(
        "source", F.lit("status").alias("term"), "status", F.lit(None).cast("double").alias("estimate")
    )
    return ok.unionByName(short)


# ----------------------------------------------------------- automatic ARIMA

HARMONIC_PAIRS = 1  # sine-cosine pairs of the harmonic model
HARMONIC_HORIZON = 20  # months forecast by the harmonic model
CHANNEL_AUTO_MIN_ROWS = 24  # shortest channel training series given an automatic fit
BACKTEST_SCALE_LAG = PERIOD  # MASE scale: seasonal naive errors of the training months
AUTO_MODEL = "auto_arima"
HARMONIC_MODEL = "harmonic_arima"


def _starts_window_rows(t: Tables) -> DataFrame:
    """Monthly starts and the four covariates over the backtest window,
    split into training and test months."""
    return features.regressor_matrix_of(_model_table(t)).withColumn("series", F.lit("new_spon"))


def _saved(models: DataFrame, job: str) -> DataFrame:
    """Write a model table (one row per series) once under the shared
    folder, so the residuals, forecasts and scores read from it do not
    refit every model."""
    return write_table(models, f"{run_dir(models.sparkSession, job)}/models", small=True)


def _auto_models(rows: DataFrame) -> DataFrame:
    return _saved(arima.fit_auto_arimas(rows, ["series"], "y", REGRESSORS, period=PERIOD), "arima_auto_regressors")


def harmonic_rows(train: DataFrame, keys: list[str], horizon: int, pairs: int = HARMONIC_PAIRS) -> DataFrame:
    """Training months with position t = 1..n, then ``horizon`` future months
    (split 'future', NULL y) continuing t, each with the harmonic terms of t.

    ``train`` holds (keys..., month, y), gap-free per series.
    """
    w_first = F.min("month").over(Window.partitionBy(*keys))
    past = train.select(*keys, "month", "y", F.lit("train").alias("split")).withColumn(
        "t", (month_index("month") - month_index(w_first) + F.lit(1)).cast("int")
    )
    ends = past.groupBy(*keys).agg(F.max("month").alias("_last"), F.max("t").alias("_n"))
    future = ends.select(*keys, "_n", F.inline(month_sequence(F.add_months("_last", 1), horizon))).select(
        *keys, "month", F.lit(None).cast("double").alias("y"), F.lit("future").alias("split"), (F.col("_n") + F.col("h")).cast("int").alias("t")
    )
    both = past.select(*keys, "month", F.col("y").cast("double").alias("y"), "split", "t").unionByName(future)
    return both.select("*", *harmonic_terms("t", pairs, PERIOD))


def _harmonic_models(t: Tables) -> DataFrame:
    rows = _starts_window_rows(t).filter(F.col("split") == "train").select("series", "month", "y")
    models = arima.fit_auto_arimas(harmonic_rows(rows, ["series"], HARMONIC_HORIZON), ["series"], "y", harmonic_names(HARMONIC_PAIRS, PERIOD), period=PERIOD)
    return _saved(models, "arima_auto_harmonic")


def _with_actuals(fc: DataFrame, actuals: DataFrame) -> DataFrame:
    """Replace ``actual`` by the observed test-window value of the month."""
    return fc.drop("actual").join(actuals.select("month", F.col("y").cast("bigint").alias("actual")), "month", "left")


def _auto_estimates(models: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., model, term, estimate): coefficients, then sigma2, loglik,
    aic, aicc and bic."""
    ok = models.filter(F.col("status") == "ok")
    terms = F.concat(F.col("terms"), F.array(*[F.lit(c) for c in ("sigma2", "loglik", "aic", "aicc", "bic")]))
    vals = F.concat(F.col("estimates"), F.array(*[F.col(c) for c in ("sigma2", "loglik", "aic", "aicc", "bic")]))
    return ok.select(*keys, "model", "n", F.inline(F.arrays_zip(terms.alias("term"), vals.alias("estimate"))))


def arima_auto_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression of monthly starts on appeal flag, lagged indicators and
    event reach with ARIMA errors whose differencing and orders are chosen by
    stepwise AICc search, over 2015-10 to 2019-05."""
    models = _auto_models(_starts_window_rows(Tables(spark, data_dir)))
    return _auto_estimates(models, ["series"]).select("model", "n", "term", "estimate")


def arima_auto_harmonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic ARIMA on monthly starts with one yearly sine-cosine pair as
    the only regressors, trained on 2015-10 to 2019-05; twenty monthly
    forecasts from 2019-06 with intervals and the observed test-window
    starts where they exist."""
    t = Tables(spark, data_dir)
    models = _harmonic_models(t)
    fc = reg.forecast_rows(models, ["series"])
    actuals = _starts_window_rows(t).filter(F.col("split") == "test")
    out = _with_actuals(fc, actuals).join(models.select("series", "model"), "series")
    return out.select("model", "month", "h", "point", "lo80", "hi80", "lo95", "hi95", "actual")


def _arima_scored(models: DataFrame, model: str, test_months: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(keys..., model, split, month, y, pred): one-step fitted training
    values and forecasts of the test months of each series (``test_months``
    holds keys, month and the observed y)."""
    keys = keys or ["series"]
    train = reg.residual_rows(models, keys).select(
        *keys, F.lit(model).alias("model"), F.lit("train").alias("split"), "month", "y", F.col("fitted").alias("pred")
    )
    fc = reg.forecast_rows(models, keys)
    actual = test_months.select(*[F.col(k).alias(f"_a_{k}") for k in keys], F.col("month").alias("_a_month"), F.col("y").alias("_y"))
    cond = fc["month"] == actual["_a_month"]
    for k in keys:
        cond = cond & fc[k].eqNullSafe(actual[f"_a_{k}"])
    test = fc.join(actual, cond, "inner").select(
        *keys, F.lit(model).alias("model"), F.lit("test").alias("split"), "month", F.col("_y").cast("double").alias("y"), F.col("point").alias("pred")
    )
    return train.unionByName(test)


def _scales(train: DataFrame, models: list[str], lag: int, keys: list[str] | None = None) -> DataFrame:
    """MASE scale of every series' training months, once per model label."""
    if keys is None:
        keys = ["series"]
        train = train.withColumn("series", F.lit("new_spon"))
    one = mase_scale(train, keys, "y", lag=lag)
    out = None
    for m in models:
        labelled = one.select(*keys, F.lit(m).alias("model"), "scale")
        out = labelled if out is None else out.unionByName(labelled)
    return out


ACCURACY_COLUMNS = ["me", "rmse", "mae", "mpe", "mape", "mase", "acf1", "theil_u"]


def arima_auto_holdout_accuracy(spark: SparkSession, data_dir: str, scale_lag: int = 1) -> DataFrame:
    """Training and test accuracy of the automatic ARIMA and the harmonic
    ARIMA forecasts of monthly starts, scored on 2019-06 to 2019-10.

    MASE is scaled by the training months' lag-``scale_lag`` naive errors."""
    t = _reusing(Tables(spark, data_dir))
    rows = _starts_window_rows(t)
    test = rows.filter(F.col("split") == "test")
    scored = _arima_scored(_auto_models(rows), AUTO_MODEL, test).unionByName(_arima_scored(_harmonic_models(t), HARMONIC_MODEL, test))
    scale = _scales(rows.filter(F.col("split") == "train"), [AUTO_MODEL, HARMONIC_MODEL], scale_lag)
    return accuracy(scored, ["series", "model"], scale).select("model", "split", *ACCURACY_COLUMNS)


TEST_MONTHS = 5  # months of the test window, 2019-06 to 2019-10
MODEL_NAMES = ["holt_winters", AUTO_MODEL, HARMONIC_MODEL]


def backtest(rows: DataFrame, keys: list[str], scale_lag: int, job: str, min_rows: int = 2 * PERIOD) -> DataFrame:
    """Fit Holt-Winters, automatic ARIMA with the four covariates and
    automatic harmonic ARIMA to the 'train' rows of every series and score
    each on its training months and on its 'test' months, matched by month.

    ``rows`` holds (keys..., month, split, y, covariates...). Each model table
    is written once under the shared folder. Columns: keys..., model, spec
    (the fitted model, or why there is none), split, n (months scored) and
    the accuracy measures; MASE uses the training months' lag-``scale_lag``
    naive errors for every model of a series.
    """
    train = rows.filter(F.col("split") == "train").select(*keys, "month", "y")
    test = rows.filter(F.col("split") == "test").select(*keys, "month", "y")
    hw_models = _saved(hw.fit_models(train, keys, PERIOD, min_length=min_rows), f"{job}/holt_winters")
    hw_fc = hw.forecast(hw_models.filter(F.col("status") == "ok"), keys, TEST_MONTHS, PERIOD)
    hw_scored = _scored(hw.fitted_rows(hw_models, keys), test, hw_fc, keys).select(
        *keys, F.lit("holt_winters").alias("model"), "split", "month", F.col("y").cast("double").alias("y"), "pred"
    )
    auto = _saved(arima.fit_auto_arimas(rows, keys, "y", REGRESSORS, period=PERIOD, min_rows=min_rows), f"{job}/{AUTO_MODEL}")
    harmonic_input = harmonic_rows(train, keys, TEST_MONTHS)
    harmonic = _saved(
        arima.fit_auto_arimas(harmonic_input, keys, "y", harmonic_names(HARMONIC_PAIRS, PERIOD), period=PERIOD, min_rows=min_rows),
        f"{job}/{HARMONIC_MODEL}",
    )
    scored = (
        hw_scored.unionByName(_arima_scored(auto, AUTO_MODEL, test, keys))
        .unionByName(_arima_scored(harmonic, HARMONIC_MODEL, test, keys))
    )
    scores = accuracy(scored, [*keys, "model"], _scales(train, MODEL_NAMES, scale_lag, keys))
    counts = scored.groupBy(*keys, "model", "split").agg(F.count(F.lit(1)).cast("int").alias("n"))
    specs = (
        hw_models.select(
            *keys,
            F.lit("holt_winters").alias("model"),
            F.when(F.col("status") == "ok", F.lit("additive Holt-Winters")).otherwise(F.col("status")).alias("spec"),
        )
        .unionByName(auto.select(*keys, F.lit(AUTO_MODEL).alias("model"), F.coalesce("model", "status").alias("spec")))
        .unionByName(harmonic.select(*keys, F.lit(HARMONIC_MODEL).alias("model"), F.coalesce("model", "status").alias("spec")))
    )
    # A series or model without a fit keeps its rows, with nothing scored.
    specs = specs.withColumn("split", F.explode(F.array(F.lit("train"), F.lit("test"))))
    out = join_on_keys(specs, join_on_keys(scores, counts, [*keys, "model", "split"]), [*keys, "model", "split"], "left")
    return out.withColumn("n", F.coalesce("n", F.lit(0))).select(*keys, "model", "spec", "split", "n", *ACCURACY_COLUMNS)


def forecast_backtest(spark: SparkSession, data_dir: str, scale_lag: int = BACKTEST_SCALE_LAG) -> DataFrame:
    """Holt-Winters, automatic ARIMA with covariates and harmonic ARIMA on one
    split of monthly starts (train 2015-10 to 2019-05, test 2019-06 to
    2019-10), all scored by month with one MASE scale.

    Columns: model, spec (the fitted model), split, n (months scored) and the
    accuracy measures.
    """
    rows = _starts_window_rows(_reusing(Tables(spark, data_dir))).select("series", "month", "split", "y", *REGRESSORS)
    out = backtest(rows, ["series"], scale_lag, "forecast_backtest")
    return out.select("model", "spec", "split", "n", *ACCURACY_COLUMNS)


def channel_forecast_backtest(spark: SparkSession, data_dir: str, scale_lag: int = BACKTEST_SCALE_LAG) -> DataFrame:
    """The one-split backtest of Holt-Winters, automatic ARIMA and harmonic
    ARIMA for every channel's monthly starts (each channel's months in the
    2015-10 to 2019-10 window), to rank the models per channel. A channel
    with fewer than 24 training months gets its status as spec and no
    scores for models that could not be fitted."""
    t = _reusing(Tables(spark, data_dir))
    series = features.channel_series_frame(t).select("source", "month", F.col("new_spon").cast("double").alias("y"))
    matrix = features.regressor_matrix_of(_model_table(t)).drop("y")
    rows = write_table(series.join(matrix, "month", "inner"), f"{run_dir(spark, 'channel_forecast_backtest')}/rows", small=True)
    return backtest(rows, ["source"], scale_lag, "channel_forecast_backtest", min_rows=CHANNEL_AUTO_MIN_ROWS)


def auto_arima_forecasts(rows: DataFrame, keys: list[str], y: str, job: str, min_rows: int = CHANNEL_AUTO_MIN_ROWS) -> DataFrame:
    """Automatic ARIMA with the four covariates for every series of ``rows``
    (keys..., month, split, y, covariates...): fitted on its 'train' months,
    predicting its other months from their covariates. The model table is
    written once under the shared folder. A series without a fit, or without
    months to predict, gets one row with its status and NULL forecasts."""
    models = arima.fit_auto_arimas(rows, keys, y, REGRESSORS, period=PERIOD, min_rows=min_rows)
    models = _saved(models, job)
    fc = reg.forecast_rows(models, keys)
    ok = join_on_keys(fc, models.select(*keys, "status", "model"), keys).select(
        *keys, "status", "model", "month", "h", "point", "lo80", "hi80", "lo95", "hi95", "actual"
    )
    bare = models.filter((F.col("status") != "ok") | (F.size("test_months") == 0)).select(
        *keys,
        "status",
        "model",
        *[F.lit(None).cast(ok.schema[c].dataType).alias(c) for c in ("month", "h", "point", "lo80", "hi80", "lo95", "hi95", "actual")],
    )
    return ok.unionByName(bare)


def channel_auto_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, automatic ARIMA with the four covariates, trained on the
    channel's months in 2015-10 to 2019-05 and predicting its held-out months
    up to 2019-10 from their observed covariates; series are fitted in
    parallel. A channel without a fit gets one row with its status and NULL
    forecasts."""
    t = Tables(spark, data_dir)
    series = features.channel_series_frame(t).select("source", "month", "new_spon")
    matrix = features.regressor_matrix_of(_model_table(t)).drop("y")
    return auto_arima_forecasts(series.join(matrix, "month", "inner"), ["source"], "new_spon", "channel_auto_arima")


def campaign_auto_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, automatic ARIMA with the four covariates over 2015-10 to
    2019-05, predicting its months up to 2019-10: the order search at the
    scale of many series. A campaign with fewer than 24 training months gets
    one row with status 'too_short' and NULL forecasts, without any Python
    work."""
    t = Tables(spark, data_dir)
    matrix = features.regressor_matrix_of(_model_table(t)).drop("y")
    series = campaign_series(t)
    train_months = matrix.filter(F.col("split") == "train").select("month", F.lit(1).alias("_train"))
    train_len = series.join(train_months, "month", "left").groupBy("campaign_key").agg(F.count("_train").alias("_n"))
    enough = train_len.filter(F.col("_n") >= CHANNEL_AUTO_MIN_ROWS).select("campaign_key")
    short = train_len.filter(F.col("_n") < CHANNEL_AUTO_MIN_ROWS).select("campaign_key", F.lit("too_short").alias("status"))
    rows = series.join(matrix, "month", "inner").join(enough, "campaign_key", "left_semi")
    return auto_arima_forecasts(rows, ["campaign_key"], "y", "campaign_auto_arima").unionByName(short, allowMissingColumns=True)


# --------------------------------------------------------- residual diagnostics


def _starts_residuals(t: Tables) -> DataFrame:
    """(model, month, resid): training residuals of every monthly-starts model."""
    hw_models, _, _ = _starts_models(t)
    hw_res = hw.fitted_rows(hw_models, ["series"]).select(F.lit("holt_winters").alias("model"), "month", (F.col("y") - F.col("fitted")).alias("resid"))
    parts = [hw_res]
    for name, models in (
        ("least_squares", _ls_models(t)),
        ("ar5_regression", _ar_models(t)),
        (AUTO_MODEL, _auto_models(_starts_window_rows(t))),
        (HARMONIC_MODEL, _harmonic_models(t)),
    ):
        parts.append(reg.residual_rows(models, ["series"]).select(F.lit(name).alias("model"), "month", "resid"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every monthly-starts model, a histogram of its training residuals
    beside their autocorrelation.

    Rows with panel 'histogram' give bin number, bin edges (lo, hi) and the
    count; bins are equal-width over the residual range, as many as the
    Freedman-Diaconis rule asks. Rows with panel 'acf' give the lag, the
    white-noise bounds (lo, hi) and the autocorrelation.
    """
    resid = write_table(_starts_residuals(_reusing(Tables(spark, data_dir))), f"{run_dir(spark, 'residual_histogram')}/residuals", small=True)
    return residual_panels(resid, ["model"], "resid")


def residual_panels(resid: DataFrame, keys: list[str], value: str, order: str = "month") -> DataFrame:
    """Histogram and autocorrelation rows of a residual table, per series."""
    return stats.residual_histogram(resid, keys, value).unionByName(
        stats.autocorrelation(resid, keys, value, order).select(
            *keys,
            F.lit("acf").alias("panel"),
            F.col("lag").alias("position"),
            (-F.col("bound")).alias("lo"),
            F.col("bound").alias("hi"),
            F.col("acf").alias("value"),
        )
    )


# ------------------------------------------------------ forecasts beyond the data


def future_covariates(t: Tables, first: str = features.FUTURE_FROM, horizon: int = features.FUTURE_HORIZON) -> DataFrame:
    """Covariates of the starts regression for ``horizon`` months from
    ``first``: the appeal flag from the appeal calendar; lag-1 market index
    and employment from the previous month's reported value, or, where that
    month was not reported, the 2016-2018 typical-year value of its calendar
    month; and the reach of events already planned for the month (0 without
    events). Columns: month, h and the four regressors."""
    months = t.spark.range(1).select(F.inline(month_sequence(F.to_date(F.lit(first)), horizon)))
    prev = months.select("month", F.col("h").cast("int").alias("h"), F.add_months("month", -1).alias("_prev"))
    observed = t.economic_indicators.select(F.col("month").alias("_prev"), F.col("market_index").alias("_om"), F.col("employment").alias("_oe"))
    profile = features.indicator_profile_of(t.economic_indicators).select("mo", F.col("market_index").alias("_pm"), F.col("employment").alias("_pe"))
    appeals = lifecycle.appeal_months(t.appeals).select("month", F.lit(1).alias("_a"))
    reach = features.event_reach_of(t.outreach_events, t.event_weights).select("month", "concert_reach")
    joined = (
        prev.join(observed, "_prev", "left")
        .withColumn("mo", F.month("_prev").cast("int"))
        .join(profile, "mo", "left")
        .join(appeals, "month", "left")
        .join(reach, "month", "left")
    )
    return joined.select(
        "month",
        "h",
        F.coalesce(F.col("_a"), F.lit(0)).cast("int").alias("wc_appeal"),
        F.coalesce(F.col("_om"), F.col("_pm")).alias("market_index"),
        F.coalesce(F.col("_oe"), F.col("_pe")).alias("employment"),
        F.coalesce(F.col("concert_reach"), F.lit(0.0)).alias("concerts"),
    )


def future_starts_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly starts for the 24 months after the data: automatic ARIMA with
    the four covariates, fitted on every month of 2015-10 to 2019-10 and fed
    future covariates from the appeal calendar, the typical-year indicator
    profile and planned events. Columns: model, month, h, point forecast,
    80% and 95% intervals and the covariates used."""
    t = _reusing(Tables(spark, data_dir))
    past = _starts_window_rows(t).select("series", "month", F.lit("train").alias("split"), F.col("y").cast("double").alias("y"), *REGRESSORS)
    future = _saved(future_covariates(t), "future_covariates")
    ahead = future.select(
        F.lit("new_spon").alias("series"), "month", F.lit("future").alias("split"), F.lit(None).cast("double").alias("y"), *REGRESSORS
    )
    models = _saved(arima.fit_auto_arimas(past.unionByName(ahead), ["series"], "y", REGRESSORS, period=PERIOD), "future_starts_forecast")
    fc = reg.forecast_rows(models, ["series"]).join(models.select("series", "model"), "series")
    return fc.join(future.drop("h"), "month", "left").select(
        "model", "month", "h", "point", "lo80", "hi80", "lo95", "hi95", *REGRESSORS
    )
