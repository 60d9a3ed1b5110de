"""Reference SQL for the covariate and modelling-table reports (DuckDB
dialect, over views named after the input tables)."""

from tidemark.plans.features import CHANNEL_COVARIATES, FEATURE_COLUMNS
from tidemark.plans.lifecycle_sql import CHANNELS_CTE, ELIGIBLE_CTE, NET_GROWTH_CTE

REACH_CTE = """
weighted AS (
  SELECT e.event_name, e.event_ts, CAST(date_trunc('month', e.event_ts) AS DATE) AS month,
         COALESCE(w.weight, 0) AS weight, w.event_name IS NOT NULL AS matched
  FROM outreach_events e LEFT JOIN event_weights w ON e.event_name = w.event_name
  WHERE e.event_ts IS NOT NULL
),
reach AS (
  SELECT month, count(*) AS event_count, sum(weight) AS total_weight,
         CASE WHEN sum(weight) > 0 THEN ln(sum(weight)) ELSE 0 END AS concert_reach
  FROM weighted GROUP BY 1
)"""

EVENT_REACH_MONTHLY_SQL = f"""
WITH {REACH_CTE}
SELECT r.month, CAST(r.event_count AS BIGINT) AS event_count, CAST(r.total_weight AS BIGINT) AS total_weight,
       r.concert_reach, p.concert_reach AS lag1_concert_reach
FROM reach r LEFT JOIN reach p ON p.month = CAST(r.month - INTERVAL 1 MONTH AS DATE)
"""

EVENT_REACH_ROW_LAG_SQL = f"""
WITH {REACH_CTE}
SELECT month, concert_reach, lag(concert_reach) OVER (ORDER BY month) AS lag1_row_reach FROM reach
"""

LAGGED_CTE = """
ind AS (SELECT * FROM economic_indicators WHERE month >= DATE '2015-01-01'),
lagged AS (
  SELECT i.*, a.market_index AS lag1_market_index, b.market_index AS lag2_market_index,
         a.employment AS lag1_employment, b.employment AS lag2_employment,
         a.confidence AS lag1_confidence, b.confidence AS lag2_confidence
  FROM ind i
  LEFT JOIN ind a ON a.month = CAST(i.month - INTERVAL 1 MONTH AS DATE)
  LEFT JOIN ind b ON b.month = CAST(i.month - INTERVAL 2 MONTH AS DATE)
)"""

LAGGED_INDICATORS_SQL = f"""
WITH {LAGGED_CTE}
SELECT * FROM lagged
"""

_NUMERIC = [c for c in FEATURE_COLUMNS if c != "month"]

FEATURE_CTE = f"""
{NET_GROWTH_CTE}, {LAGGED_CTE}, {REACH_CTE},
features_raw AS (
  SELECT n.*, l.market_index, l.employment, l.confidence, l.unemployment_rate, l.hires, l.yield_curve,
         l.house_price_index, l.lag1_market_index, l.lag2_market_index, l.lag1_employment, l.lag2_employment,
         l.lag1_confidence, l.lag2_confidence, r.concert_reach, p.concert_reach AS lag1_concert_reach
  FROM net n
  LEFT JOIN lagged l ON l.month = n.month
  LEFT JOIN reach r ON r.month = n.month
  LEFT JOIN reach p ON p.month = CAST(n.month - INTERVAL 1 MONTH AS DATE)
  WHERE year(n.month) BETWEEN 2015 AND 2019
),
features AS (
  SELECT month, {", ".join(f"COALESCE({c}, 0) AS {c}" for c in _NUMERIC)} FROM features_raw
)"""

FEATURE_TABLE_SQL = f"""
WITH {FEATURE_CTE}
SELECT * FROM features
"""

_ORDER_VALUES = ", ".join(f"('{c}', {i})" for i, c in enumerate(_NUMERIC))

COVARIATE_CORRELATIONS_SQL = f"""
WITH {FEATURE_CTE},
long AS (
  SELECT month, name, CAST(value AS DOUBLE) AS value
  FROM (UNPIVOT features ON {", ".join(_NUMERIC)} INTO NAME name VALUE value)
),
pos AS (SELECT * FROM (VALUES {_ORDER_VALUES}) AS t(name, i))
SELECT a.name AS x, b.name AS y,
       CASE WHEN stddev_samp(a.value) * stddev_samp(b.value) > 0
            THEN greatest(least(covar_samp(a.value, b.value) / (stddev_samp(a.value) * stddev_samp(b.value)), 1), -1)
       END AS r
FROM long a JOIN long b ON a.month = b.month
JOIN pos pa ON pa.name = a.name JOIN pos pb ON pb.name = b.name
WHERE pa.i < pb.i
GROUP BY 1, 2
"""

SERIES_AUTOCORRELATION_SQL = f"""
WITH {FEATURE_CTE},
long AS (
  SELECT 'new_spon' AS series, month, CAST(new_spon AS DOUBLE) AS y FROM features
  UNION ALL SELECT 'discontinues', month, CAST(discontinues AS DOUBLE) FROM features
  UNION ALL SELECT 'net', month, CAST(net AS DOUBLE) FROM features
),
t AS (
  SELECT series, y, row_number() OVER (PARTITION BY series ORDER BY month) AS t,
         y - avg(y) OVER (PARTITION BY series) AS d
  FROM long
),
s AS (SELECT series, count(*) AS n, sum(d * d) AS den, min(y) = max(y) AS const FROM t GROUP BY 1),
lags AS (
  SELECT series, unnest(range(1, least(greatest(CAST(floor(10 * log10(n)) AS BIGINT), 24), n - 1) + 1)) AS lag
  FROM s
)
SELECT l.series, CAST(l.lag AS INTEGER) AS lag,
       CASE WHEN s.const THEN NULL ELSE sum(a.d * b.d) / s.den END AS acf,
       1.959964 / sqrt(s.n) AS bound
FROM lags l JOIN s ON s.series = l.series
JOIN t a ON a.series = l.series
JOIN t b ON b.series = l.series AND b.t = a.t - l.lag
GROUP BY l.series, l.lag, s.const, s.den, s.n
"""

LATEST_MONTHS_SQL = f"""
WITH {FEATURE_CTE}
SELECT month, new_spon, discontinues, net, wc_appeal, f2f FROM features ORDER BY month DESC LIMIT 6
"""

INDICATOR_MONTH_PROFILE_SQL = """
SELECT CAST(month(month) AS INTEGER) AS mo, avg(market_index) AS market_index, avg(employment) AS employment,
       avg(confidence) AS confidence, avg(unemployment_rate) AS unemployment_rate, avg(hires) AS hires,
       avg(yield_curve) AS yield_curve, avg(house_price_index) AS house_price_index
FROM economic_indicators WHERE year(month) BETWEEN 2016 AND 2018 GROUP BY 1
"""

FUTURE_INDICATOR_REGRESSORS_SQL = f"""
WITH profile AS ({INDICATOR_MONTH_PROFILE_SQL}),
months AS (
  SELECT CAST(DATE '2019-11-01' + INTERVAL (h - 1) MONTH AS DATE) AS month, CAST(h AS INTEGER) AS h
  FROM range(1, 25) AS r(h)
)
SELECT m.month, m.h, CAST(month(m.month) AS INTEGER) AS mo, p.market_index, p.employment, p.confidence,
       p.unemployment_rate, p.hires, p.yield_curve, p.house_price_index
FROM months m LEFT JOIN profile p ON p.mo = month(m.month)
"""

ARIMA_REGRESSOR_MATRIX_SQL = f"""
WITH {FEATURE_CTE}
SELECT month, CASE WHEN month < DATE '2019-06-01' THEN 'train' ELSE 'test' END AS split,
       new_spon AS y, wc_appeal, lag1_market_index AS market_index, lag1_employment AS employment,
       concert_reach AS concerts
FROM features WHERE month BETWEEN DATE '2015-10-01' AND DATE '2019-10-01'
"""

CHANNEL_SERIES_BODY = """
acq AS (SELECT s.month, l.source, count(*) AS new_spon FROM starts s LEFT JOIN lumped l
          ON s.campaign_key = l.campaign_key GROUP BY 1, 2),
bounds AS (SELECT source, min(month) AS lo, max(month) AS hi FROM acq GROUP BY 1),
cal AS (SELECT source, lo, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds),
series AS (
  SELECT c.source, c.month,
         CAST((year(c.month) * 12 + month(c.month)) - (year(c.lo) * 12 + month(c.lo)) + 1 AS INTEGER) AS t,
         CAST(COALESCE(a.new_spon, 0) AS BIGINT) AS new_spon, a.new_spon IS NULL AS filled
  FROM cal c LEFT JOIN acq a ON a.month = c.month AND a.source IS NOT DISTINCT FROM c.source
)"""

CHANNEL_SERIES_CTE = f"""
{CHANNELS_CTE}, {ELIGIBLE_CTE}, {CHANNEL_SERIES_BODY}"""

REGULAR_CHANNEL_SERIES_SQL = f"""
WITH {CHANNEL_SERIES_CTE}
SELECT * FROM series
"""

CHANNEL_AUTOCORRELATION_SQL = f"""
WITH {CHANNEL_SERIES_CTE},
t AS (
  SELECT source, CAST(new_spon AS DOUBLE) AS y, row_number() OVER (PARTITION BY source ORDER BY month) AS t,
         new_spon - avg(new_spon) OVER (PARTITION BY source) AS d
  FROM series
),
s AS (SELECT source, count(*) AS n, sum(d * d) AS den, min(y) = max(y) AS const FROM t GROUP BY 1 HAVING count(*) >= 3),
lags AS (
  SELECT source, unnest(range(1, least(greatest(CAST(floor(10 * log10(n)) AS BIGINT), 24), n - 1) + 1)) AS lag
  FROM s
)
SELECT l.source, CAST(l.lag AS INTEGER) AS lag,
       CASE WHEN s.const THEN NULL ELSE sum(a.d * b.d) / s.den END AS acf,
       1.959964 / sqrt(s.n) AS bound
FROM lags l JOIN s ON s.source IS NOT DISTINCT FROM l.source
JOIN t a ON a.source IS NOT DISTINCT FROM l.source
JOIN t b ON b.source IS NOT DISTINCT FROM l.source AND b.t = a.t - l.lag
GROUP BY l.source, l.lag, s.const, s.den, s.n
"""

_COV_VALUES = " UNION ALL ".join(
    f"SELECT source, CAST(new_spon AS DOUBLE) AS y, '{c}' AS covariate, CAST({c} AS DOUBLE) AS x FROM joined"
    for c in CHANNEL_COVARIATES
)

CHANNEL_COVARIATE_CORRELATIONS_SQL = f"""
WITH {CHANNELS_CTE}, {FEATURE_CTE}, {CHANNEL_SERIES_BODY},
joined AS (SELECT s.source, s.new_spon, f.* EXCLUDE (new_spon) FROM series s JOIN features f ON f.month = s.month),
long AS ({_COV_VALUES})
SELECT source, covariate, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN stddev_samp(y) * stddev_samp(x) > 0
            THEN greatest(least(covar_samp(y, x) / (stddev_samp(y) * stddev_samp(x)), 1), -1)
       END AS r
FROM long GROUP BY 1, 2
"""

EVENT_REACH_BY_NAME_SQL = """
SELECT CAST(date_trunc('month', e.event_ts) AS DATE) AS month, e.event_name, count(*) AS events,
       CAST(coalesce(sum(w.weight), 0) AS BIGINT) AS total_weight, count(w.event_name) > 0 AS matched
FROM outreach_events e LEFT JOIN event_weights w ON e.event_name = w.event_name
WHERE e.event_ts IS NOT NULL GROUP BY 1, 2
"""
