"""Reference SQL for the planning jobs (DuckDB dialect, over views named after
the input tables)."""

from tidemark.plans.retention_sql import LIVES_CTE

INDICATORS_AS_KNOWN_SQL = """
WITH months AS (SELECT CAST(unnest(range(DATE '2015-01-01', DATE '2019-11-01', INTERVAL 1 MONTH)) AS DATE) AS month),
names AS (SELECT unnest(['market_index', 'employment', 'confidence']) AS indicator),
dated AS (SELECT * FROM indicator_releases WHERE value IS NOT NULL AND released IS NOT NULL),
known AS (
  SELECT m.month, n.indicator, r.month AS known_month, r.value AS known_value
  FROM months m CROSS JOIN names n
  LEFT JOIN dated r ON r.indicator = n.indicator AND r.released < m.month AND r.month < m.month
  QUALIFY row_number() OVER (PARTITION BY m.month, n.indicator
                             ORDER BY r.month DESC NULLS LAST, r.released DESC, r.release_id DESC) = 1
)
SELECT month, indicator, known_month, known_value, CAST(datediff('month', known_month, month) AS INTEGER) AS lag_months,
       final_value, final_value - known_value AS revision
FROM (SELECT *, (SELECT r.value FROM dated r WHERE r.indicator = k.indicator AND r.month = k.known_month
                 ORDER BY r.released DESC, r.release_id DESC LIMIT 1) AS final_value FROM known k)
"""

FUTURE_REGRESSOR_MATRIX_SQL = """
WITH months AS (SELECT CAST(unnest(range(DATE '2019-11-01', DATE '2021-11-01', INTERVAL 1 MONTH)) AS DATE) AS month),
profile AS (
  SELECT month(month) AS mo, avg(market_index) AS market_index, avg(employment) AS employment
  FROM economic_indicators WHERE year(month) BETWEEN 2016 AND 2018 GROUP BY 1
),
holding AS (
  SELECT DISTINCT * FROM planned_events WHERE entered_ts < TIMESTAMP '2019-11-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY entry_id DESC) = 1
),
planned AS (
  SELECT CAST(date_trunc('month', planned_ts) AS DATE) AS month, count(*) AS planned, sum(coalesce(weight, 0)) AS reach
  FROM holding LEFT JOIN event_weights USING (event_name) WHERE planned_ts IS NOT NULL GROUP BY 1
)
SELECT m.month, CAST(EXISTS (SELECT 1 FROM appeals a WHERE date_trunc('month', a.date) = m.month) AS INTEGER) AS wc_appeal,
       f.market_index, f.employment, coalesce(p.planned, 0) AS planned,
       CASE WHEN p.reach > 0 THEN ln(p.reach) ELSE 0 END AS concerts
FROM months m LEFT JOIN planned p USING (month) LEFT JOIN profile f ON f.mo = month(m.month - INTERVAL 1 MONTH)
"""

APPEAL_RESPONSE_SQL = f"""
WITH {LIVES_CTE},
counts AS (
  SELECT a.date, a.quantity, s.source,
         (SELECT count(*) FROM lives l WHERE l.source IS NOT DISTINCT FROM s.source
            AND CAST(l.allocation_start_ts AS DATE) BETWEEN a.date - 28 AND a.date - 1) AS starts_before,
         (SELECT count(*) FROM lives l WHERE l.source IS NOT DISTINCT FROM s.source
            AND CAST(l.allocation_start_ts AS DATE) BETWEEN a.date AND a.date + 27) AS starts_after
  FROM appeals a CROSS JOIN (SELECT DISTINCT source FROM lives) s
)
SELECT *, starts_after - starts_before AS gain, 1000 * (starts_after - starts_before) / nullif(quantity, 0) AS gain_per_1000
FROM counts
"""
