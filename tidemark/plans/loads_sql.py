"""Reference SQL for the loads (DuckDB dialect, over views named after the
input tables)."""

from tidemark.plans.lifecycle_sql import NET_GROWTH_CTE

LOAD_SUBSCRIPTION_FACTS_SQL = """
SELECT DISTINCT *, CAST(date_trunc('month', allocation_start_ts) AS DATE) AS month
FROM subscription_fact WHERE allocation_start_ts IS NOT NULL
"""

LOAD_PAID_STATUS_SQL = """
SELECT fact_id, COALESCE(bool_or(paid = 'Yes'), false) AS paid_yes, CAST(count(*) AS BIGINT) AS rows,
       (count(DISTINCT paid) + max(CASE WHEN paid IS NULL THEN 1 ELSE 0 END)) > 1 AS conflicting
FROM paid_status GROUP BY fact_id
"""

LOAD_DISCONTINUATIONS_SQL = """
SELECT DISTINCT standing_order_id, fact_id, stop_ts, allocation_start_ts,
       CAST(date_trunc('month', stop_ts) AS DATE) AS month,
       (epoch_us(stop_ts) - epoch_us(allocation_start_ts)) / 86400000000.0 AS days
FROM discontinuations WHERE stop_ts IS NOT NULL
"""

LOAD_OUTREACH_EVENTS_SQL = """
SELECT e.event_name, e.event_ts, CAST(date_trunc('month', e.event_ts) AS DATE) AS month,
       CAST(COALESCE(w.weight, 0) AS BIGINT) AS weight, w.event_name IS NOT NULL AS matched
FROM outreach_events e LEFT JOIN event_weights w ON e.event_name = w.event_name
WHERE e.event_ts IS NOT NULL
"""

LOAD_ECONOMIC_INDICATORS_SQL = """
WITH b AS (SELECT min(month) AS lo, max(month) AS hi FROM economic_indicators),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b)
SELECT c.month, e.month IS NOT NULL AS present, e.market_index, e.employment, e.confidence,
       e.unemployment_rate, e.hires, e.yield_curve, e.house_price_index
FROM cal c LEFT JOIN economic_indicators e ON e.month = c.month
"""

LOAD_APPEAL_CALENDAR_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS appeal_count,
       CAST(sum(quantity) AS BIGINT) AS quantity, min(date) AS first_date
FROM appeals GROUP BY 1
"""

EXPORT_NET_GROWTH_CSV_SQL = f"""
WITH {NET_GROWTH_CTE}
SELECT * FROM net
"""
