"""Reference SQL for the retention reports (DuckDB dialect, over views named
after the input tables)."""

from tidemark.plans.lifecycle_sql import CHANNELS_CTE, ELIGIBLE_CTE

# One row per counted standing order, with its channel and earliest stop.
LIVES_CTE = f"""
{CHANNELS_CTE}, {ELIGIBLE_CTE},
lives AS (
  SELECT s.standing_order_id, s.campaign_key, s.allocation_start_ts, s.price_point, s.month, l.campaign_id, l.source,
         (SELECT min(d.stop_ts) FROM discontinuations d WHERE d.standing_order_id = s.standing_order_id) AS end_ts
  FROM starts s LEFT JOIN lumped l ON s.campaign_key = l.campaign_key
)"""

# Every order at every age; a stop in a month ends the order in that month.
AGES_CTE = f"""
{LIVES_CTE},
ages AS (
  SELECT *, CAST(month + to_months(CAST(age AS INTEGER)) AS DATE) AS at_month,
         end_ts IS NULL OR end_ts >= month + to_months(CAST(age + 1 AS INTEGER)) AS active,
         age = 0 OR end_ts IS NULL OR end_ts >= month + to_months(CAST(age AS INTEGER)) AS at_risk
  FROM (SELECT *, unnest(range(0, datediff('month', month, DATE '2019-10-01') + 1)) AS age
        FROM lives WHERE month <= DATE '2019-10-01')
)"""

COHORT_RETENTION_SQL = f"""
WITH {AGES_CTE}
SELECT month, source, CAST(age AS INTEGER) AS age, count(*) AS starts, count(*) FILTER (active) AS active,
       count(*) FILTER (active) / count(*) AS retention
FROM ages GROUP BY ALL
"""

TENURE_STOP_FORECAST_SQL = f"""
WITH {AGES_CTE},
rates AS (
  SELECT least(age, 60) AS age, count(*) FILTER (at_risk AND NOT active) / nullif(count(*) FILTER (at_risk), 0) AS rate
  FROM ages GROUP BY 1
),
running AS (SELECT age, count(*) AS orders FROM ages WHERE at_month = DATE '2019-10-01' AND active GROUP BY 1),
steps AS (
  SELECT r.age, r.orders, h.h, j.h AS j, coalesce(t.rate, 0) AS rate
  FROM running r, range(1, 13) h(h), range(1, 13) j(h) LEFT JOIN rates t ON t.age = least(r.age + j.h, 60)
  WHERE j.h <= h.h
),
chances AS (
  SELECT age, orders, h, product(1 - rate) AS kept, coalesce(product(1 - rate) FILTER (j < h), 1) AS before
  FROM steps GROUP BY ALL
)
SELECT CAST(DATE '2019-10-01' + to_months(CAST(m.h AS INTEGER)) AS DATE) AS month, CAST(m.h AS INTEGER) AS h,
       coalesce(sum(orders * (before - kept)), 0) AS expected_stops, coalesce(sum(orders * kept), 0) AS expected_running
FROM range(1, 13) m(h) LEFT JOIN chances c ON c.h = m.h GROUP BY m.h
"""

CAMPAIGN_SCORECARD_SQL = f"""
WITH {LIVES_CTE},
scores AS (
  SELECT campaign_key, campaign_id, source, count(*) AS starts,
         count(*) FILTER (allocation_start_ts <= TIMESTAMP '2018-11-01 00:00:00') AS mature,
         count(*) FILTER (allocation_start_ts <= TIMESTAMP '2018-11-01 00:00:00' AND NOT EXISTS (
           SELECT 1 FROM discontinuations d WHERE d.standing_order_id = o.standing_order_id
             AND d.stop_ts < o.allocation_start_ts + INTERVAL 365 DAY)) AS kept,
         CAST(sum(coalesce((SELECT sum(r.giving) FROM order_revenue r WHERE r.standing_order_id = o.standing_order_id), 0))
              AS DECIMAL(28, 2)) AS giving
  FROM lives o WHERE allocation_start_ts < TIMESTAMP '2019-11-01 00:00:00' GROUP BY 1, 2, 3
)
SELECT campaign_key, campaign_id, source, starts, mature, kept, kept / nullif(mature, 0) AS kept_share, giving,
       CAST(giving AS DOUBLE) / starts AS giving_per_start,
       CAST(1 + (SELECT count(*) FROM scores o WHERE o.source IS NOT DISTINCT FROM s.source AND o.giving > s.giving) AS INTEGER) AS giving_rank
FROM scores s
"""
