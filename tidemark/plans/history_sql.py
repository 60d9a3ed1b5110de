"""Reference SQL for the jobs that replay order versions (DuckDB dialect, over
views named after the input tables)."""

STARTS_NOWCAST_SQL = """
WITH eligible AS (
  SELECT DISTINCT fact_id, standing_order_id, allocation_start_ts, modified_ts FROM subscription_fact f
  WHERE allocation_start_ts >= TIMESTAMP '2012-10-01 00:00:00' AND previous_id = 1 AND allocation_key IN (2, 5)
    AND reallocated = 'No' AND EXISTS (SELECT 1 FROM paid_status p WHERE p.fact_id = f.fact_id AND p.paid = 'Yes')
),
months AS (SELECT unnest(range(0, 58)) AS i),
latest AS (
  SELECT e.i AS at, standing_order_id, max_by(allocation_start_ts, fact_id) AS start_ts
  FROM months e JOIN eligible v ON v.modified_ts < DATE '2015-02-01' + to_months(CAST(e.i AS INTEGER)) GROUP BY 1, 2
),
counts AS (
  SELECT m.i AS m, e.i - m.i AS a, count(l.start_ts) AS n
  FROM months m JOIN months e ON e.i >= m.i
  LEFT JOIN latest l ON l.at = e.i AND datediff('month', DATE '2015-01-01', l.start_ts) = m.i GROUP BY 1, 2
),
factors AS (
  SELECT c.a, CASE WHEN sum(c.n) = 0 THEN 1 ELSE sum(d.n) / sum(c.n) END AS factor
  FROM counts c JOIN counts d ON d.m = c.m AND d.a = c.a + 1 GROUP BY 1
),
final AS (
  SELECT datediff('month', DATE '2015-01-01', start_ts) AS m, count(*) AS n
  FROM (SELECT max_by(allocation_start_ts, fact_id) AS start_ts FROM eligible GROUP BY standing_order_id) GROUP BY 1
)
SELECT CAST(DATE '2015-01-01' + to_months(CAST(c.m AS INTEGER)) AS DATE) AS month, c.n AS counted,
       c.n * coalesce((SELECT product(factor) FROM factors f WHERE f.a >= c.a), 1) AS expected, coalesce(f.n, 0) AS final_count
FROM counts c LEFT JOIN final f ON f.m = c.m WHERE c.m + c.a = 57
"""

SPONSOR_GIVING_BRIDGE_SQL = """
WITH months AS (SELECT i, CAST(DATE '2010-01-01' + to_months(CAST(i AS INTEGER)) AS DATE) AS month FROM range(0, 118) r(i)),
held AS (
  SELECT m.i, f.standing_order_id, max_by(struct_pack(p := person_id, price := price_point, k := allocation_key, s := allocation_start_ts), fact_id) AS v
  FROM months m JOIN subscription_fact f ON f.modified_ts < m.month + INTERVAL 1 MONTH GROUP BY 1, 2
),
giving AS (
  SELECT h.i, h.v.p AS person_id, sum(h.v.price) AS amount
  FROM held h JOIN months m USING (i)
  LEFT JOIN (SELECT standing_order_id, min(stop_ts) AS stop_ts FROM discontinuations GROUP BY 1) d USING (standing_order_id)
  WHERE h.v.price > 0 AND h.v.k IN (2, 5) AND h.v.s < m.month + INTERVAL 1 MONTH
    AND (d.stop_ts IS NULL OR d.stop_ts >= m.month + INTERVAL 1 MONTH)
  GROUP BY 1, 2
),
firsts AS (SELECT person_id, min(i) AS first FROM giving GROUP BY 1),
steps AS (
  SELECT coalesce(n.i, b.i + 1) AS i, coalesce(n.amount, 0) AS now, coalesce(b.amount, 0) AS before, f.first
  FROM giving n FULL JOIN giving b ON b.person_id = n.person_id AND b.i = n.i - 1
  JOIN firsts f ON f.person_id = coalesce(n.person_id, b.person_id)
),
moved AS (
  SELECT i, 'opening' AS movement, before AS amount FROM steps WHERE before > 0
  UNION ALL SELECT i, 'closing', now FROM steps WHERE now > 0
  UNION ALL SELECT i, CASE WHEN before = 0 AND first = i THEN 'new' WHEN before = 0 THEN 'returned' WHEN now = 0 THEN 'lost'
                           WHEN now > before THEN 'raised' ELSE 'lowered' END, now - before FROM steps WHERE now <> before
)
SELECT m.month, k.movement, count(v.amount) AS sponsors, CAST(coalesce(sum(v.amount), 0) AS DECIMAL(28, 2)) AS amount
FROM months m CROSS JOIN (SELECT unnest(['opening', 'closing', 'new', 'returned', 'raised', 'lowered', 'lost']) AS movement) k
LEFT JOIN moved v ON v.i = m.i AND v.movement = k.movement
WHERE m.month >= DATE '2015-01-01' GROUP BY 1, 2
"""
