"""Reference SQL for the lifecycle reports.

Each constant states in plain SQL (DuckDB dialect, over views named after the
input tables) what one report returns. The tests run them against the same
Parquet files and compare with the Spark jobs row by row.
"""

# Campaign -> channel and lumped channel, written out as a CASE expression.
CHANNELS_CTE = """
channels AS (
  SELECT c.campaign_key, c.campaign_id, c.source_group, c.source AS campaign_source,
         b.budget_source_group,
         CASE
           WHEN c.source_group IN ('Affiliate','Search Engine','Web-Other','Banner Ads','Banner Campaigns',
                                   'Gaming','Health','ISP/Portal','Network','Shopping') THEN 'Internet - Advertising'
           WHEN c.source_group IN ('Advocate Center','Base','Internet-Base','Internet','Internet FB','SponsorThon')
             THEN 'Internet - Base'
           WHEN c.source_group IN ('Magazine','Newspaper') THEN 'Magazine/Newspaper'
           WHEN c.source_group IN ('Rented Email List','Rented List') THEN 'Rented List'
           WHEN c.source_group IN ('Broadcast','Cable','Radio','Radio FB','Satellite','Spot','Syndicated','TV-Other')
             THEN 'TV/Radio'
           WHEN c.source_group IN ('Social Media','Social Network') THEN 'Social Media'
           WHEN c.source_group = 'Face to Face' AND b.budget_source_group = 'Door to Door' THEN 'Door to Door'
           WHEN c.source_group = 'Face to Face' THEN 'Face to Face'
           WHEN c.source_group = 'House List' AND b.budget_source_group = 'Child Waiting' THEN 'Waiting Child'
           WHEN c.source_group NOT IN ('None','House List','Inbound Call','Event Marketing') THEN 'Other Misc'
           ELSE c.source_group
         END AS channel
  FROM campaign_dim c LEFT JOIN budget_dim b ON c.budget_group_id = b.budget_group_id
),
lumped AS (
  SELECT *, CASE WHEN channel IN ('Door to Door','Inbound Call','Other Misc','TV/Radio','Magazine/Newspaper',
                                  'Social Media','Rented List') THEN 'Other' ELSE channel END AS source
  FROM channels
)"""

ELIGIBLE_CTE = """
eligible AS (
  SELECT DISTINCT f.*
  FROM subscription_fact f
  WHERE f.allocation_start_ts >= TIMESTAMP '2012-10-01 00:00:00'
    AND f.previous_id = 1 AND f.allocation_key IN (2, 5) AND f.reallocated = 'No'
    AND EXISTS (SELECT 1 FROM paid_status p WHERE p.fact_id = f.fact_id AND p.paid = 'Yes')
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY standing_order_id ORDER BY fact_id DESC) AS ranking FROM eligible
),
starts AS (
  SELECT *, CAST(date_trunc('month', allocation_start_ts) AS DATE) AS month FROM ranked WHERE ranking = 1
)"""

MONTHLY_ACQUISITIONS_SQL = f"""
WITH {CHANNELS_CTE}, {ELIGIBLE_CTE}
SELECT s.month, l.source, CAST(count(*) AS BIGINT) AS new_spon
FROM starts s LEFT JOIN lumped l ON s.campaign_key = l.campaign_key
GROUP BY 1, 2
"""

MONTHLY_ACQUISITION_TOTALS_SQL = f"""
WITH {ELIGIBLE_CTE}
SELECT month, CAST(count(*) AS BIGINT) AS new_spon FROM starts GROUP BY 1
"""

CAMPAIGN_CHANNELS_SQL = f"""
WITH {CHANNELS_CTE}
SELECT campaign_key, source_group, budget_source_group, channel, source FROM lumped
"""

ELIGIBLE_START_DETAILS_SQL = f"""
WITH {CHANNELS_CTE}, {ELIGIBLE_CTE}
SELECT r.fact_id, r.standing_order_id, r.subscription_id, r.person_id, r.beneficiary_id,
       r.allocation_start_ts, r.start_ts, r.initial_payment_ts, r.price_point,
       c.campaign_id, c.source_group, c.campaign_source AS source, c.budget_source_group, c.channel,
       CAST(r.ranking AS INTEGER) AS ranking
FROM ranked r LEFT JOIN channels c ON r.campaign_key = c.campaign_key
"""

STOPS_CTE = """
stop_rows AS (
  SELECT DISTINCT * FROM discontinuations
  WHERE stop_ts >= TIMESTAMP '2012-10-01 00:00:00' AND stop_ts < TIMESTAMP '2019-11-01 00:00:00'
),
facts AS (SELECT DISTINCT * FROM subscription_fact),
matched AS (
  SELECT d.standing_order_id, d.fact_id, d.stop_ts, d.allocation_start_ts, f.previous_id, f.campaign_key,
         (epoch_us(d.stop_ts) - epoch_us(d.allocation_start_ts)) / 86400000000.0 AS days,
         CAST(date_trunc('month', d.stop_ts) AS DATE) AS month
  FROM stop_rows d
  JOIN facts f ON d.standing_order_id = f.standing_order_id AND d.fact_id = f.fact_id
  WHERE f.allocation_key IN (2, 5)
),
with_revenue AS (
  SELECT m.* FROM matched m
  JOIN (SELECT standing_order_id FROM order_revenue WHERE giving > 0) r
    ON m.standing_order_id = r.standing_order_id
),
counted AS (
  SELECT * FROM with_revenue WHERE NOT (previous_id = 1 AND days <= 14)
)"""

MONTHLY_DISCONTINUATIONS_SQL = f"""
WITH {STOPS_CTE}
SELECT month, CAST(count(*) AS BIGINT) AS discontinues FROM counted GROUP BY 1
"""

MONTHLY_DISCONTINUATIONS_SEMI_SQL = f"""
WITH {STOPS_CTE},
once_counted AS (
  SELECT * FROM matched m
  WHERE EXISTS (SELECT 1 FROM order_revenue r WHERE r.standing_order_id = m.standing_order_id AND r.giving > 0)
    AND NOT (previous_id = 1 AND days <= 14)
)
SELECT month, CAST(count(*) AS BIGINT) AS discontinues FROM once_counted GROUP BY 1
"""

CHANNEL_MONTHLY_STOPS_SQL = f"""
WITH {CHANNELS_CTE}, {STOPS_CTE}
SELECT c.month, l.source, CAST(count(*) AS BIGINT) AS discontinues
FROM counted c LEFT JOIN lumped l ON c.campaign_key = l.campaign_key
GROUP BY 1, 2
"""

NET_GROWTH_CTE = f"""
{ELIGIBLE_CTE}, {STOPS_CTE},
totals AS (SELECT month, count(*) AS new_spon FROM starts GROUP BY 1),
stops AS (SELECT month, count(*) AS discontinues FROM counted GROUP BY 1),
net AS (
  SELECT t.month, CAST(t.new_spon AS BIGINT) AS new_spon, CAST(s.discontinues AS BIGINT) AS discontinues,
         CAST(t.new_spon - s.discontinues AS BIGINT) AS net,
         CAST(CASE WHEN t.month IN (SELECT CAST(date_trunc('month', date) AS DATE) FROM appeals) THEN 1 ELSE 0 END
              AS INTEGER) AS wc_appeal,
         CAST(CASE WHEN t.month > DATE '2016-01-01' AND t.month < DATE '2019-04-01' THEN 0 ELSE 1 END AS INTEGER) AS f2f
  FROM totals t JOIN stops s ON t.month = s.month
)"""

MONTHLY_NET_GROWTH_SQL = f"""
WITH {NET_GROWTH_CTE}
SELECT * FROM net
"""

STARTS_STOPS_LONG_SQL = f"""
WITH {ELIGIBLE_CTE}, {STOPS_CTE}
SELECT month, CAST(count(*) AS BIGINT) AS value, 'New Sponsorships' AS var FROM starts GROUP BY 1
UNION ALL
SELECT month, CAST(count(*) AS BIGINT) AS value, 'Discontinued Sponsorships' AS var FROM counted GROUP BY 1
"""

APPEAL_FLAG_FREQUENCY_SQL = f"""
WITH {NET_GROWTH_CTE}
SELECT wc_appeal, CAST(count(*) AS BIGINT) AS months FROM net WHERE wc_appeal IS NOT NULL GROUP BY 1
"""

QUARTER_LABELS_SQL = f"""
WITH {NET_GROWTH_CTE}
SELECT month, CAST(date_trunc('quarter', month) AS DATE) AS quarter_start,
       strftime(date_trunc('quarter', month), '%b %Y') AS label
FROM net
"""

CURRENT_ORDER_VERSIONS_SQL = """
WITH f AS (SELECT DISTINCT * FROM subscription_fact),
r AS (SELECT *, row_number() OVER (PARTITION BY standing_order_id ORDER BY fact_id DESC) AS rn,
             count(*) OVER (PARTITION BY standing_order_id) AS versions FROM f)
SELECT standing_order_id, fact_id, CAST(versions AS BIGINT) AS versions, subscription_id, campaign_key, previous_id,
       allocation_key, reallocated, allocation_start_ts, modified_ts
FROM r WHERE rn = 1
"""

DUPLICATE_FACT_REPORT_SQL = """
SELECT fact_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (subscription_id, standing_order_id, person_id, beneficiary_id, campaign_key, previous_id,
                       allocation_key, reallocated, price_point, allocation_start_ts, start_ts,
                       initial_payment_ts, modified_ts)) = 1 AS identical
FROM subscription_fact GROUP BY fact_id HAVING count(*) > 1
"""

CHANNEL_NET_GROWTH_SQL = f"""
WITH {CHANNELS_CTE}, {ELIGIBLE_CTE}, {STOPS_CTE},
a AS (SELECT s.month, l.source, count(*) AS new_spon FROM starts s LEFT JOIN lumped l
        ON s.campaign_key = l.campaign_key GROUP BY 1, 2),
d AS (SELECT c.month, l.source, count(*) AS discontinues FROM counted c LEFT JOIN lumped l
        ON c.campaign_key = l.campaign_key GROUP BY 1, 2)
SELECT a.month, a.source, CAST(a.new_spon AS BIGINT) AS new_spon, CAST(d.discontinues AS BIGINT) AS discontinues,
       CAST(a.new_spon - d.discontinues AS BIGINT) AS net
FROM a JOIN d ON a.month = d.month AND a.source IS NOT DISTINCT FROM d.source
"""

CAMPAIGN_MONTHLY_STARTS_SQL = f"""
WITH {CHANNELS_CTE}, {ELIGIBLE_CTE}
SELECT s.campaign_key, s.month, l.campaign_id, l.source, CAST(count(*) AS BIGINT) AS new_spon
FROM starts s LEFT JOIN lumped l ON s.campaign_key = l.campaign_key
GROUP BY 1, 2, 3, 4
"""

CHANNEL_SHARE_MONTHLY_SQL = f"""
WITH {CHANNELS_CTE}, {ELIGIBLE_CTE},
a AS (SELECT s.month, l.source, count(*) AS new_spon FROM starts s LEFT JOIN lumped l
        ON s.campaign_key = l.campaign_key GROUP BY 1, 2),
t AS (SELECT month, count(*) AS month_total FROM starts GROUP BY 1)
SELECT a.month, a.source, CAST(a.new_spon AS BIGINT) AS new_spon, CAST(t.month_total AS BIGINT) AS month_total,
       a.new_spon / t.month_total AS share
FROM a JOIN t ON a.month = t.month
"""

QUARTERLY_CHANNEL_STARTS_SQL = f"""
WITH {CHANNELS_CTE}, {ELIGIBLE_CTE}
SELECT CAST(date_trunc('quarter', s.month) AS DATE) AS quarter_start,
       strftime(date_trunc('quarter', s.month), '%b %Y') AS label, l.source, CAST(count(*) AS BIGINT) AS new_spon
FROM starts s LEFT JOIN lumped l ON s.campaign_key = l.campaign_key
GROUP BY 1, 2, 3
"""

DISCONTINUATION_TENURE_SQL = f"""
WITH {STOPS_CTE}
SELECT standing_order_id, fact_id, stop_ts, allocation_start_ts, previous_id, days,
       CASE WHEN (previous_id = 1 AND days <= 14) IS NULL THEN 'unknown'
            WHEN previous_id = 1 AND days <= 14 THEN 'removed' ELSE 'kept' END AS rule
FROM matched m
WHERE EXISTS (SELECT 1 FROM order_revenue r WHERE r.standing_order_id = m.standing_order_id AND r.giving > 0)
"""

EARLY_CANCELLATION_MONTHLY_SQL = f"""
WITH {STOPS_CTE}
SELECT month,
       CAST(count(*) FILTER (WHERE (previous_id = 1 AND days <= 14) = false) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE (previous_id = 1 AND days <= 14) = true) AS BIGINT) AS removed,
       CAST(count(*) FILTER (WHERE (previous_id = 1 AND days <= 14) IS NULL) AS BIGINT) AS unknown
FROM with_revenue GROUP BY 1
"""
