"""Reference SQL for the link audit (DuckDB dialect, over views named after the
input tables)."""


def _link(table: str, partner: str, *keys: str) -> str:
    missing = " OR ".join(f"t.{k} IS NULL" for k in keys)
    same = " AND ".join(f"p.{k} = t.{k}" for k in keys)
    found = f"EXISTS (SELECT 1 FROM {partner} p WHERE {same})"
    return f"""
SELECT '{table}-{partner}' AS link, count(*) AS total, count(*) FILTER ({missing}) AS null_keys,
       count(*) FILTER ({found}) AS matched, count(*) FILTER (NOT ({missing}) AND NOT {found}) AS unmatched
FROM {table} t"""


EXTRACT_LINK_AUDIT_SQL = " UNION ALL ".join(
    [
        _link("subscription_fact", "campaign_dim", "campaign_key"),
        _link("campaign_dim", "budget_dim", "budget_group_id"),
        _link("subscription_fact", "paid_status", "fact_id"),
        _link("paid_status", "subscription_fact", "fact_id"),
        _link("discontinuations", "subscription_fact", "standing_order_id", "fact_id"),
        _link("order_revenue", "subscription_fact", "standing_order_id"),
        _link("outreach_events", "event_weights", "event_name"),
    ]
)
