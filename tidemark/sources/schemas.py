"""Declared schemas of every input table.

Reading with a declared schema (instead of inferring one) keeps column types
stable across deliveries and lets Spark prune columns and push filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_BIGINT = T.LongType()
_INT = T.IntegerType()
_TEXT = T.StringType()
_TS = T.TimestampNTZType()
_DATE = T.DateType()
_DOUBLE = T.DoubleType()
_MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # One version of a standing order; a later version has a higher fact_id.
    "subscription_fact": _struct(
        ("fact_id", _BIGINT),
        ("subscription_id", _BIGINT),
        ("standing_order_id", _BIGINT),
        ("person_id", _BIGINT),
        ("beneficiary_id", _BIGINT),
        ("campaign_key", _BIGINT),
        ("previous_id", _BIGINT),
        ("allocation_key", _INT),
        ("reallocated", _TEXT),
        ("price_point", _MONEY),
        ("allocation_start_ts", _TS),
        ("start_ts", _TS),
        ("initial_payment_ts", _TS),
        ("modified_ts", _TS),
    ),
    "campaign_dim": _struct(
        ("campaign_key", _BIGINT),
        ("campaign_id", _TEXT),
        ("source_group", _TEXT),
        ("source", _TEXT),
        ("budget_group_id", _BIGINT),
    ),
    "budget_dim": _struct(
        ("budget_group_id", _BIGINT),
        ("budget_source_group", _TEXT),
    ),
    "paid_status": _struct(("fact_id", _BIGINT), ("paid", _TEXT)),
    "discontinuations": _struct(
        ("standing_order_id", _BIGINT),
        ("fact_id", _BIGINT),
        ("stop_ts", _TS),
        ("allocation_start_ts", _TS),
    ),
    "order_revenue": _struct(("standing_order_id", _BIGINT), ("giving", _MONEY)),
    "outreach_events": _struct(("event_name", _TEXT), ("event_ts", _TS)),
    "economic_indicators": _struct(
        ("month", _DATE),
        ("market_index", _DOUBLE),
        ("employment", _DOUBLE),
        ("confidence", _DOUBLE),
        ("unemployment_rate", _DOUBLE),
        ("hires", _DOUBLE),
        ("yield_curve", _DOUBLE),
        ("house_price_index", _DOUBLE),
    ),
    "event_weights": _struct(("event_name", _TEXT), ("weight", _BIGINT)),
    "appeals": _struct(("date", _DATE), ("quantity", _BIGINT)),
    # One published value of an indicator; revisions have higher release ids.
    "indicator_releases": _struct(
        ("release_id", _BIGINT),
        ("indicator", _TEXT),
        ("month", _DATE),
        ("released", _DATE),
        ("value", _DOUBLE),
    ),
    # One entry about a planned event; the entry with the highest id holds.
    "planned_events": _struct(
        ("entry_id", _BIGINT),
        ("plan_id", _BIGINT),
        ("event_name", _TEXT),
        ("planned_ts", _TS),
        ("entered_ts", _TS),
    ),
}

# The seven monthly indicator columns, in feed order.
INDICATORS = [
    "market_index",
    "employment",
    "confidence",
    "unemployment_rate",
    "hires",
    "yield_curve",
    "house_price_index",
]


def schema_of(table: str) -> T.StructType:
    """The declared schema of an input table."""
    return SCHEMAS[table]
