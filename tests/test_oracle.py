"""Every report that plain SQL can state is compared row by row with its
reference SQL, run by DuckDB over the same Parquet files."""

from __future__ import annotations

import pytest

from tests import oracle
from tidemark.plans import features, features_sql, lifecycle, lifecycle_sql, loads, loads_sql

CASES = [
    (lifecycle, lifecycle_sql, name)
    for name in [
        "campaign_channels",
        "monthly_acquisitions",
        "monthly_acquisition_totals",
        "monthly_discontinuations",
        "monthly_discontinuations_semi",
        "monthly_net_growth",
        "starts_stops_long",
        "appeal_flag_frequency",
        "quarter_labels",
        "eligible_start_details",
        "current_order_versions",
        "duplicate_fact_report",
        "channel_monthly_stops",
        "channel_net_growth",
        "campaign_monthly_starts",
        "channel_share_monthly",
        "quarterly_channel_starts",
        "discontinuation_tenure",
        "early_cancellation_monthly",
    ]
] + [
    (loads, loads_sql, name)
    for name in [
        "load_subscription_facts",
        "load_paid_status",
        "load_discontinuations",
        "load_outreach_events",
        "load_economic_indicators",
        "load_appeal_calendar",
        "export_net_growth_csv",
    ]
] + [
    (features, features_sql, name)
    for name in [
        "event_reach_monthly",
        "event_reach_row_lag",
        "event_reach_by_name",
        "lagged_indicators",
        "feature_table",
        "covariate_correlations",
        "series_autocorrelation",
        "latest_months",
        "indicator_month_profile",
        "future_indicator_regressors",
        "arima_regressor_matrix",
        "regular_channel_series",
        "channel_autocorrelation",
        "channel_covariate_correlations",
    ]
]


@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_matches_reference_sql(spark, sf001, module, sql_module, name):
    df = getattr(module, name)(spark, sf001)
    oracle.assert_same(df, sf001, getattr(sql_module, name.upper() + "_SQL"))


ODD_CASES = [
    (lifecycle, lifecycle_sql, "monthly_acquisitions"),
    (lifecycle, lifecycle_sql, "monthly_discontinuations"),
    (lifecycle, lifecycle_sql, "monthly_net_growth"),
    (lifecycle, lifecycle_sql, "channel_net_growth"),
    (lifecycle, lifecycle_sql, "current_order_versions"),
    (lifecycle, lifecycle_sql, "duplicate_fact_report"),
    (lifecycle, lifecycle_sql, "early_cancellation_monthly"),
    (loads, loads_sql, "load_paid_status"),
    (loads, loads_sql, "load_discontinuations"),
    (features, features_sql, "event_reach_monthly"),
    (features, features_sql, "feature_table"),
    (features, features_sql, "regular_channel_series"),
]


@pytest.mark.parametrize("module,sql_module,name", ODD_CASES, ids=[c[2] for c in ODD_CASES])
def test_odd_rows_match_reference_sql(spark, odd, module, sql_module, name):
    """The same comparison on a copy of the tables with NULLs, repeated rows
    and repeated keys."""
    df = getattr(module, name)(spark, odd)
    oracle.assert_same(df, odd, getattr(sql_module, name.upper() + "_SQL"))
