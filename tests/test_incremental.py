"""Incremental refreshes and streams must equal a full recomputation, and
reruns and restarts must not change the result."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tests import oracle
from tidemark.plans import  loads, loads_sql
from tidemark.sources.schemas import schema_of
from tidemark.sources.tables import Tables, table_path


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def in_folders(spark) -> str:
    """Tables that are folders of several files; two orders start, one of them stops, and two events take place."""
    day = dt.datetime(2015, 3, 9)
    versions = [(i, i, i, i, i, 1, 1, 2, "No", None, day, day, day, day) for i in (1, 2)]
    rows = {
        "subscription_fact": [*versions, versions[0]],
        "campaign_dim": [(1, "A", "Face to Face", None, 1)],
        "budget_dim": [(1, None)],
        "paid_status": [(1, "Yes"), (2, "Yes")],
        "discontinuations": [(1, 1, day + dt.timedelta(40), day), (None, None, None, None)],
        "order_revenue": [(1, Decimal(5)), (2, Decimal(5))],
        "outreach_events": [("Fair", day), ("Fair", day), (None, None)],
        "event_weights": [("Fair", 50)],
    }
    folder = _scratch()
    for name, given in rows.items():
        spark.createDataFrame(given, schema_of(name)).repartition(2).write.parquet(table_path(folder, name))
    return folder


def test_a_second_export_replaces_the_first(spark, sf001, sf0001):
    folder = _scratch()
    loads.export_net_growth_csv(spark, sf001, folder)
    loads.export_net_growth_csv(spark, sf0001, folder)
    oracle.assert_same(loads.exported_net_growth(spark, folder), sf0001, loads_sql.EXPORT_NET_GROWTH_CSV_SQL)
