"""Dashboards kept current by appends against a full refresh from all lines so far."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortstar.plans import metrics
from cohortstar.plans.live_dashboards import LiveDashboards
from cohortstar.plans.subscriptions import clean_subscriptions, counted_report
from cohortstar.session import materialize
from cohortstar.sources import tables


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_table_equals_a_full_refresh_after_each_append(spark, scratch, request, folder):
    raw = tables.subscription_records(spark, request.getfixturevalue(folder))
    live = LiveDashboards(spark, f"{scratch}/live")
    # A first load, a small append, one that repeats earlier lines, and none.
    parts = [raw.where("_row % 3 = 0"), raw.where("_row % 3 = 1 and _row < 60"), raw.where("_row % 3 != 1 and _row > 200"), raw.limit(0)]
    so_far = raw.limit(0)
    for part in parts:
        live.append(part)
        so_far = so_far.unionByName(part)
        report = materialize(counted_report(materialize(clean_subscriptions(so_far)), metrics.DASHBOARD_COLUMNS))
        for name, want in metrics.dashboard_tables(report).items():
            got = live.read(name)
            assert got.columns == want.columns
            assert _rows(got) == _rows(want), name


def test_an_empty_first_export_gives_empty_tables(spark, scratch, small_dir):
    live = LiveDashboards(spark, f"{scratch}/live")
    live.append(tables.subscription_records(spark, small_dir).limit(0))
    assert _rows(live.read("subscription_kpis")) == [(0, None)]
    assert live.read("cohort_analysis").count() == 0
    line = tables.subscription_records(spark, small_dir).where(F.col("SubscriptionStartDate").isNotNull()).limit(1)
    live.append(line)
    assert live.read("subscription_kpis").first().total_subscriptions == 1
