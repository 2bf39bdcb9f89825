"""Upload delays and running subscriptions against plain Python counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import median

import pytest

from cohortstar import jobs
from cohortstar.plans import attendance, metrics


def test_upload_delay(spark):
    at = datetime
    rows = [(1, " 7", at(2024, 1, 31, 12), at(2024, 2, 2)), (2, "7.0", at(2024, 1, 2), at(2024, 1, 1)), (3, "7", None, at(2024, 1, 1)),
            (4, "x", at(2024, 1, 2), at(2024, 1, 3)), (5, "7", at(2024, 2, 1), at(2024, 2, 1, 6)), (6, "8", at(2024, 2, 1), None)]
    df = spark.createDataFrame(rows, "scan_no long, session_id string, recorded_at timestamp_ntz, uploaded_at timestamp_ntz")
    got = sorted(map(tuple, attendance.upload_delay(df).collect()))
    assert got == [(7, date(2024, 1, 1), 2, 0.25, 0.25, 1.5), (7, date(2024, 2, 1), 1, 0.25, 0.25, 0.25)]


def test_upload_delay_over_a_whole_table(spark, small_dir):
    groups = defaultdict(list)
    parsed = attendance.parse_int_key
    table = spark.read.parquet(f"{small_dir}/attendance_uploads.parquet")
    for r in table.select(parsed("session_id").alias("s"), "recorded_at", "uploaded_at").dropna().collect():
        groups[r.s, r.recorded_at.date().replace(day=1)].append((r.uploaded_at - r.recorded_at).total_seconds() / 86400)
    got = {(r.session_id, r.month): r for r in jobs.attendance_upload_delay(spark, small_dir).collect()}
    assert set(got) == set(groups)
    for key, days in groups.items():
        r = got[key]
        assert r.scans == len(days)
        assert (r.average_days, r.median_days, r.longest_days) == pytest.approx((sum(days) / len(days), median(days), max(days)))


def test_active_subscriptions(spark):
    rows = [(date(2023, 11, 30), date(2024, 1, 1))] * 2 + [(date(2024, 1, 5), date(2024, 1, 2)), (date(2024, 3, 1), date(2024, 1, 2)),
                                                           (None, date(2024, 1, 2))]
    df = spark.createDataFrame(rows, "SubscriptionStartDate date, SubscriptionEndDate date")
    got = Counter({r.month: r.active_subscriptions for r in metrics.active_subscriptions(df).collect()})
    assert got == {date(2023, 11, 1): 2, date(2023, 12, 1): 2, date(2024, 1, 1): 3}
