"""Retention, shared students and returns after churn against plain Python counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cohortstar import jobs
from cohortstar.plans import metrics


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_attendance_retention(spark, data_dir):
    roster = {r.student_id for r in spark.read.parquet(f"{data_dir}/student_roster.parquet").collect()}
    months = defaultdict(set)
    for r in jobs.parse_attendance_ids(spark, data_dir).where("recorded_at is not null").collect():
        if r.student_id in roster:
            months[r.student_id].add(r.recorded_at.year * 12 + r.recorded_at.month)
    size = Counter(min(m) for m in months.values())
    active = Counter((min(m), x - min(m)) for m in months.values() for x in m)
    got = {(r.cohort_month.year * 12 + r.cohort_month.month, r.months_since): (r.cohort_size, r.active_students, r.retention)
           for r in jobs.attendance_retention(spark, data_dir).collect()}
    assert got == {k: (size[k[0]], n, n / size[k[0]]) for k, n in active.items()}


def test_module_co_attendance(spark, data_dir):
    module = defaultdict(set)
    for r in spark.read.parquet(f"{data_dir}/class_sessions.parquet").where("module is not null").collect():
        module[r.session_id].add(r.module)
    attended = defaultdict(set)
    for r in jobs.edges_attended(spark, data_dir).collect():
        attended[r.src] |= module[r.dst]
    each = Counter(m for s in attended.values() for m in s)
    pairs = Counter(p for s in attended.values() for p in combinations(sorted(s), 2))
    got = {tuple(r) for r in jobs.module_co_attendance(spark, data_dir).collect()}
    assert got == {(a, b, each[a], each[b], n) for (a, b), n in pairs.items()}


def test_returns_after_churn(spark):
    rows = [("ann", "web", 1, 0), ("ann", "web", 1, 0), ("ann", "data", 1, 1), ("ann", None, 3, 0), ("ann", "ai", 2, 1),
            (None, "web", 1, 0), (None, "web", 2, 1), ("bob", "web", None, 0), ("bob", "web", 5, 0), ("bob", "web", 6, 0)]
    df = spark.createDataFrame(rows, "Student string, TrackName string, SubscriptionStartDate int, SubscriptionHasDiploma int")
    got = {tuple(r) for r in metrics.returns_after_churn(df).collect()}
    assert got == {("web", 6, 3, 2), (None, 1, 0, 0)}
    assert metrics.returns_after_churn(df.limit(0)).count() == 0
