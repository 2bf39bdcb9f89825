"""Dates do not depend on any time zone, and missing export columns are noticed in stored tables."""

from __future__ import annotations

import os
import time

import pytest

from cohortstar import jobs
from cohortstar.sources import tables


@pytest.mark.parametrize("machine, session", [("Africa/Tunis", "UTC"), ("America/New_York", "UTC"), ("UTC", "Africa/Cairo")])
def test_cleaned_dates_are_the_same_in_every_zone(spark, small_dir, monkeypatch, machine, session):
    columns = ["_row", "StudentBirthDate", "SubscriptionStartDate", "SubscriptionEndDate", "DiplomaDate"]

    def dates():
        df = jobs.clean_subscriptions(spark, small_dir)
        return sorted(map(tuple, df.select("_row", *(df[c].cast("string") for c in columns[1:])).collect()))

    expected = dates()
    try:
        monkeypatch.setenv("TZ", machine)
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", session)
        assert dates() == expected
    finally:
        monkeypatch.undo()
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_missing_and_misspelt_columns_are_reported_and_stop_the_load(spark, small_dir, scratch):
    raw = tables.subscription_records(spark, small_dir)
    raw.drop("Country").withColumnRenamed("GroupName", "groupname").write.parquet(f"{scratch}/subscription_records.parquet")
    report = {r.column_name: r.present for r in jobs.check_subscription_columns(spark, scratch).collect()}
    assert [c for c, present in report.items() if not present] == ["GroupName", "Country"]
    before = set(os.listdir(scratch))
    with pytest.raises(ValueError, match="Country, GroupName"):
        jobs.load_subscription_star(spark, scratch)
    assert set(os.listdir(scratch)) == before
