"""Appends to a stored star keep its keys and recognise what it holds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortstar.plans import loads
from cohortstar.plans import subscriptions as subs
from cohortstar.sources import tables
from cohortstar.sources.store import TableSet

DIMENSIONS = ("dim_student", "dim_instructor", "dim_course_offering", "dim_time")


def test_appending_stored_lines_adds_no_dimension_row(spark, small_dir, scratch):
    raw = tables.subscription_records(spark, small_dir)
    # Half a year more or less of experience is lost in the stored, rounded column.
    first = raw.where("_row <= 200").withColumn("professionalExperience", F.when(F.col("_row") % 2 == 0, "2.5").otherwise("3"))
    root = os.path.join(scratch, "star")
    loads.load_subscription_star(spark, first, root, key_match="full")
    again = first.where("_row > 100")
    added = {r.table_name: r.added_rows for r in
             loads.append_to_star(spark, TableSet(spark, root), again, key_match="full").collect()}
    assert added == dict.fromkeys(DIMENSIONS, 0) | {"fact_subscription": again.count()}


def test_dimensions_grow_to_those_of_a_full_build(spark, odd_dir, scratch):
    raw = tables.subscription_records(spark, odd_dir).where("_row <= 1500 and Student is not null")
    first = raw.where("_row % 3 = 0")
    store = TableSet(spark, os.path.join(scratch, "star"))
    loads.load_subscription_star(spark, first, store.root)
    before = {n: store.read(n) for n in loads.STAR_TABLES}
    loads.append_to_star(spark, store, raw.where("_row % 3 != 0"))
    report = {r.table_name: r for r in
              loads.append_report(before, {n: store.read(n) for n in loads.STAR_TABLES}).collect()}
    fills = subs.fill_value_row(subs.parse_subscriptions(first)).first()
    whole = subs.build_star(subs.clean_subscriptions(raw, fills)).tables()
    for name in DIMENSIONS:
        row = report[name]
        assert row.rows_before + row.rows_added == whole[name].count(), name
        assert row.keys_changed == 0 and 0 < row.keys_reused <= row.rows_before
        assert store.read(name).select(whole[name].columns[0]).distinct().count() == whole[name].count()
    assert report["fact_subscription"].keys_reused == report["fact_subscription"].keys_changed == 0
