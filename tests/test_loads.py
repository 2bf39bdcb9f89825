"""Loads write whole tables, replace earlier versions and leave them intact on failure."""

from __future__ import annotations

import os

import pytest

from cohortstar import jobs
from cohortstar.plans import loads
from cohortstar.sources import tables
from cohortstar.sources.store import TableSet


def test_star_load_counts_and_rounding(spark, small_dir, scratch):
    root = os.path.join(scratch, "star")
    counts = {r.table_name: r.row_count for r in
              loads.load_subscription_star(spark, tables.subscription_records(spark, small_dir), root).collect()}
    assert counts["fact_subscription"] == jobs.fact_subscription(spark, small_dir).count()
    assert counts["dim_student"] == jobs.dim_student(spark, small_dir).count()
    stored = TableSet(spark, root).read("dim_student")
    assert dict(stored.dtypes)["professionalExperience"] == "int"


def test_failed_load_leaves_previous_tables(spark, small_dir, scratch):
    root = os.path.join(scratch, "star")
    raw = tables.subscription_records(spark, small_dir)
    loads.load_subscription_star(spark, raw, root)
    before = TableSet(spark, root).read("fact_subscription").count()
    with pytest.raises(ValueError, match="Industry"):
        loads.load_subscription_star(spark, raw.drop("Industry"), root)
    assert TableSet(spark, root).read("fact_subscription").count() == before


def test_flat_export_round_trips(spark, small_dir, scratch):
    star = loads.build_checked_star(tables.subscription_records(spark, small_dir))
    from cohortstar.plans import subscriptions as subs
    flat = subs.flatten_star(star)
    back = loads.export_flat_csv(spark, flat, os.path.join(scratch, "flat"))
    assert back.columns == flat.columns
    assert back.exceptAll(flat).count() == 0 and flat.exceptAll(back).count() == 0


def test_dump_and_dashboards(spark, small_dir, scratch):
    dumped = {r.table_name: r.row_count for r in jobs.dump_star_tables_csv(spark, small_dir).collect()}
    assert dumped["fact_subscription"] == jobs.fact_subscription(spark, small_dir).count()
    written = {r.table_name: r.row_count for r in jobs.refresh_dashboard_tables(spark, small_dir).collect()}
    assert len(written) == 12
    assert written["progress_by_country"] == jobs.progress_by_country(spark, small_dir).count()


def test_graph_load_is_idempotent(spark, small_dir, scratch):
    root = os.path.join(scratch, "graph")
    graph = jobs.graph_tables(spark, small_dir)
    first = {r.table_name: r.row_count for r in loads.load_attendance_graph(spark, graph, root).collect()}
    second = {r.table_name: r.row_count for r in loads.load_attendance_graph(spark, graph, root).collect()}
    assert first == second
    assert first["attended"] == jobs.edges_attended(spark, small_dir).count()


def test_clean_scans_keep_and_reject_every_scan(spark, small_dir):
    kept = jobs.clean_attendance_scans(spark, small_dir)
    assert kept.count() == kept.distinct().count()
    assert kept.where("student_id is null or session_id is null or recorded_at is null").count() == 0


def test_facts_are_numbered_without_the_texts_that_found_their_keys(spark, small_dir):
    for fact in (jobs.fact_subscription_full(spark, small_dir), jobs.fact_subscription(spark, small_dir)):
        stored = spark.read.parquet(*{f.rsplit("/", 1)[0] for f in fact.inputFiles()})
        assert {name for name, kind in stored.dtypes if kind == "string"} == set()
