"""Steps that remove repeats deal their rows to as many tasks as they need, with the same result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortstar import jobs
from cohortstar.operators import spreading
from cohortstar.plans import graph as g
from cohortstar.sources.store import append_missing, read_merged


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _largest_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_edges_of_many_scans_are_spread_by_student(spark, small_dir, monkeypatch):
    want = _rows(jobs.edges_attended(spark, small_dir))
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    edges = jobs.edges_attended(spark, small_dir)
    assert _rows(edges) == want
    assert _largest_task(edges) < len(want) / 10


def test_large_folders_are_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 20)
    rows = spark.range(6400).select(F.col("id").alias("src"), (F.col("id") % 7).alias("dst"))
    append_missing(spark, f"{scratch}/edges", rows, ("src", "dst"))
    stored = read_merged(spark, f"{scratch}/edges")
    assert _rows(stored) == _rows(rows)
    assert len(stored.inputFiles()) > 150


@pytest.mark.parametrize("name", ["attendance_components", "student_attendance_profile", "module_attendance_weekly", "teaching_summary",
                                  "unique_students_per_module", "module_co_attendance"])
def test_students_are_counted_by_as_many_tasks_as_scans_need(spark, small_dir, monkeypatch, name):
    want, dealt = _rows(getattr(jobs, name)(spark, small_dir)), []
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(g, "spread", lambda *a: dealt.append(spreading.spread(*a)) or dealt[-1])
    assert _rows(getattr(jobs, name)(spark, small_dir)) == want
    assert _largest_task(dealt[0]) < dealt[0].count() / 2


def test_profiles_leave_a_students_edges_in_their_task(spark, capsys):
    edges = spark.range(40).selectExpr("id div 4 as src", "id % 8 as dst").repartition(3, "src")
    roster = spark.range(11).selectExpr("id as student_id", "concat('s', id) as name")
    # Session 1 is listed with two modules, session 2 twice with one, session 3 without any.
    sessions = spark.range(10).selectExpr(
        "if(id > 7, id - 7, id) as session_id", "if(id = 3, null, if(id in (2, 9), 'm2', concat('m', id))) as module",
        "date_add(date'2024-01-01', cast(id as int)) as date")
    profile = g.student_attendance_profile(roster, sessions, edges)
    found = {r.student_id: (r.sessions_attended, r.modules, str(r.first_date), str(r.last_date)) for r in profile.collect()}
    assert found[0] == (4, 4, "2024-01-01", "2024-01-10")
    assert found[1] == (4, 4, "2024-01-05", "2024-01-08")
    assert found[10] == (0, 0, "None", "None")
    capsys.readouterr()
    g.student_attendance_profile(roster, sessions, edges).explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("hashpartitioning(src#") == 1
