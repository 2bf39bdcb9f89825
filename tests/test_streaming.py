"""Streaming jobs over scan files, stopped and restarted part-way, against batch results."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from cohortstar.plans import attendance as att
from cohortstar.plans import graph as g
from cohortstar.sources import tables
from cohortstar.sources.store import append_missing
from cohortstar.streaming import attendance_streams as streams
from cohortstar.streaming import summaries


def _split_log(spark, data_dir, out_dir, parts=4):
    """Write the scan table as several files so a stream sees several batches."""
    log = tables.attendance_log(spark, data_dir)
    os.makedirs(out_dir, exist_ok=True)
    pieces = log.randomSplit([1.0] * parts, seed=5)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(os.path.join(out_dir, f"part{i}"))
    return log


def _stage(out_dir, src_dir, names):
    """Expose the given split files in the stream's source folder."""
    import glob
    import shutil
    for name in names:
        for f in glob.glob(os.path.join(src_dir, name, "*.parquet")):
            shutil.copy(f, os.path.join(out_dir, f"{name}.parquet"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_checkins_and_edges_survive_restarts(spark, small_dir, scratch):
    split_dir, src = os.path.join(scratch, "split"), os.path.join(scratch, "incoming")
    os.makedirs(src)
    log = _split_log(spark, small_dir, split_dir)
    roster, sessions = tables.student_roster(spark, small_dir), tables.class_sessions(spark, small_dir)
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    ek, edges = os.path.join(scratch, "eck"), os.path.join(scratch, "edges")
    for batch in (["part0"], ["part1", "part2"], ["part3"]):
        _stage(src, split_dir, batch)
        checkins = streams.run_daily_checkins(spark, src, out, ck)
        stored = streams.run_attended_edges(spark, src, roster, sessions, edges, ek)
    scans = att.parse_attendance_ids(log)
    expected = (scans.where(F.col("recorded_at").isNotNull() & F.col("session_id").isNotNull())
                .groupBy(F.to_date("recorded_at").alias("day"), "session_id").count())
    assert _rows(checkins) == _rows(expected)
    assert _rows(stored) == _rows(g.edges_attended(scans, roster, sessions))
    # A rerun with nothing new changes nothing.
    assert _rows(streams.run_attended_edges(spark, src, roster, sessions, edges, ek)) == _rows(stored)


def test_daily_learner_estimates_within_five_percent(spark, medium_dir, scratch):
    src = medium_dir
    est = streams.run_daily_learners(spark, src, os.path.join(scratch, "o"), os.path.join(scratch, "c"),
                                     glob="attendance_log*.parquet")
    scans = att.parse_attendance_ids(tables.attendance_log(spark, medium_dir))
    exact = (scans.where(F.col("recorded_at").isNotNull() & F.col("student_id").isNotNull())
             .groupBy(F.to_date("recorded_at").alias("day")).agg(F.count_distinct("student_id").alias("n")))
    joined = exact.join(est, "day", "full").collect()
    assert joined and all(r.n is not None and r.approx_students is not None for r in joined)
    assert all(abs(r.approx_students - r.n) <= 0.05 * r.n for r in joined)


def test_a_folder_of_parts_gives_the_same_and_stored_edges_stay(spark, small_dir, scratch):
    log = tables.attendance_log(spark, small_dir)
    log.repartition(3).write.parquet(f"{scratch}/attendance_log.parquet")
    roster, sessions = tables.student_roster(spark, small_dir), tables.class_sessions(spark, small_dir)
    every = g.edges_attended(att.parse_attendance_ids(log), roster, sessions).select("src", "dst")
    append_missing(spark, f"{scratch}/edges", every.limit(50), ("src", "dst"))
    stored = streams.run_attended_edges(spark, scratch, roster, sessions, f"{scratch}/edges", f"{scratch}/ck", "attendance_log*.parquet")
    assert _rows(stored) == _rows(every)
    counts = [_rows(streams.run_daily_checkins(spark, d, f"{scratch}/o{i}", f"{scratch}/c{i}", "attendance_log*.parquet"))
              for i, d in enumerate((small_dir, scratch))]
    assert counts[0] == counts[1] and counts[0]


def test_groups_and_top_names_survive_restarts(spark, small_dir, scratch, monkeypatch):
    """After every restart, both states equal the batch results over the scans read so far."""
    split_dir, src = os.path.join(scratch, "split"), os.path.join(scratch, "incoming")
    os.makedirs(src)
    _split_log(spark, small_dir, split_dir)
    roster, sessions = tables.student_roster(spark, small_dir), tables.class_sessions(spark, small_dir)
    for batch in (["part0"], ["part1", "part2"], ["part3"], []):
        _stage(src, split_dir, batch)
        groups = summaries.run_attendance_components(spark, src, roster, sessions, f"{scratch}/g", f"{scratch}/gc", max_files_per_trigger=1)
        top = summaries.run_top_students(spark, src, roster, f"{scratch}/t", f"{scratch}/tc", max_files_per_trigger=1)
        scans = att.parse_attendance_ids(spark.read.parquet(src))
        assert _rows(groups) == _rows(g.attendance_components(g.edges_attended(scans, roster, sessions)))
        exact = {r.name: r["count"] for r in scans.join(roster, "student_id").groupBy("name").count().collect()}
        listed = {r.name: r.session_count for r in top.collect()}
        assert len(listed) == 3 and all(exact[n] == c for n, c in listed.items())
        assert sorted(listed.values()) == sorted(exact.values())[-3:]


def test_new_pairs_join_groups(spark):
    """Small made-up graphs: chains of pairs that join groups through old and new vertices."""
    rng, pairs, groups = random.Random(3), [], None
    for _ in range(6):
        new = [(rng.randint(1, 30), rng.randint(1, 30)) for _ in range(5)]
        pairs += new
        state = summaries.joined_groups(groups, spark.createDataFrame(new, "src bigint, dst bigint").distinct())
        groups = groups if state is None else spark.createDataFrame(state.collect(), summaries.GROUPS)
        assert _rows(groups) == _rows(g.attendance_components(spark.createDataFrame(pairs, "src bigint, dst bigint")))


def test_top_names_stay_within_the_stated_error(spark, scratch, monkeypatch):
    """Far more made-up names than the summary keeps."""
    monkeypatch.setattr(summaries, "TRACKED_NAMES", 96)
    roster = spark.range(5000).select(F.col("id").alias("student_id"), F.when(F.col("id") > 0, F.concat(F.lit("n"), "id")).alias("name"))
    scans = spark.range(40000).select(F.when(F.col("id") % 4 == 0, F.col("id") % 12 / 4).otherwise(F.col("id") % 5000).cast("int").alias("s"))
    scans.select(F.col("s").cast("string").alias("student_id"), F.lit("1").alias("session_id"),
                 F.lit(None).cast("timestamp_ntz").alias("recorded_at")).repartition(4).write.parquet(f"{scratch}/in")
    top = summaries.run_top_students(spark, f"{scratch}/in", roster, f"{scratch}/t", f"{scratch}/c", max_files_per_trigger=1).collect()
    exact = {r.s: r["count"] for r in scans.groupBy("s").count().collect()}
    assert {r.name for r in top} == {None, "n1", "n2"}
    assert all(abs(r.session_count - exact[int((r.name or "n0")[1:])]) <= 40000 * 3.5 / 128 for r in top)
