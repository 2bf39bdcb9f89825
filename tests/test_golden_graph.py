"""A five-student attendance graph worked out by hand (names made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortstar.plans import attendance as att
from cohortstar.plans import graph as g

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


@pytest.fixture(scope="module")
def tables(spark):
    roster = spark.createDataFrame([(1, "Alice"), (2, "Bob"), (3, "Alice"), (4, "Dee"), (5, "Eli")],
                                   "student_id bigint, name string")
    sessions = spark.createDataFrame([(10, D1, "Ivy", "SQL"), (11, D2, "Jon", "SQL"), (12, D3, None, "Web")],
                                     "session_id bigint, date date, instructor string, module string")
    log = spark.createDataFrame([("1", "10", None), (" 1 ", "10", None), ("2", "10", None), ("3", "11", None),
                                 ("9", "11", None), ("x", "11", None), ("4", None, None)],
                                "student_id string, session_id string, recorded_at timestamp_ntz")
    return roster, sessions, att.parse_attendance_ids(log)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_edges(tables):
    roster, sessions, scans = tables
    assert _rows(g.edges_attended(scans, roster, sessions)) == [(1, 10), (2, 10), (3, 11)]
    assert _rows(g.edges_taught_by(sessions)) == [(10, "Ivy"), (11, "Jon")]
    assert _rows(g.edges_belongs_to(sessions)) == [(10, "SQL"), (11, "SQL"), (12, "Web")]


def test_scan_queries(tables):
    roster, sessions, scans = tables
    assert _rows(g.sessions_of_student(roster, scans, sessions)) == [(10, D1), (10, D1), (11, D2)]
    assert [tuple(r) for r in g.top_students(roster, scans).collect()] == [("Alice", 3), ("Bob", 1), ("Dee", 1)]
    assert _rows(g.students_per_session(sessions, scans)) == [(10, 3), (11, 2)]
    assert _rows(g.unique_students_per_module(sessions, scans)) == [("SQL", 4)]
    assert _rows(g.students_without_attendance(roster, scans)) == [("Dee", 4), ("Eli", 5)]


def test_graph_queries(tables):
    roster, sessions, scans = tables
    attended = g.edges_attended(scans, roster, sessions)
    taught, belongs = g.edges_taught_by(sessions), g.edges_belongs_to(sessions)
    assert _rows(g.teaching_summary(taught, belongs, attended)) == [("Ivy", 1, 1, 2), ("Jon", 1, 1, 1)]
    assert _rows(g.module_coverage(taught, belongs, attended)) == [("SQL", 2, 2, 2, 3), ("Web", 1, 0, 0, 0)]
    assert _rows(g.attendees_per_session(sessions, attended)) == [(10, D1, 2), (11, D2, 1), (12, D3, 0)]
    profile = {r.student_id: tuple(r)[2:] for r in g.student_attendance_profile(roster, sessions, attended).collect()}
    assert profile[1] == (1, 1, D1, D1) and profile[5] == (0, 0, None, None)
    components = _rows(g.attendance_components(attended))
    assert components == [("Session", 10, 1), ("Session", 11, 3), ("Student", 1, 1), ("Student", 2, 1),
                          ("Student", 3, 3)]


def test_rerunning_a_merge_adds_nothing(tables):
    roster, sessions, scans = tables
    attended = g.edges_attended(scans, roster, sessions)
    existing = attended.where("dst = 10")
    merged = g.merge_edges(existing, attended)
    assert _rows(merged) == _rows(attended)
    assert g.new_edges(merged, attended).count() == 0


def test_scan_queries_with_salted_lookups(tables):
    """The same answers when every lookup takes the salted shuffle path.

    The lookup defaults are swapped for a zero broadcast bound and a one-row
    hot-key threshold, so every key is salted over four sub-keys.
    """
    from cohortstar.operators import joins

    roster, sessions, scans = tables
    defaults = joins.lookup.__defaults__
    joins.lookup.__defaults__ = (*defaults[:-3], 0, 1, 4)
    try:
        assert _rows(g.sessions_of_student(roster, scans, sessions)) == [(10, D1), (10, D1), (11, D2)]
        assert _rows(g.unique_students_per_module(sessions, scans)) == [("SQL", 4)]
        assert _rows(g.students_without_attendance(roster, scans)) == [("Dee", 4), ("Eli", 5)]
        assert _rows(g.edges_attended(scans, roster, sessions)) == [(1, 10), (2, 10), (3, 11)]
    finally:
        joins.lookup.__defaults__ = defaults
