"""The five attendance reports on tables with nulls and repeats, counted again in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from cohortstar import jobs
from cohortstar.sources import tables


def test_reports_match_plain_counts(spark, odd_dir):
    scans = [(r.student_id, r.session_id) for r in jobs.parse_attendance_ids(spark, odd_dir).collect()]
    roster = tables.student_roster(spark, odd_dir).collect()
    sessions = tables.class_sessions(spark, odd_dir).collect()
    held, named = defaultdict(list), defaultdict(list)
    for r in sessions:
        held[r.session_id].append(r)
    for r in roster:
        named[r.student_id].append(r.name)

    per_session, per_module, per_name, alice = Counter(), defaultdict(set), Counter(), Counter()
    for student, session in scans:
        for name in named[student] if student is not None else ():
            per_name[name] += 1
            if name == "Alice":
                alice.update((session, r.date) for r in held.get(session, ()))
        for r in held.get(session, ()) if session is not None else ():
            per_session[session] += student is not None
            per_module[r.module].update({student} - {None})

    def got(name):
        return [tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()]

    assert Counter(got("sessions_of_student")) == alice
    assert dict(got("students_per_session")) == per_session
    assert dict(got("unique_students_per_module")) == {k: len(v) for k, v in per_module.items()}
    ranked = sorted(per_name.items(), key=lambda x: (-x[1], x[0] is None, x[0] or ""))
    assert got("top_students") == ranked[:3]
    seen = defaultdict(list)
    for student, session in scans:
        seen[student].append(session)
    lacking = Counter((r.name, r.student_id) for r in roster for s in seen.get(r.student_id, [None]) if s is None)
    assert Counter(got("students_without_attendance")) == lacking
