"""A three-line export whose star was worked out by hand.

The names, e-mail addresses and dates are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortstar.plans import loads, metrics, subscriptions as subs
from cohortstar.sources.tables import SUBSCRIPTION_RECORDS_SCHEMA

ROWS = [
    (1, "Ana", "Female", "2000-01-01", "1", "IT", "G1", "S1", "Web", "H1", "TN", "FT", "Ivy",
     "ivy@example.com", "MSc", "2024-01-01", "2024-03-01", "2024-03-10", "100%", "True"),
    (2, "Ben", "Male", "2000-01-04", "4", "Art", "G1", "S1", "Web", "H1", "TN", "FT", "Jon",
     None, "BSc", "2024-01-01", "2024-03-01", None, "45%", "False"),
    (3, "Cy", None, "junk", None, None, "G2", "S2", "Data", "H2", "MA", "PT", "Jon",
     None, "BSc", "2024-02-01", None, "2024-03-11", None, None),
]


@pytest.fixture(scope="module")
def star(spark):
    raw = spark.createDataFrame(ROWS, SUBSCRIPTION_RECORDS_SCHEMA)
    clean = subs.clean_subscriptions(raw)
    return subs.build_star(clean, persist=False), clean, raw


def test_fill_values(spark, star):
    _, _, raw = star
    row = subs.fill_value_row(subs.parse_subscriptions(raw)).first()
    assert row["gender"] == "Female" and row["industry"] == "Art"
    assert row["experience"] == 2.5
    assert row["birth_date"] == dt.datetime(2000, 1, 2, 12)
    assert row["end_date"] == dt.datetime(2024, 3, 1)
    assert row["diploma_date"] == dt.datetime(2024, 3, 10, 12)


def test_dimensions(star):
    s, _, _ = star
    assert [(r.StudentID, r.Student) for r in s.dim_student.orderBy("StudentID").collect()] == \
        [(1, "Ana"), (2, "Ben"), (3, "Cy")]
    assert [(r.InstructorID, r.InstructorFullName) for r in s.dim_instructor.orderBy("InstructorID").collect()] == \
        [(1, "Ivy"), (2, "Jon")]
    assert [(r.CourseOfferingID, r.GroupName, r.InstructorID)
            for r in s.dim_course_offering.orderBy("CourseOfferingID").collect()] == \
        [(1, "G1", 1), (2, "G1", 2), (3, "G2", 2)]
    assert [r.Date for r in s.dim_time.orderBy("TimeID").collect()] == [
        dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1),
        dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 10, 12), dt.datetime(2024, 3, 11)]


def test_fact_by_name(star):
    s, _, _ = star
    got = [tuple(r) for r in s.fact_subscription.orderBy("SubscriptionID").collect()]
    assert got == [
        (1, 1, 1, 1, 3, 4, 1.0, 1),
        (2, 2, 1, 1, 3, 4, 1.0, 1),
        (3, 1, 2, 1, 3, 5, 0.45, 0),
        (4, 2, 2, 1, 3, 5, 0.45, 0),
        (5, 3, 3, 2, 3, 6, 0.0, 0),
    ]


def test_fact_full_match_keeps_one_row_per_line(star):
    _, clean, _ = star
    full = subs.build_star(clean, key_match="full", persist=False)
    got = [(r.SubscriptionID, r.CourseOfferingID, r.StudentID) for r in
           full.fact_subscription.orderBy("SubscriptionID").collect()]
    assert got == [(1, 1, 1), (2, 2, 2), (3, 3, 3)]
    kpi = metrics.subscription_kpis(full.fact_subscription).first()
    assert kpi.total_subscriptions == 3 and kpi.avg_progress == pytest.approx(0.48333, abs=1e-4)


def test_flat_and_kpis(star):
    s, _, _ = star
    flat = subs.flatten_star(s)
    assert flat.columns == list(subs.FLAT_COLUMNS) and len(flat.columns) == 26
    kpi = metrics.subscription_kpis(flat).first()
    assert kpi.total_subscriptions == 5 and kpi.avg_progress == pytest.approx(0.58)
    assert len(subs.flatten_star(s, with_instructor=True).columns) == 29


def test_integrity_report_is_clean(star):
    s, _, _ = star
    report = {r.check_name: r.violations for r in loads.integrity_report(s).collect()}
    assert len(report) == 11 and set(report.values()) == {0}


def test_integrity_report_finds_injected_violations(spark, star):
    s, _, _ = star
    broken = subs.Star(s.dim_student.unionByName(s.dim_student.limit(1)), s.dim_instructor,
                       s.dim_course_offering, s.dim_time,
                       s.fact_subscription.withColumn("StudentID", s.fact_subscription.StudentID + 100))
    report = {r.check_name: r.violations for r in loads.integrity_report(broken).collect()}
    assert report["pk:dim_student.StudentID"] == 2
    assert report["fk:fact_subscription.StudentID"] == 5


def test_missing_column_is_reported(spark):
    raw = spark.createDataFrame(ROWS, SUBSCRIPTION_RECORDS_SCHEMA).drop("Industry", "DiplomaDate")
    with pytest.raises(ValueError, match="DiplomaDate, Industry"):
        subs.check_export_columns(raw)


def test_no_shuffle_of_fact_rows_carries_offering_texts(spark, capsys):
    keys = {"SubscriptionID": "id", "CourseOfferingID": "id % 3", "StudentID": "id % 5", "StartTimeID": "1", "EndTimeID": "1",
            "DiplomaTimeID": "1", "SubscriptionProgress": "id / 15", "SubscriptionHasDiploma": "id % 2"}

    def table(rows, key, columns):
        return spark.range(rows).selectExpr(f"id as {key}", *(f"concat('{c}', id) as {c}" for c in columns))

    star = subs.Star(table(5, "StudentID", subs.STUDENT_ATTRS), table(2, "InstructorID", subs.INSTRUCTOR_ATTRS),
                     table(3, "CourseOfferingID", subs.OFFERING_ATTRS).selectExpr("*", "CourseOfferingID % 2 as InstructorID"),
                     spark.sql("select 1L as TimeID, timestamp_ntz'2024-01-02' as Date, 2024 as Year, 1 as Month, 2 as Day"),
                     spark.range(15).selectExpr(*(f"{value} as {name}" for name, value in keys.items())))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flat = subs.flatten_star(star, with_instructor=True)
        assert {(r.GroupName, r.InstructorFullName) for r in flat.collect()} == {
            ("GroupName0", "InstructorFullName0"), ("GroupName1", "InstructorFullName1"), ("GroupName2", "InstructorFullName0")}
        capsys.readouterr()
        subs.flatten_star(star, with_instructor=True).explain(mode="formatted")
        # Steps of the plan that deal fact rows out by a key of offering, instructor or student.
        steps = [step for step in capsys.readouterr().out.split("\n\n") if "SubscriptionProgress" in step
                 and any(f"hashpartitioning({key}" in step for key in ("CourseOfferingID", "InstructorID", "StudentID"))]
        assert len(steps) == 2
        assert not any("GroupName" in step for step in steps)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
