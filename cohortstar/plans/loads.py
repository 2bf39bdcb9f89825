"""Loads and exports: the star as stored tables, report CSVs, dashboards and the graph.

Every load validates and builds first and writes last, so a rejected input or
a failed check writes nothing. Row counts returned by a load are counted by
Spark from what was stored, not from the plan that wrote it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortstar.functions import date_parts, parse_int_key
from cohortstar.operators.integrity import foreign_key_violations, primary_key_violations
from cohortstar.operators.joins import lookup
from cohortstar.operators.keys import assign_surrogate_key, distinct_first_seen, union_distinct_values
from cohortstar.plans import graph, metrics
from cohortstar.plans.attendance import parse_attendance_ids
from cohortstar.plans.subscriptions import (
    FLAT_COLUMNS,
    INSTRUCTOR_ATTRS,
    OFFERING_ATTRS,
    STUDENT_ATTRS,
    TIME_ROLE_COLUMNS,
    Star,
    build_fact,
    build_star,
    check_export_columns,
    clean_subscriptions,
    fill_value_row,
    flatten_star,
    parse_subscriptions,
)
from cohortstar.session import materialize
from cohortstar.sources import csv as csv_io
from cohortstar.sources.store import TableSet, append_missing, overwrite, row_counts

STAR_TABLES = ("dim_student", "dim_instructor", "dim_course_offering", "dim_time", "fact_subscription")
FLAT_SCHEMA = ", ".join([
    "Student string", "StudentGender string", "StudentBirthDate timestamp_ntz",
    "professionalExperience double", "Industry string", "GroupName string", "SessionName string",
    "TrackName string", "Hackerspace string", "Country string", "ProductSchedule string",
    "InstructorID bigint",
    "SubscriptionStartDate timestamp_ntz", "StartYear int", "StartMonth int", "StartDay int",
    "SubscriptionEndDate timestamp_ntz", "EndYear int", "EndMonth int", "EndDay int",
    "DiplomaDate timestamp_ntz", "DiplomaYear int", "DiplomaMonth int", "DiplomaDay int",
    "SubscriptionProgress double", "SubscriptionHasDiploma int",
])
STORED_SCHEMAS = {
    "dim_student": "StudentID bigint, Student string, StudentGender string, "
                   "StudentBirthDate timestamp_ntz, professionalExperience int, Industry string",
    "dim_instructor": "InstructorID bigint, InstructorFullName string, InstructorEmail string, "
                      "instructor_diploma string",
    "dim_course_offering": "CourseOfferingID bigint, GroupName string, SessionName string, "
                           "TrackName string, Hackerspace string, Country string, "
                           "ProductSchedule string, InstructorID bigint",
    "dim_time": "TimeID bigint, Date timestamp_ntz, Year int, Month int, Day int",
    "fact_subscription": "SubscriptionID bigint, CourseOfferingID bigint, StudentID bigint, "
                         "StartTimeID bigint, EndTimeID bigint, DiplomaTimeID bigint, "
                         "SubscriptionProgress double, SubscriptionHasDiploma int",
}
GRAPH_KEYS = {"vertices": ("label", "key"), "attended": ("src", "dst"),
              "taught_by": ("src", "dst"), "belongs_to": ("src", "dst")}


# ---------------------------------------------------------------- star

def integrity_report(star: Star) -> DataFrame:
    """Eleven key checks over the star: ``(check_name, violations)``, all 0 when sound."""
    fact = star.fact_subscription
    checks = [
        ("pk:dim_student.StudentID", primary_key_violations(star.dim_student, "StudentID")),
        ("pk:dim_instructor.InstructorID", primary_key_violations(star.dim_instructor, "InstructorID")),
        ("pk:dim_course_offering.CourseOfferingID",
         primary_key_violations(star.dim_course_offering, "CourseOfferingID")),
        ("pk:dim_time.TimeID", primary_key_violations(star.dim_time, "TimeID")),
        ("pk:fact_subscription.SubscriptionID", primary_key_violations(fact, "SubscriptionID")),
        ("fk:dim_course_offering.InstructorID",
         foreign_key_violations(star.dim_course_offering, "InstructorID", star.dim_instructor, "InstructorID")),
        ("fk:fact_subscription.CourseOfferingID",
         foreign_key_violations(fact, "CourseOfferingID", star.dim_course_offering, "CourseOfferingID")),
        ("fk:fact_subscription.StudentID",
         foreign_key_violations(fact, "StudentID", star.dim_student, "StudentID")),
    ]
    for col in ("StartTimeID", "EndTimeID", "DiplomaTimeID"):
        checks.append((f"fk:fact_subscription.{col}",
                       foreign_key_violations(fact, col, star.dim_time, "TimeID")))
    out = None
    for name, df in checks:
        part = df.select(F.lit(name).alias("check_name"), "violations")
        out = part if out is None else out.unionByName(part)
    return out


def stored_form(star: Star, fills: DataFrame) -> dict[str, DataFrame]:
    """Tables as stored: experience rounded half away from zero to a whole number.

    Beside the star's five tables go the cleaning's fill values and the exact
    experience of each student, which later appends need to recognise stored rows.
    """
    tables = {"fill_values": fills, "student_experience": star.dim_student.select("StudentID", "professionalExperience"),
              **star.tables()}
    tables["dim_student"] = tables["dim_student"].withColumn(
        "professionalExperience", F.round("professionalExperience").cast("int"))
    return tables


def stored_fill_values(raw: DataFrame) -> DataFrame:
    """The fill values of an export as a table of one row, once its columns are found complete."""
    return materialize(fill_value_row(parse_subscriptions(check_export_columns(raw))), "fill_values")


def build_checked_star(raw: DataFrame, key_match: str = "name", fills: Row | None = None) -> Star:
    """Validate columns, clean, build and check the star; raise before anything is written."""
    check_export_columns(raw)
    star = build_star(clean_subscriptions(raw, fills), key_match=key_match)
    star.fact_subscription = materialize(star.fact_subscription)
    # Eleven rows; the run stops here if any key constraint is broken.
    broken = [r for r in integrity_report(star).collect() if r["violations"]]
    if broken:
        raise ValueError("star integrity violated: " +
                         ", ".join(f"{r['check_name']}={r['violations']}" for r in broken))
    return star


def load_subscription_star(spark: SparkSession, raw: DataFrame, target_root: str,
                           key_match: str = "name") -> DataFrame:
    """Full refresh: validated, cleaned star written as five tables replacing the previous set."""
    fills = stored_fill_values(raw)
    star = build_checked_star(raw, key_match, fills.first())
    store = TableSet(spark, target_root)
    store.replace(stored_form(star, fills))
    return row_counts(spark, {n: store.table_paths(n) for n in STAR_TABLES})


def run_etl(spark: SparkSession, csv_path: str, target_root: str, flat_path: str | None = None,
            key_match: str = "name", multi_line: bool = False) -> DataFrame:
    """Full refresh from a CSV export: read, validate, clean, build, check and load the star.

    The file is read as UTF-8, or as Windows-1252 when it is not valid UTF-8,
    and materialised once so every step sees the same lines in the same order.
    With ``flat_path`` the flat report is also written as a CSV folder.
    Returns the stored row count of each table.
    """
    raw = materialize(csv_io.read_csv_fallback(spark, csv_path, multi_line=multi_line), "subscription_export")
    fills = stored_fill_values(raw)
    star = build_checked_star(raw, key_match, fills.first())
    store = TableSet(spark, target_root)
    store.replace(stored_form(star, fills))
    if flat_path:
        csv_io.write_csv(flatten_star(star).select(*FLAT_COLUMNS), flat_path)
    return row_counts(spark, {n: store.table_paths(n) for n in STAR_TABLES})


def _quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def register_tables(spark: SparkSession, store: TableSet, namespace: str, names=STAR_TABLES) -> None:
    """Expose the stored tables in force as views ``namespace.name`` for SQL users.

    Identifiers are quoted; each view reads the table's committed folders, so
    a later load or append is seen after registering again. No data is moved
    or deleted.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(namespace)}")
    for name in names:
        body = " UNION ALL ".join(f"SELECT * FROM parquet.{_quoted(p)}" for p in store.table_paths(name))
        spark.sql(f"CREATE OR REPLACE VIEW {_quoted(namespace)}.{_quoted(name)} AS {body}")


def export_flat_csv(spark: SparkSession, flat: DataFrame, out_path: str) -> DataFrame:
    """Write the flat report as a headed CSV folder (overwriting) and read it back."""
    csv_io.write_csv(flat.select(*FLAT_COLUMNS), out_path)
    return csv_io.read_written_csv(spark, out_path, FLAT_SCHEMA)


def dump_tables_csv(spark: SparkSession, store: TableSet, out_root: str,
                    names=("fact_subscription", "dim_student", "dim_instructor",
                           "dim_course_offering", "dim_time")) -> DataFrame:
    """Scan each stored table whole and write it to its own headed CSV folder."""
    paths = {}
    for name in names:
        paths[name] = f"{out_root.rstrip('/')}/{name}"
        csv_io.write_csv(store.read(name), paths[name])
    return row_counts(spark, paths, fmt="csv", schemas={n: STORED_SCHEMAS[n] for n in names},
                      options={**csv_io.CSV_READ_OPTIONS, "multiLine": "true"})


def refresh_dashboard_tables(spark: SparkSession, flat: DataFrame, out_root: str) -> DataFrame:
    """Compute every dashboard table from one materialised flat report and overwrite them."""
    flat = materialize(flat)
    paths = {}
    for name, table in metrics.dashboard_tables(flat).items():
        paths[name] = f"{out_root.rstrip('/')}/{name}"
        overwrite(table, paths[name])
    return row_counts(spark, paths)


def _exact_students(store: TableSet) -> DataFrame:
    """Stored students with their experience as cleaned, before it was rounded for storage."""
    return store.read("dim_student").drop("professionalExperience").join(store.read("student_experience"), "StudentID") \
        .select("StudentID", *STUDENT_ATTRS)


def _numbered_after(fresh: DataFrame, existing: DataFrame, attrs, key: str, order) -> DataFrame:
    """Rows of ``fresh`` whose ``attrs`` are not in ``existing`` (nulls equal), keyed after its largest key."""
    missing = lookup(fresh, existing, list(attrs), [], how="left_anti", null_safe=True)
    largest = existing.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    return materialize(assign_surrogate_key(missing, "_k", order).withColumn(key, F.col("_k") + F.lit(largest)).drop("_k"))


def append_to_star(spark: SparkSession, store: TableSet, new_raw: DataFrame,
                   key_match: str = "name") -> DataFrame:
    """Append a new export to a stored star, keeping existing keys.

    The new lines are cleaned with the fill values stored with the star, so lines
    that it already holds add no dimension row. Missing dimension tuples are keyed
    after the current maximum in order of first appearance. An instructor who
    returns with another diploma also adds rows for their stored offerings, as a
    full build would. Every new line becomes fact rows resolved against the old
    and new dimension rows. Returns ``(table_name, added_rows, row_count)``.
    """
    check_export_columns(new_raw)
    clean = materialize(clean_subscriptions(new_raw, store.read("fill_values").first()))
    old_instructors, old_offerings, old_times = (
        store.read(n) for n in ("dim_instructor", "dim_course_offering", "dim_time"))
    old_students = materialize(_exact_students(store))

    new_instructors = _numbered_after(distinct_first_seen(clean, INSTRUCTOR_ATTRS), old_instructors, INSTRUCTOR_ATTRS,
                                      "InstructorID", ["_first"]).select("InstructorID", *INSTRUCTOR_ATTRS)
    instructors = old_instructors.unionByName(new_instructors)

    contact = ["InstructorFullName", "InstructorEmail"]
    taught = [*OFFERING_ATTRS, *contact]
    known = lookup(old_offerings, old_instructors, ["InstructorID"], contact, null_safe=False).select(
        *taught, F.struct(F.lit(0).alias("new"), F.col("CourseOfferingID").alias("at")).alias("_seen"))
    seen = clean.select(*taught, F.struct(F.lit(1).alias("new"), F.col("_row").alias("at")).alias("_seen"))
    offered = lookup(distinct_first_seen(known.unionByName(seen), taught, order="_seen"), instructors, contact, ["InstructorID"])
    new_offerings = _numbered_after(offered, old_offerings, (*OFFERING_ATTRS, "InstructorID"), "CourseOfferingID",
                                    ["_first", "InstructorID"]).select("CourseOfferingID", *OFFERING_ATTRS, "InstructorID")

    new_students = _numbered_after(distinct_first_seen(clean, STUDENT_ATTRS), old_students, STUDENT_ATTRS,
                                   "StudentID", ["_first"]).select("StudentID", *STUDENT_ATTRS)
    new_times = _numbered_after(union_distinct_values(clean, TIME_ROLE_COLUMNS, value="Date"), old_times, ["Date"],
                                "TimeID", ["_role", "_first"]).select("TimeID", "Date", *date_parts(F.col("Date")))

    fact = build_fact(clean, old_offerings.unionByName(new_offerings), old_students.unionByName(new_students),
                      old_times.unionByName(new_times), instructors, key_match=key_match)
    last = store.read("fact_subscription").agg(F.coalesce(F.max("SubscriptionID"), F.lit(0))).first()[0]
    added = Star(new_students, new_instructors, new_offerings, new_times,
                 fact.withColumn("SubscriptionID", F.col("SubscriptionID") + F.lit(last)))
    version = store.append(stored_form(added, store.read("fill_values").limit(0)))
    added_counts = row_counts(spark, {n: f"{store.root}/{version}/{n}" for n in STAR_TABLES}) \
        .withColumnRenamed("row_count", "added_rows")
    totals = row_counts(spark, {n: store.table_paths(n) for n in STAR_TABLES})
    return added_counts.join(totals, "table_name").select("table_name", "added_rows", "row_count")


def append_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """What an append did to each table of a star, given the tables before and after it.

    ``rows_before``, ``rows_added``, ``keys_reused`` (distinct earlier keys that the
    added fact rows refer to) and ``keys_changed`` (earlier rows missing or altered
    afterwards, 0 when the append kept its promise).
    """
    facts = lookup(after["fact_subscription"], before["fact_subscription"], ["SubscriptionID"], [], how="left_anti", null_safe=False)
    offerings = facts.select("CourseOfferingID").distinct()
    used = {
        "dim_student": ("StudentID", facts.select("StudentID")),
        "dim_course_offering": ("CourseOfferingID", offerings),
        "dim_instructor": ("InstructorID", lookup(offerings, after["dim_course_offering"], ["CourseOfferingID"], ["InstructorID"])),
        "dim_time": ("TimeID", facts.select(F.explode(F.array("StartTimeID", "EndTimeID", "DiplomaTimeID")).alias("TimeID"))),
    }
    parts = []
    for name in STAR_TABLES:
        old, new = before[name], after[name]
        counts = [old.agg(F.count(F.lit(1)).alias("rows_before")), new.agg(F.count(F.lit(1)).alias("rows_after")),
                  old.exceptAll(new.select(old.columns)).agg(F.count(F.lit(1)).alias("keys_changed"))]
        if name in used:
            key, refers = used[name]
            reused = lookup(refers.select(key).distinct(), old, [key], [], how="left_semi", null_safe=False)
            counts.append(reused.agg(F.count(F.lit(1)).alias("keys_reused")))
        # Each side is a single row of totals.
        row = reduce(DataFrame.crossJoin, counts)
        parts.append(row.select(F.lit(name).alias("table_name"), "rows_before",
                                (F.col("rows_after") - F.col("rows_before")).alias("rows_added"),
                                (F.col("keys_reused") if name in used else F.lit(0).cast("bigint")).alias("keys_reused"),
                                "keys_changed"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- graph

def load_attendance_graph(spark: SparkSession, tables: dict[str, DataFrame], target_root: str) -> DataFrame:
    """Merge vertex and edge tables into stored tables, adding only rows not yet stored.

    ``tables`` maps ``vertices``, ``attended``, ``taught_by`` and ``belongs_to``
    to their rows. Rerunning, or rerunning after a stop part-way, stores
    exactly the rows of one clean run.
    """
    paths = {}
    for name, keys in GRAPH_KEYS.items():
        paths[name] = f"{target_root.rstrip('/')}/{name}"
        append_missing(spark, paths[name], tables[name], keys)
    return row_counts(spark, paths)


def load_graph_from_csv(spark: SparkSession, students: str, sessions: str, attendance: str, target_root: str,
                        multi_line: bool = False) -> DataFrame:
    """Merge the graph of three headed CSV exports into stored tables; return the stored edges.

    Every field is read as text, an empty one as null, and ids as in the attendance
    scans. Returns ``relation, src, dst`` with ``dst`` as text. A second load adds nothing.
    """
    def texts(path: str) -> DataFrame:
        df = csv_io.read_csv_strings(spark, path, multi_line)
        return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in df.columns})

    roster = texts(students).withColumn("student_id", parse_int_key("student_id"))
    held = texts(sessions).withColumn("session_id", parse_int_key("session_id"))
    # Stored once: a filter on ids would otherwise split a line into fields again at every use of an id.
    scans = materialize(parse_attendance_ids(texts(attendance)).select("student_id", "session_id"), "scans")
    edges = {"attended": graph.edges_attended(scans, roster, held),
             "taught_by": graph.edges_taught_by(held), "belongs_to": graph.edges_belongs_to(held)}
    load_attendance_graph(spark, {"vertices": graph.graph_vertices(roster, held), **edges}, target_root)
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{target_root.rstrip('/')}/{name}").select(
            F.lit(name.upper()).alias("relation"), "src", F.col("dst").cast("string").alias("dst")) for name in edges])


def write_clean_scans(spark: SparkSession, kept: DataFrame, rejects: DataFrame, out_root: str) -> DataFrame:
    """Overwrite the kept-scan and rejected-scan tables; return the kept scans as stored."""
    root = out_root.rstrip("/")
    overwrite(kept, f"{root}/scans")
    overwrite(rejects, f"{root}/rejected_scans")
    return spark.read.parquet(f"{root}/scans")
