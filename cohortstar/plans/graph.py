"""Attendance graph: vertex and edge tables and the participation queries over them.

The graph has Student, Session, Instructor and Module vertices and three edge
types: ATTENDED (student -> session), TAUGHT_BY (session -> instructor) and
BELONGS_TO (session -> module). Edges are DataFrames with ``src`` and ``dst``;
the longest pattern is two hops, so plain joins answer every question.

Two families of queries exist. Graph queries use the edge tables: ids must
parse and both endpoints must exist, and repeated scans give one edge. Scan
queries join the raw (parsed) scans to the roster and sessions with ordinary
equality and keep repeats, as relational reports over the exports do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortstar.operators.joins import lookup, match_endpoints
from cohortstar.operators.spreading import spread
from cohortstar.plans.names import normalized_name
from cohortstar.session import materialize


# ---------------------------------------------------------------- vertices and edges

def graph_vertices(roster: DataFrame, sessions: DataFrame) -> DataFrame:
    """``(label, key)`` for every student, session, instructor text and module text."""
    def ids(df: DataFrame, col: str, label: str) -> DataFrame:
        return df.select(F.lit(label).alias("label"), F.col(col).cast("string").alias("key"))
    parts = [ids(roster, "student_id", "Student"), ids(sessions, "session_id", "Session"),
             ids(sessions, "instructor", "Instructor"), ids(sessions, "module", "Module")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("key").isNotNull()).distinct()


def edges_attended(scans: DataFrame, roster: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct (student, session) pairs of parsed scans whose two endpoints exist.

    Pairs are deduplicated before the endpoint checks, so a session holding a
    large share of the scans reaches the semi-joins as one row per student. A
    student's pairs stay together, so counting students later moves few rows.
    """
    pairs = (scans.where(F.col("student_id").isNotNull() & F.col("session_id").isNotNull())
             .select(F.col("student_id").alias("src"), F.col("session_id").alias("dst")))
    pairs = spread(pairs, ["src"], scans.count()).distinct()
    return match_endpoints(pairs, roster, sessions, src_key="student_id", dst_key="session_id")


def _session_edges(sessions: DataFrame, col: str) -> DataFrame:
    return (sessions.where(F.col("session_id").isNotNull() & F.col(col).isNotNull())
            .select(F.col("session_id").alias("src"), F.col(col).alias("dst")).distinct())


def edges_taught_by(sessions: DataFrame) -> DataFrame:
    """Session -> instructor text exactly as typed, for sessions naming one."""
    return _session_edges(sessions, "instructor")


def edges_belongs_to(sessions: DataFrame) -> DataFrame:
    """Session -> module text exactly as typed, for sessions naming one."""
    return _session_edges(sessions, "module")


def new_edges(existing: DataFrame, candidate: DataFrame, keys=("src", "dst")) -> DataFrame:
    """Distinct candidate edges not yet in ``existing``; merging them twice adds nothing."""
    return candidate.select(*keys).distinct().join(existing.select(*keys), list(keys), "left_anti")


def merge_edges(existing: DataFrame, candidate: DataFrame, keys=("src", "dst")) -> DataFrame:
    """``existing`` plus the candidate edges it lacks; existing rows are never changed."""
    return existing.unionByName(new_edges(existing, candidate, keys))


# ---------------------------------------------------------------- graph queries

def _distinct_count_per(edges: DataFrame, group: str, value: str, alias: str) -> DataFrame:
    return edges.groupBy(group).agg(F.count_distinct(value).alias(alias))


def teaching_summary(taught: DataFrame, belongs: DataFrame, attended: DataFrame) -> DataFrame:
    """Per instructor: distinct sessions taught, modules reached and students reached."""
    sessions = _distinct_count_per(taught, "dst", "src", "sessions")
    module_reach = taught.select(F.col("src").alias("session"), F.col("dst").alias("instructor")) \
        .join(belongs.select(F.col("src").alias("session"), F.col("dst").alias("module")), "session")
    modules = module_reach.groupBy("instructor").agg(F.count_distinct("module").alias("modules"))
    reach = lookup(attended, taught, {"dst": "src"}, {"instructor": "dst"}, how="inner",
                   null_safe=False)
    students = reach.groupBy("instructor").agg(F.count_distinct("src").alias("students"))
    vertices = taught.select(F.col("dst").alias("instructor")).distinct()
    return (vertices
            .join(sessions.withColumnRenamed("dst", "instructor"), "instructor", "left")
            .join(modules, "instructor", "left")
            .join(students, "instructor", "left")
            .select("instructor", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ("sessions", "modules", "students")]))


def top_attendees(attended: DataFrame, roster: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` students with the most distinct sessions, ties to the smaller id."""
    counts = attended.groupBy(F.col("src").alias("student_id")).agg(F.count(F.lit(1)).alias("sessions"))
    top = counts.orderBy(F.desc("sessions"), F.asc("student_id")).limit(k)
    names = roster.select("student_id", "name")
    return (top.join(names, "student_id", "left").select("student_id", "name", "sessions")
            .orderBy(F.desc("sessions"), F.asc("student_id")))


def attendees_per_session(sessions: DataFrame, attended: DataFrame) -> DataFrame:
    """Every session with its number of distinct valid attendees (0 when none)."""
    counts = attended.groupBy(F.col("dst").alias("session_id")).agg(F.count(F.lit(1)).alias("attendees"))
    return (sessions.select("session_id", "date").join(counts, "session_id", "left")
            .select("session_id", "date", F.coalesce("attendees", F.lit(0)).cast("bigint").alias("attendees")))


def module_coverage(taught: DataFrame, belongs: DataFrame, attended: DataFrame) -> DataFrame:
    """Per module: its sessions, their instructors, attended sessions and distinct students."""
    member = belongs.select(F.col("src").alias("session"), F.col("dst").alias("module"))
    sessions = member.groupBy("module").agg(F.count_distinct("session").alias("sessions"))
    instructors = (member.join(taught.select(F.col("src").alias("session"), F.col("dst").alias("instructor")),
                               "session")
                   .groupBy("module").agg(F.count_distinct("instructor").alias("instructors")))
    attended_sessions_ids = attended.select(F.col("dst").alias("session")).distinct()
    attended_sessions = (member.join(attended_sessions_ids, "session", "left_semi")
                         .groupBy("module").agg(F.count_distinct("session").alias("attended_sessions")))
    reach = lookup(attended, belongs, {"dst": "src"}, {"module": "dst"}, how="inner",
                   null_safe=False)
    students = reach.groupBy("module").agg(F.count_distinct("src").alias("unique_students"))
    vertices = member.select("module").distinct()
    out = vertices
    for part in (sessions, instructors, attended_sessions, students):
        out = out.join(part, "module", "left")
    return out.select("module", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                  ("sessions", "instructors", "attended_sessions", "unique_students")])


def student_attendance_profile(roster: DataFrame, sessions: DataFrame, attended: DataFrame) -> DataFrame:
    """Per roster student: distinct sessions and modules attended, first and last session date.

    An edge meets one row per session id, so sessions are counted without comparing them again
    and a student's edges stay in the task that holds them.
    """
    held = sessions.groupBy("session_id").agg(F.collect_set("module").alias("modules"), F.min("date").alias("first_date"),
                                              F.max("date").alias("last_date"))
    visits = lookup(attended, held, {"dst": "session_id"}, ["modules", "first_date", "last_date"], how="left",
                    null_safe=False)
    dates = [F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")]
    # A session listed with several modules gives several rows; the first one counts it.
    stats = (visits.select("src", "first_date", "last_date", F.posexplode_outer("modules").alias("place", "module"))
             .groupBy("src", "module").agg(F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("sessions_attended"), *dates)
             .groupBy(F.col("src").alias("student_id"))
             .agg(F.sum("sessions_attended").alias("sessions_attended"), F.count("module").alias("modules"), *dates))
    return (roster.select("student_id", "name").join(stats, "student_id", "left")
            .select("student_id", "name",
                    F.coalesce("sessions_attended", F.lit(0)).cast("bigint").alias("sessions_attended"),
                    F.coalesce("modules", F.lit(0)).cast("bigint").alias("modules"),
                    "first_date", "last_date"))


# ---------------------------------------------------------------- scan queries

def sessions_of_student(roster: DataFrame, scans: DataFrame, sessions: DataFrame,
                        name: str = "Alice") -> DataFrame:
    """``(session_id, date)`` per scan of every student with exactly that name; repeats kept."""
    named = roster.where(F.col("name") == F.lit(name)).select("student_id")
    mine = lookup(scans, named, ["student_id"], [], how="left_semi", null_safe=False)
    return lookup(mine, sessions, ["session_id"], ["date"], how="inner", null_safe=False).select("session_id", "date")


def top_students(roster: DataFrame, scans: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` names with the most scans (namesakes merged), ties by name, null last."""
    per_id = (scans.where(F.col("student_id").isNotNull()).groupBy("student_id")
              .agg(F.count(F.lit(1)).alias("n")))
    per_name = (roster.select("student_id", "name").join(per_id, "student_id")
                .groupBy("name").agg(F.sum("n").cast("bigint").alias("session_count")))
    return per_name.orderBy(F.desc("session_count"), F.asc_nulls_last("name")).limit(k)


def students_per_session(sessions: DataFrame, scans: DataFrame) -> DataFrame:
    """Scans with a non-null student per session that has any scan (repeats included)."""
    per_session = (scans.where(F.col("session_id").isNotNull()).groupBy("session_id")
                   .agg(F.count("student_id").alias("student_count")))
    return lookup(per_session, sessions.select("session_id"), ["session_id"], [], how="left_semi",
                  null_safe=False)


def unique_students_per_module(sessions: DataFrame, scans: DataFrame) -> DataFrame:
    """Distinct non-null student ids per module among joined scans; a null module is a group."""
    pairs = scans.where(F.col("session_id").isNotNull()).select("session_id", "student_id")
    pairs = spread(pairs, ["student_id"], scans.count()).distinct()
    joined = lookup(pairs, sessions, ["session_id"], ["module"], how="inner", null_safe=False)
    return joined.groupBy("module").agg(F.count_distinct("student_id").alias("unique_students"))


def approx_unique_students_per_module(sessions: DataFrame, scans: DataFrame,
                                      rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of ``unique_students_per_module`` (relative error ``rsd``)."""
    joined = lookup(scans.where(F.col("session_id").isNotNull()).select("session_id", "student_id"),
                    sessions, ["session_id"], ["module"], how="inner", null_safe=False)
    return joined.groupBy("module").agg(
        F.approx_count_distinct("student_id", rsd).cast("double").alias("approx_unique_students"))


def students_without_attendance(roster: DataFrame, scans: DataFrame) -> DataFrame:
    """Roster rows the left join ``roster -> scans`` leaves with a null session.

    That is every student with no scan at all, plus one row per scan of a roster
    student whose session id is null. Written as an anti-join plus a join on
    the null-session scans, so no student's scans are all brought together.
    """
    students = roster.select("name", "student_id")
    seen = scans.where(F.col("student_id").isNotNull()).select("student_id").distinct()
    never = lookup(students, seen, ["student_id"], [], how="left_anti", null_safe=False)
    null_session = scans.where(F.col("session_id").isNull() & F.col("student_id").isNotNull()) \
        .select("student_id", "recorded_at")
    with_name = lookup(null_session, students, ["student_id"], ["name"], how="inner",
                       null_safe=False)
    return never.select("name", "student_id").unionByName(with_name.select("name", "student_id"))


# ---------------------------------------------------------------- sessions only

def instructor_name_variants(sessions: DataFrame) -> DataFrame:
    """Instructor texts that differ as typed but agree after trimming and lower-casing."""
    typed = sessions.where(F.col("instructor").isNotNull()).select("instructor")
    per_text = typed.groupBy(normalized_name("instructor").alias("normalized"), "instructor").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_text.groupBy("normalized")
            .agg(F.sort_array(F.collect_list("instructor")).alias("variants"),
                 F.sum("n").cast("bigint").alias("sessions"))
            .where(F.size("variants") > 1))


def module_attendance_weekly(sessions: DataFrame, attended: DataFrame) -> DataFrame:
    """Participation trend per module: distinct valid attendees per week of the session date.

    One row per (module text, Monday of the week) with at least one ATTENDED
    edge into a session of that module held that week; sessions without a
    module or a date are left out.
    """
    placed = (sessions.where(F.col("module").isNotNull() & F.col("date").isNotNull())
              .select(F.col("session_id").alias("dst"), "module",
                      F.trunc("date", "week").alias("week_start")))
    weekly = lookup(attended, placed, ["dst"], ["module", "week_start"], how="inner",
                    null_safe=False)
    return weekly.groupBy("module", "week_start").agg(F.count_distinct("src").alias("attendees"))


def instructor_sessions_monthly(sessions: DataFrame) -> DataFrame:
    """Sessions taught per instructor text and calendar month."""
    return (sessions.where(F.col("instructor").isNotNull() & F.col("date").isNotNull())
            .groupBy("instructor", F.trunc("date", "MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("sessions")))


def active_months(scans: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct ``month, student_id`` of registered students' scans."""
    active = (scans.where(F.col("recorded_at").isNotNull() & F.col("student_id").isNotNull())
              .select(F.trunc(F.to_date("recorded_at"), "MM").alias("month"), "student_id").distinct())
    return lookup(active, roster.select("student_id"), ["student_id"], [], how="left_semi", null_safe=False)


def monthly_active_learners(scans: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct registered students scanning in, per calendar month of the scan."""
    return active_months(scans, roster).groupBy("month").agg(F.count(F.lit(1)).alias("active_students"))


def attendance_retention(scans: DataFrame, roster: DataFrame) -> DataFrame:
    """Students who scan again, per month of their first scan and months since then.

    A student adds at most one row per month, so no group grows with the scans.
    """
    months = active_months(scans, roster)
    first = Window.partitionBy("student_id")
    active = (months.withColumn("cohort_month", F.min("month").over(first))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_students")))
    # In the cohort's own month every student of the cohort is active.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_students"))).over(
        Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        "active_students", (F.col("active_students") / F.col("cohort_size")).alias("retention"))


def module_co_attendance(sessions: DataFrame, attended: DataFrame) -> DataFrame:
    """Students who attended both modules, for every pair of modules with any.

    Students are first grouped by the set of modules they attended. Pairs are
    listed once per distinct set, not per student.
    """
    attends = lookup(attended, sessions.where("module is not null"), {"dst": "session_id"}, ["module"], how="inner",
                     null_safe=False).select("src", "module").distinct()
    sets = (attends.groupBy("src").agg(F.sort_array(F.collect_list("module")).alias("modules"))
            .groupBy("modules").agg(F.count(F.lit(1)).alias("n")))
    sets = materialize(sets, "module_sets")
    each = sets.select("n", F.explode("modules").alias("module")).groupBy("module").agg(F.sum("n").alias("students"))
    firsts = sets.select("n", "modules", F.posexplode("modules").alias("i", "module_a"))
    pairs = (firsts.select("n", "module_a", F.explode(F.slice("modules", F.col("i") + 2, F.size("modules"))).alias("module_b"))
             .groupBy("module_a", "module_b").agg(F.sum("n").alias("shared_students")))
    counted = lookup(lookup(pairs, each, {"module_a": "module"}, {"students_a": "students"}),
                     each, {"module_b": "module"}, {"students_b": "students"})
    return counted.select("module_a", "module_b", "students_a", "students_b", "shared_students")


# ---------------------------------------------------------------- connected components

def _star_step(edges: DataFrame, large: bool, rows: int) -> DataFrame:
    """One large-star or small-star step over an undirected edge set ``(a, b)``.

    Large-star links every neighbour above a vertex to the smallest vertex of
    its closed neighbourhood; small-star links every vertex and its lower
    neighbours to the smallest of them. Self-loops are dropped, repeats are not.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = spread(both, ["a"], 2 * rows).distinct()
    if large:
        low = both.groupBy("a").agg(F.min("b").alias("m"))
        movers = both.where(F.col("b") > F.col("a"))
        linked = lookup(movers, low, ["a"], ["m"], how="inner", null_safe=False)
        out = linked.select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
    else:
        lower = both.where(F.col("b") <= F.col("a"))
        low = lower.groupBy("a").agg(F.min("b").alias("m"))
        linked = lookup(lower, low, ["a"], ["m"], how="inner", null_safe=False)
        out = linked.select(F.col("b").alias("a"), F.least("a", "m").alias("b")).unionByName(
            low.select("a", F.least("a", "m").alias("b")))
    return out.where(F.col("a") != F.col("b"))


def attendance_components(attended: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """Connected components of the bipartite student-session graph.

    Each vertex touching an edge gets the smallest student id reachable from
    it. Every session is first contracted into a star around its smallest
    student, which keeps connectivity and leaves a graph of students only (a
    session with a large share of the scans becomes one star at once). That
    graph is rewritten by alternating large-star and small-star steps until
    it stops changing; it then forms one star per component around the
    component's smallest student. The number of rounds grows with the
    logarithm of the component size, not with its diameter; every round is
    written to the checkpoint folder so lineage stays one round deep, and the
    loop fails rather than return unfinished labels after ``max_iterations``.
    """
    edges = materialize(attended.select("src", "dst"))
    pairs = edges.count()
    anchor = materialize(edges.groupBy("dst").agg(F.min("src").alias("m")))
    linked = lookup(edges, anchor, ["dst"], ["m"], how="inner", null_safe=False)
    linked = linked.select(F.col("src").alias("a"), F.col("m").alias("b")).where(F.col("a") != F.col("b"))
    graph = materialize(spread(linked, ["a"], pairs).distinct())
    rows = graph.count()
    for _ in range(max_iterations):
        nxt = _star_step(_star_step(graph, large=True, rows=rows), large=False, rows=rows)
        nxt = materialize(spread(nxt, ["a"], rows).distinct())
        before, rows = rows, nxt.count()
        same = rows == before and nxt.join(graph, ["a", "b"], "left_anti").isEmpty()
        graph = nxt
        if same:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_iterations} rounds")
    both = spread(graph.unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b"))), ["a"], 2 * rows)
    roots = both.groupBy(F.col("a").alias("src")).agg(F.least(F.col("a"), F.min("b")).alias("root"))
    students = (spread(edges.select("src"), ["src"], pairs).distinct().join(roots, "src", "left")
                .select(F.col("src").alias("id"), F.coalesce("root", "src").alias("component_id")))
    sessions = lookup(anchor, students, {"m": "id"}, {"component_id": "component_id"}, how="inner",
                      null_safe=False)
    return (students.select(F.lit("Student").alias("label"), "id", "component_id")
            .unionByName(sessions.select(F.lit("Session").alias("label"), F.col("dst").alias("id"),
                                         "component_id")))
