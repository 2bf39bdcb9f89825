"""Ready-to-run jobs: each reads the exported tables from a data folder and returns a DataFrame.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds
``subscription_records``, ``attendance_log``, ``student_roster`` and
``class_sessions`` as Parquet. Jobs that write tables put them under the
session's shared work folder (``spark.checkpoint.dir``) and return what they
stored, read back by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortstar.operators.columns import column_report
from cohortstar.plans import attendance as att
from cohortstar.plans import graph as g
from cohortstar.plans import loads
from cohortstar.plans import metrics as m
from cohortstar.plans import model
from cohortstar.plans import subscriptions as subs
from cohortstar.session import fresh_work_path, materialize
from cohortstar.sources import tables
from cohortstar.sources.store import TableSet
from cohortstar.streaming import attendance_streams as streams
from cohortstar.streaming import summaries


# ---------------------------------------------------------------- subscription helpers

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.subscription_records(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.clean_subscriptions(_raw(spark, data_dir))


def _star(spark: SparkSession, data_dir: str, key_match: str = "name") -> subs.Star:
    return subs.build_star(_clean(spark, data_dir), key_match=key_match)


def _flat(spark: SparkSession, data_dir: str, with_instructor: bool = False) -> DataFrame:
    return subs.flatten_star(_star(spark, data_dir), with_instructor=with_instructor)


def _report(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The flat report with equal rows counted, for the dashboards."""
    return subs.counted_report(materialize(_clean(spark, data_dir)), columns)


# ---------------------------------------------------------------- subscription export checks

def check_subscription_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the 19 export columns the subscription table carries, and which are required."""
    return column_report(_raw(spark, data_dir), tables.EXPORT_COLUMNS, subs.REQUIRED_COLUMNS)


def subscription_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven global fill values of the cleaning step."""
    return subs.fill_value_row(subs.parse_subscriptions(_raw(spark, data_dir)))


def duplicate_subscription_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines repeating another line in every column, with copies and first line."""
    return subs.duplicate_lines(_raw(spark, data_dir))


def subscription_date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date fields holding text that is not a readable date."""
    return subs.date_parse_failures(_raw(spark, data_dir))


def clean_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed and imputed subscription lines, one per export line."""
    return _clean(spark, data_dir)


# ---------------------------------------------------------------- star tables

def dim_instructor(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.build_dim_instructor(_clean(spark, data_dir))


def dim_course_offering(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = materialize(_clean(spark, data_dir))
    return subs.build_dim_course_offering(clean, materialize(subs.build_dim_instructor(clean)))


def dim_student(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.build_dim_student(_clean(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.build_dim_time(_clean(spark, data_dir))


def fact_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).fact_subscription


def fact_subscription_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir, key_match="full").fact_subscription


def flat_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flat(spark, data_dir)


def flat_subscriptions_with_instructor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flat(spark, data_dir, with_instructor=True)


def offering_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = materialize(_clean(spark, data_dir))
    offerings = subs.build_dim_course_offering(clean, materialize(subs.build_dim_instructor(clean)))
    return subs.offering_fanout(clean, offerings)


def student_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = materialize(_clean(spark, data_dir))
    return subs.student_fanout(clean, subs.build_dim_student(clean))


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.integrity_report(_star(spark, data_dir))


# ---------------------------------------------------------------- dashboards

def subscription_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.subscription_kpis(_report(spark, data_dir))


def subscription_kpis_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline cards with every line counted once, as full key matching does."""
    return m.subscription_kpis(_clean(spark, data_dir), with_completion=True)


def diploma_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.diploma_completion(_report(spark, data_dir))


def diploma_completion_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.diploma_completion(_report(spark, data_dir, "TrackName"), ["TrackName"])


def subscription_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.subscription_trend(_report(spark, data_dir), "month")


def subscription_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.subscription_trend(_report(spark, data_dir), "week")


def subscription_trend_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.subscription_trend(_report(spark, data_dir, "TrackName"), "month", by=["TrackName"])


def progress_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.progress_by_country(_report(spark, data_dir, "Country"))


def gender_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.gender_analysis(_report(spark, data_dir, "StudentGender"))


def cohort_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.cohort_analysis(_report(spark, data_dir))


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.filtered_kpis(_report(spark, data_dir, "Country", "Industry"), **m.DASHBOARD_FILTERS)


def demographics_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.demographic_breakdown(_report(spark, data_dir, "Industry"), "industry")


def demographics_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.demographic_breakdown(_report(spark, data_dir, "professionalExperience"), "experience")


def demographics_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.demographic_breakdown(_report(spark, data_dir, "StudentBirthDate"), "age_band")


def hackerspace_track_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.grouped_measures(_report(spark, data_dir, "Hackerspace", "TrackName"), ["Hackerspace", "TrackName"])


def instructor_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.instructor_completion(_flat(spark, data_dir, with_instructor=True))


def approx_progress_quantiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.progress_quantiles(_flat(spark, data_dir), ["Country"])


def diploma_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diploma probability for held-out lines (every fifth line), from a model fit on the rest."""
    return model.predict_completion(_raw(spark, data_dir))


# ---------------------------------------------------------------- loads and exports

def load_subscription_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.load_subscription_star(spark, _raw(spark, data_dir),
                                        fresh_work_path(spark, "subscription_star"))


def export_flat_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    star = loads.build_checked_star(_raw(spark, data_dir))
    return loads.export_flat_csv(spark, subs.flatten_star(star),
                                 fresh_work_path(spark, "flat_subscriptions_csv"))


def dump_star_tables_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_work_path(spark, "subscription_star")
    loads.load_subscription_star(spark, _raw(spark, data_dir), root)
    return loads.dump_tables_csv(spark, TableSet(spark, root), fresh_work_path(spark, "star_csv"))


def refresh_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    report = _report(spark, data_dir, *m.DASHBOARD_COLUMNS)
    return loads.refresh_dashboard_tables(spark, report,
                                          fresh_work_path(spark, "dashboards"))


# ---------------------------------------------------------------- attendance

def _scans(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.parse_attendance_ids(tables.attendance_log(spark, data_dir))


def _attended(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.edges_attended(_scans(spark, data_dir), tables.student_roster(spark, data_dir),
                            tables.class_sessions(spark, data_dir))


def parse_attendance_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scans(spark, data_dir)


def attendance_unparsed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.unparsed_ids(tables.attendance_log(spark, data_dir))


def attendance_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.orphan_ids(_scans(spark, data_dir), tables.student_roster(spark, data_dir),
                          tables.class_sessions(spark, data_dir))


def clean_attendance_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    classified = att.classify_scans(tables.attendance_log(spark, data_dir),
                                    tables.student_roster(spark, data_dir),
                                    tables.class_sessions(spark, data_dir))
    kept, rejects = att.clean_scans(materialize(classified))
    return loads.write_clean_scans(spark, kept, rejects, fresh_work_path(spark, "attendance_scans"))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.graph_vertices(tables.student_roster(spark, data_dir), tables.class_sessions(spark, data_dir))


def edges_attended(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attended(spark, data_dir)


def edges_taught_by(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.edges_taught_by(tables.class_sessions(spark, data_dir))


def edges_belongs_to(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.edges_belongs_to(tables.class_sessions(spark, data_dir))


def teaching_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = tables.class_sessions(spark, data_dir)
    return g.teaching_summary(g.edges_taught_by(sessions), g.edges_belongs_to(sessions),
                              _attended(spark, data_dir))


def module_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = tables.class_sessions(spark, data_dir)
    return g.module_coverage(g.edges_taught_by(sessions), g.edges_belongs_to(sessions),
                             _attended(spark, data_dir))


def top_attendees_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.top_attendees(_attended(spark, data_dir), tables.student_roster(spark, data_dir), k=10)


def attendees_per_session_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.attendees_per_session(tables.class_sessions(spark, data_dir), _attended(spark, data_dir))


def student_attendance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.student_attendance_profile(tables.student_roster(spark, data_dir),
                                        tables.class_sessions(spark, data_dir), _attended(spark, data_dir))


def attendance_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.attendance_components(_attended(spark, data_dir))


def sessions_of_student(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.sessions_of_student(tables.student_roster(spark, data_dir), _scans(spark, data_dir),
                                 tables.class_sessions(spark, data_dir), name="Alice")


def top_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.top_students(tables.student_roster(spark, data_dir), _scans(spark, data_dir), k=3)


def students_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.students_per_session(tables.class_sessions(spark, data_dir), _scans(spark, data_dir))


def unique_students_per_module(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.unique_students_per_module(tables.class_sessions(spark, data_dir), _scans(spark, data_dir))


def approx_unique_students_per_module(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.approx_unique_students_per_module(tables.class_sessions(spark, data_dir),
                                               _scans(spark, data_dir))


def students_without_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.students_without_attendance(tables.student_roster(spark, data_dir), _scans(spark, data_dir))


def instructor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.instructor_name_variants(tables.class_sessions(spark, data_dir))


def instructor_sessions_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.instructor_sessions_monthly(tables.class_sessions(spark, data_dir))


def module_attendance_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid attendees per module and week of the session."""
    return g.module_attendance_weekly(tables.class_sessions(spark, data_dir), _attended(spark, data_dir))


def monthly_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.monthly_active_learners(_scans(spark, data_dir), tables.student_roster(spark, data_dir))


def attendance_upload_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from scan to upload per session and month."""
    return att.upload_delay(tables.read_table(spark, data_dir, "attendance_uploads"))


def active_subscriptions_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions running in each calendar month."""
    return m.active_subscriptions(_clean(spark, data_dir))


def returns_after_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned subscriptions per track, and how many students came back."""
    return m.returns_after_churn(_clean(spark, data_dir))


def attendance_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many students of each starting month scan again in later months."""
    return g.attendance_retention(_scans(spark, data_dir), tables.student_roster(spark, data_dir))


def module_co_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students shared by each pair of modules."""
    return g.module_co_attendance(tables.class_sessions(spark, data_dir), _attended(spark, data_dir))


def graph_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    roster = tables.student_roster(spark, data_dir)
    sessions = tables.class_sessions(spark, data_dir)
    return {"vertices": g.graph_vertices(roster, sessions), "attended": _attended(spark, data_dir),
            "taught_by": g.edges_taught_by(sessions), "belongs_to": g.edges_belongs_to(sessions)}


def load_attendance_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.load_attendance_graph(spark, graph_tables(spark, data_dir),
                                       fresh_work_path(spark, "attendance_graph"))


# ---------------------------------------------------------------- streams

def daily_checkins_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins per day and session, maintained by a stream over the scan files."""
    root = fresh_work_path(spark, "daily_checkins")
    return streams.run_daily_checkins(spark, data_dir, f"{root}/table", f"{root}/checkpoint",
                                      glob="attendance_log*.parquet")


def stream_daily_active_learners_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct students per day, maintained by a stream of HyperLogLog sketches."""
    root = fresh_work_path(spark, "daily_learners")
    return streams.run_daily_learners(spark, data_dir, f"{root}/table", f"{root}/checkpoint",
                                      glob="attendance_log*.parquet")


def stream_attended_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ATTENDED edge table, maintained by a stream over the scan files."""
    root = fresh_work_path(spark, "attended_stream")
    return streams.run_attended_edges(spark, data_dir, tables.student_roster(spark, data_dir),
                                      tables.class_sessions(spark, data_dir), f"{root}/edges",
                                      f"{root}/checkpoint", glob="attendance_log*.parquet")



def stream_attendance_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of students and sessions, kept current by a stream over the scan files."""
    root = fresh_work_path(spark, "group_stream")
    return summaries.run_attendance_components(spark, data_dir, tables.student_roster(spark, data_dir), tables.class_sessions(spark, data_dir),
                                               f"{root}/groups", f"{root}/checkpoint", glob="attendance_log*.parquet")


def stream_top_students_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three student names with the most scans, from a stream's bounded summary."""
    root = fresh_work_path(spark, "top_stream")
    return summaries.run_top_students(spark, data_dir, tables.student_roster(spark, data_dir), f"{root}/summaries", f"{root}/checkpoint",
                                      glob="attendance_log*.parquet")
