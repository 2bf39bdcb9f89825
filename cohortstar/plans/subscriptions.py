"""Subscription star schema: cleaning, four dimensions, the fact and the flat report.

The flat export has one line per subscription and no keys. Cleaning fills
missing values with global fill values (mode for gender and industry, exact
median for experience and for each date column), then four dimensions are the
distinct attribute tuples numbered by first appearance, and the fact resolves
each line to its keys.

Two lookup modes exist for the fact. ``key_match='name'`` looks offerings up by
cohort code alone and students by name alone, so a code with several offering
tuples or a name with several student tuples multiplies the line; that is how
the export has always been modelled and what the headline dashboards count.
``key_match='full'`` looks up on every attribute and gives exactly one fact row
per line.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortstar.functions import date_parts, parse_flag, parse_percent, parse_timestamp
from cohortstar.operators.columns import require_columns
from cohortstar.operators.imputation import (
    fill_nulls,
    fill_values,
    median_expr,
    median_timestamp_expr,
    mode_expr,
)
from cohortstar.operators.joins import join_dimension, lookup
from cohortstar.operators.keys import assign_surrogate_key, distinct_first_seen, union_distinct_values
from cohortstar.session import materialize
from cohortstar.sources.tables import EXPORT_COLUMNS

# Columns without which the load cannot run at all.
REQUIRED_COLUMNS = ("Student", "InstructorFullName", "GroupName", "SubscriptionStartDate",
                    "SubscriptionProgress", "SubscriptionHasDiploma")

STUDENT_ATTRS = ("Student", "StudentGender", "StudentBirthDate", "professionalExperience", "Industry")
OFFERING_ATTRS = ("GroupName", "SessionName", "TrackName", "Hackerspace", "Country", "ProductSchedule")
INSTRUCTOR_ATTRS = ("InstructorFullName", "InstructorEmail", "instructor_diploma")
DATE_COLUMNS = ("StudentBirthDate", "SubscriptionStartDate", "SubscriptionEndDate", "DiplomaDate")
TIME_ROLE_COLUMNS = ("SubscriptionStartDate", "SubscriptionEndDate", "DiplomaDate")

# Fill value name -> cleaned column it fills.
FILL_TARGETS = {
    "gender": "StudentGender",
    "industry": "Industry",
    "experience": "professionalExperience",
    "birth_date": "StudentBirthDate",
    "start_date": "SubscriptionStartDate",
    "end_date": "SubscriptionEndDate",
    "diploma_date": "DiplomaDate",
}

# The flat report: fact joined back to offering, student and three time roles.
TIME_ROLES = (
    ("StartTimeID", "SubscriptionStartDate", "Start"),
    ("EndTimeID", "SubscriptionEndDate", "End"),
    ("DiplomaTimeID", "DiplomaDate", "Diploma"),
)
FLAT_COLUMNS = (
    *STUDENT_ATTRS, *OFFERING_ATTRS, "InstructorID",
    "SubscriptionStartDate", "StartYear", "StartMonth", "StartDay",
    "SubscriptionEndDate", "EndYear", "EndMonth", "EndDay",
    "DiplomaDate", "DiplomaYear", "DiplomaMonth", "DiplomaDay",
    "SubscriptionProgress", "SubscriptionHasDiploma",
)
FLAT_COLUMNS_WITH_INSTRUCTOR = (
    *FLAT_COLUMNS[:12], *INSTRUCTOR_ATTRS, *FLAT_COLUMNS[12:],
)
FACT_COLUMNS = ("SubscriptionID", "CourseOfferingID", "StudentID", "StartTimeID", "EndTimeID",
                "DiplomaTimeID", "SubscriptionProgress", "SubscriptionHasDiploma")


@dataclass
class Star:
    """The five tables of the subscription star."""

    dim_student: DataFrame
    dim_instructor: DataFrame
    dim_course_offering: DataFrame
    dim_time: DataFrame
    fact_subscription: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Tables in load order: parents before the fact."""
        return {
            "dim_student": self.dim_student,
            "dim_instructor": self.dim_instructor,
            "dim_course_offering": self.dim_course_offering,
            "dim_time": self.dim_time,
            "fact_subscription": self.fact_subscription,
        }


def check_export_columns(raw: DataFrame) -> DataFrame:
    """Raise ``ValueError`` naming every export column ``raw`` lacks, else return ``raw``."""
    return require_columns(raw, EXPORT_COLUMNS, "subscription export")


def parse_subscriptions(raw: DataFrame) -> DataFrame:
    """Type the export's text columns without filling anything.

    Dates become ``timestamp_ntz`` (unreadable text becomes null), experience a
    double, progress a fraction and the diploma flag 0/1.
    """
    require_columns(raw, REQUIRED_COLUMNS, "subscription export")
    typed = {c: parse_timestamp(F.col(c)) for c in DATE_COLUMNS}
    typed["professionalExperience"] = F.col("professionalExperience").cast("double")
    typed["SubscriptionProgress"] = parse_percent(F.col("SubscriptionProgress"))
    typed["SubscriptionHasDiploma"] = parse_flag(F.col("SubscriptionHasDiploma"))
    return raw.withColumns(typed)


def fill_value_row(parsed: DataFrame) -> DataFrame:
    """One row with the seven global fill values over all rows of ``parsed``.

    Nulls are ignored; repeated lines count; a column with no usable value
    gives null.
    """
    return fill_values(parsed, {
        "gender": mode_expr("StudentGender"),
        "industry": mode_expr("Industry"),
        "experience": median_expr("professionalExperience"),
        "birth_date": median_timestamp_expr("StudentBirthDate"),
        "start_date": median_timestamp_expr("SubscriptionStartDate"),
        "end_date": median_timestamp_expr("SubscriptionEndDate"),
        "diploma_date": median_timestamp_expr("DiplomaDate"),
    })


def clean_subscriptions(raw: DataFrame, fills: Row | None = None) -> DataFrame:
    """Typed, imputed subscription lines, one per input line (repeats kept).

    The fill values are one small aggregate row brought to the driver and used
    as literals, so later plans do not recompute them. Pass ``fills`` to reuse
    values computed elsewhere (for example those of an existing star).
    """
    parsed = parse_subscriptions(raw)
    if fills is None:
        fills = fill_value_row(parsed).first()
    return fill_nulls(parsed, {col: fills[name] for name, col in FILL_TARGETS.items()})


def build_dim_instructor(clean: DataFrame) -> DataFrame:
    """Distinct (name, email, diploma) tuples keyed 1..n by first appearance."""
    firsts = distinct_first_seen(clean, INSTRUCTOR_ATTRS)
    keyed = assign_surrogate_key(firsts, "InstructorID", ["_first"])
    return keyed.select("InstructorID", *INSTRUCTOR_ATTRS)


def build_dim_course_offering(clean: DataFrame, dim_instructor: DataFrame) -> DataFrame:
    """Distinct offering tuples with their instructor key, keyed by first appearance.

    Each (six attributes, instructor name, email) tuple is matched to every
    instructor row with that name and email (null matches null), so an
    instructor recorded with several diplomas gives several rows, ordered by
    InstructorID.
    """
    firsts = distinct_first_seen(clean, (*OFFERING_ATTRS, "InstructorFullName", "InstructorEmail"))
    matched = lookup(firsts, dim_instructor, ["InstructorFullName", "InstructorEmail"],
                     ["InstructorID"], how="left", null_safe=True)
    keyed = assign_surrogate_key(matched, "CourseOfferingID", ["_first", "InstructorID"])
    return keyed.select("CourseOfferingID", *OFFERING_ATTRS, "InstructorID")


def build_dim_student(clean: DataFrame) -> DataFrame:
    """Distinct student tuples after imputation, keyed by first appearance."""
    firsts = distinct_first_seen(clean, STUDENT_ATTRS)
    keyed = assign_surrogate_key(firsts, "StudentID", ["_first"])
    return keyed.select("StudentID", *STUDENT_ATTRS)


def build_dim_time(clean: DataFrame) -> DataFrame:
    """Every distinct start, end and diploma instant, numbered by first position.

    The three columns are stacked in that order (each in line order); an
    instant keeps its first position. Birth dates are not included.
    """
    firsts = union_distinct_values(clean, TIME_ROLE_COLUMNS, value="Date")
    keyed = assign_surrogate_key(firsts, "TimeID", ["_role", "_first"])
    return keyed.select("TimeID", "Date", *date_parts(F.col("Date")))


def lookup_role_keys(df: DataFrame, dim_time: DataFrame,
                     roles=tuple((key, col) for key, col, _ in TIME_ROLES)) -> DataFrame:
    """Resolve several instant columns to keys of the one time dimension.

    ``roles`` pairs each output key with the instant column it resolves; a
    null instant, or one the dimension lacks, gives a null key.
    """
    for key, col in roles:
        df = lookup(df, dim_time, {col: "Date"}, {key: "TimeID"}, how="left", null_safe=False)
    return df


def build_fact(clean: DataFrame, dim_course_offering: DataFrame, dim_student: DataFrame,
               dim_time: DataFrame, dim_instructor: DataFrame | None = None,
               key_match: str = "name") -> DataFrame:
    """The subscription fact, keyed 1..n by line, then offering key, then student key.

    ``key_match='name'`` matches offerings on GroupName and students on Student
    (null matches null), multiplying lines with several matches.
    ``key_match='full'`` matches on every attribute (the offering's instructor
    through ``dim_instructor``), giving exactly one row per line.
    """
    if key_match == "name":
        base = clean.select("_row", "GroupName", "Student", *TIME_ROLE_COLUMNS,
                            "SubscriptionProgress", "SubscriptionHasDiploma")
        with_offering = lookup(base, dim_course_offering, ["GroupName"], ["CourseOfferingID"],
                               null_safe=True)
        with_student = lookup(with_offering, dim_student, ["Student"], ["StudentID"],
                              null_safe=True)
    elif key_match == "full":
        if dim_instructor is None:
            raise ValueError("key_match='full' needs dim_instructor")
        resolved = dim_course_offering.join(dim_instructor, "InstructorID", "left")
        base = clean.select("_row", *OFFERING_ATTRS, *INSTRUCTOR_ATTRS, *STUDENT_ATTRS,
                            *[c for c in TIME_ROLE_COLUMNS if c not in STUDENT_ATTRS],
                            "SubscriptionProgress", "SubscriptionHasDiploma")
        with_offering = lookup(base, resolved, [*OFFERING_ATTRS, *INSTRUCTOR_ATTRS],
                               ["CourseOfferingID"], null_safe=True)
        with_student = lookup(with_offering, dim_student, list(STUDENT_ATTRS), ["StudentID"],
                              null_safe=True)
    else:
        raise ValueError(f"key_match must be 'name' or 'full', not {key_match!r}")
    # The texts that found the keys would otherwise be stored and sorted with them.
    with_time = lookup_role_keys(with_student, dim_time).select("_row", *FACT_COLUMNS[1:])
    keyed = assign_surrogate_key(with_time, "SubscriptionID",
                                 ["_row", "CourseOfferingID", "StudentID"])
    return keyed.select(*FACT_COLUMNS)


def build_star(clean: DataFrame, key_match: str = "name", persist: bool = True) -> Star:
    """Build the four dimensions and the fact from cleaned lines.

    With ``persist`` the cleaned lines and each dimension are checkpointed to the
    shared checkpoint folder: they feed several joins, and their row counts
    decide which joins broadcast, so they are computed once and lineage is cut.
    """
    keep = materialize if persist else (lambda df: df)
    clean = keep(clean)
    instructors = keep(build_dim_instructor(clean))
    offerings = keep(build_dim_course_offering(clean, instructors))
    students = keep(build_dim_student(clean))
    times = keep(build_dim_time(clean))
    fact = build_fact(clean, offerings, students, times, instructors, key_match=key_match)
    return Star(students, instructors, offerings, times, fact)


def flatten_star(star: Star, with_instructor: bool = False) -> DataFrame:
    """One wide descriptive row per fact row, keys dropped.

    Joins the fact to its offering, student and the three time roles (dates and
    their parts renamed per role). With ``with_instructor`` the instructor's
    name, email and diploma follow InstructorID. The widest texts, those of offerings
    and instructors, are joined to each other first and to the fact after the student,
    so that no shuffle of fact rows carries them.
    """
    offerings = star.dim_course_offering
    if with_instructor:
        offerings = join_dimension(offerings, star.dim_instructor, "InstructorID")
    flat = join_dimension(star.fact_subscription, star.dim_student, "StudentID")
    flat = join_dimension(flat, offerings, "CourseOfferingID")
    for key, date_col, prefix in TIME_ROLES:
        flat = join_dimension(flat, star.dim_time, "TimeID", rename={
            "TimeID": key, "Date": date_col, "Year": f"{prefix}Year",
            "Month": f"{prefix}Month", "Day": f"{prefix}Day"})
    return flat.select(*(FLAT_COLUMNS_WITH_INSTRUCTOR if with_instructor else FLAT_COLUMNS))


MEASURED = ("SubscriptionStartDate", "SubscriptionProgress", "SubscriptionHasDiploma")


def offering_copies(offered: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """How many offering rows each cohort code has, per value of the offering ``columns``: ``GroupName, *columns, _o``.

    ``offered`` holds offering and instructor attributes; repeated rows count once.
    """
    contact = ["InstructorFullName", "InstructorEmail"]
    instructors = offered.select(*INSTRUCTOR_ATTRS).distinct().groupBy(*contact).agg(F.count(F.lit(1)).alias("_i"))
    offerings = lookup(offered.select(*OFFERING_ATTRS, *contact).distinct(), instructors, contact, ["_i"])
    return offerings.groupBy("GroupName", *columns).agg(F.sum("_i").alias("_o"))


def student_copies(students: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """How many student rows each name has, per value of the student ``columns``: ``Student, *columns, _s``."""
    return students.select(*STUDENT_ATTRS).distinct().groupBy("Student", *columns).agg(F.count(F.lit(1)).alias("_s"))


def matched_report(lines: DataFrame, per_code: DataFrame, per_name: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report rows of counted lines (``GroupName, Student, *MEASURED, _n``), each once with its number of ``copies``."""
    of_code, of_name = ([c for c in df.columns[1:]] for df in (per_code, per_name))
    matched = lookup(lookup(lines, per_code, ["GroupName"], of_code), per_name, ["Student"], of_name)
    return matched.select(*columns, *MEASURED, F.year("SubscriptionStartDate").alias("StartYear"),
                          F.month("SubscriptionStartDate").alias("StartMonth"),
                          (F.col("_n") * F.col("_o") * F.col("_s")).alias("copies"))


def counted_report(clean: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """The flat report's dates and measures with some of its descriptive columns, equal rows counted.

    ``columns`` names offering or student attributes. A line appears in the flat
    report once per offering row of its cohort code and student row of its name.
    Those rows are counted here per code and per name, so the report is never
    expanded and no keys are assigned; ``copies`` holds the number of report rows.
    """
    per_code = offering_copies(clean, [c for c in columns if c in OFFERING_ATTRS and c != "GroupName"])
    per_name = student_copies(clean, [c for c in columns if c in STUDENT_ATTRS and c != "Student"])
    lines = clean.groupBy("GroupName", "Student", *MEASURED).agg(F.count(F.lit(1)).alias("_n"))
    return matched_report(lines, per_code, per_name, columns)


def offering_fanout(clean: DataFrame, dim_course_offering: DataFrame) -> DataFrame:
    """Cohort codes with several offering rows, with their offering and line counts."""
    offerings = (dim_course_offering.groupBy("GroupName").agg(F.count(F.lit(1)).alias("offerings"))
                 .where(F.col("offerings") > 1))
    lines = clean.groupBy("GroupName").agg(F.count(F.lit(1)).alias("source_rows"))
    return (offerings.join(lines, offerings["GroupName"].eqNullSafe(lines["GroupName"]), "left")
            .select(offerings["GroupName"], "offerings",
                    F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows")))


def student_fanout(clean: DataFrame, dim_student: DataFrame) -> DataFrame:
    """Student names with several student rows, with their student-row and line counts."""
    rows = (dim_student.groupBy("Student").agg(F.count(F.lit(1)).alias("student_rows"))
            .where(F.col("student_rows") > 1))
    lines = clean.groupBy("Student").agg(F.count(F.lit(1)).alias("source_rows"))
    return (rows.join(lines, rows["Student"].eqNullSafe(lines["Student"]), "left")
            .select(rows["Student"], "student_rows",
                    F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows")))


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Groups of lines equal in all export columns (nulls equal), with size and first line."""
    return (raw.groupBy(*EXPORT_COLUMNS)
            .agg(F.min("_row").alias("first_row"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("first_row", "copies", *EXPORT_COLUMNS))


def date_parse_failures(raw: DataFrame) -> DataFrame:
    """Date fields that hold text but no readable date: ``_row, column_name, raw_text``."""
    stacked = raw.select("_row", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in DATE_COLUMNS
    ])).alias("_f"))
    return (stacked.select("_row", "_f.column_name", "_f.raw_text")
            .where(F.col("raw_text").isNotNull() & parse_timestamp(F.col("raw_text")).isNull()))
