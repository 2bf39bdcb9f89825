"""Readers for the exported tables, each with a declared schema.

Columns are selected by name after reading, so a Parquet scan reads only the
columns a job uses and filters reach the scan as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

EXPORT_COLUMNS = (
    "Student", "StudentGender", "StudentBirthDate", "professionalExperience", "Industry",
    "GroupName", "SessionName", "TrackName", "Hackerspace", "Country", "ProductSchedule",
    "InstructorFullName", "InstructorEmail", "instructor_diploma",
    "SubscriptionStartDate", "SubscriptionEndDate", "DiplomaDate",
    "SubscriptionProgress", "SubscriptionHasDiploma",
)

SUBSCRIPTION_RECORDS_SCHEMA = "_row bigint, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
ATTENDANCE_LOG_SCHEMA = "student_id string, session_id string, recorded_at timestamp_ntz"
STUDENT_ROSTER_SCHEMA = "student_id bigint, name string"
CLASS_SESSIONS_SCHEMA = "session_id bigint, date date, instructor string, module string"

ATTENDANCE_UPLOADS_SCHEMA = "scan_no bigint, session_id string, recorded_at timestamp_ntz, uploaded_at timestamp_ntz"

SCHEMAS = {
    "attendance_uploads": ATTENDANCE_UPLOADS_SCHEMA,
    "subscription_records": SUBSCRIPTION_RECORDS_SCHEMA,
    "attendance_log": ATTENDANCE_LOG_SCHEMA,
    "student_roster": STUDENT_ROSTER_SCHEMA,
    "class_sessions": CLASS_SESSIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with the declared types of the columns it has.

    A declared column that the stored table lacks, or spells in another case, stays
    absent: Spark would otherwise supply it as nulls and no check could miss it.
    """
    path = table_path(data_dir, name)
    stored = spark.read.parquet(path).columns
    declared = StructType.fromDDL(SCHEMAS[name])
    return spark.read.schema(StructType([f for f in declared if f.name in stored])).parquet(path)


def subscription_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscription_records")


def attendance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attendance_log")


def student_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_roster")


def class_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_sessions")
