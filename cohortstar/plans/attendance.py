"""Attendance scans: typed ids, unreadable ids, orphans and validated scans.

Scan exports carry ids as text (padded, with a ``.0`` decimal, or junk). Every
job here parses them with ``parse_int_key`` and keeps repeated scans unless it
says otherwise. Counting jobs aggregate per id before any join, so a hot
session or student is reduced map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstar.functions import parse_int_key
from cohortstar.operators.joins import lookup
from cohortstar.operators.selection import group_medians

# Reasons a scan is set aside, in the order they are tested.
REJECT_REASONS = ("bad student id", "bad session id", "unknown student", "unknown session",
                  "missing time")


def parse_attendance_ids(log: DataFrame) -> DataFrame:
    """Every scan with integer ids (null where the text is not an id); none dropped."""
    return log.select(parse_int_key("student_id").alias("student_id"),
                      parse_int_key("session_id").alias("session_id"),
                      F.col("recorded_at"))


def unparsed_ids(log: DataFrame) -> DataFrame:
    """Id texts that do not parse, per column, with the number of scans carrying each."""
    stacked = log.select(F.explode(F.array(
        F.struct(F.lit("student_id").alias("column_name"), F.col("student_id").alias("raw_text")),
        F.struct(F.lit("session_id").alias("column_name"), F.col("session_id").alias("raw_text")),
    )).alias("_f")).select("_f.column_name", "_f.raw_text")
    counts = stacked.where(F.col("raw_text").isNotNull()).groupBy("column_name", "raw_text").agg(
        F.count(F.lit(1)).alias("scans"))
    return counts.where(parse_int_key("raw_text").isNull())


def orphan_ids(scans: DataFrame, roster: DataFrame, sessions: DataFrame) -> DataFrame:
    """Parsed ids absent from the roster or the sessions, with scan counts (``kind, id, scans``)."""
    def missing(col: str, kind: str, known: DataFrame, key: str) -> DataFrame:
        counts = (scans.where(F.col(col).isNotNull()).groupBy(col)
                  .agg(F.count(F.lit(1)).alias("scans")))
        absent = lookup(counts, known.select(key), {col: key}, [], how="left_anti", null_safe=False)
        return absent.select(F.lit(kind).alias("kind"), F.col(col).alias("id"), "scans")
    return (missing("student_id", "student", roster, "student_id")
            .unionByName(missing("session_id", "session", sessions, "session_id")))


def _flag_known(scans: DataFrame, known: DataFrame, col: str, key: str, flag: str) -> DataFrame:
    ids = known.select(F.col(key).alias("_id")).where(F.col("_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    return lookup(scans, ids, {col: "_id"}, {flag: "_known"}, how="left", null_safe=False)


def classify_scans(log: DataFrame, roster: DataFrame, sessions: DataFrame) -> DataFrame:
    """Raw and parsed ids of every scan with the first failing reason (null when valid)."""
    parsed = log.select(
        F.col("student_id").alias("raw_student_id"), F.col("session_id").alias("raw_session_id"),
        "recorded_at",
        parse_int_key("student_id").alias("student_id"),
        parse_int_key("session_id").alias("session_id"))
    flagged = _flag_known(parsed, roster, "student_id", "student_id", "_student_known")
    flagged = _flag_known(flagged, sessions, "session_id", "session_id", "_session_known")
    reason = (F.when(F.col("student_id").isNull(), F.lit(REJECT_REASONS[0]))
              .when(F.col("session_id").isNull(), F.lit(REJECT_REASONS[1]))
              .when(F.col("_student_known").isNull(), F.lit(REJECT_REASONS[2]))
              .when(F.col("_session_known").isNull(), F.lit(REJECT_REASONS[3]))
              .when(F.col("recorded_at").isNull(), F.lit(REJECT_REASONS[4])))
    return flagged.withColumn("reason", reason).drop("_student_known", "_session_known")


def clean_scans(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split classified scans into distinct valid (student, session, time) rows and rejects."""
    kept = (classified.where(F.col("reason").isNull())
            .select("student_id", "session_id", "recorded_at").distinct())
    rejects = classified.where(F.col("reason").isNotNull()).select(
        F.col("raw_student_id").alias("student_id"), F.col("raw_session_id").alias("session_id"),
        "recorded_at", "reason")
    return kept, rejects


def upload_delay(uploads: DataFrame) -> DataFrame:
    """How many days after a scan its batch was uploaded, per session and month of the scan.

    Scans without a readable session, a scan time or an upload time are left
    out. A delay is negative where the upload is stamped before the scan.
    """
    day = 86_400_000_000
    timed = uploads.select(parse_int_key("session_id").alias("session_id"),
                           F.to_date(F.date_trunc("month", "recorded_at")).alias("month"),
                           F.timestamp_diff("MICROSECOND", "recorded_at", "uploaded_at").alias("micros")).dropna()
    medians = group_medians(timed, ["session_id", "month"], "micros", "middle")
    totals = timed.groupBy("session_id", "month").agg(
        F.count(F.lit(1)).alias("scans"), F.avg(F.col("micros") / day).alias("average_days"), F.max("micros").alias("longest"))
    return totals.join(medians, ["session_id", "month"]).select(
        "session_id", "month", "scans", "average_days", (F.col("middle") / day).alias("median_days"),
        (F.col("longest") / day).alias("longest_days"))
