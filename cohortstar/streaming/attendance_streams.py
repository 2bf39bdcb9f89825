"""Structured Streaming jobs over attendance scans arriving as files.

Scans land as Parquet files in a folder; each job reads them with a declared
schema and keeps its result table current per micro-batch. Scan time never
filters anything (no watermark), so scans uploaded weeks late still count.
Progress lives in a checkpoint folder, so a restarted query neither loses nor
repeats a file:

* aggregations keep their running values in the state store and, per batch,
  write only the keys that batch changed into a folder named after the batch
  (replaced if the batch is replayed); a key's current value is the one from
  its latest batch, so a batch costs its own changes, not the whole table;
* the edge table takes from each batch the pairs it lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortstar.functions import parse_int_key
from cohortstar.plans.graph import edges_attended
from cohortstar.sources.store import append_missing, read_merged
from cohortstar.sources.tables import ATTENDANCE_LOG_SCHEMA

# HyperLogLog sketch size: 2^14 buckets, about 0.8% standard error.
HLL_LG_CONFIG_K = 14
# A backlog is worked off in batches of so many files.
FILES_PER_BATCH = 1000


def scan_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Attendance scans arriving in ``source_dir``, oldest file first.

    ``glob`` matches Parquet files, or folders of part files as a large export writes them.
    """
    return (spark.readStream.schema(ATTENDANCE_LOG_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{source_dir.rstrip('/')}/{glob}"))


def _parsed(scans: DataFrame) -> DataFrame:
    return scans.select(parse_int_key("student_id").alias("student_id"),
                        parse_int_key("session_id").alias("session_id"), "recorded_at")


def daily_checkins(scans: DataFrame) -> DataFrame:
    """Scans per (calendar day, session id); scans without time or session are ignored."""
    parsed = _parsed(scans).where(F.col("recorded_at").isNotNull() & F.col("session_id").isNotNull())
    return parsed.groupBy(F.to_date("recorded_at").alias("day"), "session_id").agg(
        F.count(F.lit(1)).alias("scans"))


def daily_learner_sketches(scans: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """A mergeable HyperLogLog sketch of student ids per calendar day."""
    parsed = _parsed(scans).where(F.col("recorded_at").isNotNull() & F.col("student_id").isNotNull())
    return parsed.groupBy(F.to_date("recorded_at").alias("day")).agg(
        F.hll_sketch_agg("student_id", lg_config_k).alias("sketch"))


def estimate_daily_learners(sketches: DataFrame) -> DataFrame:
    """Distinct-student estimate per day from stored sketches."""
    return sketches.select("day", F.hll_sketch_estimate("sketch").cast("double").alias("approx_students"))


def _run_updates(agg: DataFrame, out_path: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        # The folder name carries the batch id; readers see it as a "batch" column.
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    query = (agg.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_values(spark: SparkSession, out_path: str, keys, values) -> DataFrame:
    """Each key's values from the latest batch that changed it."""
    updates = spark.read.parquet(out_path)
    latest = F.max_by(F.struct(*values), F.col("batch")).alias("_v")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_daily_checkins(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                       glob: str = "*.parquet", max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Consume every scan file now available, then return the current check-in table."""
    scans = scan_stream(spark, source_dir, glob, max_files_per_trigger)
    _run_updates(daily_checkins(scans), out_path, checkpoint)
    return latest_values(spark, out_path, ["day", "session_id"], ["scans"])


def run_daily_learners(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                       glob: str = "*.parquet", max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Consume every scan file now available; return the per-day distinct-student estimates."""
    scans = scan_stream(spark, source_dir, glob, max_files_per_trigger)
    _run_updates(daily_learner_sketches(scans), out_path, checkpoint)
    return estimate_daily_learners(latest_values(spark, out_path, ["day"], ["sketch"]))


def valid_pairs(batch: DataFrame, roster: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct (student, session) pairs of a batch whose ids parse and whose endpoints exist."""
    return edges_attended(_parsed(batch), roster, sessions)


def run_attended_edges(spark: SparkSession, source_dir: str, roster: DataFrame, sessions: DataFrame,
                       edge_path: str, checkpoint: str, glob: str = "*.parquet",
                       max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Merge each batch's ATTENDED edges into the stored edge table; return the table.

    Only pairs the table lacks are appended, whoever stored the others, so edges
    of a batch load stay and a replayed batch adds nothing.
    """
    def merge(batch: DataFrame, _: int) -> None:
        append_missing(batch.sparkSession, edge_path, valid_pairs(batch, roster, sessions), ("src", "dst"))

    query = (scan_stream(spark, source_dir, glob, max_files_per_trigger).writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_merged(spark, edge_path).select("src", "dst")
