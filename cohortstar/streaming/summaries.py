"""Streams that keep a stored state up to date: connected groups and most frequent names.

Every batch reads the state that the batch before it stored, adds its own scans and writes
the result into a folder named after the batch. A batch that is replayed after a restart starts
from the same earlier state and replaces its own folder, so no scan is lost or counted
twice. Earlier folders stay until the operator's retention policy removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortstar.functions import parse_int_key
from cohortstar.operators.joins import lookup
from cohortstar.plans.graph import attendance_components
from cohortstar.session import materialize
from cohortstar.sources.store import read_parquet_or_none
from cohortstar.streaming.attendance_streams import FILES_PER_BATCH, scan_stream, valid_pairs

# A summary of 2^19 slots, three quarters of them in use, errs by at most 3.5 / 2^19 of all scans: one in 150,000.
TRACKED_NAMES = 3 * 2**17
GROUPS = "label string, id bigint, component_id bigint"


def state_before(spark: SparkSession, path: str, batch_id: int | None = None, schema: str | StructType | None = None) -> DataFrame | None:
    """The state stored by the latest batch before ``batch_id``, or by the latest of all; None if there is none."""
    states = read_parquet_or_none(spark, path, schema and f"{schema}, batch bigint")
    if states is None:
        return None
    earlier = states if batch_id is None else states.where(F.col("batch") < batch_id)
    last = earlier.agg(F.max("batch")).first()[0]
    return None if last is None else states.where(F.col("batch") == last).drop("batch")


def _run(stream: DataFrame, update: Callable[[DataFrame, int], DataFrame | None], path: str, checkpoint: str) -> None:
    """Work off the stream; ``update`` returns the state after a batch, or None if it stays the same."""
    def step(batch: DataFrame, batch_id: int) -> None:
        state = update(batch, batch_id)
        if state is not None:
            state.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def joined_groups(groups: DataFrame | None, pairs: DataFrame) -> DataFrame | None:
    """Connected groups (``label, id, component_id``) after new ``src, dst`` pairs; None if the pairs change nothing.

    Each endpoint first stands for the group it is in, so that only the graph between groups
    and new vertices is searched, however large the groups are.
    """
    if groups is None:
        return None if pairs.isEmpty() else attendance_components(pairs)
    own = {label: groups.where(F.col("label") == label).select(F.col("id").alias(f"_{label}"), F.col("component_id").alias(f"in_{label}"))
           for label in ("Student", "Session")}
    met = pairs.join(own["Student"], F.col("src") == F.col("_Student"), "left").join(own["Session"], F.col("dst") == F.col("_Session"), "left")
    new = materialize(met.where("in_Student is null or in_Session is null or in_Student != in_Session").select(
        "src", "dst", "in_Student", "in_Session"), "new_pairs")
    if new.isEmpty():
        return None
    # A known session is tied to its group, a known student is replaced by it.
    ties = new.select(F.coalesce("in_Student", "src").alias("src"), "dst").unionByName(
        new.where("in_Session is not null").select(F.col("in_Session").alias("src"), "dst"))
    merged = materialize(attendance_components(ties), "merged_groups")
    roots = merged.where("label = 'Student'").select(F.col("id").alias("_old"), F.col("component_id").alias("_root"))
    kept = groups.join(roots, F.col("component_id") == F.col("_old"), "left").select("label", "id", F.coalesce("_root", "component_id").alias("component_id"))
    students = new.where("in_Student is null").select("src").distinct().join(roots, F.col("src") == F.col("_old")).select(
        F.lit("Student").alias("label"), F.col("src").alias("id"), F.col("_root").alias("component_id"))
    sessions = merged.where("label = 'Session'").join(new.where("in_Session is null").select(F.col("dst").alias("id")).distinct(), "id").select(
        "label", "id", "component_id")
    return kept.unionByName(students).unionByName(sessions)


def run_attendance_components(spark: SparkSession, source_dir: str, roster: DataFrame, sessions: DataFrame, path: str, checkpoint: str,
                              glob: str = "*.parquet", max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Connected groups of students and sessions over all scans read so far, stored after every batch that changes them."""
    def update(batch: DataFrame, batch_id: int) -> DataFrame | None:
        pairs = materialize(valid_pairs(batch, roster, sessions), "pairs")
        return joined_groups(state_before(spark, path, batch_id, GROUPS), pairs)

    _run(scan_stream(spark, source_dir, glob, max_files_per_trigger), update, path, checkpoint)
    groups = state_before(spark, path, schema=GROUPS)
    return spark.createDataFrame([], GROUPS) if groups is None else groups


def run_top_students(spark: SparkSession, source_dir: str, roster: DataFrame, path: str, checkpoint: str, k: int = 3,
                     glob: str = "*.parquet", max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """``name, session_count``: the ``k`` names with the most scans of registered students, estimated from a summary of bounded size.

    The summary keeps the counts of up to TRACKED_NAMES frequent names. Each count errs by at
    most one in 150,000 of all scans, and is exact until that many names have occurred.
    """
    names = roster.select("student_id", F.struct("name").alias("who"))

    def update(batch: DataFrame, batch_id: int) -> DataFrame | None:
        scans = batch.select(parse_int_key("student_id").alias("student_id")).where("student_id is not null")
        counted = lookup(scans, names, ["student_id"], ["who"], how="inner", null_safe=False)
        # Text with a leading mark, since the summary takes no nulls.
        text = F.coalesce(F.concat(F.lit("="), "who.name"), F.lit(""))
        summary = counted.select(text.alias("name")).agg(F.expr(f"approx_top_k_accumulate(name, {TRACKED_NAMES})").alias("summary"))
        before = state_before(spark, path, batch_id)
        return summary if before is None else before.unionByName(summary).agg(F.expr(f"approx_top_k_combine(summary, {TRACKED_NAMES})").alias("summary"))

    _run(scan_stream(spark, source_dir, glob, max_files_per_trigger), update, path, checkpoint)
    summary = state_before(spark, path)
    if summary is None:
        return spark.createDataFrame([], "name string, session_count bigint")
    listed = summary.select(F.explode(F.expr(f"approx_top_k_estimate(summary, {k})")).alias("one"))
    return listed.select(F.when(F.col("one.item") != "", F.substring("one.item", 2, 1 << 30)).alias("name"),
                         F.col("one.count").cast("bigint").alias("session_count"))
