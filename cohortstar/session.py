"""Session settings and the shared work folder.

Jobs that materialise intermediates or write tables need a folder every executor
can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``;
the helpers here read it from the session and only pick a fresh scratch folder
when the session runs in local mode and nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this package expects; AQE re-plans joins and coalesces
# shuffle partitions at run time, and a UTC session zone keeps timestamp
# parsing independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortstar",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or return a session configured with ``RECOMMENDED_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a
    machine-local temporary folder would be invisible to other executors, so
    outside local mode a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # Spark appends a random child folder to the configured root.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="run-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, e.g. for job outputs and stream state."""
    return "/".join([ensure_checkpoint_dir(spark), "cohortstar", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A path under the shared work folder that no earlier run has used."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table in the shared work folder.

    The plan runs once, and the result is read back from shared storage: a lost
    executor costs a re-read instead of recomputing the whole upstream plan, and
    the optimizer sees the table's real size when it plans later joins.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
