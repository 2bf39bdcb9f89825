"""Table storage: versioned table sets, append-merged tables and plain overwrites.

A *table set* (the subscription star) is replaced as a whole. Each load writes
its tables under a new version folder and, only after every table is written,
appends the version's name to a commit log. Readers take the newest committed
version, so a load that fails part-way leaves the previous tables in force.
Spark commits each write as one job, and the commit log is append-only, so no
file that a reader may be using is ever overwritten.

An *append-merged* table (an edge table) only grows: a load appends the rows
the table lacks. Rerunning it, or rerunning after a failed attempt, adds
nothing more, because a failed Spark write job leaves no committed files.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortstar.operators.spreading import tasks_for
from cohortstar.session import materialize

BUCKET = "_bucket"
MERGE_BUCKETS = 64


def read_parquet_or_none(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None where nothing is stored yet; any other failure is raised."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class TableSet:
    """A named group of tables replaced together, stored under ``root``.

    The commit log records, per committed version, whether it replaced the
    whole set or appended rows to it. A table in force is the union of its
    folder in the newest replacing version and in every appending version
    committed after it, so an append writes only its new rows.
    """

    LOG_SCHEMA = "version string, kind string, committed_at timestamp"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def versions_in_force(self) -> list[str]:
        """Committed versions that make up the current tables, oldest first."""
        log = read_parquet_or_none(self.spark, self._log, self.LOG_SCHEMA)
        if log is None:
            return []
        # One row per committed load: a handful of rows, brought to the driver, in commit order.
        rows = [(r["committed_at"], r["version"], r["kind"])
                for r in log.select("committed_at", "version", "kind").collect()]
        rows.sort(key=lambda r: (r[0], r[1]))
        start = max((i for i, (_, _, kind) in enumerate(rows) if kind == "replace"), default=None)
        return [] if start is None else [v for _, v, _ in rows[start:]]

    def current_version(self) -> str | None:
        versions = self.versions_in_force()
        return versions[-1] if versions else None

    def table_paths(self, name: str) -> list[str]:
        versions = self.versions_in_force()
        if not versions:
            raise FileNotFoundError(f"no committed tables under {self.root}")
        return [f"{self.root}/{v}/{name}" for v in versions]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*self.table_paths(name))

    def _write(self, tables: Mapping[str, DataFrame], kind: str) -> str:
        # Sortable by creation time down to the nanosecond, unique across writers.
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self.root}/{version}/{name}")
        commit = self.spark.range(1).select(F.lit(version).alias("version"), F.lit(kind).alias("kind"),
                                            F.current_timestamp().alias("committed_at"))
        commit.coalesce(1).write.mode("append").parquet(self._log)
        return version

    def replace(self, tables: Mapping[str, DataFrame]) -> str:
        """Write every table under a new version, then commit it as the whole set.

        Tables are written in the mapping's order (parents before children).
        """
        return self._write(tables, "replace")

    def append(self, tables: Mapping[str, DataFrame]) -> str:
        """Write new rows of every table under a new version, then commit them as an append."""
        return self._write(tables, "append")


def append_missing(spark: SparkSession, path: str, rows: DataFrame, keys, buckets: int = MERGE_BUCKETS) -> DataFrame:
    """Append to the table at ``path`` the distinct ``rows`` it lacks on ``keys``; return them.

    The table lies in ``buckets`` folders by a hash of its keys. A merge reads the keys of only
    those folders that its rows fall into, so a few rows cost little however large the
    table is. Every merge into a table must use the same number; read it with `read_merged`.
    """
    keys = list(keys)
    fresh = materialize(rows.dropDuplicates(keys).withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")), "merge")
    existing = read_parquet_or_none(spark, path, fresh.select(*keys, BUCKET).schema)
    if existing is None:
        # An empty file gives the table its columns even if no row follows.
        rows.limit(0).write.mode("append").parquet(f"{path}/{BUCKET}=0")
    else:
        touched = [r[0] for r in fresh.select(BUCKET).distinct().collect()]
        fresh = fresh.join(existing.where(F.col(BUCKET).isin(touched)).select(*keys), keys, "left_anti").select(fresh.columns)
        fresh = materialize(fresh, "added")
    # A folder of many rows is written by several tasks.
    tasks = tasks_for(fresh.count() // buckets)
    dealt = fresh.repartition(BUCKET) if tasks == 1 else fresh.repartition(
        buckets * tasks, BUCKET, F.pmod(F.hash(*keys), F.lit(tasks)))
    dealt.write.mode("append").partitionBy(BUCKET).parquet(path)
    return fresh.drop(BUCKET)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The table that `append_missing` keeps at ``path``."""
    return spark.read.parquet(path).drop(BUCKET)


def overwrite(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def row_counts(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet",
               schemas: Mapping[str, str] | None = None, options: Mapping[str, str] | None = None) -> DataFrame:
    """``(table_name, row_count)`` for each stored table, counted by Spark from storage."""
    out = None
    for name, path in paths.items():
        reader = spark.read.format(fmt).options(**(options or {}))
        if schemas and name in schemas:
            reader = reader.schema(schemas[name])
        part = reader.load(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out
