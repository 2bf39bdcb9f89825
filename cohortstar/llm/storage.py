"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstar.session import fresh_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a zstd-compressed table and read it back.

    This cuts lineage in storage that every executor can reach, so a lost
    executor costs a re-read and a plan that uses the table twice computes it once.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame) -> DataFrame:
    """``key, row``: every row of ``docs`` as a struct under a whole number that no other row has.

    The key is ``doc_id`` where that tells rows apart. If it is null or repeated
    anywhere, rows are numbered instead and stored, so that the numbers hold.
    """
    row = F.struct(*docs.columns).alias("row")
    unclear = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if unclear.isEmpty():
        return docs.select(F.col("doc_id").alias("key"), row)
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), row), "numbered")
