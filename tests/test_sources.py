"""CSV reading and writing, encoding fallback and versioned table sets, through files in a scratch folder.

The names in the files are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from cohortstar.sources.store import TableSet, append_missing, read_merged


def _write(path, text, encoding):
    with open(path, "wb") as f:
        f.write(text.encode(encoding))
    return path


def test_table_set_replace_append_and_failed_load(spark, scratch):
    root = os.path.join(scratch, "star")
    store = TableSet(spark, root)
    one = spark.range(3).withColumn("v", F.lit("a"))
    store.replace({"t": one})
    store.append({"t": spark.range(3, 5).withColumn("v", F.lit("b"))})
    assert store.read("t").count() == 5

    # The second table fails while it is written, after the first was stored.
    broken = spark.range(2).select(F.raise_error(F.lit("stopped part-way")).alias("v"))
    with pytest.raises(Exception, match="stopped part-way"):
        store.replace({"t": spark.range(2).withColumn("v", F.lit("c")), "u": broken})
    assert store.read("t").count() == 5
    store.replace({"t": spark.range(1).withColumn("v", F.lit("d"))})
    assert [r.v for r in store.read("t").collect()] == ["d"]


def test_append_missing_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "edges")
    rows = spark.createDataFrame([(1, 2), (1, 2), (3, 4)], "src bigint, dst bigint")
    append_missing(spark, path, rows, ("src", "dst"))
    append_missing(spark, path, rows, ("src", "dst"))
    assert sorted(map(tuple, read_merged(spark, path).collect())) == [(1, 2), (3, 4)]


def test_small_merges_leave_other_folders_alone(spark, scratch):
    path = os.path.join(scratch, "edges")
    one = spark.createDataFrame([(7, 7)], "src bigint, dst bigint")
    append_missing(spark, path, one, ("src", "dst"))
    own = {f for f in os.listdir(path) if f.startswith("_bucket=")} - {"_bucket=0"}
    append_missing(spark, path, spark.range(500).select(F.col("id").alias("src"), F.col("id").alias("dst")), ("src", "dst"))
    folders = {f for f in os.listdir(path) if f.startswith("_bucket=")}
    assert len(folders) > 50
    for folder in folders - own:
        # Made-up damage: a merge that looked into these folders would fail.
        _write(os.path.join(path, folder, "part-damaged.parquet"), "no table", "utf-8")
    assert append_missing(spark, path, one, ("src", "dst")).count() == 0


def test_table_set_keeps_commit_order_within_a_second(spark, scratch):
    store = TableSet(spark, os.path.join(scratch, "fast"))
    store.replace({"t": spark.range(2)})
    for _ in range(3):
        store.append({"t": spark.range(1)})
    assert store.read("t").count() == 5
    store.replace({"t": spark.range(1)})
    assert store.read("t").count() == 1
