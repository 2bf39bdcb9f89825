"""Exact medians of large groups by distributed selection.

Spark's own ``median`` merges all distinct values of a group in one task. Here a
large group's values are counted in a few thousand ranges, the range that holds the
middle value is kept and counted again in finer ranges, until one value is left. A
task therefore sees counts only, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortstar.session import materialize

RANGES = 4096
LARGE_GROUP = 100_000


def group_medians(df: DataFrame, keys: Sequence[str], value: str, out: str, large: int = LARGE_GROUP) -> DataFrame:
    """``keys, out``: the exact median of a whole-number column per group, null values left out.

    Groups of up to ``large`` rows use Spark's median, larger ones the selection; both
    give the mean of the two middle values for an even count. Null keys form groups of their
    own, and groups without a value have no row. Values lie within 2**61 of zero.
    """
    rows = materialize(df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("bigint").alias("_v")), "values")
    sizes = materialize(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_low"), F.max("_v").alias("_high")), "groups")
    big = sizes.where(F.col("_n") > large)
    if big.isEmpty():
        return rows.groupBy(*keys).agg(F.median("_v").alias(out))
    small = _of_groups(rows, sizes.where(F.col("_n") <= large).select(*keys), keys).groupBy(*keys).agg(F.median("_v").alias(out))
    return small.unionByName(_selected(rows, big, keys, out))


def _of_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the listed groups, with the groups' other columns; null keys match."""
    renamed = groups.withColumnsRenamed({k: f"_k{i}" for i, k in enumerate(keys)})
    same = reduce(Column.__and__, [rows[k].eqNullSafe(renamed[f"_k{i}"]) for i, k in enumerate(keys)])
    return rows.join(renamed, same).drop(*(f"_k{i}" for i in range(len(keys))))


def _selected(rows: DataFrame, groups: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Medians of the groups (``keys, _n, _low, _high``) by narrowing the range of the lower middle value."""
    found = groups.withColumn("_rank", F.expr("(_n - 1) div 2"))
    while not found.where("_low < _high").isEmpty():
        place = F.expr(f"(_v - _low) div ((_high - _low) div {RANGES} + 1)")
        counts = (_of_groups(rows, found, keys).where("_v between _low and _high")
                  .groupBy(*keys, "_n", "_rank", place.alias("_bin"))
                  .agg(F.count(F.lit(1)).alias("_in"), F.min("_v").alias("_low"), F.max("_v").alias("_high")))
        upto = F.sum("_in").over(Window.partitionBy(*keys).orderBy("_bin"))
        found = materialize(counts.withColumn("_upto", upto).where("_rank < _upto and _rank >= _upto - _in").select(
            *keys, "_n", (F.col("_rank") - F.col("_upto") + F.col("_in")).alias("_rank"), "_low", "_high"), "ranges")
    # For an even count, the upper middle value is the same one or the next larger one.
    middle = _of_groups(rows, found.select(*keys, "_n", F.col("_low").alias("_middle")), keys).groupBy(*keys, "_n", "_middle").agg(
        F.count_if(F.col("_v") <= F.col("_middle")).alias("_upto"), F.min(F.when(F.col("_v") > F.col("_middle"), F.col("_v"))).alias("_next"))
    upper = F.when(F.col("_upto") > F.expr("_n div 2"), F.col("_middle")).otherwise(F.col("_next"))
    return middle.select(*keys, ((F.col("_middle") + upper) / 2).alias(out))
