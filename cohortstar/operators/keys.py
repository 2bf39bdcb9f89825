"""Gap-free surrogate keys and first-appearance deduplication.

A global ``row_number()`` would move every row into one task. Instead rows are
range-partitioned on the order columns, which samples the rows themselves and so
balances the tasks, and stored in that order with their place in the partition.
The rows of the partitions before it, one number per partition, complete a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortstar.session import materialize


def assign_surrogate_key(df: DataFrame, key: str, order: Sequence[str | Column]) -> DataFrame:
    """Add ``key`` numbering the rows 1..n without gaps in ``order``, which must be a total order.

    ``df`` is computed once and stored, since range partitioning reads its input twice;
    the result does not depend on how it is partitioned.
    """
    placed = materialize(materialize(df, "unnumbered").repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_place", F.monotonically_increasing_id()), "numbered")
    # The upper bits of a place name the partition, the lower 33 count its rows from 0.
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(key, number.cast("bigint")).drop("_part", "_place", "_before"))


def distinct_first_seen(df: DataFrame, cols: Sequence[str], order: str = "_row",
                        first: str = "_first") -> DataFrame:
    """Distinct tuples of ``cols`` (nulls equal) with the smallest ``order`` of each.

    Partial aggregation collapses repeated tuples before the shuffle, so a tuple
    holding a large share of the rows costs no more than any other.
    """
    return df.groupBy(*cols).agg(F.min(order).alias(first))


def union_distinct_values(df: DataFrame, cols: Sequence[str], value: str = "value",
                          order: str = "_row") -> DataFrame:
    """Stack ``cols`` in that order, drop nulls, keep each value's first position.

    Returns ``value``, ``_role`` (index of the first column it appeared in) and
    ``_first`` (its ``order`` value within that column).
    """
    stacked = df.select(
        F.col(order),
        F.explode(F.array(*[F.struct(F.lit(i).alias("role"), F.col(c).alias("v"))
                            for i, c in enumerate(cols)])).alias("_s"))
    firsts = (stacked.where(F.col("_s.v").isNotNull())
              .groupBy(F.col("_s.v").alias(value))
              .agg(F.min(F.struct(F.col("_s.role").alias("role"), F.col(order).alias("pos"))).alias("_m")))
    return firsts.select(value, F.col("_m.role").alias("_role"), F.col("_m.pos").alias("_first"))
