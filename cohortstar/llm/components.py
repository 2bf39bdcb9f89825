"""Connected components of large, sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstar.llm.storage import stored


def _star(edges: DataFrame, upper: bool) -> DataFrame:
    """Hang a vertex's larger (``upper``) or smaller neighbours on the smallest of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
    moved = both.where(F.col("b") > F.col("a") if upper else F.col("b") < F.col("a")).join(low, "a")
    out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not upper:
        out = out.unionByName(low.select("a", F.col("low").alias("b")))
    return stored(out.where("a != b").distinct(), "stars")


def components(edges: DataFrame) -> DataFrame:
    """``id, root`` for every vertex of the undirected edges ``a, b``; the root is the smallest vertex.

    Alternating large-star and small-star steps keep connectivity and end in one
    star per component after a number of rounds that grows with the logarithm of
    its size. Each round is stored, so a lost executor never repeats the loop.
    An empty graph gives an empty result.
    """
    edges = stored(edges.where("a != b").select("a", "b").distinct(), "edges")
    seen = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        edges = _star(_star(edges, upper=True), upper=False)
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(roots.withColumn("root", F.col("id")))
