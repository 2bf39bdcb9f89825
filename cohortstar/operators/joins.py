"""Dimension lookups as plain equi-joins.

Spark broadcasts a dimension whose size in bytes is known to be small and
shuffles a larger one; adaptive execution then splits the partitions of hot keys.
The input of a lookup is therefore used once, however large the dimension is, and
a chain of lookups grows by one join each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(left: DataFrame, right: DataFrame, on: Sequence[str] | Mapping[str, str],
           take: Mapping[str, str] | Sequence[str], how: str = "left", null_safe: bool = True) -> DataFrame:
    """Equi-join ``left`` to ``right`` on key columns and add ``take`` columns of ``right``.

    ``on`` names the key columns (the same in both) or maps left to right names.
    ``take`` lists right columns to add, or maps output name to right column.
    With ``null_safe`` a null key matches a null key. Several matches give
    several rows, as a relational join does.
    """
    pairs = on if isinstance(on, Mapping) else {k: k for k in on}
    added = take if isinstance(take, Mapping) else {c: c for c in take}
    keys = {f"_rk{i}": key for i, key in enumerate(pairs.values())}
    slim = right.select(*[F.col(c).alias(k) for k, c in keys.items()],
                        *[F.col(c).alias(f"_rv_{out}") for out, c in added.items()])
    matches = [left[c].eqNullSafe(slim[k]) if null_safe else left[c] == slim[k] for c, k in zip(pairs, keys)]
    joined = left.join(slim, reduce(lambda a, b: a & b, matches), how).drop(*keys)
    return joined.withColumnsRenamed({f"_rv_{out}": out for out in added})


def join_dimension(fact: DataFrame, dim: DataFrame, key: str,
                   rename: Mapping[str, str] | None = None) -> DataFrame:
    """Left join on a surrogate key, adding the dimension's other columns, renamed per role.

    ``rename`` maps dimension column to output name and may include the key
    itself, in which case the fact's key column is expected under the new name.
    """
    rename = dict(rename or {})
    take = {rename.get(c, c): c for c in dim.columns if c != key}
    return lookup(fact, dim, {rename.get(key, key): key}, take, how="left", null_safe=False)


def match_endpoints(edges: DataFrame, src_nodes: DataFrame, dst_nodes: DataFrame,
                    src: str = "src", dst: str = "dst", src_key: str | None = None,
                    dst_key: str | None = None) -> DataFrame:
    """Keep edges whose two endpoints exist: two semi-joins on ordinary equality.

    Deduplicate ``edges`` first, so that a node repeated across many raw records
    reaches the joins once per edge.
    """
    kept = lookup(edges, src_nodes, {src: src_key or src}, [], how="left_semi", null_safe=False)
    return lookup(kept, dst_nodes, {dst: dst_key or dst}, [], how="left_semi", null_safe=False)
