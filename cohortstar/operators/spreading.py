"""Rows dealt to as many tasks as they need.

Removing repeats keeps every different row of a task in memory. A task that reads a
compressed file, or a shuffle block that adaptive execution joined from small ones, may
hold tens of millions of short rows; dealing them out by number bounds that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(rows: int) -> int:
    """How many tasks ``rows`` rows need, at least one."""
    return max(1, -(-rows // ROWS_PER_TASK))


def spread(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, with equal ``keys`` in one task and few rows in each; one task's worth stays as it is.

    Grouping by these keys, alone or with others, then moves no row again.
    """
    tasks = tasks_for(rows)
    return df if tasks == 1 else df.repartition(tasks, *keys)
