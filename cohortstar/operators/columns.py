"""Checks of a table's columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, cols: Sequence[str], table: str = "input") -> DataFrame:
    """Return ``df``, or raise ``ValueError`` with what ``table`` lacks and what it has.

    Names must match to the letter, whatever the session's resolution setting.
    """
    if absent := sorted({*cols}.difference(df.columns)):
        raise ValueError(f"{table} has no {', '.join(absent)}; its columns are {', '.join(df.columns)}")
    return df


def column_report(df: DataFrame, expected: Sequence[str], required: Iterable[str]) -> DataFrame:
    """One row per expected column: its name, whether ``df`` has it, whether it is required."""
    present = set(df.columns)
    required = set(required)
    rows = [(c, c in present, c in required) for c in expected]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, present boolean, required boolean")
