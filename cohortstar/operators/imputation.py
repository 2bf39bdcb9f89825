"""Global fill values and null imputation.

All fill values of a table are computed in one aggregate. Spark's exact
``median`` and ``mode`` keep a value -> count map per partial aggregate, so
their memory grows with the number of distinct values, not with rows, and
partial aggregation merges them before the single final task. That suits the
columns imputed here (genders, industries, day-level dates, years of
experience); a column with billions of distinct values would need a histogram
pass instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def median_expr(c: Column | str) -> Column:
    """Exact median of a numeric column, the mean of the two middle values for an even count."""
    return F.median(c)


def mode_expr(c: Column | str) -> Column:
    """Most frequent non-null value; the lowest value wins ties (code-point order for text)."""
    return F.mode(c, deterministic=True)


def median_timestamp_expr(c: Column | str) -> Column:
    """Exact median instant of a ``timestamp_ntz`` column (midpoint for an even count).

    Instants are taken as microseconds since 1970, exact in a double within
    about 285 years of it, and the median is converted back.
    """
    c = F.col(c) if isinstance(c, str) else c
    micros = F.timestamp_diff("MICROSECOND", _epoch(), c)
    med = F.median(micros)
    return F.when(med.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.timestamp_add("MICROSECOND", F.round(med).cast("bigint"), _epoch()))


def fill_values(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """One row holding every fill value, computed in a single aggregate over ``df``."""
    return df.agg(*[e.alias(name) for name, e in exprs.items()])


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls of each named column with its fill value (a literal or ``None``).

    Instants travel as text, which no time zone can shift.
    """
    plain = {c: v.isoformat(sep=" ") if isinstance(v, datetime) else v for c, v in values.items()}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in plain.items() if v is not None})


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's exact median; an all-null column stays null."""
    row = fill_values(df, {c: median_expr(c) for c in cols}).first()
    return fill_nulls(df, {c: row[c] for c in cols})


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the most frequent value, the lowest on ties."""
    row = fill_values(df, {c: mode_expr(c) for c in cols}).first()
    return fill_nulls(df, {c: row[c] for c in cols})
