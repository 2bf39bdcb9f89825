"""Column expressions: parsing of dates, percents, flags and text ids.

Each function takes and returns a ``Column`` built only from Spark's built-in
functions, so they run inside whole-stage code generation with no Python UDF.
"""

from cohortstar.functions.parsing import (
    DATE_FORMATS,
    MISSING_VALUE_TOKENS,
    date_parts,
    null_if_missing_token,
    parse_flag,
    parse_int_key,
    parse_percent,
    parse_timestamp,
    to_month_start,
    to_week_start,
)

__all__ = [
    "DATE_FORMATS",
    "MISSING_VALUE_TOKENS",
    "date_parts",
    "null_if_missing_token",
    "parse_flag",
    "parse_int_key",
    "parse_percent",
    "parse_timestamp",
    "to_month_start",
    "to_week_start",
]
