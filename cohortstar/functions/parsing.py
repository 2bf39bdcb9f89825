"""Parsing expressions shared by the subscription and attendance jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a CSV export uses for a missing value; a field whose whole text is
# one of these is read as null (the usual spreadsheet and dataframe spellings).
MISSING_VALUE_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Date layouts accepted in the subscription export, tried in this order per row:
# ISO date, ISO date-time, and US month/day/year without padding.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing_token(c: Column | str, tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> Column:
    """Null when the whole text is a missing-value token, else the text unchanged."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def parse_timestamp(c: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Text to ``timestamp_ntz``, trying each layout per row; unreadable text gives null.

    The whole text must match a layout (no surrounding blanks) and name a real
    calendar date. Texts are read as UTC and placed on the zone-free time line by
    their distance from 1970, so neither the session's nor the machine's zone matters.
    """
    text = F.concat(_col(c), F.lit("Z"))
    instant = F.coalesce(*[F.try_to_timestamp(text, F.lit(f"{layout}X")) for layout in formats])
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_percent(c: Column | str, on_junk: str = "error") -> Column:
    """``'45%'`` to 0.45: null gives 0.0, all trailing ``%`` are dropped, no clamping.

    Bare numbers are read as percentages too. Text that is not a number fails
    the job when ``on_junk='error'`` (the export's rule) or becomes null
    with ``on_junk='null'``.
    """
    c = _col(c)
    digits = F.regexp_replace(c, "%+$", "")
    number = digits.cast("double") if on_junk == "error" else digits.try_cast("double")
    return F.when(c.isNull(), F.lit(0.0)).otherwise(number / F.lit(100.0))


def parse_flag(c: Column | str) -> Column:
    """``true`` in any case gives 1; ``false`` in any case or null gives 0.

    Other text is read as a whole number and fails the job if it is not one,
    so a ``Yes`` is reported rather than silently taken as true.
    """
    c = _col(c)
    low = F.lower(c)
    return (F.when(c.isNull(), F.lit(0))
            .when(low == "true", F.lit(1))
            .when(low == "false", F.lit(0))
            .otherwise(c.cast("int")))


def parse_int_key(c: Column | str) -> Column:
    """Text id to a 64-bit integer, or null.

    Surrounding white space (blanks, tabs, line breaks) is removed; what remains
    must be an optionally signed decimal number with at most one decimal point,
    whose integer part is kept, truncating toward zero (``'3.7'`` gives 3,
    ``'-3.7'`` gives -3). Anything else, or a value outside the 64-bit range,
    gives null.
    """
    c = _col(c)
    # Most ids are plain numbers, which need no pattern.
    plain = c.try_cast("bigint")
    text = F.trim(c, F.lit(" \t\n\r\f\u000b"))
    well_formed = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    whole = F.regexp_extract(text, r"^([+-]?[0-9]*)", 1)
    value = F.when(F.length(F.ltrim(whole, F.lit("+-"))) == 0, F.lit(0).cast("bigint")) \
        .otherwise(whole.try_cast("bigint"))
    return F.when(plain.cast("string") == c, plain).when(well_formed, value)


def date_parts(c: Column | str, prefix: str = "") -> list[Column]:
    """Calendar year, month (1-12) and day of month of a date or timestamp."""
    c = _col(c)
    return [F.year(c).alias(f"{prefix}Year"), F.month(c).alias(f"{prefix}Month"),
            F.dayofmonth(c).alias(f"{prefix}Day")]


def to_month_start(c: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(c)), "MM")


def to_week_start(c: Column | str) -> Column:
    """Monday of the week, as a date."""
    return F.trunc(F.to_date(_col(c)), "week")
