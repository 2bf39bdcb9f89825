"""Parsing expressions on hand-made values, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortstar.functions import (
    null_if_missing_token,
    parse_flag,
    parse_int_key,
    parse_percent,
    parse_timestamp,
    to_month_start,
    to_week_start,
)


def _one_col(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_int_key(spark):
    values = [" 12 ", "12.0", "3.7", "-3.7", "\t1", "x", "", None, "N/A", "#REF!", "s-12", "-1", ".5",
              "5.", "+7", "+", ".", "1.2.3", "99999999999999999999", "9223372036854775807", "1 2"]
    expected = [12, 12, 3, -3, 1, None, None, None, None, None, None, -1, 0,
                5, 7, None, None, None, None, 9223372036854775807, None]
    assert _one_col(spark, values, parse_int_key) == expected


def test_parse_timestamp_formats_and_junk(spark):
    values = ["2024-01-01", "2021-05-25 13:04:05", "1/7/2021", "12/31/2020", "31/31/2020", "0000-00-00",
              "unknown", " 2024-01-01", "2024-02-30", None]
    got = _one_col(spark, values, parse_timestamp)
    assert got == [dt.datetime(2024, 1, 1), dt.datetime(2021, 5, 25, 13, 4, 5), dt.datetime(2021, 1, 7),
                   dt.datetime(2020, 12, 31), None, None, None, None, None, None]


def test_parse_percent(spark):
    got = _one_col(spark, ["45%", "7.5%%", "120%", None, "62.5%", "30"], parse_percent)
    assert got == pytest.approx([0.45, 0.075, 1.2, 0.0, 0.625, 0.3])


def test_parse_percent_rejects_junk(spark):
    with pytest.raises(PySparkException):
        _one_col(spark, ["abc%"], parse_percent)
    assert _one_col(spark, ["abc%"], lambda c: parse_percent(c, on_junk="null")) == [None]


def test_parse_flag(spark):
    assert _one_col(spark, ["True", "FALSE", "true", "false", None, "2"], parse_flag) == [1, 0, 1, 0, 0, 2]
    with pytest.raises(PySparkException):
        _one_col(spark, ["Yes"], parse_flag)


def test_missing_tokens(spark):
    got = _one_col(spark, ["", "NA", "N/A", "null", "NaN", "Na", " NA", "x"], null_if_missing_token)
    assert got == [None, None, None, None, None, "Na", " NA", "x"]


def test_month_and_week_start(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 10, 0),)], "t timestamp_ntz")
    row = df.select(to_month_start("t"), to_week_start("t")).first()
    assert row[0] == dt.date(2024, 3, 1) and row[1] == dt.date(2024, 3, 4)
