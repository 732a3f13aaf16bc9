"""Strict text parsing of archive values."""

import datetime

from pyspark.sql import functions as F

from emberlens.functions.parsing import (
    date_duration, discovery_day, doy_duration, hhmm_minutes, julian_to_date, num, to_float, to_int,
)


def _values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dirty_numbers_truncate_toward_zero(spark):
    assert _values(spark, ["9.0", "0.25", "9.9", "-1.7", "063", " 63 ", "+4", ".5"], to_int) == [9, 0, 9, -1, 63, 63, 4, 0]


def test_text_that_is_not_a_plain_decimal_is_null(spark):
    bad = ["Butte", "", "1e3", "NaN", "3000000000", "12D", "5f", None, "-", ".", "1.2.3", "Infinity"]
    assert _values(spark, bad, to_int) == [None] * len(bad)
    assert _values(spark, ["1e3", "NaN", "12D", " ", "0x10"], num) == [None] * 5


def test_num_and_float(spark):
    assert _values(spark, ["1520.3", " -0.5 ", "7"], num) == [1520.3, -0.5, 7.0]
    floats = _values(spark, ["45.9649", "abc"], to_float)
    assert abs(floats[0] - 45.9649) < 1e-5 and floats[1] is None


def test_julian_day_to_date(spark):
    got = _values(spark, ["2453403.5", "2440587.5", "x"], julian_to_date)
    assert got == [datetime.date(2005, 2, 2), datetime.date(1970, 1, 1), None]


def test_hhmm_minutes(spark):
    got = _values(spark, ["0845", "845", "2359", "2400", "0860", "12", "12345", None, " 1200 "], hhmm_minutes)
    assert got == [525, 525, 1439, None, None, None, None, None, 720]


def test_day_of_year_durations_ignore_the_year(spark):
    df = spark.createDataFrame([("33", "33"), ("100", "104"), ("365", "2"), ("10", None)], "d string, c string")
    got = [r[0] for r in df.select(doy_duration("c", "d")).collect()]
    assert got == [1, 5, -362, None]


def test_calendar_duration_across_new_year(spark):
    df = spark.createDataFrame([("2453735.5", "2453737.5")], "d string, c string")
    assert df.select(date_duration("c", "d")).first()[0] == 3.0


def test_discovery_day_rejects_days_outside_the_year(spark):
    df = spark.createDataFrame([("2004", "366"), ("2005", "366"), ("2005", "0"), ("2005", "32")], "y string, d string")
    got = [r[0] for r in df.select(discovery_day("y", "d")).collect()]
    assert got == [datetime.date(2004, 12, 31), None, None, datetime.date(2005, 2, 1)]
