"""Scalar functions on rows built in the test, including odd and invalid values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapeline.functions import numbers, times


def test_trade_time_parsing_forms(spark):
    rows = [
        ("2024-01-01 13:52:34.5+09:00", dt.datetime(2024, 1, 1, 4, 52, 34, 500000)),
        ("2024-01-01T13:52:34Z", dt.datetime(2024, 1, 1, 13, 52, 34)),
        ("2024-01-01 13:52:34.123456", dt.datetime(2024, 1, 1, 13, 52, 34, 123456)),
        ("2024-03-10 08:00:00-04:00", dt.datetime(2024, 3, 10, 12, 0, 0)),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = df.select(F.unix_micros(times.parse_utc_instant_or_fail("s")).alias("us")).collect()
    epoch = dt.datetime(1970, 1, 1)
    want = [None if r[1] is None else int((r[1] - epoch).total_seconds() * 1_000_000) for r in rows]
    assert [r["us"] for r in got] == want


def test_unparseable_trade_time_fails(spark):
    df = spark.createDataFrame([("01/15/2024 10:00",)], "s string")
    with pytest.raises(Exception, match="cannot parse"):
        df.select(times.parse_utc_instant_or_fail("s")).collect()


def test_calendar_time_forms(spark):
    df = spark.createDataFrame(
        [("2024-01-03",), ("2024-01-03 10:30",), ("2024-01-03T10:30:00Z",), ("10:30",), ("junk",)], "s string"
    )
    got = [r[0] for r in df.select(F.unix_micros(times.parse_flexible_utc_instant("s"))).collect()]
    base = int((dt.datetime(2024, 1, 3) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    assert got == [base, base + 37_800_000_000, base + 37_800_000_000, None, None]


def test_utc_parts_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-12-29T23:30:00Z",)], "s string").select(
        times.parse_utc_instant_or_fail("s").alias("t")
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = df.select(
            times.utc_hour("t"), times.utc_weekday("t"), times.iso_week("t"), times.day_name("t")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(r) == (23, 6, 52, "Sunday")


def test_safe_double(spark):
    texts = ["0.3", " 0.25 ", "3.2%", "250K", "", None, "NaN", "-1e3", "1d", "\t2.5\t"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(numbers.safe_double("s")).collect()]
    assert got == [0.3, 0.25, None, None, None, None, None, -1000.0, None, 2.5]
