"""Billing periods, UTC dates and instant text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens.functions.periods import (
    iso_utc_text,
    ms_to_utc_date,
    parse_instant,
    period_bounds_ms,
    period_of_instant,
)

# Instant text, expected start_ms, expected end_ms.
CASES = [
    ("2024-01-21T23:59:59.999Z", 1703203200000, 1705881600000),
    ("2024-01-22T00:00:00Z", 1705881600000, 1708560000000),
    ("2023-12-22T00:00:00Z", 1703203200000, 1705881600000),
    ("2024-02-29T12:00:00Z", 1708560000000, 1711065600000),
    ("2023-03-01T00:00:00Z", 1677024000000, 1679443200000),
    ("2024-01-22T00:30:00+01:00", 1703203200000, 1705881600000),
    ("2024-01-21T17:00:00-08:00", 1705881600000, 1708560000000),
]


@pytest.mark.parametrize("tz", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_period_bounds_do_not_depend_on_session_zone(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(c[0],) for c in CASES], "t string").select(F.col("t").cast("timestamp").alias("ts"))
        s, e = period_bounds_ms("ts")
        got = [tuple(r) for r in df.select(s, e).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(c[1], c[2]) for c in CASES]


def test_python_period_matches_spark():
    for text, start, end in CASES:
        s, e = period_of_instant(dt.datetime.fromisoformat(text.replace("Z", "+00:00")))
        assert (int(s.timestamp() * 1000), int(e.timestamp() * 1000)) == (start, end)


def test_periods_tile_without_gaps(spark):
    days = spark.range(0, 800).select(F.expr("timestamp_seconds(1672531200 + id * 86400 + 3600)").alias("ts"))
    s, e = period_bounds_ms("ts")
    rows = days.select(s.alias("s"), e.alias("e"), F.unix_millis("ts").alias("m")).distinct().collect()
    assert all(r["s"] <= r["m"] < r["e"] for r in rows)
    periods = sorted({(r["s"], r["e"]) for r in rows})
    assert all(a[1] == b[0] for a, b in zip(periods, periods[1:]))


def test_iso_text_and_dates(spark):
    df = spark.createDataFrame([("2024-01-22T00:00:00Z",), ("2024-01-22T00:00:00.000500Z",), ("1969-12-31T23:59:59.5Z",)], "t string")
    got = [r[0] for r in df.select(iso_utc_text(F.col("t").cast("timestamp"))).collect()]
    assert got == ["2024-01-22T00:00:00+00:00", "2024-01-22T00:00:00.000500+00:00", "1969-12-31T23:59:59.500000+00:00"]
    d = spark.range(1).select(ms_to_utc_date(F.lit(1708560000000)).alias("d")).first()["d"]
    assert d == dt.date(2024, 2, 22)


def test_parse_instant_forms(spark):
    rows = [("2024-02-29T12:00:00Z",), ("2024-02-29 12:00:00",), ("2024-02-29T13:00:00+01:00",), ("2024-02-29T04:00:00-08:00",),
            ("2024-02-29T12:00:00.250Z",), ("yesterday",), ("2024-13-01T00:00:00Z",), (" ",), ("29-02-2024 12:00:00",),
            ("2023-02-29T00:00:00Z",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(F.unix_millis(parse_instant("t"))).collect()]
    noon = 1709208000000
    assert got == [noon, noon, noon, noon, noon + 250, None, None, None, None, None, None]
