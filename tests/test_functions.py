"""Column helpers on hand-picked values, including half-way points and zone edges."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import (
    batch_day_start, hour_boundaries, rounded_quotient, strict_date, strict_decimal, strict_int, utc_date,
    whole_dollars,
)

UTC = dt.timezone.utc


def test_utc_date_and_batch_day_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 1, 30, tzinfo=UTC), "B20240108")], "ts timestamp, b string")
        row = df.select(utc_date("ts").alias("d"), F.unix_micros(batch_day_start("b")).alias("m")).collect()[0]
        assert row.d == dt.date(2024, 3, 1)
        assert row.m == int(dt.datetime(2024, 1, 8, tzinfo=UTC).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hour_boundaries_are_utc_hours_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 1, 1, 10, 59, tzinfo=UTC), dt.datetime(2024, 1, 1, 11, 1, tzinfo=UTC))],
            "a timestamp, b timestamp",
        )
        assert df.select(hour_boundaries("a", "b").alias("h")).collect()[0].h == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hour_boundaries_count_crossed_hours(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 59), dt.datetime(2024, 1, 1, 11, 1)),
         (dt.datetime(2024, 1, 1, 11, 0), dt.datetime(2024, 1, 1, 11, 59)),
         (dt.datetime(2024, 1, 1, 23, 30), dt.datetime(2024, 1, 2, 1, 0))],
        "a timestamp, b timestamp",
    )
    assert [r.h for r in df.select(hour_boundaries("a", "b").alias("h")).collect()] == [1, 0, 2]


def test_whole_dollars_rounds_half_away_and_groups(spark):
    df = spark.createDataFrame([(Decimal("1234567.5"),), (Decimal("-2.5"),), (Decimal("0.4"),), (Decimal("999.5"),)],
                               "x decimal(38,4)")
    assert [r.t for r in df.select(whole_dollars("x").alias("t")).collect()] == ["$1,234,568", "-$3", "$0", "$1,000"]


def test_rounded_quotient_is_exact_at_half_way_points(spark):
    df = spark.createDataFrame(
        [(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("1.00"), 3), (Decimal("2.00"), 3), (Decimal("5"), 0)],
        "s decimal(38,2), n long",
    )
    got = [r.q for r in df.select(rounded_quotient("s", "n", 2).alias("q")).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("0.33"), Decimal("0.67"), None]


def test_strict_parsers_reject_near_misses(spark):
    df = spark.createDataFrame(
        [("2024-02-29", " -12 ", "+1.23456"), ("2023-02-29", "1 2", "1."), ("20240-1-01", "2147483648", ".5"),
         ("2024-01-01 ", "-2147483648", "-0.00005")],
        "d string, i string, p string",
    )
    rows = df.select(strict_date("d").alias("d"), strict_int("i").alias("i"), strict_decimal("p").alias("p")).collect()
    assert rows[0] == (dt.date(2024, 2, 29), -12, Decimal("1.2346"))
    assert rows[1] == (None, None, None)
    assert rows[2] == (None, None, None)
    assert rows[3] == (None, -2147483648, Decimal("-0.0001"))
