"""Scalar rules: duration, speed, tip percent, rounding, money sums, calendar names."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tripmart.functions import (
    day_name,
    exact_money_sum,
    iso_weekday,
    month_key,
    month_name,
    round_half_even,
    tip_percent,
    trip_duration_min,
    trip_speed,
)

T0 = dt.datetime(2023, 1, 15, 10, 0, 0)


def _trip(spark, pickup, dropoff, miles=2.0, tip=2.0, fare=10.0):
    return spark.createDataFrame(
        [(pickup, dropoff, miles, tip, fare)],
        "p timestamp_ntz, d timestamp_ntz, miles double, tip double, fare double",
    )


def _derived(df):
    dur = trip_duration_min("p", "d")
    return df.select(
        dur.alias("dur"), trip_speed(F.col("miles"), dur).alias("speed"), tip_percent("tip", "fare").alias("tip_pct")
    ).first()


def test_default_trip(spark):
    r = _derived(_trip(spark, T0, T0 + dt.timedelta(minutes=10)))
    assert (r.dur, r.speed, r.tip_pct) == (10, 12.0, 20.0)


def test_duration_counts_minute_boundaries(spark):
    r = _derived(_trip(spark, dt.datetime(2023, 1, 15, 10, 0, 50), dt.datetime(2023, 1, 15, 10, 1, 10), miles=0.5))
    assert r.dur == 1 and r.speed == 30.0


def test_zero_and_negative_duration_have_no_speed(spark):
    r0 = _derived(_trip(spark, dt.datetime(2023, 1, 15, 10, 0, 10), dt.datetime(2023, 1, 15, 10, 0, 50)))
    rn = _derived(_trip(spark, T0, dt.datetime(2023, 1, 15, 9, 0, 0)))
    assert (r0.dur, r0.speed) == (0, None)
    assert (rn.dur, rn.speed) == (-60, None)


def test_duration_across_midnight_and_microseconds(spark):
    r = _derived(_trip(spark, dt.datetime(2023, 1, 31, 23, 59, 30, 999999), dt.datetime(2023, 2, 1, 0, 10, 0)))
    assert r.dur == 11


def test_speed_boundaries(spark):
    assert _derived(_trip(spark, T0, T0 + dt.timedelta(minutes=6), miles=12.0)).speed == 120.0
    assert _derived(_trip(spark, T0, T0 + dt.timedelta(hours=2), miles=200.0)).speed == 100.0


def test_tip_percent_guards(spark):
    assert _derived(_trip(spark, T0, T0, fare=0.0)).tip_pct == 0.0
    assert _derived(_trip(spark, T0, T0, fare=None)).tip_pct == 0.0
    assert _derived(_trip(spark, T0, T0, tip=None)).tip_pct is None
    assert _derived(_trip(spark, T0, T0, fare=-5.0)).tip_pct == 0.0


def test_round_half_even_on_doubles(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (1.015,), (2.5,), (-0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got[:5] == [0.12, 0.38, 1.01, 2.5, -0.12]
    assert got[5] is None
    assert df.select(round_half_even(F.col("x"), 0)).collect()[3][0] == 2.0


def test_exact_money_sum_is_order_free(spark):
    # Float noise as landed files carry it, e.g. 24.700000000000003.
    values = [24.700000000000003, 0.1, 0.2, -0.3, 1e6 + 0.01, None]
    rows = [(i % 3, v) for i, v in enumerate(values * 50)]
    df = spark.createDataFrame(rows, "k int, x double")
    one = df.agg(exact_money_sum("x")).first()[0]
    expected = round(sum(round(v * 100) for v in values if v is not None) * 50) / 100
    assert one == expected
    parts = df.groupBy("k").agg(exact_money_sum("x").alias("s"))
    assert parts.agg(exact_money_sum("s")).first()[0] == expected
    assert df.repartition(7).agg(exact_money_sum("x")).first()[0] == expected


def test_exact_money_sum_nulls_and_nan(spark):
    nulls = spark.createDataFrame([(None,), (None,)], "x double")
    assert nulls.agg(exact_money_sum("x")).first()[0] is None
    nan = spark.createDataFrame([(1.0,), (float("nan"),)], "x double")
    assert math.isnan(nan.agg(exact_money_sum("x")).first()[0])


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 15),), (dt.date(2023, 1, 16),)], "d date")
    r = df.select(iso_weekday("d"), month_name("d"), day_name("d"), month_key("d")).collect()
    assert tuple(r[0]) == (7, "January", "Sunday", 202301)
    assert tuple(r[1]) == (1, "January", "Monday", 202301)


def test_ntz_literal_ignores_session_time_zone(spark):
    from tripmart.functions import ntz_literal

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.range(1).select(ntz_literal(dt.datetime(2023, 2, 1, 0, 0, 5)).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2023, 2, 1, 0, 0, 5)


def test_round_half_away_matches_spark_round(spark):
    from tripmart.functions.numeric import round_half_away

    vals = [0.5, 1.5, 2.5, -0.5, -2.5, 1234.49999, 2469.9999999999995, -0.49999999999999994, 0.0, 7.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = df.select(round_half_away(F.col("v")).alias("a"), F.round("v").alias("b")).collect()
    assert all(r.a == r.b for r in got)
