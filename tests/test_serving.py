"""Dashboard datasets and trip tests against rows worked out by hand; all trips are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators import checks as C
from tripmart.plans import marts as M
from tripmart.plans import quality as Q
from tripmart.plans import serving as S
from tripmart.plans.quality import HISTORY_SCHEMA

DAY = dt.date(2023, 1, 5)
NOON = dt.datetime(2023, 1, 5, 12)


def fct(spark, *rows):
    """Fact rows with the given columns; others are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in M.FCT_COLUMNS) for r in rows], M.FCT_TRIPS)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def trips(spark, *rows):
    """Fact rows given as distance, duration and speed."""
    return fct(spark, *(dict(zip(("trip_distance", "trip_duration_min", "avg_speed_mph"), r), vendor_id=n) for n, r in enumerate(rows)))


SPEEDS = [
    (12.0, 6, 120.0),  # too fast
    (200.0, 120, 100.0),  # exactly at the limit
    (12.0, 4, 180.0),  # impossible too
    (37.5, 15, 150.0),  # exactly at the upper limit
    (3.0, 0, None),
    (3.0, -1, None),
    (0.05, 1, 3.0),  # short, but a minute long
    (0.05, None, None),
    (None, None, None),
]


def test_implausible_and_impossible_trips(spark):
    table = trips(spark, *SPEEDS)
    assert [r.trip_distance for r in Q.implausible_trips(table).collect()] == [12.0, 12.0, 37.5, 3.0, 3.0]
    assert sorted(r.vendor_id for r in Q.impossible_trips(table).collect()) == [2, 5]


def test_excess_passengers(spark):
    table = fct(spark, *({"vendor_id": n, "passenger_count": p} for n, p in enumerate([10, 11, None, 12, 11])))
    assert found(Q.excess_passengers(table)) == [(1, 11), (3, 12), (4, 11)]


def zone_table(spark):
    rows = [(1, "Airport", "Queens", ""), (2, "Park", "Bronx", ""), (2, "PARK", "Bronx", ""), (None, "Lost", None, "")]
    return spark.createDataFrame(rows, "zone_id int, zone_name string, borough string, service_zone string")


ENDS = [(1, 2), (1, 9), (9, 9), (None, 0), (2, 1)]


def test_orphan_zones(spark):
    table = fct(spark, *({"pickup_zone_id": p, "dropoff_zone_id": d} for p, d in ENDS))
    orphans = C.orphan_keys(table, {"pickup": "pickup_zone_id", "dropoff": "dropoff_zone_id"}, zone_table(spark), "zone_id", "zone_id")
    assert found(orphans) == [("dropoff", 0, 1), ("dropoff", 9, 2), ("pickup", 9, 1)]


def test_zone_density(spark):
    table = fct(spark, *({"pickup_zone_id": p, "dropoff_zone_id": d} for p, d in ENDS))
    assert found(S.zone_density(table, zone_table(spark))) == [
        (0, "", "", 0, 1),
        (1, "Airport", "Queens", 2, 1),
        (2, "PARK", "Bronx", 1, 1),
        (2, "Park", "Bronx", 1, 1),
        (9, "", "", 1, 2),
    ]


def test_duplicate_trips_skip_nulls_and_see_microseconds(spark):
    later = NOON + dt.timedelta(microseconds=1)
    keys = [(NOON, later, 1, 1), (NOON, later, 1, 1), (NOON, later, 1, 1), (later, later, 1, 1), (NOON, later, None, 1), (NOON, later, None, 1)]
    columns = ["pickup_datetime", "dropoff_datetime", "pickup_zone_id", "vendor_id"]
    assert found(C.compound_duplicates(fct(spark, *(dict(zip(columns, k)) for k in keys)), columns)) == [(NOON, later, 1, 1, 3)]


def test_calendar_shows_days_without_trips_as_zero(spark):
    days = [DAY, DAY + dt.timedelta(days=2), DAY + dt.timedelta(days=3)]
    table = fct(spark, *({"pickup_date": d, "total_amount": a} for d, a in ((days[0], 0.1), (days[0], 0.2), (days[1], None), (days[2], 5.0))))
    calendar = M.calendar_daily(M.dim_dates(table), M.agg_daily_revenue(table))
    assert found(calendar.drop("year", "month")) == [
        (DAY, False, 2, 0.3),
        (dt.date(2023, 1, 6), False, 0, 0.0),
        (dt.date(2023, 1, 7), True, 1, 0.0),
        (dt.date(2023, 1, 8), True, 1, 5.0),
    ]


def test_preview_sorts_by_all_columns_with_nulls_first(spark):
    rows = [{"pickup_date": DAY, "vendor_id": v, "fare_amount": f} for v, f in ((2, 1.0), (1, 1.0), (3, None), (3, 0.5))]
    table = fct(spark, *rows, {"vendor_id": 9})
    assert [(r.vendor_id, r.fare_amount) for r in S.preview(table, 4).collect()] == [(9, None), (3, None), (3, 0.5), (1, 1.0)]


def test_recent_days_are_the_latest_dates_with_trips(spark):
    dates = {dt.date(2023, 1, 1): [4.0], dt.date(2023, 1, 9): [0.1, 0.2, None], dt.date(2099, 1, 1): [None]}
    table = fct(spark, *({"pickup_date": d, "total_amount": a} for d, amounts in dates.items() for a in amounts))
    assert found(S.recent_days(table, 2)) == [(dt.date(2023, 1, 9), 3, 0.3), (dt.date(2099, 1, 1), 1, None)]


def test_boroughs_group_by_exact_text(spark):
    rows = [("Queens", "Bronx", 1.0, 2.0), ("Queens", "Bronx", 1.25, 0.1), ("queens", "", None, 3.0), ("", "Bronx", 2.0, None), ("", "Bronx", 2.01, None)]
    columns = ["pickup_borough", "dropoff_borough", "fare_amount", "total_amount"]
    table = fct(spark, *(dict(zip(columns, r)) for r in rows))
    assert found(S.borough_summary(table)) == [("", 2, 2.0), ("Queens", 2, 1.12), ("queens", 1, None)]
    assert found(S.borough_matrix(table)) == [("", "Bronx", 2, None), ("Queens", "Bronx", 2, 2.1), ("queens", "", 1, 3.0)]


def test_revenue_trend_adds_rows_of_a_date(spark):
    rows = [(DAY, 2, 0.1), (DAY, 3, 0.2), (dt.date(2023, 1, 6), 1, None)]
    daily = spark.createDataFrame(rows, "pickup_date date, trip_count long, total_revenue double")
    assert found(S.revenue_trend(daily)) == [(DAY, 0.3, 5), (dt.date(2023, 1, 6), None, 1)]


def test_results_table_and_trend(spark):
    later = NOON + dt.timedelta(days=1)
    rows = [(NOON, "m", "a", "pass", 0), (NOON, "m", "a", "pass", 0), (NOON, "m", "b", "fail", 3), (NOON, "m", "c", "Fail", None), (later, "m", "a", "warn", None)]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    assert [r.run_at for r in S.results_table(history).collect()] == [later] + [NOON] * 4
    assert found(S.results_table(history)) == sorted(rows, key=str)
    assert found(S.quality_trend(history)) == [(NOON, "m", 4, 2, 0, 1, 3), (later, "m", 1, 0, 1, 0, 0)]


def test_mart_health(spark):
    table = fct(spark, {"pickup_date": DAY, "pickup_datetime": NOON}, {})
    empty = spark.createDataFrame([], T.StructType([T.StructField("d", T.DateType())]))
    marts = {"fct": (table, "pickup_datetime"), "days": (table, "pickup_date"), "none": (empty, "d"), "zones": (table, None)}
    midnight = dt.datetime(2023, 1, 5)
    assert found(S.mart_health(marts, dt.datetime(2023, 1, 5, 10, 30))) == [
        ("days", 2, midnight, 10.5),
        ("fct", 2, NOON, -1.5),
        ("none", 0, None, None),
        ("zones", 2, None, None),
    ]


def test_unusual_days_know_quiet_sundays(spark):
    rows = []
    for n in range(31):  # January 2023 starts on a Sunday
        day = dt.date(2023, 1, 1) + dt.timedelta(days=n)
        trips_of_day = (40 if day.weekday() == 6 else 100) + n % 3
        rows.append((day, {18: 0, 20: 300}.get(n, trips_of_day), 7.5))
    rows += [(dt.date(2023, 2, 1), 1, 7.5), (dt.date(2023, 2, 8), 2, 7.5), (dt.date(2023, 2, 15), 9, 7.5)]
    calendar = spark.createDataFrame(rows, "date_day date, trip_count long, total_revenue double")
    assert found(S.unusual_days(calendar, ["trip_count", "total_revenue"])) == [
        (dt.date(2023, 1, 19), "trip_count", 0.0, 101.0, 0.5, "low"),
        (dt.date(2023, 1, 21), "trip_count", 300.0, 100.5, 0.5, "high"),
        (dt.date(2023, 2, 15), "trip_count", 9.0, 2.0, 1.0, "high"),
    ]


def test_validation_layers_compared(spark):
    table = fct(
        spark,
        {"trip_distance": 5.0, "trip_duration_min": 20, "avg_speed_mph": 15.0, "total_amount": 10.0},
        {"trip_distance": 200.0, "trip_duration_min": 500, "avg_speed_mph": 24.0, "total_amount": 0.1},  # at the limits
        {"trip_distance": 5.0, "trip_duration_min": -3, "total_amount": 7.5},
        {"trip_distance": 5.0, "trip_duration_min": 501, "avg_speed_mph": 0.6, "total_amount": 2.0},
        {"passenger_count": 11, "total_amount": 3.0},
        {},
    )
    assert found(Q.compare_validation_layers(table)) == sorted(
        [
            (False, False, False, False, False, "none", 3, 10.1),
            (True, True, False, False, True, "both", 1, 7.5),
            (False, False, False, False, True, "expectations", 1, 2.0),
            (False, False, True, False, False, "tests", 1, 3.0),
        ],
        key=str,
    )


def test_double_counted_revenue(spark):
    # Record 1 landed twice, and its pickup zone is listed twice; record 2 equals it but for its number.
    staged = [(1, 2, 10.1), (1, 2, 10.1), (2, 2, 10.1), (3, 1, 5.0)]
    lake = spark.createDataFrame(
        [(NOON, NOON, 1.0, zone, 1, amount, n) for n, zone, amount in staged],
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_distance double, pu_location_id int,"
        " do_location_id int, total_amount double, record int",
    )
    for column, kind in [("passenger_count", "int"), ("payment_type", "int"), ("vendor_id", "int"), ("fare_amount", "double"), ("tip_amount", "double")]:
        lake = lake.withColumn(column, F.lit(None).cast(kind))
    trips = M.stg_trips(lake, ["record"])
    table = M.fact_from_lake(lake, zone_table(spark))
    # Reported: 3 rows x 2 listings x 10.10 + 5.00; true: 2 x 10.10 + 5.00.
    assert found(S.double_counted_revenue(trips, table, ["record"])) == [(DAY, 7, 3, 1, 3, 65.6, 25.2)]


def test_report_completeness(spark):
    eight = dt.datetime(2023, 1, 6, 8)
    late = [(DAY, 1.5, NOON), (DAY, 2.25, eight - dt.timedelta(microseconds=1)), (DAY, 4.0, eight), (dt.date(2023, 1, 4), 9.0, eight)]
    table = spark.createDataFrame(late, "pickup_date date, total_amount double, kafka_ts timestamp_ntz")
    assert found(S.report_completeness(table, "kafka_ts")) == [
        (dt.date(2023, 1, 4), 0, 1, 0.0, 9.0, 0.0),
        (DAY, 2, 3, 3.75, 7.75, 200 / 3),
    ]


def test_incidents_of_the_history(spark):
    def at(hour):
        return dt.datetime(2023, 1, 5, hour)

    # A made-up history: run 3 has two outcomes, run 5 an unknown one.
    outcomes = [(1, "warn", 4), (2, "pass", 0), (3, "pass", 0), (3, "warn", 2), (4, "fail", None), (5, "error", 99), (6, "pass", 0), (7, "pass", 0), (8, "fail", None)]
    rows = [(at(h), "m", "t", status, n) for h, status, n in outcomes] + [(at(1), "m", "T", "pass", 0)]
    assert found(Q.test_incidents(spark.createDataFrame(rows[::-1] * 2, HISTORY_SCHEMA))) == [
        ("m", "t", at(1), at(2), 1, "warn", 4),
        ("m", "t", at(3), at(6), 2, "fail", 2),
        ("m", "t", at(8), None, 1, "fail", None),
    ]
