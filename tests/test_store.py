"""Stored marts end where one full build would, however files arrive and wherever runs stop. All trips are made up."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.plans import jobs
from tripmart.plans import marts as M
from tripmart.sources.schemas import LAKE_TRIPS, ZONE_SEED

SCHEMA = StructType([*LAKE_TRIPS.fields, StructField("layout", StringType()), StructField("source_file", StringType())])


@pytest.fixture
def seed(spark):
    rows = [(1, "Queens", "Airport", "Airports"), (2, "Bronx", "Park", "Boro Zone"), (2, "Bronx", "PARK", "Boro Zone")]
    return spark.createDataFrame(rows, ZONE_SEED)


def trip(day, fare, name, layout="new", zone=1, month=1):
    start = dt.datetime(2023, month, day, 23, 50)
    return (1, start, start + dt.timedelta(minutes=int(fare)), 1, fare / 3, zone, 1, 2, fare, fare / 7, fare * 1.1, layout, name)


def landed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


FIRST = [trip(3, 10.1, "a"), trip(3, 10.1, "a"), trip(4, 20.7, "a", zone=2), trip(9, 3.3, "b")]
SECOND = [trip(3, 7.7, "a", "old"), trip(4, 0.4, "c"), trip(28, 50.0, "c", month=2)]


def rows(table):
    return sorted((tuple(r) for r in table.collect()), key=str)


def full_build(spark, seed, trips):
    return rows(M.agg_daily_revenue(M.fact_from_lake(landed(spark, trips), M.stg_zones(seed))))


def stored_files(folder):
    return sorted((d, f, os.stat(f"{d}/{f}").st_mtime_ns) for d, _, names in os.walk(folder) for f in names)


def test_fare_quartiles_of_weeks_and_months(spark, odd):
    fares = defaultdict(list)
    for r in jobs.lazy_fct(spark, odd).select("pickup_date", "payment_type", "fare_amount").collect():
        if r.fare_amount is not None and not math.isnan(r.fare_amount):
            monday = r.pickup_date - dt.timedelta(days=r.pickup_date.weekday())
            fares["week", monday, r.payment_type].append(r.fare_amount)
            fares["month", r.pickup_date.replace(day=1), r.payment_type].append(r.fare_amount)
    found = jobs.fare_quartiles_by_period(spark, odd).collect()
    assert {(r.period, r.period_start, r.payment_type): r.n for r in found} == {k: len(v) for k, v in fares.items()}
    for r in found:
        values = sorted(fares[r.period, r.period_start, r.payment_type])
        for p, value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            low, high = math.floor((p - 0.01) * (r.n - 1)), math.ceil((p + 0.01) * (r.n - 1))
            assert values[max(0, low)] <= value <= values[min(r.n - 1, high)]
