"""Model rules on small hand-built rows: staging filter, zone lookups, calendar, rollup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmart.plans import jobs
from tripmart.plans import marts as M
from tripmart.sources.schemas import LAKE_TRIPS, ZONE_SEED

T0 = dt.datetime(2023, 1, 15, 10, 0, 0)
T1 = dt.datetime(2023, 1, 15, 10, 10, 0)
NAN = float("nan")


def lake_row(**kw):
    base = dict(
        vendor_id=1, pickup_datetime=T0, dropoff_datetime=T1, passenger_count=1, trip_distance=2.0,
        pu_location_id=1, do_location_id=2, payment_type=1, fare_amount=10.0, tip_amount=2.0, total_amount=13.0,
    )
    base.update(kw)
    return tuple(base[f.name] for f in LAKE_TRIPS.fields)


def zones(spark, rows=None):
    # Invented zone names, not real places.
    rows = rows or [(1, "Northside", "Alder Park", "Yellow Zone"), (2, "Southside", "Birch Yard", "Boro Zone")]
    return M.stg_zones(spark.createDataFrame(rows, ZONE_SEED))


def test_staging_keeps_and_drops(spark):
    rows = [
        lake_row(),
        lake_row(total_amount=0.0),
        lake_row(total_amount=None),
        lake_row(total_amount=NAN),
        lake_row(trip_distance=-1.0),
        lake_row(trip_distance=None),
        lake_row(trip_distance=NAN),
        lake_row(pickup_datetime=None),
        lake_row(dropoff_datetime=None),
        lake_row(total_amount=-99999.0, fare_amount=-99999.0),
        lake_row(trip_distance=0.0),
        lake_row(),
    ]
    staged = M.stg_trips(spark.createDataFrame(rows, LAKE_TRIPS))
    assert staged.count() == 3
    assert staged.columns == M.STG_TRIPS_COLUMNS


def test_missing_zone_ids_become_zero_and_unmatched_names_empty(spark):
    lake = spark.createDataFrame([lake_row(pu_location_id=None, do_location_id=999)], LAKE_TRIPS)
    r = M.fct_trips(M.trips_enriched(M.stg_trips(lake), zones(spark))).first()
    assert (r.pickup_zone_id, r.dropoff_zone_id) == (0, 999)
    assert (r.pickup_zone_name, r.pickup_borough, r.dropoff_zone_name, r.dropoff_borough) == ("", "", "", "")


def test_repeated_zone_id_multiplies_rows_per_end(spark):
    z = zones(spark, [(1, "A", "x", "Yellow Zone")] * 3 + [(2, "B", "y", "Boro Zone")] * 2 + [(None, "C", None, "N/A")])
    lake = spark.createDataFrame([lake_row(), lake_row(pu_location_id=5)], LAKE_TRIPS)
    enriched = M.trips_enriched(M.stg_trips(lake), z)
    assert enriched.count() == 3 * 2 + 1 * 2
    assert enriched.columns == M.ENRICHED_COLUMNS


def test_matched_null_name_stays_null(spark):
    z = zones(spark, [(1, "A", None, "Yellow Zone"), (2, "B", "y", "Boro Zone")])
    r = M.trips_enriched(M.stg_trips(spark.createDataFrame([lake_row()], LAKE_TRIPS)), z).first()
    assert r.pickup_zone_name is None and r.pickup_borough == "A"


def test_month_of_midnight_crossing_trip(spark):
    lake = spark.createDataFrame(
        [lake_row(pickup_datetime=dt.datetime(2023, 1, 31, 23, 59, 30), dropoff_datetime=dt.datetime(2023, 2, 1, 0, 10))],
        LAKE_TRIPS,
    )
    fct = M.fct_trips(M.trips_enriched(M.stg_trips(lake), zones(spark)))
    r = fct.select("pickup_date", "trip_duration_min").first()
    assert r.pickup_date == dt.date(2023, 1, 31) and r.trip_duration_min == 11


def test_calendar_spans_gaps_and_is_empty_without_trips(spark):
    lake = spark.createDataFrame(
        [lake_row(pickup_datetime=dt.datetime(2023, 1, 1, 9), dropoff_datetime=dt.datetime(2023, 1, 1, 9, 5)),
         lake_row(pickup_datetime=dt.datetime(2023, 1, 10, 9), dropoff_datetime=dt.datetime(2023, 1, 10, 9, 5))],
        LAKE_TRIPS,
    )
    fct = M.fct_trips(M.trips_enriched(M.stg_trips(lake), zones(spark)))
    cal = M.dim_dates(fct)
    assert cal.count() == 10
    sunday = cal.filter(F.col("date_day") == dt.date(2023, 1, 1)).first()
    assert (sunday.day_of_week, sunday.is_weekend, sunday.month_name, sunday.day_name, sunday.quarter) == (
        7, True, "January", "Sunday", 1,
    )
    empty = fct.limit(0)
    assert M.dim_dates(empty).count() == 0
    assert M.agg_daily_revenue(empty).count() == 0


def test_daily_rollup_rounds_half_even(spark):
    lake = spark.createDataFrame(
        [lake_row(trip_distance=0.00125), lake_row(trip_distance=0.00125), lake_row(tip_amount=None)], LAKE_TRIPS
    )
    fct = M.fct_trips(M.trips_enriched(M.stg_trips(lake), zones(spark)))
    r = M.agg_daily_revenue(fct).first()
    assert r.trip_count == 3
    assert r.total_fare == 30.0 and r.total_tips == 4.0 and r.total_revenue == 39.0
    assert r.avg_tip_pct == 20.0
    assert r.avg_trip_duration_min == 10.0


def test_stored_build_reads_back_the_same_models(spark, sf0001, scratch_dir):
    from tripmart.plans import jobs

    paths = M.MartPaths(scratch_dir)
    built = M.build_marts(spark, jobs.raw_trips(spark, sf0001), jobs.zone_seed(spark, sf0001), paths)
    stored = M.read_marts(spark, paths, jobs.zone_seed(spark, sf0001))
    for name, df in built.models().items():
        assert df.count() == stored.models()[name].count(), name
    assert sorted(map(tuple, stored.agg_daily_revenue.collect())) == sorted(
        map(tuple, jobs.lazy_daily(spark, sf0001).collect())
    )
    files = stored.fct_trips.inputFiles()
    assert all("/pickup_month=" in f for f in files)


def test_large_dimension_is_not_broadcast(spark):
    import contextlib
    import io

    from tripmart.operators.joins import bounded_broadcast

    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(50).withColumnRenamed("id", "k")
    fact = spark.range(1000).withColumn("k", F.col("id") % 60)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = []
        for dim in (bounded_broadcast(small, 20), bounded_broadcast(big, 20)):
            out = io.StringIO()
            with contextlib.redirect_stdout(out):
                fact.join(dim, "k", "left").explain()
            plans.append(out.getvalue())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plans[0]
    assert "BroadcastHashJoin" not in plans[1]


def test_trips_are_dealt_to_tasks_before_they_are_enriched(spark, sf001, monkeypatch):
    plans, write = [], M.write_partitioned

    def keep_plan(df, *args, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, *args, **options)

    monkeypatch.setattr(M, "write_partitioned", keep_plan)
    stored = jobs.build_marts(spark, sf001)
    assert stored.count() and 0 < plans[0].index("Join") < plans[0].index("RepartitionByExpression")
