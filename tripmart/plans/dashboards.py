"""The datasets behind the dashboards, made from stored marts and stored themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.distribution import box_stats, histogram
from tripmart.plans import serving as S
from tripmart.plans.store import MartStore

# The datasets of each dashboard.
DASHBOARDS = {
    1: ["revenue_trend"],
    2: ["borough_matrix", "zone_density"],
    3: ["fare_histogram", "tip_histogram", "fare_box_stats"],
    4: ["daily_from_rollup", "daily_from_fact"],
    5: ["test_results_table", "quality_trend", "mart_health"],
}
# Columns that count trips, under the names that the datasets give them.
TRIPS = ["trips", "trip_count", "pickups", "n"]


def datasets(store: MartStore, history: DataFrame, as_of: dt.datetime) -> dict[str, DataFrame]:
    """Every dashboard's datasets by name; ``history`` holds test outcomes and ``as_of`` is the time lags are measured to."""
    fct, daily, zones = store.fct_trips(), store.agg_daily_revenue(), store.dim_zones()
    marts = {
        "fct_trips": (fct, "pickup_datetime"),
        "agg_daily_revenue": (daily, "pickup_date"),
        "dim_dates": (store.dim_dates(), "date_day"),
        "dim_zones": (zones, None),
    }
    return {
        "revenue_trend": S.revenue_trend(daily),
        "borough_matrix": S.borough_matrix(fct),
        "zone_density": S.zone_density(fct, zones),
        "fare_histogram": histogram(fct, "fare_amount", "payment_type", 10),
        "tip_histogram": histogram(fct, "tip_amount", "payment_type", 10),
        "fare_box_stats": box_stats(fct, "fare_amount", "payment_type"),
        "daily_from_rollup": S.daily_from_rollup(store.daily_partials()),
        "daily_from_fact": S.daily_from_fact(fct),
        "test_results_table": S.results_table(history),
        "quality_trend": S.quality_trend(history),
        "mart_health": S.mart_health(marts, as_of),
    }


def refresh(store: MartStore, history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stores every dataset in place of its earlier version; all change at once.

    Returns ``dashboard, dataset, row_count, trips``; ``trips`` is the number of trips a
    dataset accounts for, NULL for those on data quality.
    """
    store.put(datasets(store, history, as_of))
    found = None
    for dashboard, names in DASHBOARDS.items():
        for name in names:
            stored = store.table(name)
            counted = [c for c in TRIPS if c in stored.columns]
            trips = F.coalesce(F.sum(counted[0]), F.lit(0)) if counted else F.lit(None)
            row = stored.agg(F.count(F.lit(1)).alias("row_count"), trips.cast("long").alias("trips"))
            row = row.select(F.lit(dashboard).alias("dashboard"), F.lit(name).alias("dataset"), "row_count", "trips")
            found = row if found is None else found.unionByName(row)
    return found
