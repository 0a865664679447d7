"""Serving datasets: the small results behind dashboards, charts and alerts.

Each is an aggregate of the fact table, the daily rollup or the test
history. Aggregations are two-phase (each task pre-aggregates before the
shuffle), so hot zones or days cost one row per task; limits are top-k
operators that keep k rows per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import exact_mean, exact_money_sum, ntz_literal, round_half_even, to_cents
from tripmart.operators.joins import bounded_broadcast
from tripmart.operators.rollup import summing_merge
from tripmart.plans.marts import FCT_COLUMNS


def preview(fct: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` fact rows in ascending order of all columns, NULLs first.

    A top-k: each task keeps its best ``n`` rows and one task merges them.
    """
    return fct.select(*FCT_COLUMNS).orderBy(*[F.col(c).asc_nulls_first() for c in FCT_COLUMNS]).limit(n)


def daily_from_fact(fct: DataFrame) -> DataFrame:
    """Daily trip count and exact revenue, live from the fact table."""
    return (
        fct.groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("trip_count"), exact_money_sum("total_amount").alias("total_revenue"))
        .orderBy("pickup_date")
    )


def daily_from_rollup(partials: DataFrame) -> DataFrame:
    """Daily trip count and revenue from the stored rollup partials, merged by date."""
    return (
        summing_merge(partials, ["pickup_date"])
        .select("pickup_date", "trip_count", "total_revenue")
        .orderBy("pickup_date")
    )


def recent_days(fct: DataFrame, n: int = 30) -> DataFrame:
    """Trips and revenue (2 decimals, half to even) for the latest ``n`` pickup dates."""
    daily = fct.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), exact_money_sum("total_amount").alias("revenue")
    )
    return daily.orderBy(F.col("pickup_date").desc()).limit(n).select(
        "pickup_date", "trips", round_half_even(F.col("revenue"), 2).alias("revenue")
    )


def borough_summary(fct: DataFrame) -> DataFrame:
    """Trips and average fare (2 decimals, half to even) per pickup borough as stored, busiest first."""
    return (
        fct.groupBy("pickup_borough")
        .agg(F.count(F.lit(1)).alias("trips"), round_half_even(exact_mean("fare_amount"), 2).alias("avg_fare"))
        .orderBy(F.col("trips").desc(), "pickup_borough")
    )


def revenue_trend(daily: DataFrame) -> DataFrame:
    """Revenue and trips per date from the daily rollup (several rows of a date are added)."""
    return (
        daily.groupBy("pickup_date")
        .agg(exact_money_sum("total_revenue").alias("revenue"), F.sum("trip_count").cast("long").alias("trips"))
        .orderBy("pickup_date")
    )


def borough_matrix(fct: DataFrame) -> DataFrame:
    """Trips and exact revenue per (pickup borough, dropoff borough) pair."""
    return fct.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"), exact_money_sum("total_amount").alias("revenue")
    )


def borough_matrix_wide(fct: DataFrame, boroughs: Sequence[str]) -> DataFrame:
    """Trips per pickup borough (rows) and dropoff borough (one column each).

    ``boroughs`` lists the dropoff boroughs to pivot on (e.g. the zone
    dimension's distinct boroughs); listing them spares Spark a pass to find
    them. The unmatched borough '' becomes the column ``unmatched``; a pair
    without trips shows 0. The long form is pre-aggregated first, so the
    pivot works on at most boroughs x boroughs rows.
    """
    values = list(dict.fromkeys([*boroughs, ""]))
    long = fct.groupBy("pickup_borough", "dropoff_borough").agg(F.count(F.lit(1)).alias("trips"))
    wide = long.groupBy("pickup_borough").pivot("dropoff_borough", values).agg(F.sum("trips"))
    return wide.select(
        "pickup_borough",
        *[
            F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias(v if v else "unmatched")
            for v in values
        ],
    ).orderBy("pickup_borough")


def threshold_alert(daily: DataFrame, as_of: dt.date, threshold: int = 100) -> DataFrame:
    """Low daily trip alert for ``as_of``, in the literal and the intended form.

    'literal' counts the rollup rows of the day (0 or 1 after a build, so it
    nearly always fires); 'intended' adds their trip counts. fired = value <
    threshold.
    """
    day = daily.filter(F.col("pickup_date") == F.lit(as_of))
    agg = day.agg(
        F.count(F.lit(1)).cast("long").alias("literal"),
        F.coalesce(F.sum("trip_count"), F.lit(0)).cast("long").alias("intended"),
    )
    rows = F.array(
        F.struct(F.lit("literal").alias("variant"), F.col("literal").alias("value")),
        F.struct(F.lit("intended").alias("variant"), F.col("intended").alias("value")),
    )
    return agg.select(F.inline(rows)).select(
        "variant",
        "value",
        F.lit(int(threshold)).cast("long").alias("threshold"),
        (F.col("value") < F.lit(int(threshold))).alias("fired"),
    )


def unusual_days(calendar: DataFrame, metrics: Sequence[str], times: float = 5.0) -> DataFrame:
    """Days on which a metric is far from what is usual for their weekday in their month.

    Expected is the median over the month's days of that weekday; a day is reported if
    it deviates by more than ``times`` the month's median deviation. Medians are not
    moved by the unusual days themselves. ``calendar`` has one row per ``date_day``,
    days without trips included. Returns ``date_day, metric, value, expected,
    typical_deviation, direction``.
    """
    named = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    month = F.trunc("date_day", "month").alias("month")
    days = calendar.select("date_day", month, F.weekday("date_day").alias("weekday"), F.inline(named))
    usual = ["metric", "month", "weekday"]
    days = days.join(days.groupBy(*usual).agg(F.median("value").alias("expected")), usual)
    days = days.withColumn("deviation", F.abs(F.col("value") - F.col("expected")))
    typical = days.groupBy("metric", "month").agg(F.median("deviation").alias("typical_deviation"))
    unusual = days.join(typical, ["metric", "month"]).where(F.col("deviation") > F.lit(times) * F.col("typical_deviation"))
    direction = F.when(F.col("value") < F.col("expected"), "low").otherwise("high")
    return unusual.select("date_day", "metric", "value", "expected", "typical_deviation", direction.alias("direction"))


def zone_density(fct: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups and dropoffs per zone id with the zone's name and borough.

    Both ends are unpivoted into (zone_id, pickup, dropoff) rows and
    aggregated before the zone lookup, so the join sees one row per zone id.
    A zone id listed twice in the dimension gives two rows with the same
    counts; an unknown id gives one row with '' name and borough.
    """
    ends = F.array(
        F.struct(F.col("pickup_zone_id").alias("zone_id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
        F.struct(F.col("dropoff_zone_id").alias("zone_id"), F.lit(0).alias("p"), F.lit(1).alias("d")),
    )
    counts = (
        fct.select(F.inline(ends))
        .filter(F.col("zone_id").isNotNull())
        .groupBy("zone_id")
        .agg(F.sum("p").cast("long").alias("pickups"), F.sum("d").cast("long").alias("dropoffs"))
    )
    dim = bounded_broadcast(
        zones.select(F.col("zone_id").alias("__zid"), "zone_name", "borough")
    )
    joined = counts.join(dim, counts["zone_id"] == F.col("__zid"), "left")
    unmatched = F.col("__zid").isNull()
    return joined.select(
        "zone_id",
        F.when(unmatched, F.lit("")).otherwise(F.col("zone_name")).alias("zone_name"),
        F.when(unmatched, F.lit("")).otherwise(F.col("borough")).alias("borough"),
        "pickups",
        "dropoffs",
    )


def results_table(history: DataFrame) -> DataFrame:
    """The stored test history, newest run first."""
    return history.select("run_at", "model_name", "test_name", "status", "failures").orderBy(
        F.col("run_at").desc()
    )


def quality_trend(history: DataFrame) -> DataFrame:
    """Pass, warn and fail counts and total failures per run and model."""
    status = F.col("status")
    return history.groupBy("run_at", "model_name").agg(
        F.count(F.lit(1)).alias("tests"),
        F.count_if(status == "pass").alias("passed"),
        F.count_if(status == "warn").alias("warned"),
        F.count_if(status == "fail").alias("failed"),
        F.coalesce(F.sum("failures"), F.lit(0)).cast("long").alias("failures_total"),
    )


def mart_health(marts: Mapping[str, tuple[DataFrame, str | None]], as_of: dt.datetime) -> DataFrame:
    """Row count, newest data time and lag in hours of each mart.

    ``marts`` maps a mart name to its DataFrame and the column holding its
    newest time (a date counts as its midnight; ``None`` when the mart has no
    time). One aggregate per mart; lag is negative when data lies after
    ``as_of``.
    """
    parts = []
    for name, (df, time_col) in marts.items():
        newest = (
            F.max(F.col(time_col)).cast("timestamp_ntz") if time_col else F.lit(None).cast("timestamp_ntz")
        )
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), newest.alias("newest")).select(
                F.lit(name).alias("mart_name"), "row_count", "newest"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    lag = F.timestamp_diff("MICROSECOND", F.col("newest"), ntz_literal(as_of)) / F.lit(3.6e9)
    return out.select("mart_name", "row_count", "newest", lag.alias("lag_hours"))


def rollup_matches_fact(from_rollup: DataFrame, from_fact: DataFrame) -> DataFrame:
    """Day-by-day comparison of the rollup and the live fact aggregate.

    matches is true when the date is on both sides, counts are equal and
    revenues are equal to the cent.
    """
    r = from_rollup.select(
        "pickup_date", F.col("trip_count").alias("rollup_trips"), F.col("total_revenue").alias("rollup_revenue")
    )
    f = from_fact.select(
        "pickup_date", F.col("trip_count").alias("fact_trips"), F.col("total_revenue").alias("fact_revenue")
    )
    j = r.join(f, "pickup_date", "full_outer")
    same_money = F.coalesce(to_cents(F.col("rollup_revenue")) == to_cents(F.col("fact_revenue")), F.lit(False)) | (
        F.col("rollup_revenue").isNull() & F.col("fact_revenue").isNull()
    )
    both = F.col("rollup_trips").isNotNull() & F.col("fact_trips").isNotNull()
    return j.select(
        "pickup_date",
        "rollup_trips",
        "fact_trips",
        "rollup_revenue",
        "fact_revenue",
        (both & F.coalesce(F.col("rollup_trips") == F.col("fact_trips"), F.lit(False)) & same_money).alias("matches"),
    )


def money_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Round money columns to whole cents (helper for exports and comparisons)."""
    return df.select(
        *[round_half_even(F.col(c), 2).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def double_counted_revenue(trips: DataFrame, fct: DataFrame, record: Sequence[str]) -> DataFrame:
    """How far each day's reported trips and revenue exceed the true ones.

    ``trips`` are the staged trips with the columns ``record`` that tell landed records apart. ``relanded_trips``
    counts records landed again, ``zone_copies`` the fact rows that zone ids listed
    more than once add. Days without any double count have 0 in both.
    """
    reported = fct.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("reported_trips"), exact_money_sum("total_amount").alias("reported_revenue")
    )
    dated = trips.select(F.to_date("pickup_datetime").alias("pickup_date"), *record, "total_amount")
    records = dated.groupBy("pickup_date", *record).agg(F.count(F.lit(1)).alias("landed"), F.max("total_amount").alias("total_amount"))
    true = records.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("true_trips"),
        F.sum("landed").alias("staged"),
        exact_money_sum("total_amount").alias("true_revenue"),
    )
    return reported.join(true, "pickup_date").select(
        "pickup_date",
        "reported_trips",
        "true_trips",
        (F.col("staged") - F.col("true_trips")).alias("relanded_trips"),
        (F.col("reported_trips") - F.col("staged")).alias("zone_copies"),
        "reported_revenue",
        "true_revenue",
    )


def report_completeness(fct: DataFrame, arrived: str, hour: int = 8) -> DataFrame:
    """What each day's report showed, sent at ``hour`` o'clock UTC on the next day, beside the final figures.

    ``arrived`` names the column of ``fct`` with the time when a trip's message arrived.
    """
    sent = F.date_add("pickup_date", 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour))
    shown = F.col(arrived) < sent
    days = fct.groupBy("pickup_date").agg(
        F.count_if(shown).alias("reported_trips"),
        F.count(F.lit(1)).alias("final_trips"),
        F.coalesce(exact_money_sum(F.when(shown, F.col("total_amount"))), F.lit(0.0)).alias("reported_revenue"),
        exact_money_sum("total_amount").alias("final_revenue"),
    )
    return days.withColumn("reported_pct", F.lit(100.0) * F.col("reported_trips") / F.col("final_trips"))
