"""The star schema: staging, enriched trips, fact, dimensions and daily rollup.

The models are lazy DataFrames. Staging, enrichment and the fact table fuse
into one Catalyst plan with the staging filter pushed into the Parquet scan
and the zone lookups as broadcast joins. ``build_marts`` stores the fact table
and reads the stored table for the dimensions and the rollup.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import (
    day_name,
    exact_mean,
    exact_money_sum,
    iso_weekday,
    month_key,
    month_name,
    round_half_even,
    tip_percent,
    trip_duration_min,
    trip_speed,
)
from tripmart.operators.joins import lookup_roles
from tripmart.sources.landing import ingest_trips
from tripmart.sources.schemas import LAKE_TRIPS
from tripmart.sources.tables import publish_view, write_partitioned, write_sorted

STG_TRIPS_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_zone_id",
    "dropoff_zone_id",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "vendor_id",
]

ENRICHED_COLUMNS = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_zone_id",
    "dropoff_zone_id",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_duration_min",
    "avg_speed_mph",
    "tip_pct",
    "pickup_zone_name",
    "pickup_borough",
    "dropoff_zone_name",
    "dropoff_borough",
]

FCT_COLUMNS = [
    "pickup_date",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "pickup_zone_id",
    "dropoff_zone_id",
    "pickup_zone_name",
    "pickup_borough",
    "dropoff_zone_name",
    "dropoff_borough",
    "payment_type",
    "vendor_id",
    "trip_duration_min",
    "tip_pct",
    "avg_speed_mph",
]

_TS, _I, _D, _S, _L = T.TimestampNTZType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.LongType()

FCT_TRIPS = T.StructType(
    [
        T.StructField(name, dtype, True)
        for name, dtype in [
            ("pickup_date", T.DateType()),
            ("pickup_datetime", _TS),
            ("dropoff_datetime", _TS),
            ("passenger_count", _I),
            ("trip_distance", _D),
            ("fare_amount", _D),
            ("tip_amount", _D),
            ("total_amount", _D),
            ("pickup_zone_id", _I),
            ("dropoff_zone_id", _I),
            ("pickup_zone_name", _S),
            ("pickup_borough", _S),
            ("dropoff_zone_name", _S),
            ("dropoff_borough", _S),
            ("payment_type", _I),
            ("vendor_id", _I),
            ("trip_duration_min", _L),
            ("tip_pct", _D),
            ("avg_speed_mph", _D),
        ]
    ]
)

# Partition column of the stored fact table: pickup month as yyyymm.
FCT_PARTITION = "pickup_month"
# Stored order of the fact table.
FCT_SORT_KEYS = ["pickup_date", "pickup_zone_id"]

# Model names as the quality suite and the lineage events know them.
MODEL_NAMES = {
    "stg_trips": "stg_taxi_trips",
    "stg_zones": "stg_taxi_zones",
    "trips_enriched": "int_trips_enriched",
    "fct_trips": "fct_trips",
    "dim_zones": "dim_zones",
    "dim_dates": "dim_dates",
    "agg_daily_revenue": "agg_daily_revenue",
}


def stg_trips(lake: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Stage lake trips: both timestamps present, a positive total, a non-negative distance.

    NULL or NaN totals and distances drop the row (NaN compares above every
    number in Spark, so it is excluded explicitly). Repeated rows stay. Zone
    ids are renamed and default to 0 when missing. ``carry`` names extra
    lake columns (e.g. the landing file) passed through at the end.
    """
    keep = (
        F.col("pickup_datetime").isNotNull()
        & F.col("dropoff_datetime").isNotNull()
        & (F.col("total_amount") > 0)
        & ~F.isnan("total_amount")
        & (F.col("trip_distance") >= 0)
        & ~F.isnan("trip_distance")
    )
    return lake.filter(keep).select(
        "pickup_datetime",
        "dropoff_datetime",
        "passenger_count",
        "trip_distance",
        F.coalesce(F.col("pu_location_id"), F.lit(0)).cast("int").alias("pickup_zone_id"),
        F.coalesce(F.col("do_location_id"), F.lit(0)).cast("int").alias("dropoff_zone_id"),
        "payment_type",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "vendor_id",
        *carry,
    )


def stg_zones(seed: DataFrame) -> DataFrame:
    """Stage the zone seed: drop rows without an id, rename; text is unchanged."""
    return seed.filter(F.col("LocationID").isNotNull()).select(
        F.col("LocationID").cast("int").alias("zone_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone_name"),
        F.col("service_zone"),
    )


def trips_enriched(trips: DataFrame, zones: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Add duration, speed, tip percent and both ends' zone name and borough.

    Each end is a left join to the zones (a zone id listed k times multiplies
    the row by k for that end); an unmatched end gets '' for name and borough.
    """
    duration = trip_duration_min("pickup_datetime", "dropoff_datetime")
    base = trips.select(
        "vendor_id",
        *[c for c in STG_TRIPS_COLUMNS if c != "vendor_id"],
        duration.alias("trip_duration_min"),
        trip_speed(F.col("trip_distance"), duration).alias("avg_speed_mph"),
        tip_percent("tip_amount", "fare_amount").alias("tip_pct"),
        *carry,
    )
    joined = lookup_roles(
        base,
        zones,
        key="zone_id",
        roles={"pickup": "pickup_zone_id", "dropoff": "dropoff_zone_id"},
        fields={"zone_name": "zone_name", "borough": "borough"},
        fill="",
    )
    return joined.select(*ENRICHED_COLUMNS, *carry)


def fct_trips(enriched: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The trip fact: every enriched row plus its UTC pickup date; no filter, no de-duplication."""
    return enriched.select(
        F.to_date("pickup_datetime").alias("pickup_date"),
        *[c for c in FCT_COLUMNS if c != "pickup_date"],
        *carry,
    )


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: one row per staged zone (repeated ids stay)."""
    return zones.select("zone_id", "zone_name", "borough", "service_zone")


def dim_dates(fct: DataFrame) -> DataFrame:
    """Every day from the first to the last pickup date, gaps included, with date parts.

    The range comes from one global min/max aggregate; the days are generated
    from that single row, so an empty fact table gives an empty calendar.
    """
    bounds = fct.agg(F.min("pickup_date").alias("lo"), F.max("pickup_date").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date_day")
    )
    dow = iso_weekday("date_day")
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        dow.alias("day_of_week"),
        F.dayofmonth("date_day").alias("day_of_month"),
        F.quarter("date_day").alias("quarter"),
        dow.isin(6, 7).alias("is_weekend"),
        month_name("date_day").alias("month_name"),
        day_name("date_day").alias("day_name"),
    )


def agg_daily_revenue(fct: DataFrame) -> DataFrame:
    """Daily rollup: trips, exact money totals and rounded averages per pickup date."""
    return fct.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_money_sum("fare_amount").alias("total_fare"),
        exact_money_sum("tip_amount").alias("total_tips"),
        exact_money_sum("total_amount").alias("total_revenue"),
        round_half_even(exact_mean("trip_distance"), 4).alias("avg_trip_distance"),
        round_half_even(exact_mean("trip_duration_min"), 2).alias("avg_trip_duration_min"),
        round_half_even(exact_mean("tip_pct"), 2).alias("avg_tip_pct"),
    )


def calendar_daily(dates: DataFrame, daily: DataFrame) -> DataFrame:
    """Every calendar day with its trips and revenue; days without trips show 0.

    The daily rollup is first merged to one row per date, so the join keeps
    one row per calendar day.
    """
    per_day = daily.groupBy("pickup_date").agg(
        F.sum("trip_count").cast("long").alias("trip_count"),
        exact_money_sum("total_revenue").alias("total_revenue"),
    )
    joined = dates.join(per_day, dates["date_day"] == per_day["pickup_date"], "left")
    return joined.select(
        "date_day",
        "year",
        "month",
        "is_weekend",
        F.coalesce("trip_count", F.lit(0)).cast("long").alias("trip_count"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
    )


def fact_from_lake(lake: DataFrame, zones: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Lake trips -> fact rows in one lazy plan (staging, enrichment, pickup date)."""
    return fct_trips(trips_enriched(stg_trips(lake, carry), zones, carry), carry)


def write_fct(fct: DataFrame, path: str, ranged: bool = False) -> None:
    """Store the fact table partitioned by pickup month, ordered by date and zone.

    The pickup time refines the range key so that a zone holding a large
    share of one day's trips is split over several write tasks. ``ranged`` facts
    come from trips in the order of ``range_trips``.
    """
    write_partitioned(
        fct,
        path,
        FCT_PARTITION,
        month_key("pickup_date"),
        FCT_SORT_KEYS,
        split_keys=["pickup_datetime"],
        ranged=ranged,
    )


def range_trips(trips: DataFrame) -> DataFrame:
    """Staged trips dealt to tasks in the stored order of the fact table, before enrichment doubles their width."""
    return trips.repartitionByRange(F.to_date("pickup_datetime"), "pickup_zone_id", "pickup_datetime")


def read_fct(spark: SparkSession, path: str, months: Sequence[int] | None = None) -> DataFrame:
    """Read the stored fact table; ``months`` (yyyymm) prunes partitions."""
    schema = T.StructType([*FCT_TRIPS.fields, T.StructField(FCT_PARTITION, T.IntegerType(), True)])
    df = spark.read.schema(schema).parquet(path)
    if months is not None:
        df = df.filter(F.col(FCT_PARTITION).isin(list(months)))
    return df.select(*FCT_COLUMNS)


@dataclass(frozen=True)
class MartPaths:
    """Where one build stores its tables."""

    root: str

    @property
    def lake(self) -> str:
        return f"{self.root}/lake/yellow_trips"

    @property
    def fct(self) -> str:
        return f"{self.root}/marts/fct_trips"

    @property
    def dim_zones(self) -> str:
        return f"{self.root}/marts/dim_zones"

    @property
    def dim_dates(self) -> str:
        return f"{self.root}/marts/dim_dates"

    @property
    def agg_daily_revenue(self) -> str:
        return f"{self.root}/marts/agg_daily_revenue"


@dataclass
class Marts:
    """The models of one build: views for staging and enrichment, stored marts."""

    lake: DataFrame
    stg_trips: DataFrame
    stg_zones: DataFrame
    trips_enriched: DataFrame
    fct_trips: DataFrame
    dim_zones: DataFrame
    dim_dates: DataFrame
    agg_daily_revenue: DataFrame

    def models(self) -> dict[str, DataFrame]:
        """Models by the names the quality suite uses."""
        return {
            MODEL_NAMES["stg_trips"]: self.stg_trips,
            MODEL_NAMES["stg_zones"]: self.stg_zones,
            MODEL_NAMES["trips_enriched"]: self.trips_enriched,
            MODEL_NAMES["fct_trips"]: self.fct_trips,
            MODEL_NAMES["dim_zones"]: self.dim_zones,
            MODEL_NAMES["dim_dates"]: self.dim_dates,
            MODEL_NAMES["agg_daily_revenue"]: self.agg_daily_revenue,
        }


def build_marts(spark: SparkSession, raw: DataFrame, seed: DataFrame, paths: MartPaths) -> Marts:
    """Land the raw trips as the lake table, rebind it and build the star schema on it."""
    return build_from_lake(spark, ingest_trips(spark, raw, paths.lake), seed, paths)


def build_from_lake(spark: SparkSession, lake: DataFrame, seed: DataFrame, paths: MartPaths) -> Marts:
    """Build and store the star schema from the lake table; stored tables are fully replaced.

    Exposes staging and enrichment as views, stores the fact table
    (partitioned by pickup month, ordered by date and zone), then builds the
    dimensions and the rollup from the stored fact table so the joins run once.
    """
    trips = publish_view(stg_trips(lake), MODEL_NAMES["stg_trips"])
    zones = publish_view(stg_zones(seed), MODEL_NAMES["stg_zones"])
    enriched = publish_view(trips_enriched(trips, zones), MODEL_NAMES["trips_enriched"])
    # Independent writes run as concurrent Spark jobs: the zone dimension
    # alongside the fact table, then the calendar and the rollup together,
    # both read from the stored fact table. The dimensions and the rollup have
    # one row per zone or per day, so they are written as bounded tables.
    with ThreadPoolExecutor(max_workers=2) as pool:
        zones_done = pool.submit(write_sorted, dim_zones(zones), paths.dim_zones, ["zone_id"], True)
        write_fct(fct_trips(trips_enriched(range_trips(trips), zones)), paths.fct, ranged=True)
        spark.catalog.refreshByPath(paths.fct)
        fct = publish_view(read_fct(spark, paths.fct), MODEL_NAMES["fct_trips"])
        dates_done = pool.submit(write_sorted, dim_dates(fct), paths.dim_dates, ["date_day"], True)
        write_sorted(agg_daily_revenue(fct), paths.agg_daily_revenue, ["pickup_date"], bounded=True)
        zones_done.result()
        dates_done.result()
    for p in (paths.dim_zones, paths.dim_dates, paths.agg_daily_revenue):
        spark.catalog.refreshByPath(p)
    return Marts(
        lake=lake,
        stg_trips=trips,
        stg_zones=zones,
        trips_enriched=enriched,
        fct_trips=fct,
        dim_zones=publish_view(spark.read.parquet(paths.dim_zones), MODEL_NAMES["dim_zones"]),
        dim_dates=publish_view(spark.read.parquet(paths.dim_dates), MODEL_NAMES["dim_dates"]),
        agg_daily_revenue=publish_view(
            spark.read.parquet(paths.agg_daily_revenue), MODEL_NAMES["agg_daily_revenue"]
        ),
    )


def read_marts(spark: SparkSession, paths: MartPaths, seed: DataFrame) -> Marts:
    """The models of a stored build: stored marts, and views over the stored lake table.

    Queries over these read the stored tables instead of rebuilding the
    fact table from landed files.
    """
    lake = spark.read.schema(LAKE_TRIPS).parquet(paths.lake)
    trips = stg_trips(lake)
    zones = stg_zones(seed)
    return Marts(
        lake=lake,
        stg_trips=trips,
        stg_zones=zones,
        trips_enriched=trips_enriched(trips, zones),
        fct_trips=read_fct(spark, paths.fct),
        dim_zones=spark.read.parquet(paths.dim_zones),
        dim_dates=spark.read.parquet(paths.dim_dates),
        agg_daily_revenue=spark.read.parquet(paths.agg_daily_revenue),
    )


def model_row_counts(marts: Marts) -> DataFrame:
    """One row per model: model_name, row_count (repeated rows included)."""
    spark = marts.fct_trips.sparkSession
    counts = {name: df.count() for name, df in marts.models().items() if name != MODEL_NAMES["trips_enriched"]}
    # Enrichment neither filters nor de-duplicates, so it has the stored fact table's rows.
    counts[MODEL_NAMES["trips_enriched"]] = counts[MODEL_NAMES["fct_trips"]]
    rows = [(name, counts[name]) for name in marts.models()]
    return spark.createDataFrame(rows, "model_name string, row_count bigint")
