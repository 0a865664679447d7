"""Jobs: each reads the input tables of a source folder, runs one query and
returns its result as a DataFrame.

A job's signature is ``(spark, source_dir)``; the folder holds one Parquet
table per input (``raw_trips.parquet``, ``zone_lookup.parquet``, ...). Jobs
that must store tables write them to a fresh folder below the cluster's shared
checkpoint folder and return what they read back. Read-only queries build the
models lazily, so Catalyst fuses staging, enrichment and the query into one
plan with the filters and column pruning pushed into the Parquet scans.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import ntz_literal
from tripmart.operators import checks as C
from tripmart.operators.distribution import box_stats, histogram, quantile_check
from tripmart.plans import dashboards as D
from tripmart.plans import lineage as L
from tripmart.plans import marts as M
from tripmart.plans import quality as Q
from tripmart.plans import rollup as R
from tripmart.plans import runs as RUN
from tripmart.plans import serving as S
from tripmart.plans.store import MartStore, landed_files
from tripmart.session import configure, workspace
from tripmart.sources import tables as TB
from tripmart.sources.feed import parse_trip_feed as parse_feed
from tripmart.sources.feed import quarantined
from tripmart.sources.landing import ingest_trips as land_trips
from tripmart.sources.landing import read_table, scan_evolved, table_path, to_lake
from tripmart.sources.schemas import RAW_TRIPS, TRIP_FEED_FILE
from tripmart.sources.seed import load_seed
from tripmart.sources.tables import publish_view
from tripmart.streaming import trips as ST


# ---------------------------------------------------------------- inputs


def raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed trip rows with their declared schema."""
    configure(spark)
    return read_table(spark, source_dir, "raw_trips")


def zone_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone seed with its declared schema."""
    return load_seed(spark, table_path(source_dir, "zone_lookup"))


def lazy_lake(spark: SparkSession, source_dir: str, carry: Sequence[str] = ()) -> DataFrame:
    """The lake table as a lazy projection of the landed rows."""
    return to_lake(raw_trips(spark, source_dir), carry)


def lazy_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged zones, lazily."""
    return M.stg_zones(zone_seed(spark, source_dir))


def lazy_enriched(spark: SparkSession, source_dir: str, carry: Sequence[str] = ()) -> DataFrame:
    """Enriched trips, lazily from the landed rows."""
    trips = M.stg_trips(lazy_lake(spark, source_dir, carry), carry)
    return M.trips_enriched(trips, lazy_zones(spark, source_dir), carry)


def lazy_fct(spark: SparkSession, source_dir: str, carry: Sequence[str] = ()) -> DataFrame:
    """Fact rows, lazily from the landed rows."""
    return M.fct_trips(lazy_enriched(spark, source_dir, carry), carry)


def lazy_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily revenue rollup, lazily from the landed rows."""
    return M.agg_daily_revenue(lazy_fct(spark, source_dir))


# ---------------------------------------------------------------- models


def ingest_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land raw trips as the 11-column lake table (full replace) and rebind it."""
    paths = M.MartPaths(workspace(spark, "ingest"))
    return land_trips(spark, raw_trips(spark, source_dir), paths.lake)


def stg_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged trips, exposed as the view ``stg_taxi_trips``."""
    return publish_view(M.stg_trips(lazy_lake(spark, source_dir)), M.MODEL_NAMES["stg_trips"])


def stg_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged zones, exposed as the view ``stg_taxi_zones``."""
    return publish_view(lazy_zones(spark, source_dir), M.MODEL_NAMES["stg_zones"])


def trips_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched trips, exposed as the view ``int_trips_enriched``."""
    return publish_view(lazy_enriched(spark, source_dir), M.MODEL_NAMES["trips_enriched"])


def fct_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact table (by pickup month, ordered by date and zone) and read it back."""
    path = M.MartPaths(workspace(spark, "fct")).fct
    M.write_fct(lazy_fct(spark, source_dir), path)
    return M.read_fct(spark, path)


def _store_sorted(spark: SparkSession, df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Store a table bounded to one row per zone or per day, sorted by ``keys``."""
    path = f"{workspace(spark, name)}/{name}"
    TB.write_sorted(df, path, keys, bounded=True)
    return spark.read.parquet(path)


def dim_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the zone dimension sorted by id and read it back."""
    return _store_sorted(spark, M.dim_zones(lazy_zones(spark, source_dir)), "dim_zones", ["zone_id"])


def dim_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the calendar of the fact table's date range and read it back."""
    return _store_sorted(spark, M.dim_dates(lazy_fct(spark, source_dir)), "dim_dates", ["date_day"])


def agg_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily revenue rollup sorted by date and read it back."""
    return _store_sorted(spark, lazy_daily(spark, source_dir), "agg_daily_revenue", ["pickup_date"])


def build(spark: SparkSession, source_dir: str) -> M.Marts:
    """Build and store the whole star schema in a fresh folder."""
    paths = M.MartPaths(workspace(spark, "marts"))
    return M.build_marts(spark, raw_trips(spark, source_dir), zone_seed(spark, source_dir), paths)


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the star schema; one row per model with its row count."""
    return M.model_row_counts(build(spark, source_dir))


def lazy_marts(spark: SparkSession, source_dir: str) -> M.Marts:
    """All models as lazy DataFrames over the landed rows (nothing stored)."""
    lake = lazy_lake(spark, source_dir)
    trips = M.stg_trips(lake)
    zones = lazy_zones(spark, source_dir)
    enriched = M.trips_enriched(trips, zones)
    fct = M.fct_trips(enriched)
    return M.Marts(
        lake=lake,
        stg_trips=trips,
        stg_zones=zones,
        trips_enriched=enriched,
        fct_trips=fct,
        dim_zones=M.dim_zones(zones),
        dim_dates=M.dim_dates(fct),
        agg_daily_revenue=M.agg_daily_revenue(fct),
    )


# ---------------------------------------------------------------- quality


# Run time stamped on stored outcomes when the caller gives none.
DEFAULT_RUN_AT = _dt.datetime(2023, 2, 1, 0, 0, 0)


def null_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every column the default suite declares not-null (17 rows)."""
    models = lazy_marts(spark, source_dir).models()
    # The fact table has the enriched rows and columns, without re-running the joins twice.
    models["int_trips_enriched"] = models["fct_trips"]
    parts = [C.null_counts(models[m], m, cols) for m, cols in Q.NOT_NULL.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values in the columns the default suite declares unique (3 rows)."""
    models = lazy_marts(spark, source_dir).models()
    parts = [C.duplicate_values(models[m], m, c) for m, c in Q.UNIQUE]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact zone ids, pickup or dropoff, that the zone dimension lacks, with trip counts."""
    m = lazy_marts(spark, source_dir)
    return C.orphan_keys(
        m.fct_trips, {"pickup": "pickup_zone_id", "dropoff": "dropoff_zone_id"}, m.dim_zones, "zone_id", "zone_id"
    )


def unexpected_payment_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment type codes outside 1-6 in the fact table, with trip counts."""
    return C.unexpected_values(lazy_fct(spark, source_dir), "payment_type", [1, 2, 3, 4, 5, 6])


def implausible_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warn-level plausibility test rows over the fact table."""
    return Q.implausible_trips(lazy_fct(spark, source_dir))


def impossible_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warn-level physics test rows over the enriched trips."""
    return Q.impossible_trips(lazy_enriched(spark, source_dir))


def excess_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error-level test rows: more than ten passengers."""
    return Q.excess_passengers(lazy_enriched(spark, source_dir))


def daily_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days present on both sides whose rollup count is off by more than 1%."""
    m = build(spark, source_dir)
    return Q.daily_count_reconciliation(m.fct_trips, m.agg_daily_revenue, "inner")


def daily_count_reconciliation_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciliation that also reports days missing on either side."""
    m = build(spark, source_dir)
    return Q.daily_count_reconciliation(m.fct_trips, m.agg_daily_revenue, "full")


def dropoff_after_pickup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expectation: every fact trip's dropoff is strictly after its pickup."""
    return C.expect_pair_greater(lazy_fct(spark, source_dir), "dropoff_datetime", "pickup_datetime")


def _rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "quality_rules")


def fare_quantile_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expectation: exact fare quartiles lie in the ranges of the declared quantile rule."""
    qs, ranges = Q.quantile_rule(_rules(spark, source_dir))
    return quantile_check(lazy_fct(spark, source_dir), "fare_amount", qs, ranges, exact=True)


def fare_quantile_check_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fare quartile expectation from a bounded-memory sketch (rank error <= 0.01% of n)."""
    qs, ranges = Q.quantile_rule(_rules(spark, source_dir))
    return quantile_check(lazy_fct(spark, source_dir), "fare_amount", qs, ranges, exact=False)


def row_count_expectation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expectation: the fact row count is within the declared row-count rule's tolerance."""
    expected, tolerance = Q.row_count_rule(_rules(spark, source_dir))
    return C.expect_row_count(lazy_fct(spark, source_dir), expected, tolerance)


def rolling_revenue_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose revenue lies outside mean ± 3 sd of the previous seven days."""
    return C.rolling_bounds(lazy_daily(spark, source_dir), "pickup_date", "total_revenue", 7, 3.0)


def duplicate_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips repeated on pickup time, dropoff time, pickup zone and vendor."""
    return C.compound_duplicates(
        lazy_fct(spark, source_dir), ["pickup_datetime", "dropoff_datetime", "pickup_zone_id", "vendor_id"]
    )


def run_test_suite(spark: SparkSession, source_dir: str, run_at: _dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Build the marts, run the 24 default tests, append the outcomes to the history.

    Returns the outcomes as stored. The suite verdict is ``Q.suite_verdict``
    of these rows.
    """
    marts = build(spark, source_dir)
    outcomes = Q.run_test_suite(marts.models())
    history = f"{workspace(spark, 'history')}/test_results"
    Q.store_results(outcomes, history, run_at)
    stamp = ntz_literal(run_at.replace(microsecond=0))
    return Q.with_severity(Q.read_history(spark, history).filter(F.col("run_at") == stamp))


def run_expectations(spark: SparkSession, source_dir: str, run_at: _dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Run the two range expectations on the fact table and store the result with its run time."""
    result = Q.run_expectations(lazy_fct(spark, source_dir))
    path = f"{workspace(spark, 'validations')}/trips_physics_suite"
    result.withColumn("run_at", ntz_literal(run_at)).write.mode("append").parquet(path)
    return spark.read.parquet(path).drop("run_at")


def suite_verdict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass, warn and fail counts over the 24 tests and 2 expectations."""
    m = lazy_marts(spark, source_dir)
    outcomes = Q.run_test_suite(m.models()).unionByName(
        Q.expectation_outcomes(Q.run_expectations(m.fct_trips))
    )
    return Q.suite_verdict(outcomes)


def store_test_results(spark: SparkSession, source_dir: str, run_at: _dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Append one suite run's outcomes to the test history and return the history.

    The landed history is first copied into this run's own history table,
    which then only ever receives appends.
    """
    history = f"{workspace(spark, 'history')}/test_results"
    Q.store_history(read_table(spark, source_dir, "test_results"), history, "landed")
    outcomes = Q.run_test_suite(lazy_marts(spark, source_dir).models())
    Q.store_results(outcomes, history, run_at)
    return Q.read_history(spark, history)


def custom_rule_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows selected by each enabled 'expression' rule of the rules table."""
    m = lazy_marts(spark, source_dir)
    return Q.custom_rule_check(_rules(spark, source_dir), m.models())


def run_rule_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate every enabled declared rule against the models; one summary row per rule."""
    m = lazy_marts(spark, source_dir)
    return Q.run_rule_table(_rules(spark, source_dir), m.models())


# ---------------------------------------------------------------- serving

# Day the alert checks and time the freshness lags are measured to, when the
# caller gives none: the first moment after the landed month.
DEFAULT_AS_OF_DATE = _dt.date(2023, 1, 31)
DEFAULT_AS_OF = _dt.datetime(2023, 2, 1, 0, 0, 0)


def preview_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten fact rows in a fixed order (ascending by all columns, NULLs first)."""
    return S.preview(lazy_fct(spark, source_dir), 10)


def recent_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue for the latest thirty pickup dates with trips."""
    return S.recent_days(lazy_fct(spark, source_dir), 30)


def borough_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and average fare per pickup borough."""
    return S.borough_summary(lazy_fct(spark, source_dir))


def daily_from_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trip count and revenue live from the fact table."""
    return S.daily_from_fact(lazy_fct(spark, source_dir))


def _file_batch_rollup(spark: SparkSession, source_dir: str) -> str:
    """Store the rollup partials with each landing file as one batch; returns the path.

    Every batch is aggregated alone (grouping by batch and date) in one job,
    and each batch's partials land in their own partition.
    """
    path = f"{workspace(spark, 'rollup')}/mv_daily_revenue"
    fct = lazy_fct(spark, source_dir, carry=["source_file"])
    R.write_partials(R.batch_partials(fct, F.col("source_file")), path)
    return path


def mv_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally maintained daily totals: per-file partials merged on read."""
    return R.read_rollup(spark, _file_batch_rollup(spark, source_dir))


def summing_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compact the stored partials into one row per date and return the compacted rows."""
    path = _file_batch_rollup(spark, source_dir)
    R.compact(spark, path)
    return R.read_partials(spark, path).select("pickup_date", *R.PARTIAL_MEASURES)


def rollup_compaction_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals after compactions, replays and late batches; landing files are the batches.

    Stage 'replayed' holds every second file, compacted and delivered again;
    stage 'extended' then adds the others, compacts and delivers all again.
    """
    root = workspace(spark, "rollup-replay")
    fct = lazy_fct(spark, source_dir, carry=["source_file"])
    R.batch_partials(fct, F.col("source_file")).write.parquet(f"{root}/deliveries")
    deliveries = spark.read.parquet(f"{root}/deliveries")
    names = sorted(r[0] for r in read_table(spark, source_dir, "raw_trips").select("source_file").distinct().collect())
    even, odd = names[1::2], names[::2]
    stages = []
    for stage, added, again in (("replayed", even, even), ("extended", odd, names)):
        R.write_partials(deliveries.filter(F.col(R.BATCH_COL).isin(added)), f"{root}/rollup")
        R.compact(spark, f"{root}/rollup")
        R.write_partials(deliveries.filter(F.col(R.BATCH_COL).isin(again)), f"{root}/rollup")
        totals = R.read_rollup(spark, f"{root}/rollup").withColumn("stage", F.lit(stage))
        totals.select("stage", "pickup_date", *R.PARTIAL_MEASURES).write.parquet(f"{root}/stages/{stage}")
        stages.append(f"{root}/stages/{stage}")
    return spark.read.parquet(*stages)


def daily_from_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trip count and revenue read from the stored rollup partials."""
    return S.daily_from_rollup(R.read_partials(spark, _file_batch_rollup(spark, source_dir)))


def rollup_matches_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-by-day agreement of the incremental rollup with the live fact aggregate."""
    from_rollup = S.daily_from_rollup(R.read_partials(spark, _file_batch_rollup(spark, source_dir)))
    return S.rollup_matches_fact(from_rollup, S.daily_from_fact(lazy_fct(spark, source_dir)))


def revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and trips per date from the daily rollup."""
    return S.revenue_trend(lazy_daily(spark, source_dir))


def borough_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and revenue per pickup and dropoff borough pair."""
    return S.borough_matrix(lazy_fct(spark, source_dir))


def fare_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare histogram per payment type on ten shared equal-width bins."""
    return histogram(lazy_fct(spark, source_dir), "fare_amount", "payment_type", 10)


def tip_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tip histogram per payment type on ten shared equal-width bins."""
    return histogram(lazy_fct(spark, source_dir), "tip_amount", "payment_type", 10)


def borough_matrix_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per pickup borough with one column per dropoff borough of the zone seed."""
    m = lazy_marts(spark, source_dir)
    boroughs = sorted(
        r[0] for r in m.dim_zones.select("borough").distinct().collect() if r[0] is not None
    )
    return S.borough_matrix_wide(m.fct_trips, boroughs)


def feed_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topic messages set aside because they are not JSON objects, one per partition and offset."""
    return quarantined(read_table(spark, source_dir, "trip_feed"))


def low_trip_alert(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Low trip count alert for ``as_of`` in the literal and the intended form."""
    return S.threshold_alert(lazy_daily(spark, source_dir), as_of, 100)


def zone_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickups and dropoffs per zone with name and borough."""
    m = lazy_marts(spark, source_dir)
    return S.zone_density(m.fct_trips, m.dim_zones)


def fare_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact box-plot figures of fare per payment type."""
    return box_stats(lazy_fct(spark, source_dir), "fare_amount", "payment_type", exact=True)


def fare_box_stats_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot figures of fare per payment type from bounded-memory quantile sketches."""
    return box_stats(lazy_fct(spark, source_dir), "fare_amount", "payment_type", exact=False)


def test_results_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored test history, newest run first."""
    return S.results_table(read_table(spark, source_dir, "test_results"))


def quality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass, warn and fail counts per run and model over the test history."""
    return S.quality_trend(read_table(spark, source_dir, "test_results"))


def mart_health(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Row count, newest data time and lag of each stored mart."""
    m = build(spark, source_dir)
    return S.mart_health(
        {
            "fct_trips": (m.fct_trips, "pickup_datetime"),
            "agg_daily_revenue": (m.agg_daily_revenue, "pickup_date"),
            "dim_dates": (m.dim_dates, "date_day"),
            "dim_zones": (m.dim_zones, None),
        },
        as_of,
    )


def calendar_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar day of the fact range with trips and revenue, zero when none."""
    m = lazy_marts(spark, source_dir)
    return M.calendar_daily(m.dim_dates, m.agg_daily_revenue)


def unusual_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose trips or revenue are far from what is usual for their weekday in that month."""
    return S.unusual_days(calendar_daily(spark, source_dir), ["trip_count", "total_revenue"])


def export_daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the daily rollup as a CSV report with a header and read it back typed."""
    daily = lazy_daily(spark, source_dir)
    path = f"{workspace(spark, 'reports')}/daily_revenue"
    TB.export_report(daily, path, ["pickup_date"])
    return TB.read_report(spark, path, daily.schema)


# ---------------------------------------------------------------- lineage


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "lineage_events")


def lineage_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per job run with start, end, final state and duration."""
    return L.lineage_runs(_events(spark, source_dir)).drop("last_event")


def lineage_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs by namespace with run counts by final state and their latest event."""
    return L.lineage_jobs(_events(spark, source_dir))


def lineage_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dataset-to-job and job-to-dataset edges from all run events."""
    return L.lineage_edges(_events(spark, source_dir))


def trace_upstream(spark: SparkSession, source_dir: str, start: str = "marts.fct_trips") -> DataFrame:
    """Upstream datasets of ``start`` with shortest distance."""
    return L.trace_upstream(L.lineage_edges(_events(spark, source_dir)), start)


def lineage_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every output dataset's ancestors with shortest distance."""
    return L.lineage_closure(L.lineage_edges(_events(spark, source_dir)))


def trace_columns(
    spark: SparkSession, source_dir: str, start: tuple[str, str] = ("marts.agg_daily_revenue", "avg_tip_pct")
) -> DataFrame:
    """Source columns behind ``start`` through declared column lineage."""
    return L.trace_columns(read_table(spark, source_dir, "column_lineage"), start)


def outdated_datasets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Datasets that were never completed, or built before something upstream of them."""
    return L.outdated_datasets(_events(spark, source_dir))


def trace_failed_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source columns behind the failed and warning tests of the latest suite run."""
    history, edges = (read_table(spark, source_dir, name) for name in ("test_results", "column_lineage"))
    return L.trace_failed_tests(history, _rules(spark, source_dir), edges)


def trace_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing files of the implausible fact rows, with counts."""
    return L.trace_bad_rows(lazy_fct(spark, source_dir, carry=["source_file"]))


# ---------------------------------------------------------------- sources


def scan_evolved_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both trip file generations as one table, aligned by name with widened types."""
    return scan_evolved([raw_trips(spark, source_dir), read_table(spark, source_dir, "raw_trips_legacy")])


def parse_trip_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed trips of the topic's JSON-object messages, one per message; others quarantined."""
    feed = read_table(spark, source_dir, "trip_feed")
    quarantined(feed).write.mode("overwrite").parquet(f"{workspace(spark, 'feed')}/quarantine")
    return parse_feed(feed)


# The hand-written trip that the append and the drill insert (raw layout).
DRILL_TRIP = {
    "VendorID": 1,
    "tpep_pickup_datetime": _dt.datetime(2023, 1, 15, 10, 0, 0),
    "tpep_dropoff_datetime": _dt.datetime(2023, 1, 15, 9, 0, 0),
    "passenger_count": 1.0,
    "trip_distance": 5.0,
    "PULocationID": 132,
    "DOLocationID": 236,
    "payment_type": 1,
    "fare_amount": 10.0,
    "tip_amount": 2.0,
    "total_amount": 13.0,
}


def drill_rows(spark: SparkSession, source_file: str | None = None) -> DataFrame:
    """The hand-written trip as a one-row DataFrame; other columns are left out."""
    row = dict(DRILL_TRIP)
    fields = [f for f in RAW_TRIPS.fields if f.name in row]
    if source_file is not None:
        row.update(source_file=source_file, source_row=0)
        fields = [f for f in RAW_TRIPS.fields if f.name in row]
    schema = T.StructType(fields)
    return spark.createDataFrame([tuple(row[f.name] for f in fields)], schema)


def _landing_copy(spark: SparkSession, source_dir: str, name: str) -> str:
    """Copy the landed rows into this run's own table, partitioned by landing file."""
    path = f"{workspace(spark, name)}/raw_trips"
    TB.write_landing(raw_trips(spark, source_dir), path)
    return path


def append_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert the hand-written trip into the raw table; omitted columns become NULL."""
    path = _landing_copy(spark, source_dir, "append")
    TB.append_rows(drill_rows(spark), path, RAW_TRIPS)
    return TB.read_landing(spark, path, RAW_TRIPS)


def delete_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete the refund rows (fare_amount < 0) from the raw table, then rebuild the rollup."""
    path = _landing_copy(spark, source_dir, "delete")
    TB.delete_where(spark, path, RAW_TRIPS, F.col("fare_amount") < 0)
    table = TB.read_landing(spark, path, RAW_TRIPS)
    rollup = f"{path}_agg_daily_revenue"
    fct = M.fact_from_lake(to_lake(table), lazy_zones(spark, source_dir))
    TB.write_sorted(M.agg_daily_revenue(fct), rollup, ["pickup_date"], bounded=True)
    return table


# ---------------------------------------------------------------- streaming


def _run_feed_stream(spark: SparkSession, source_dir: str) -> ST.FeedPaths:
    """Run the topic stream to the end of the available messages; returns its paths."""
    paths = ST.FeedPaths(workspace(spark, "stream"))
    topic = table_path(source_dir, "trip_feed")
    if topic in [f.replace("file://", "").replace("file:", "") for f in spark.read.parquet(topic).inputFiles()]:
        folder, glob = source_dir, "trip_feed.parquet"
    else:
        folder, glob = topic, None
    query = ST.start_feed_stream(
        spark, folder, lazy_zones(spark, source_dir), paths, file_glob=glob, available_now=True
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return paths


def stream_late_redelivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of a topic that lands as three files, with the file of each message's first delivery.

    The stream stops after each file and resumes when the next one is there.
    """
    configure(spark)
    paths = ST.FeedPaths(workspace(spark, "stream"))
    for newest in (1, 2, 3):
        landed = f"{source_dir.rstrip('/')}/trip_feed_file[1-{newest}].parquet"
        query = ST.start_feed_stream(spark, landed, lazy_zones(spark, source_dir), paths, schema=TRIP_FEED_FILE)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    number = F.regexp_extract(ST.FEED_FILE, r"trip_feed_file(\d+)", 1).cast("int")
    fct = ST.read_stream_fact(spark, paths, [ST.FEED_FILE]).withColumn(ST.FEED_FILE, number)
    return fct.withColumn("kafka_partition", F.col("kafka_partition").cast("long"))


def stream_ingest_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows landed by the streaming query over the whole topic."""
    return ST.read_stream_fact(spark, _run_feed_stream(spark, source_dir))


def stream_daily_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals kept current by the streaming query, merged from its partials."""
    return ST.read_stream_rollup(spark, _run_feed_stream(spark, source_dir))


# ---------------------------------------------------------------- runs




def scheduled_run(spark: SparkSession, source_dir: str, run_at: _dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """Ingest, rebuild all models, run and store the test suite; one summary row."""
    return RUN.scheduled_run(
        spark, raw_trips(spark, source_dir), zone_seed(spark, source_dir), workspace(spark, "scheduled"), run_at
    )


def bad_row_drill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inject a bad trip, detect and trace it, delete it and confirm the rebuild is clean."""
    root = workspace(spark, "drill")
    landing = f"{root}/raw_trips"
    TB.write_landing(raw_trips(spark, source_dir), landing)
    return RUN.bad_row_drill(spark, landing, zone_seed(spark, source_dir), drill_rows(spark, "manual_insert"), root)


def incremental_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three runs over one store, each taking in only files it lacks: older files, newer ones, nothing new."""
    configure(spark)
    store = MartStore(spark, workspace(spark, "store"))
    seed = zone_seed(spark, source_dir)
    older = landed_files(read_table(spark, source_dir, "raw_trips_legacy"), "raw_trips_legacy")
    both = older.unionByName(landed_files(raw_trips(spark, source_dir), "raw_trips"))
    for landed in (older, both, both):
        store.add(landed, seed)
    return store.agg_daily_revenue()


def stored_marts(spark: SparkSession, source_dir: str, marts: str | None = None) -> MartStore:
    """The marts kept in the folder ``marts``, with all files landed by now; a new folder if none is named."""
    store = MartStore(spark, marts or workspace(spark, "store"))
    store.add(landed_files(raw_trips(spark, source_dir), "raw_trips"), zone_seed(spark, source_dir))
    return store


def fare_quartiles_by_period(spark: SparkSession, source_dir: str, marts: str | None = None) -> DataFrame:
    """Fare quartiles per payment type for every week and month, from summaries stored per day."""
    return stored_marts(spark, source_dir, marts).fare_quartiles()


def refresh_dashboards(spark: SparkSession, source_dir: str, marts: str | None = None) -> DataFrame:
    """Take in newly landed files, then store the datasets of all dashboards; one row per dataset."""
    store = stored_marts(spark, source_dir, marts)
    return D.refresh(store, read_table(spark, source_dir, "test_results"), DEFAULT_AS_OF)


# ---------------------------------------------------------------- reviews


def test_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each test stopped passing, how badly, and when it recovered."""
    return Q.test_incidents(read_table(spark, source_dir, "test_results"))


def compare_validation_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips that the data tests catch, that the expectations catch, and that both do."""
    return Q.compare_validation_layers(lazy_fct(spark, source_dir))


def double_counted_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips and revenue counted twice, by records landed again or zones listed again."""
    record = ["source_file", "source_row"]
    trips = M.stg_trips(lazy_lake(spark, source_dir, record), record)
    return S.double_counted_revenue(trips, lazy_fct(spark, source_dir), record)


def report_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each day had arrived when its report went out the next morning."""
    fct = stream_ingest_trips(spark, source_dir)
    key = ["kafka_partition", "kafka_offset"]
    arrival = read_table(spark, source_dir, "trip_feed").groupBy(*key).agg(F.min("kafka_ts").alias("kafka_ts"))
    return S.report_completeness(fct.join(arrival, key), "kafka_ts")


def builds_on_stale_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed runs that read what a failed build, or one after it, had left."""
    return L.builds_on_stale_data(_events(spark, source_dir))


def lineage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dataset pairs missing from the run events or from the declared columns."""
    return L.lineage_gaps(_events(spark, source_dir), read_table(spark, source_dir, "column_lineage"))
