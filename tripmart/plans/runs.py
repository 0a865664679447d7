"""End-to-end runs: the scheduled build-and-test run and the bad-row drill.

A run emits START and COMPLETE (or FAIL) lineage events for each of its jobs,
with the datasets each job reads and writes, to an append-only events table
in the same layout the lineage queries read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans import lineage as L
from tripmart.plans import marts as M
from tripmart.plans import quality as Q
from tripmart.plans.store import MartStore
from tripmart.sources import tables as TB
from tripmart.sources.landing import ingest_trips, to_lake
from tripmart.sources.schemas import LINEAGE_EVENTS, RAW_TRIPS

LANDING_DATASET = "lake://landing/yellow_tripdata"
LAKE_DATASET = "lake://warehouse/taxi/yellow_trips"
SEED_DATASET = "seeds.taxi_zones"
MART_DATASETS = [f"marts.{name}" for name in M.MODEL_NAMES.values()]
HISTORY_DATASET = "quality.test_results"


class RunEvents:
    """Appends START / COMPLETE / FAIL events of one run's jobs to an events table."""

    def __init__(self, spark: SparkSession, path: str, namespace: str):
        self.spark, self.path, self.namespace = spark, path, namespace

    def _emit(self, event_type: str, job: str, run_id: str, inputs: Sequence[str], outputs: Sequence[str]) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = (now, event_type, self.namespace, job, run_id, list(inputs), list(outputs))
        self.spark.createDataFrame([row], LINEAGE_EVENTS).write.mode("append").parquet(self.path)

    @contextmanager
    def job(self, job: str, inputs: Sequence[str], outputs: Sequence[str]):
        """Emit START now, then COMPLETE when the block ends or FAIL if it raises."""
        run_id = str(uuid.uuid4())
        self._emit("START", job, run_id, inputs, outputs)
        try:
            yield run_id
        except BaseException:
            self._emit("FAIL", job, run_id, inputs, outputs)
            raise
        self._emit("COMPLETE", job, run_id, inputs, outputs)


def scheduled_run(
    spark: SparkSession, raw: DataFrame, seed: DataFrame, root: str, run_at: dt.datetime
) -> DataFrame:
    """Ingest landed trips, rebuild all models, run and store the 24 tests.

    Every stored table is fully replaced, so a rerun after a stop starts over
    and ends in the same state. Returns one row: lake_rows, fact_rows,
    passed, warned, failed, success (warnings never fail the run).
    """
    paths = M.MartPaths(root)
    events = RunEvents(spark, f"{root}/lineage/lineage_events", "trip_pipeline")
    history = f"{root}/quality/test_results"
    with events.job("ingest_yellow_trips", [LANDING_DATASET], [LAKE_DATASET]):
        lake = ingest_trips(spark, raw, paths.lake)
    with events.job("build_marts", [LAKE_DATASET, SEED_DATASET], MART_DATASETS):
        marts = M.build_from_lake(spark, lake, seed, paths)
    with events.job("run_test_suite", MART_DATASETS, [HISTORY_DATASET]):
        run = f"scheduled-{run_at:%Y%m%dT%H%M%S}"
        Q.store_results(Q.run_test_suite(marts.models()), history, run_at, run)
    return Q.suite_verdict(Q.read_history(spark, history, run)).select(
        lake.agg(F.count(F.lit(1))).scalar().alias("lake_rows"),
        marts.fct_trips.agg(F.count(F.lit(1))).scalar().alias("fact_rows"),
        "passed",
        "warned",
        "failed",
        "success",
    )


def contents(marts: M.Marts) -> dict[str, tuple]:
    """Number of rows of every stored table and the sum of their hashes, equal for equal rows in any order."""
    tables = {name: getattr(marts, name) for name in ("lake", "fct_trips", "dim_zones", "dim_dates", "agg_daily_revenue")}
    hashed = F.sum(F.xxhash64("*").cast("decimal(38,0)"))
    return {name: tuple(table.agg(F.count("*"), hashed).first()) for name, table in tables.items()}


def bad_row_drill(
    spark: SparkSession, landing: str, seed: DataFrame, bad_rows: DataFrame, root: str
) -> DataFrame:
    """Inject bad rows, detect and trace them, delete them and check the rebuild.

    ``landing`` is a landing table this run owns (partitioned by landing
    file); ``bad_rows`` are implausible trips with a landing file name of their
    own. Returns the trace taken after the insert: one row per landing file with
    implausible fact rows and how many. Raises if the plausibility test does not
    count every injected row, or if a table stored after the delete differs from
    the one built before the insert.
    """

    def build(name: str) -> M.Marts:
        return M.build_marts(spark, TB.read_landing(spark, landing, RAW_TRIPS), seed, M.MartPaths(f"{root}/{name}"))

    before = build("before")
    expected, known = contents(before), Q.implausible_trips(before.fct_trips).count()
    names = [r[0] for r in bad_rows.select("source_file").distinct().collect()]
    TB.append_rows(bad_rows, landing, RAW_TRIPS)
    spark.catalog.refreshByPath(landing)
    outcomes = Q.run_test_suite(build("with_bad_rows").models())
    plausible = outcomes.filter(F.col("test_name") == "assert_trip_distance_plausible").first()
    if plausible["status"] != "warn" or plausible["failures"] != known + bad_rows.count():
        raise RuntimeError("the plausibility test did not warn about every injected row")
    raw = TB.read_landing(spark, landing, RAW_TRIPS)
    fct = M.fact_from_lake(to_lake(raw, ["source_file"]), M.stg_zones(seed), ["source_file"])
    trace_path = f"{root}/trace"
    L.trace_bad_rows(fct).write.mode("overwrite").parquet(trace_path)
    TB.delete_where(spark, landing, RAW_TRIPS, F.col("source_file").isin(names))
    restored = contents(build("after"))
    changed = [name for name in expected if restored[name] != expected[name]]
    if changed:
        raise RuntimeError(f"tables after the delete differ from a build without the injected rows: {changed}")
    return spark.read.parquet(trace_path)


def repair_lost_days(store: MartStore, seed: DataFrame) -> DataFrame:
    """Finds days on which the stored fact table and rollup disagree, and rebuilds them from the landed trips.

    Neither table is derived anew for the comparison. Returns what it reported, one row
    per damaged day. Raises if the tables still disagree after the repair.
    """

    def reconciled() -> DataFrame:
        return Q.daily_count_reconciliation(store.fct_trips(), store.agg_daily_revenue(), "full")

    store.put({"damaged_days": reconciled()})
    report = store.table("damaged_days")
    damaged = [r["pickup_date"] for r in report.select("pickup_date").collect()]
    if damaged:
        store.rebuild_days(damaged, seed)
        if not reconciled().isEmpty():
            raise RuntimeError("the stored tables still disagree after the repair")
    return report
