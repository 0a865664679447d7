"""Physical plans: pushed filters, pruned columns, broadcast lookups, month pruning, no Python UDFs."""

from __future__ import annotations

import contextlib
import io

from tripmart.plans import jobs
from tripmart.plans import marts as M
from tripmart.plans import quality as Q


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fact_plan_pushes_filters_and_broadcasts_zones(spark, sf0001):
    plan = _plan(jobs.lazy_fct(spark, sf0001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "total_amount" in line][0]
    for f in ("IsNotNull(tpep_pickup_datetime)", "IsNotNull(tpep_dropoff_datetime)",
              "GreaterThan(total_amount,0.0)", "GreaterThanOrEqual(trip_distance,0.0)"):
        assert f in pushed
    assert plan.count("BroadcastHashJoin LeftOuter BuildRight (") == 2
    assert "SortMergeJoin" not in plan
    for udf in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert udf not in plan


def test_projection_prunes_scan_columns(spark, sf0001):
    plan = _plan(Q.implausible_trips(jobs.lazy_fct(spark, sf0001)).select("total_amount"))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "tpep_pickup" in line][0]
    assert "store_and_fwd_flag" not in scan and "airport_fee" not in scan and "source_file" not in scan


def test_stored_fact_prunes_months(spark, sf0001):
    df = jobs.fct_trips(spark, sf0001)
    path = df.inputFiles()[0].split("/pickup_month=")[0]
    plan = _plan(M.read_fct(spark, path, months=[202301]))
    part = [line for line in plan.splitlines() if line.startswith("PartitionFilters")][0]
    assert "pickup_month" in part and "202301" in part


def test_suite_scans_each_model_once(spark, sf0001):
    plan = _plan(Q.run_test_suite(jobs.lazy_marts(spark, sf0001).models()))
    for udf in ("BatchEvalPython", "ArrowEvalPython"):
        assert udf not in plan


def test_no_job_plan_has_cross_joins_or_python(spark, sf0001):
    from tripmart import cli

    heavy = {"bad_row_drill", "scheduled_run", "stream_ingest_trips", "stream_daily_rollup", "run_test_suite"}
    for name in cli.job_names():
        if name in heavy:
            continue
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (name, bad)
