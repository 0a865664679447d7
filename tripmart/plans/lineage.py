"""Lineage as tables: run histories, job summaries, dataset edges and traces.

Run events (START, RUNNING, COMPLETE, FAIL, ABORT) fold into one row per run;
their input and output dataset lists give the dataset graph, which the trace
queries walk breadth-first with shortest distances.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.operators.graph import closure, direct_step, largest_upstream, reach, via_step
from tripmart.plans.quality import IMPLAUSIBLE_TRIP
from tripmart.operators.checks import violations
from tripmart.session import shared_dir

TERMINAL = ["COMPLETE", "FAIL", "ABORT"]
# Tie-break among terminal events at the same time: higher wins.
TERMINAL_PRIORITY = {"FAIL": 3, "ABORT": 2, "COMPLETE": 1}
RUN_KEY = ["namespace", "job", "run_id"]


def _micros_between(start: F.Column, end: F.Column) -> F.Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def lineage_runs(events: DataFrame) -> DataFrame:
    """One row per run: event count, start, end, final state and duration in seconds.

    The end is the latest terminal event (COMPLETE, FAIL or ABORT; ties at the
    same time resolve FAIL before ABORT before COMPLETE); a run without one
    is RUNNING. Re-sent copies of events are counted. Event types compare
    exactly.
    """
    t = F.col("event_type")
    prio = F.when(t == "FAIL", 3).when(t == "ABORT", 2).when(t == "COMPLETE", 1)
    last_terminal = F.max(F.when(t.isin(TERMINAL), F.struct(F.col("event_time"), prio.alias("p"), t.alias("t"))))
    runs = events.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("events"),
        F.min(F.when(t == "START", F.col("event_time"))).alias("start_time"),
        last_terminal.alias("__end"),
        F.max("event_time").alias("last_event"),
    )
    return runs.select(
        *RUN_KEY,
        "events",
        "start_time",
        F.col("__end.event_time").alias("end_time"),
        F.coalesce(F.col("__end.t"), F.lit("RUNNING")).alias("state"),
        (_micros_between(F.col("start_time"), F.col("__end.event_time")) / F.lit(1e6)).alias("duration_s"),
        "last_event",
    )


def lineage_jobs(events: DataFrame) -> DataFrame:
    """Jobs by namespace: runs, runs by final state, and the time of the latest event."""
    runs = lineage_runs(events)
    s = F.col("state")
    return runs.groupBy("namespace", "job").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(s == "COMPLETE").alias("completed"),
        F.count_if(s == "FAIL").alias("failed"),
        F.count_if(s == "ABORT").alias("aborted"),
        F.count_if(s == "RUNNING").alias("running"),
        F.max("last_event").alias("last_event"),
    )


def lineage_edges(events: DataFrame) -> DataFrame:
    """Distinct (namespace, job, dataset, direction) edges from every event's inputs and outputs.

    NULL or empty lists and NULL elements add nothing; names compare exactly.
    """
    ins = events.select("namespace", "job", F.explode("inputs").alias("dataset"), F.lit("input").alias("direction"))
    outs = events.select("namespace", "job", F.explode("outputs").alias("dataset"), F.lit("output").alias("direction"))
    return ins.unionByName(outs).filter(F.col("dataset").isNotNull()).distinct()


def _sides(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What jobs write and what they read: ``namespace, job, dataset`` each."""
    outputs, inputs = (edges.filter(F.col("direction") == side) for side in ("output", "input"))
    return outputs.drop("direction"), inputs.drop("direction")


def _dataset_step(edges: DataFrame):
    outputs, inputs = _sides(edges)
    return via_step(outputs, inputs, "dataset", ["namespace", "job"])


def trace_upstream(edges: DataFrame, start: str = "marts.fct_trips") -> DataFrame:
    """Every upstream dataset of ``start`` with its shortest distance.

    A dataset's parents are the inputs of any job that outputs it.
    """
    spark = edges.sparkSession
    starts = spark.createDataFrame([(start, start)], "o_dataset string, n_dataset string")
    found = reach(starts, _dataset_step(edges), ["dataset"])
    return found.select(F.col("n_dataset").alias("dataset"), F.col("depth").cast("int").alias("depth"))


def lineage_closure(edges: DataFrame) -> DataFrame:
    """For every output dataset, all its upstream datasets with shortest distance.

    All origins are searched at once, twice as far in every round.
    """
    outputs, inputs = _sides(edges)
    jobs = ["namespace", "job"]
    parents = outputs.withColumnRenamed("dataset", "origin").join(inputs.withColumnRenamed("dataset", "node"), jobs)
    return closure(parents).select(
        F.col("origin").alias("dataset"), F.col("node").alias("ancestor"), F.col("depth").cast("int").alias("depth")
    )


def outdated_datasets(events: DataFrame) -> DataFrame:
    """Datasets to rebuild: something upstream was built later, or no run ever completed them.

    A dataset was built when the latest completed run of any job that writes it
    ended. Returns ``dataset, built_at, newest_upstream_at``. Datasets that no job writes
    never appear; equal times are up to date.
    """
    outputs, inputs = _sides(lineage_edges(events))
    jobs = ["namespace", "job"]
    completed = lineage_runs(events).filter(F.col("state") == "COMPLETE").groupBy(*jobs).agg(F.max("end_time").alias("end_time"))
    built = outputs.join(completed, jobs, "left").groupBy("dataset").agg(F.max("end_time").alias("value"))
    newest = largest_upstream(built, outputs, inputs, "dataset", jobs).withColumnRenamed("value", "newest_upstream_at")
    outdated = F.col("built_at").isNull() | (F.col("built_at") < F.col("newest_upstream_at"))
    return built.withColumnRenamed("value", "built_at").join(newest, "dataset", "left").where(outdated)


def _latest_before(builds: DataFrame, reads: DataFrame) -> DataFrame:
    """``dataset, start_time, end_time``: the greatest end of a build before each time a dataset was read.

    Times are ordered within days, and each day starts from the last build of the
    days before it, so that no task orders the whole history of a much used dataset.
    """
    time = builds.select("dataset", F.col("end_time").alias("at"), F.col("end_time").alias("built"))
    time = time.unionByName(reads.select("dataset", F.col("start_time").alias("at")), allowMissingColumns=True)
    time = time.distinct().withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy("dataset").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = time.groupBy("dataset", "day").agg(F.max("built").alias("last")).select("dataset", "day", F.max("last").over(earlier).alias("before"))
    # A read comes before a build that ended at the same time: its missing value sorts first.
    same_day = Window.partitionBy("dataset", "day").orderBy("at", "built").rowsBetween(Window.unboundedPreceding, 0)
    found = time.withColumn("latest", F.max("built").over(same_day)).where(F.col("built").isNull()).join(days, ["dataset", "day"])
    return found.select("dataset", F.col("at").alias("start_time"), F.coalesce("latest", "before").alias("end_time"))


def builds_on_stale_data(events: DataFrame) -> DataFrame:
    """Completed runs to repeat: the latest build of something they read had failed, or had itself read such data.

    A run reads of each input what the build that ended last before the run's start left
    behind; of builds that ended together, all count. Returns one row per run and input:
    ``namespace, job, run_id, dataset, start_time, failed_directly``, the last false if the fault
    lies further back. Faults spread one build further per round.
    """
    outputs, inputs = _sides(lineage_edges(events))
    jobs = ["namespace", "job"]
    runs = lineage_runs(events).select(*jobs, F.struct(*RUN_KEY).alias("run"), "start_time", "end_time", "state")
    builds = runs.where(F.col("end_time").isNotNull()).join(outputs, jobs)
    builds = builds.select("dataset", "end_time", F.col("run").alias("build"), (F.col("state") != "COMPLETE").alias("failed"))
    reads = runs.where(F.col("start_time").isNotNull()).join(inputs, jobs).select("run", "state", "start_time", "dataset")
    shared_dir(events.sparkSession)
    used = reads.join(_latest_before(builds, reads), ["dataset", "start_time"]).join(builds, ["dataset", "end_time"]).checkpoint()

    failed = used.where("failed").select(F.col("build").alias("n_run")).distinct()
    stale = reach(failed, direct_step(used, child=["build"], parent=["run"], node=["run"]), ["run"])
    stale = stale.select(F.col("n_run").alias("build"), F.lit(True).alias("stale"))
    found = used.where(F.col("state") == "COMPLETE").join(stale, "build", "left").where(F.col("failed") | F.col("stale"))
    found = found.groupBy("run", "dataset", "start_time").agg(F.max("failed").alias("failed_directly"))
    return found.select("run.*", "dataset", "start_time", "failed_directly")


def lineage_gaps(events: DataFrame, column_edges: DataFrame) -> DataFrame:
    """Pairs of datasets that only the runs or only the declared columns connect.

    Returns ``upstream, downstream, gap, column_edges``. ``gap`` is ``not_reported`` for a pair that is
    declared column by column but that no job's inputs and outputs show, and
    ``not_declared`` for the opposite. Paths through a third dataset do not count.
    """
    outputs, inputs = _sides(lineage_edges(events))
    pair = ["upstream", "downstream"]
    reported = inputs.withColumnRenamed("dataset", "upstream").join(outputs.withColumnRenamed("dataset", "downstream"), ["namespace", "job"])
    reported = reported.select(*pair, F.lit(True).alias("reported")).distinct()
    columns = column_edges.select(F.col("src_dataset").alias("upstream"), F.col("dst_dataset").alias("downstream"), "src_column", "dst_column")
    declared = columns.distinct().groupBy(*pair).agg(F.count(F.lit(1)).alias("column_edges"))
    one_sided = declared.join(reported, pair, "full").where(F.col("reported").isNull() | F.col("column_edges").isNull())
    gap = F.when(F.col("reported"), "not_declared").otherwise("not_reported")
    return one_sided.select(*pair, gap.alias("gap"), F.coalesce("column_edges", F.lit(0)).cast("long").alias("column_edges"))


def _column_step(column_edges: DataFrame):
    return direct_step(
        column_edges,
        child=["dst_dataset", "dst_column"],
        parent=["src_dataset", "src_column"],
        node=["dataset", "column_name"],
    )


def trace_columns(
    column_edges: DataFrame, start: Sequence[str] = ("marts.agg_daily_revenue", "avg_tip_pct")
) -> DataFrame:
    """Every source column behind ``start`` (dataset, column), with shortest distance."""
    spark = column_edges.sparkSession
    step = _column_step(column_edges)
    starts = spark.createDataFrame(
        [(start[0], start[1], start[0], start[1])],
        "o_dataset string, o_column_name string, n_dataset string, n_column_name string",
    )
    found = reach(starts, step, ["dataset", "column_name"])
    return found.select(
        F.col("n_dataset").alias("dataset"),
        F.col("n_column_name").alias("column_name"),
        F.col("depth").cast("int").alias("depth"),
    )


def trace_failed_tests(history: DataFrame, rules: DataFrame, column_edges: DataFrame) -> DataFrame:
    """The source columns behind every failed or warning test of the latest suite run.

    A test's columns are those that its rule names, or all declared columns of its
    model. All of them are traced at once, and only columns that have no parent
    themselves count as sources. Returns ``model_name, test_name, status, source_dataset,
    source_column``; a test without any source has one row with both NULL.
    """
    test = ["model_name", "test_name"]
    latest = history.agg(F.max("run_at")).scalar()
    failed = history.where((F.col("run_at") == latest) & F.col("status").isin("fail", "warn")).select(*test, "status").distinct()
    dataset = F.concat(F.lit("marts."), "model_name")
    names = F.filter(F.transform(F.split("column_name", ","), F.trim), lambda name: name != "")
    named = failed.select(*test).distinct().join(rules.select(*test, F.explode(names).alias("column_name")), test).distinct()
    unnamed = failed.select(*test).distinct().join(named, test, "left_anti").withColumn("dst_dataset", dataset)
    declared = column_edges.select("dst_dataset", F.col("dst_column").alias("column_name")).distinct()
    tested = named.unionByName(unnamed.join(declared, "dst_dataset").drop("dst_dataset"))
    tested = tested.select(*test, dataset.alias("o_dataset"), F.col("column_name").alias("o_column_name"))

    starts = tested.select("o_dataset", "o_column_name").distinct()
    starts = starts.select("*", F.col("o_dataset").alias("n_dataset"), F.col("o_column_name").alias("n_column_name"))
    found = reach(starts, _column_step(column_edges), ["dataset", "column_name"]).drop("depth")
    derived = column_edges.select(F.col("dst_dataset").alias("n_dataset"), F.col("dst_column").alias("n_column_name"))
    sources = found.join(derived, ["n_dataset", "n_column_name"], "left_anti")
    behind = tested.join(sources, ["o_dataset", "o_column_name"]).select(
        *test, F.col("n_dataset").alias("source_dataset"), F.col("n_column_name").alias("source_column")
    )
    return failed.join(behind.distinct(), test, "left")


def trace_bad_rows(fct_with_source: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Landing files that produced implausible fact rows, with how many each.

    ``fct_with_source`` is the fact table carrying each row's landing file.
    """
    bad = violations(fct_with_source, IMPLAUSIBLE_TRIP, [source_col])
    return bad.groupBy(source_col).agg(F.count(F.lit(1)).alias("violating_rows"))
