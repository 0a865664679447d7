"""Lineage tables against brute-force results on small graphs with diamonds and cycles."""

from __future__ import annotations

import datetime as dt
from collections import deque
from random import Random

from tripmart.operators.graph import closure
from tripmart.plans import jobs
from tripmart.plans import lineage as L
from tripmart.plans.quality import HISTORY_SCHEMA
from tripmart.sources.schemas import COLUMN_LINEAGE, LINEAGE_EVENTS, TABLES

T = dt.datetime(2023, 1, 1, 10, 0, 0)


def _bfs(parents: dict[str, set[str]], start: str) -> dict[str, int]:
    depth, queue = {}, deque([(start, 0)])
    seen_start = False
    while queue:
        node, d = queue.popleft()
        for p in sorted(parents.get(node, ())):
            if p not in depth:
                depth[p] = d + 1
                queue.append((p, d + 1))
            if p == start:
                seen_start = True
    if not seen_start:
        depth.pop(start, None)
    return depth


def _events(spark, jobs_io):
    # Job runs made up for the test: (job, inputs, outputs).
    rows = []
    for i, (job, ins, outs) in enumerate(jobs_io):
        rows.append((T, "START", "ns", job, f"r{i}", ins, outs))
        rows.append((T + dt.timedelta(seconds=5), "COMPLETE", "ns", job, f"r{i}", ins, None))
    return spark.createDataFrame(rows, LINEAGE_EVENTS)


def test_trace_and_closure_with_diamond_and_cycle(spark):
    jobs_io = [
        ("j1", ["a"], ["b", "c"]),
        ("j2", ["b", "c"], ["d"]),
        ("j3", ["d", None], ["e"]),
        ("j4", ["e"], ["a"]),
        ("j5", [], ["z"]),
        ("j6", ["x"], ["y"]),
    ]
    edges = L.lineage_edges(_events(spark, jobs_io))
    parents: dict[str, set[str]] = {}
    for _, ins, outs in jobs_io:
        for o in outs or []:
            parents.setdefault(o, set()).update(i for i in ins if i is not None)
    got = {r.dataset: r.depth for r in L.trace_upstream(edges, "d").collect()}
    assert got == _bfs(parents, "d")
    assert got["d"] == 4
    closure = {(r.dataset, r.ancestor): r.depth for r in L.lineage_closure(edges).collect()}
    expected = {(o, a): d for o in parents for a, d in _bfs(parents, o).items()}
    assert closure == expected


def test_runs_fold_states_and_ties(spark):
    # Events made up for the test.
    e = [
        (T, "START", "ns", "j", "r1", None, None),
        (T + dt.timedelta(seconds=90, microseconds=500), "COMPLETE", "ns", "j", "r1", None, []),
        (T + dt.timedelta(seconds=90, microseconds=500), "FAIL", "ns", "j", "r1", None, None),
        (T, "START", "ns", "j", "r2", None, None),
        (T, "START", "ns", "j", "r2", None, None),
        (T + dt.timedelta(seconds=10), "RUNNING", "ns", "j", "r2", None, None),
        (T + dt.timedelta(seconds=3), "ABORT", "ns", "j", "r3", None, None),
    ]
    runs = {r.run_id: r for r in L.lineage_runs(spark.createDataFrame(e, LINEAGE_EVENTS)).collect()}
    assert runs["r1"].state == "FAIL" and runs["r1"].duration_s == 90.0005 and runs["r1"].events == 3
    assert runs["r2"].state == "RUNNING" and runs["r2"].end_time is None and runs["r2"].events == 3
    assert runs["r3"].start_time is None and runs["r3"].duration_s is None and runs["r3"].state == "ABORT"
    job = L.lineage_jobs(spark.createDataFrame(e, LINEAGE_EVENTS)).first()
    assert (job.runs, job.failed, job.running, job.aborted, job.completed) == (3, 1, 1, 1, 0)


def test_column_trace_on_cycle(spark):
    rows = [("s", "x", "t", "y"), ("t", "y", "u", "z"), ("u", "z", "t", "y"), ("s", "x", "t", "y")]
    edges = spark.createDataFrame(rows, COLUMN_LINEAGE)
    got = {(r.dataset, r.column_name): r.depth for r in L.trace_columns(edges, ("u", "z")).collect()}
    assert got == {("t", "y"): 1, ("s", "x"): 2, ("u", "z"): 2}


def test_trace_bad_rows_sums_to_violations(spark, odd):
    per_file = jobs.trace_bad_rows(spark, odd).collect()
    assert sum(r.violating_rows for r in per_file) == jobs.implausible_trips(spark, odd).count()


def test_closure_of_a_long_chain_covers_doubling_distances(spark):
    links = spark.createDataFrame([(n, n - 1) for n in range(1, 200)], "origin long, node long")
    found = closure(links)
    assert found.count() == 199 * 200 // 2
    assert found.where("origin - node <> depth").isEmpty()


def _runs(spark, jobs_io):
    # Runs made up for the test: (job, inputs, outputs, hour of its end, last event).
    rows = []
    for i, (job, ins, outs, hour, state) in enumerate(jobs_io):
        rows.append((T, "START", "ns", job, f"r{i}", ins, outs))
        rows += [(dt.datetime(2023, 1, 2, hour), state, "ns", job, f"r{i}", None, None)] * 2
    return spark.createDataFrame(rows, LINEAGE_EVENTS)


def test_outdated_datasets(spark):
    events = _runs(
        spark,
        [
            ("raw", [], ["a"], 5, "COMPLETE"),
            ("left", ["a"], ["b"], 4, "COMPLETE"),  # before "a"
            ("right", ["a"], ["c"], 6, "COMPLETE"),
            ("join", ["b", "c"], ["d"], 6, "COMPLETE"),  # as late as "c"
            ("never", ["a", "outside"], ["e"], 9, "FAIL"),
            ("after", ["e"], ["f"], 5, "COMPLETE"),  # equals "a", which lies behind "e"
            ("one", ["y"], ["x"], 8, "COMPLETE"),
            ("two", ["x"], ["y"], 7, "COMPLETE"),  # on a cycle with "x", built after it
            ("again", ["z"], ["z"], 3, "COMPLETE"),  # feeds itself only
            ("late", ["x"], ["w"], 1, "COMPLETE"),
            ("late", ["x"], ["w"], 9, "ABORT"),
        ],
    )
    at = {h: dt.datetime(2023, 1, 2, h) for h in range(10)}
    found = {r.dataset: (r.built_at, r.newest_upstream_at) for r in L.outdated_datasets(events).collect()}
    assert found == {"b": (at[4], at[5]), "e": (None, at[5]), "y": (at[7], at[8]), "w": (at[1], at[8])}


def test_failed_tests_lead_to_source_columns(spark):
    def edges(*links):
        rows = [(*source.split("."), f"marts.{target.split('.')[0]}", target.split(".")[1]) for source, target in links]
        return spark.createDataFrame([(a if a in ("lake", "seed") else f"marts.{a}", b, c, d) for a, b, c, d in rows], COLUMN_LINEAGE)

    columns = edges(
        ("lake.start", "trips.minutes"), ("lake.end", "trips.minutes"), ("lake.end", "trips.minutes"),
        ("trips.minutes", "daily.minutes"), ("lake.fare", "daily.fare"), ("seed.id", "zones.id"),
        ("loop.a", "loop.b"), ("loop.b", "loop.a"),
    )
    new, old = dt.datetime(2023, 1, 9), dt.datetime(2023, 1, 8)
    tests = [
        (new, "daily", "named", "fail", 1), (new, "daily", "named", "fail", 1), (new, "daily", "whole", "warn", 2),
        (new, "loop", "cycle", "fail", 1), (new, "zones", "ok", "pass", 0), (new, "zones", "odd", "FAIL", 1),
        (new, "trips", "elsewhere", "warn", 1), (old, "zones", "id", "fail", 1),
    ]
    rules = [("daily", "named", " minutes , ,minutes"), ("daily", "whole", None), ("trips", "elsewhere", "unknown"), ("zones", "named", "id")]
    rules = [(n, m, t, "not_null", c, "error", None, False) for n, (m, t, c) in enumerate(rules)]
    found = L.trace_failed_tests(
        spark.createDataFrame(tests, HISTORY_SCHEMA), spark.createDataFrame(rules, TABLES["quality_rules"]), columns
    )
    assert {tuple(r) for r in found.collect()} == {
        ("daily", "named", "fail", "lake", "start"),
        ("daily", "named", "fail", "lake", "end"),
        ("daily", "whole", "warn", "lake", "start"),
        ("daily", "whole", "warn", "lake", "end"),
        ("daily", "whole", "warn", "lake", "fare"),
        ("loop", "cycle", "fail", None, None),
        ("trips", "elsewhere", "warn", None, None),
    }
    assert found.count() == 7


def _stale_by_hand(events):
    """Runs on stale data, straight from the definition: look at every earlier build of every input."""
    runs, ins, outs = {}, {}, {}
    for at, kind, ns, job, run, inputs, outputs in events:
        r = runs.setdefault((ns, job, run), {"start": None, "end": None, "state": None})
        if kind == "START":
            r["start"] = min(at, r["start"] or at)
        else:
            r["end"], r["state"] = at, kind
        ins.setdefault((ns, job), set()).update(inputs or [])
        outs.setdefault((ns, job), set()).update(outputs or [])
    used = {}
    for key, r in runs.items():
        for dataset in ins[key[:2]] if r["start"] else ():
            earlier = [k for k, b in runs.items() if b["end"] and b["end"] < r["start"] and dataset in outs[k[:2]]]
            last = max((runs[k]["end"] for k in earlier), default=None)
            used[key, dataset] = [k for k in earlier if runs[k]["end"] == last]
    bad = {k for k, r in runs.items() if r["state"] in ("FAIL", "ABORT")}
    while new := {key for (key, _), builds in used.items() if key not in bad and bad & set(builds)}:
        bad |= new
    return {
        (*key, dataset, runs[key]["start"], any(runs[b]["state"] in ("FAIL", "ABORT") for b in builds))
        for (key, dataset), builds in used.items()
        if runs[key]["state"] == "COMPLETE" and bad & set(builds)
    }


def test_builds_on_stale_data(spark):
    # Runs made up for the test: hours apart over several days, with many ties.
    random = Random(3)
    graph = {"load": ([], ["a"]), "clean": (["a"], ["b"]), "join": (["a", "b", "c"], ["c"]), "copy": (["b"], ["a", "d"]), "read": (["c", "d"], [])}
    events = []
    for n in range(120):
        job = random.choice(list(graph))
        start = T + dt.timedelta(hours=random.randrange(150))
        if random.random() < 0.95:
            events.append((start, "START", "ns", job, f"r{n}", *graph[job]))
        if random.random() < 0.95:
            state = random.choices(["COMPLETE", "FAIL", "ABORT"], [8, 1, 1])[0]
            events.append((start + dt.timedelta(hours=random.randrange(4)), state, "ns", job, f"r{n}", None, None))
    expected = _stale_by_hand(events)
    assert {e[-1] for e in expected} == {True, False}
    found = [tuple(r) for r in L.builds_on_stale_data(spark.createDataFrame(events * 2, LINEAGE_EVENTS)).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_lineage_gaps(spark):
    events = _events(spark, [("j1", ["a"], ["b"]), ("j2", ["b", "x"], ["c"]), ("j3", ["s"], ["s"])])
    # Declared columns made up for the test; a to c is reported only through b.
    declared = [("a", "k", "b", "k"), ("a", "k", "b", "k"), ("a", "k", "c", "k"), ("a", "k", "c", "m"), ("a", "k", "c", "m"), ("b", "k", "C", "k")]
    columns = [dict(zip(("src_dataset", "src_column", "dst_dataset", "dst_column"), d)) for d in declared]
    edges = spark.createDataFrame([tuple(c.get(f) for f in COLUMN_LINEAGE.fieldNames()) for c in columns], COLUMN_LINEAGE)
    assert {tuple(r) for r in L.lineage_gaps(events, edges).collect()} == {
        ("a", "c", "not_reported", 2),
        ("b", "C", "not_reported", 1),
        ("b", "c", "not_declared", 0),
        ("x", "c", "not_declared", 0),
        ("s", "s", "not_declared", 0),
    }
