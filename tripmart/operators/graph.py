"""Reachability with shortest distances over lineage graphs.

Breadth-first search as a loop of joins: each level joins the frontier to
the edges, drops the (origin, node) pairs already reached with an anti-join,
and checkpoints the new level to the shared checkpoint folder so the plan
does not grow with the depth. A pair is first reached at its shortest
distance, and because reached pairs are never expanded again the search ends
on cycles and does not multiply paths through diamonds. The number of Spark
jobs grows with the depth of the graph, not with its size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import shared_dir

Step = Callable[[DataFrame], DataFrame]


def _once(edges: DataFrame) -> DataFrame:
    """Distinct edges, derived and stored once however many levels a search has."""
    shared_dir(edges.sparkSession)
    return edges.distinct().checkpoint(eager=True)


def direct_step(edges: DataFrame, child: Sequence[str], parent: Sequence[str], node: Sequence[str]) -> Step:
    """A step that follows edges from child node columns to parent node columns.

    The returned function maps a frontier ``(o_*, n_*)`` to the parents
    ``(o_*, n_*)`` of its nodes; ``node`` names the node fields.
    """
    e = _once(
        edges.select(
            *[F.col(c).alias(f"__c_{k}") for c, k in zip(child, node)],
            *[F.col(p).alias(f"__p_{k}") for p, k in zip(parent, node)],
        )
    )

    def step(frontier: DataFrame) -> DataFrame:
        cond = None
        for k in node:
            term = frontier[f"n_{k}"] == e[f"__c_{k}"]
            cond = term if cond is None else cond & term
        joined = frontier.join(e, cond, "inner")
        origin = [c for c in frontier.columns if c.startswith("o_")]
        return joined.select(*origin, *[F.col(f"__p_{k}").alias(f"n_{k}") for k in node])

    return step


def via_step(
    outputs: DataFrame, inputs: DataFrame, node: str, via: Sequence[str]
) -> Step:
    """A step through an intermediate (such as a job) instead of listed pairs.

    A node's parents are the ``inputs`` of every ``via`` that lists the node
    among its ``outputs``. The frontier is joined to the outputs, reduced to
    distinct (origin, via) pairs, then joined to the inputs, so no input x
    output pairs of one job are ever materialised.
    """
    outs = _once(outputs.select(*via, F.col(node).alias("__out")))
    ins = _once(inputs.select(*via, F.col(node).alias("__in")))

    def step(frontier: DataFrame) -> DataFrame:
        origin = [c for c in frontier.columns if c.startswith("o_")]
        jobs = (
            frontier.join(outs, frontier[f"n_{node}"] == outs["__out"], "inner")
            .select(*origin, *via)
            .distinct()
        )
        return jobs.join(ins, list(via), "inner").select(*origin, F.col("__in").alias(f"n_{node}"))

    return step


def reach(starts: DataFrame, step: Step, node: Sequence[str], max_depth: int | None = None) -> DataFrame:
    """All nodes reachable from each start by one or more steps, with shortest depth.

    ``starts`` has columns ``o_<k>`` (the origin) and ``n_<k>`` (the node the
    search starts from, normally the origin itself) for each node field k.
    Output ``o_*, n_*, depth``. A start appears in its own result only when
    it lies on a cycle, at the length of its shortest cycle.
    """
    shared_dir(starts.sparkSession)
    keys = [c for c in starts.columns if c.startswith("o_")] + [f"n_{k}" for k in node]
    frontier = step(starts).dropDuplicates(keys).withColumn("depth", F.lit(1)).checkpoint(eager=True)
    reached = frontier
    depth = 1
    while not frontier.isEmpty():
        if max_depth is not None and depth >= max_depth:
            break
        depth += 1
        nxt = (
            step(frontier.drop("depth"))
            .dropDuplicates(keys)
            .join(reached.select(*keys), keys, "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint(eager=True)
        )
        reached = reached.unionByName(nxt)
        frontier = nxt
    return reached


def closure(direct: DataFrame) -> DataFrame:
    """All pairs ``origin, node`` that the links of ``direct`` connect in one or more steps, with the fewest steps as ``depth``.

    The distance covered doubles with every round: a pair more than c and up to 2c steps
    apart has a node in between that lies exactly c steps from the origin. The
    number of Spark jobs so grows with the logarithm of the graph's depth. An
    origin is linked to itself only when it lies on a cycle.
    """
    known = _once(direct.select("origin", "node")).withColumn("depth", F.lit(1))
    covered = 1
    while True:
        ahead = known.where(F.col("depth") == covered).select("origin", F.col("node").alias("middle"))
        behind = known.select(F.col("origin").alias("middle"), "node", (F.col("depth") + covered).alias("depth"))
        found = (
            ahead.join(behind, "middle")
            .groupBy("origin", "node")
            .agg(F.min("depth").alias("depth"))
            .join(known.select("origin", "node"), ["origin", "node"], "left_anti")
            .checkpoint(eager=True)
        )
        if found.isEmpty():
            return known
        known = known.unionByName(found)
        covered *= 2


def _two_largest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The two largest different values of ``carried`` for every key, one row each."""
    largest = rows.groupBy(*key).agg(F.max("carried").alias("largest"))
    others = rows.join(largest, list(key)).where(F.col("carried") < F.col("largest"))
    second = others.groupBy(*key).agg(F.max("carried").alias("carried"))
    return largest.withColumnRenamed("largest", "carried").unionByName(second)


def largest_upstream(values: DataFrame, outputs: DataFrame, inputs: DataFrame, node: str, via: Sequence[str]) -> DataFrame:
    """The largest value among all nodes upstream of each node, itself left out: ``node, value``.

    ``values`` has one ``value`` per node; a node's parents are the ``inputs`` of every
    ``via`` that lists it among its ``outputs``. Values are carried one step further per
    round until nothing changes, so cycles end and no pairs of nodes are built. Two
    values travel with the node they come from: on a cycle the largest may
    be the node's own.
    """
    shared_dir(values.sparkSession)
    outs, ins = _once(outputs.select(*via, node)), _once(inputs.select(*via, node))
    own = values.where(F.col("value").isNotNull()).select(node, F.struct("value", F.col(node).alias("of")).alias("carried"))
    own = own.checkpoint(eager=True)
    upstream, before = own.limit(0), None
    while True:
        by_step = _two_largest(ins.join(own.unionByName(upstream), node).select(*via, "carried"), via)
        upstream = _two_largest(outs.join(by_step, list(via)).select(node, "carried"), [node]).checkpoint(eager=True)
        now = tuple(upstream.agg(F.count("*"), F.sum(F.xxhash64(node, "carried").cast("decimal(38,0)"))).first())
        if now == before:
            others = upstream.where(F.col("carried.of") != F.col(node))
            return others.groupBy(node).agg(F.max("carried.value").alias("value"))
        before = now
