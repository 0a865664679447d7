"""Connected components of links between texts, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import workspace


def smallest(links: DataFrame, strict: bool) -> DataFrame:
    """One star step: every node hands its smallest neighbour on to the others.

    With ``strict`` false a node's larger neighbours are linked to the smallest
    node it knows; with ``strict`` true the same is done for its smaller ones.
    The two steps in turn flatten every component into a star around its
    smallest node, in a number of rounds that grows with the log of its size.
    """
    if strict:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    else:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    centre = near.groupBy("a").agg(F.min("b").alias("least"))
    centre = centre.select("a", F.least("a", "least").alias("centre"))
    joined = near.join(centre, "a")
    if strict:
        moved = joined.select(F.col("b").alias("a"), F.col("centre").alias("b"))
        moved = moved.unionByName(centre.select("a", F.col("centre").alias("b")))
    else:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("centre").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """``node, component``: the smallest node that each linked node reaches.

    ``links`` has comparable columns ``a`` and ``b`` without nulls; direction,
    repeats and links to oneself do not matter. Nodes without links to others
    are left out. Every round is written to the shared folder, so a lost
    executor costs one round at most.
    """
    spark = links.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = workspace(spark, "components")
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    def outline(frame: DataFrame) -> tuple:
        """Equal for two rounds only if no link changed."""
        return tuple(frame.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())

    current = stored(links.select("a", "b").where(F.col("a") != F.col("b")).distinct())
    before = outline(current)
    for _ in range(rounds):
        current = stored(smallest(smallest(current, strict=False), strict=True))
        after = outline(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"links still moved after {rounds} rounds")
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component")).distinct()
