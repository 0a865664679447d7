"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PARTS = 64


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, longest: int = 50_000) -> pa.Table:
    """``text, label`` of at most ``per_label`` documents of each label, for the process that fits a model.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, label``. Ids are
    drawn by their hash, so the same input gives the same sample. Rows with a
    null id or label, and texts of over ``longest`` characters, are never drawn.
    An id that occurs several times gives one text, under its smallest label.
    """
    drawn = labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
    drawn = drawn.groupBy("doc_id").agg(F.min("label").alias("label"))
    # First within parts of each label, so that no task orders all ids of one.
    for parts in (["label", F.pmod(F.hash("doc_id"), F.lit(PARTS))], ["label"]):
        order = Window.partitionBy(*parts).orderBy(F.xxhash64("doc_id"), "doc_id")
        drawn = drawn.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_label).drop("nth")
    # The drawn ids are bounded by per_label and the number of labels.
    sample = docs.where(F.length("text") <= longest).join(F.broadcast(drawn), "doc_id")
    copies = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    sample = sample.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") == 1)
    return sample.orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "label").toArrow()
