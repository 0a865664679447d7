"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, one row per distinct text.
A batch of new documents is reduced to its distinct digests, which meet the
index in a sort-merge anti-join that leaves the index where it lies; what is new
is appended. Everything runs on DataFrame functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.documents import ascii_lower, id_and_text
from tripmart.session import workspace

BUCKETS = 64


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the document that holds it.

    ``path`` is the folder of the table, so a later session that names the same
    folder, id type and number of buckets goes on with the same index.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = BUCKETS):
        self.spark = spark
        self.table = f"digests_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        self.buckets = buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> None:
        """Appends the ``digest, keep_id`` rows whose digest is not in the index yet.

        Adding the same rows again changes nothing, so a job that stopped can be rerun.
        """
        fresh = groups.hint("merge").join(self.rows(), "digest", "left_anti").select("digest", "keep_id")
        # Dealt by bucket, so that each adds one file to the index however many tasks write.
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))
        fresh.repartition(self.buckets, bucket).write.insertInto(self.table)


def deduplicate(index: DigestIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Adds a batch of documents to the index and says which of them stay.

    Texts are equal when they are identical after lower-casing A to Z; a null
    text counts as empty. Returns one row per input row: ``doc_id``, ``keep_id``
    (the document that holds the text: one of an earlier batch, else the
    largest id of this one), ``group_size`` (rows of this batch with the text),
    ``kept`` and ``digest``. Repeated rows of the id that stays are all kept.
    Rows without an id are kept only if no row with an id has their text.
    """
    spark = docs.sparkSession
    path = workspace(spark, "text-digests")
    texts = id_and_text(docs, id_col, text_col)
    texts.select("doc_id", F.unhex(F.sha2(ascii_lower(F.col("text")), 256)).alias("digest")).write.parquet(path)
    digests = spark.read.parquet(path)
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    index.add(groups)
    holders = groups.drop("keep_id").join(index.rows(), "digest")
    return digests.join(holders, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )
