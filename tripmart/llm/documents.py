"""Reading documents and splitting their texts into words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of an input folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns an operator needs, as ``doc_id`` and ``text``; a null text is empty."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z and leaves every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: str | None) -> list[bytes]:
    """Runs of bytes other than the six ASCII white-space characters, as UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


def lower_words(text: str | None) -> list[bytes]:
    """``words`` with A to Z lower-cased (``bytes.lower`` changes nothing else)."""
    return (text or "").encode("utf-8", "replace").lower().split()
