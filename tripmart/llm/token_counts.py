"""Token counts of documents without materialising ids.

Pre-tokens (the space-led parts into which a text can be cut without changing
its encoding) are counted over the corpus, each distinct one is encoded once,
and the piece counts are joined to the pre-token frequencies of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.documents import id_and_text
from tripmart.llm.lexicon import frequent_values, look_up, unit_counts
from tripmart.llm.subwords import cut, part_encoder
from tripmart.session import workspace


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text, with their leading spaces."""
    if not text:
        return []
    first, *rest = cut(text)
    return [first, *(" " + part for part in rest)] if first else [" " + part for part in rest]


def piece_counts(units: DataFrame, definition: str) -> DataFrame:
    """Adds ``pieces``, the number of ids of each distinct pre-token."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = part_encoder(definition)
        for batch in batches:
            counts = [len(pieces(unit)) for unit in batch.column("unit").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(counts, pa.float64())], names=["unit", "n", "pieces"])

    return units.mapInArrow(encode, "unit string, n long, pieces double")


def token_counts(
    docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document.

    ``definition`` is the text of a byte-level BPE definition. No special
    tokens are added; special strings inside a text count as the library
    counts them. A null or empty text has 0 bytes and 0 tokens. Rows that
    share an id, null included, count as one document and add up.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col)
    path = workspace(spark, "piece-counts")
    piece_counts(unit_counts(texts, pre_tokens), definition).write.parquet(path)
    lexicon = spark.read.parquet(path)
    totals = look_up(texts, pre_tokens, lexicon, ["pieces"], frequent_values(lexicon, ["pieces"]))
    return totals.select("doc_id", "n_bytes", F.col("pieces").cast("long").alias("n_tokens"))
