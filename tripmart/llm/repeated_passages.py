"""Removes word passages that an earlier document already holds.

Every window of words is filed under one of the shorter runs in it, that with the
smallest hash, which serves as its anchor. Neighbouring windows mostly share
theirs, so a document has few anchors, and equal windows always have the same one. Only
windows whose anchor occurs in several documents need a closer look: these are
compared in full, and windows that overlap join up to the maximal exact repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.documents import id_and_text, words


def rolling(own: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, from those of the words."""
    count = max(0, len(own) - size + 1)
    value = np.full(count, size, np.uint64)
    for k in range(size):
        value = (value ^ own[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(32)
    return value.view(np.int64)


def word_hashes(text: str) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words(text)), np.uint64)


def window_anchors(own: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window: the smallest hash among its runs of half its length."""
    size = (window + 1) // 2
    hashes = rolling(own, size)
    count = max(0, len(own) - window + 1)
    smallest = hashes[:count]
    for k in range(1, window - size + 1):
        smallest = np.minimum(smallest, hashes[k : k + count])
    return smallest


def anchors(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id, anchor``: the distinct anchors of each document."""
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [np.unique(window_anchors(word_hashes(text), window)) for text in part.column("text").to_pylist()]
                rows = np.repeat(np.arange(len(found)), [len(own) for own in found])
                yield pa.record_batch([part.column("doc_id").take(pa.array(rows)), pa.array(np.concatenate(found))], names=["doc_id", "anchor"])

    return texts.mapInArrow(run, f"doc_id {id_type}, anchor long")


def windows_at(hits: DataFrame, window: int) -> DataFrame:
    """``doc_id, anchor, start, runs``: neighbouring windows of ``doc_id, text, anchors`` that share one of these anchors.

    ``runs`` has the hash of each window, ``start`` the first word of the first one.
    """
    id_type = hits.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in np.flatnonzero(batch.column("anchors").is_valid()).tolist():
                own = word_hashes(batch.column("text")[row].as_py())
                filed = window_anchors(own, window)
                starts = np.flatnonzero(np.isin(filed, batch.column("anchors")[row].values.to_numpy()))
                filed = filed[starts]
                first = np.flatnonzero(np.append(True, (np.diff(starts) != 1) | (np.diff(filed) != 0))[: len(starts)])
                edges = pa.array(np.append(first, len(starts)), pa.int32())
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(pa.array(np.full(len(first), row))),
                        pa.array(filed[first]),
                        pa.array(starts[first], pa.int32()),
                        pa.ListArray.from_arrays(edges, pa.array(rolling(own, window)[starts])),
                    ],
                    names=["doc_id", "anchor", "start", "runs"],
                )

    return hits.select("doc_id", "text", "anchors").mapInArrow(run, f"doc_id {id_type}, anchor long, start int, runs array<long>")


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each document without the words that earlier ones hold.

    A word goes when a run of ``window`` words that covers it also starts in a
    document with a smaller id. ``kept`` joins the other words by single spaces.
    Null and empty texts have no words. Ids must be unique; a document without an
    id loses nothing and takes nothing from others.
    """
    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    # Smallest and largest id beside every row, so that the rows are sent once and never stored.
    same_anchor, same_run = Window.partitionBy("anchor"), Window.partitionBy("anchor", "run")
    hits = (
        anchors(texts.where("doc_id IS NOT NULL"), window)
        .select("doc_id", "anchor", F.min("doc_id").over(same_anchor).alias("first"), F.max("doc_id").over(same_anchor).alias("last"))
        .where("first < last")
        .groupBy(F.col("doc_id").alias("hit_id"))
        .agg(F.collect_list("anchor").alias("anchors"))
    )
    # An outer join, like the last one: both then read the same shuffled texts.
    near = texts.join(hits, F.col("doc_id") == F.col("hit_id"), "left")
    covered = (
        windows_at(near, window)
        .repartition("anchor")
        .select("doc_id", "anchor", "start", F.posexplode("runs").alias("k", "run"))
        .withColumn("owner", F.min("doc_id").over(same_run))
        .where("owner < doc_id")
        .groupBy(F.col("doc_id").alias("covered_id"))
        .agg(F.collect_list(F.col("start") + F.col("k")).alias("places"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places")):
                own = words(text)
                gone = np.zeros(len(own) + window + 1, np.int64)
                if places.is_valid:
                    at = places.values.to_numpy()
                    gone[at] += 1
                    gone[at + window] -= 1
                gone = np.cumsum(gone)[: len(own)] > 0
                n_words.append(len(own))
                n_removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(own, gone.tolist()) if not g))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    joined = texts.join(covered, F.col("doc_id") == F.col("covered_id"), "left").select("doc_id", "text", "places")
    return joined.mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept string")
