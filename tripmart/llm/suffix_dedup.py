"""Removes byte strings that occur more than once, by suffix arrays.

Two equal strings of ``length`` bytes have their smallest-hashed k-gram at the same
place. That k-gram is their anchor: all strings that share an anchor overlap in one
fragment of text, and only fragments with the same anchor can hold the same
string. A shared string also reaches at least half of its remaining length to the left or to
the right of the anchor. Distinct fragments that agree on one of these two contexts are
brought together, and a suffix array over them puts equal strings next to each other.

Texts are compressed before they are sent to where fragments are cut out or strings removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.documents import id_and_text
from tripmart.session import workspace

# Bytes of a k-gram, at most; short strings use shorter ones.
GRAM = 64


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes in lexicographic order, by prefix doubling.

    Suffixes are ranked by their first seven bytes; the ranks of a suffix and of the one that
    follows its ranked prefix then give the rank by a prefix twice as long, until all ranks differ.
    """
    n, step = len(text), 7
    data = np.append(np.frombuffer(text, np.uint8).astype(np.int64) + 1, np.zeros(step, np.int64))
    key = np.zeros(n, np.int64)
    for k in range(step):
        key = key * 257 + data[k : n + k]
    while True:
        order = np.argsort(key, kind="stable")
        in_order = key[order]
        ranks = np.cumsum(np.append(True, in_order[1:] != in_order[:-1])[:n])
        if step >= n or ranks[-1] == n:
            return order.tolist()
        key[order] = ranks
        following = np.append(key[step:], np.zeros(step, np.int64))
        key = key * (n + 1) + following
        step *= 2


def repeated_starts(fragments: list[bytes], length: int) -> list[list[int]]:
    """For each fragment the starts of the strings of ``length`` bytes that occur elsewhere in the fragments."""
    edges = np.cumsum([0, *map(len, fragments)])
    text = b"".join(fragments)
    order = np.array(suffix_array(text), np.int64)
    own = np.searchsorted(edges, order, side="right") - 1
    order = order[order + length <= edges[own + 1]].tolist()
    found: set[int] = set()
    for a, b in zip(order, order[1:]):
        if text[a : a + length] == text[b : b + length]:
            found.update((a, b))
    result: list[list[int]] = [[] for _ in fragments]
    for start in sorted(found):
        row = int(np.searchsorted(edges, start, side="right")) - 1
        result[row].append(start - int(edges[row]))
    return result


def ranges(starts: list[int]) -> list[int]:
    """First and last of each run of consecutive starts, one after the other."""
    at = np.array(starts, np.int64)
    breaks = np.flatnonzero(np.diff(at) != 1)
    return np.stack([at[np.append(0, breaks + 1)], at[np.append(breaks, -1)]], axis=1).ravel().tolist() if starts else []


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every k-gram, built from those of half its size; equal grams have equal hashes."""
    value = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    step = 1
    while step < size:
        value = (value[:-step] * np.uint64(0xD6E8FEB86659FD93)) ^ (value[step:] >> np.uint64(7)) ^ (value[step:] << np.uint64(29))
        value *= np.uint64(0xFF51AFD7ED558CCD)
        value ^= value >> np.uint64(32)
        step *= 2
    return value


def anchored(data: bytes, length: int) -> list[tuple[int, int, int, int, int, int]]:
    """``anchor, first, last, digest, left, right`` of each fragment.

    The strings of ``length`` bytes that begin from first to last share an anchor.
    ``left`` and ``right`` hash the contexts beside it; where no string reaches that
    far, they are the fragment's own digest, which no other fragment shares.
    """
    if len(data) < length:
        return []
    size = GRAM
    while 2 * size > length and size > 1:
        size //= 2
    hashes = gram_hashes(np.frombuffer(data, np.uint8), size)
    span = length - size + 1
    # The smallest hash among span k-grams, the leftmost of equal ones, by doubling the span.
    best = np.arange(len(hashes))
    step = 1
    while 2 * step <= span:
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] < hashes[left], right, left)
        step *= 2
    left, right = best[: len(data) - length + 1], best[span - step :][: len(data) - length + 1]
    best = np.where(hashes[right] < hashes[left], right, left)
    first = np.flatnonzero(np.append(True, best[1:] != best[:-1]))
    last = np.append(first[1:], len(best)) - 1
    context = (length - size + 1) // 2
    found = []
    for anchor, at, a, b in zip(hashes[best[first]].tolist(), best[first].tolist(), first.tolist(), last.tolist()):
        own = xxhash.xxh3_64_intdigest(data[a : b + length])
        after = at + size
        left = xxhash.xxh3_64_intdigest(data[at - context : at], 1) if at - context >= a else own
        right = xxhash.xxh3_64_intdigest(data[after : after + context], 2) if after + context <= b + length else own
        found.append((anchor, a, b, own, left, right))
    return found


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: texts without the bytes of repeated strings.

    A byte goes when a string of ``length`` bytes that covers it also starts anywhere else,
    in the same document too; every occurrence goes, judged on the input. ``kept`` is
    binary, since a cut may split a character. Null and empty texts have no bytes.
    Ids must be unique; a document without an id loses nothing.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                own = anchored(text.encode("utf-8", "replace"), length)
                rows += [row] * len(own)
                found += own
            columns = np.array(found, np.uint64).reshape(-1, 6).view(np.int64).T
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *map(pa.array, columns)],
                names=["doc_id", "anchor", "first", "last", "digest", "left", "right"],
            )

    path = workspace(spark, "byte-anchors")
    schema = f"doc_id {id_type}, anchor long, first long, last long, digest long, left long, right long"
    texts.where("doc_id IS NOT NULL").mapInArrow(list_anchors, schema).write.parquet(path)
    places = spark.read.parquet(path)
    # One place stands for all copies of a fragment; its strings recur if it has copies.
    place = F.struct("doc_id", "first", "last")
    fragments = places.groupBy("anchor", "digest", "left", "right").agg(F.min(place).alias("place"), F.count("*").alias("copies"))
    alike = [F.count("*").over(Window.partitionBy("anchor", side)) for side in ("left", "right")]
    wanted = (
        fragments.repartition("anchor")
        .withColumn("alike_left", alike[0])
        .withColumn("alike_right", alike[1])
        .where("alike_left > 1 OR alike_right > 1")
        .groupBy(F.col("place.doc_id").alias("wanted_id"))
        .agg(F.collect_list(F.struct("anchor", "digest", "place.first", "place.last")).alias("wanted"))
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            data = [text.encode("utf-8", "replace") for text in batch.column("text").to_pylist()]
            packed = pa.array([codec.compress(own, asbytes=True) for own in data], pa.binary())
            yield pa.record_batch([batch.column("doc_id"), pa.array(map(len, data), pa.int64()), packed], names=["doc_id", "size", "packed"])

    packed = texts.mapInArrow(pack, f"doc_id {id_type}, size long, packed binary")

    def unpack(batch: pa.RecordBatch) -> Iterator[bytes]:
        codec = pa.Codec("zstd")
        for size, data in zip(batch.column("size").to_pylist(), batch.column("packed").to_pylist()):
            yield codec.decompress(data, size, asbytes=True) if size else b""

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("wanted").is_valid())
            for data, wanted in zip(unpack(batch), batch.column("wanted")):
                own = wanted.values.flatten()
                first, last = own[2].to_pylist(), own[3].to_pylist()
                fragments = pa.array([data[a : b + length] for a, b in zip(first, last)], pa.binary())
                yield pa.record_batch([own[0], own[1], fragments], names=["anchor", "digest", "fragment"])

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        starts = [ranges(found) for found in repeated_starts(rows.column("fragment").to_pylist(), length)]
        return pa.table(
            [rows.column("anchor"), rows.column("digest"), pa.array(starts, pa.list_(pa.int64()))], names=["anchor", "digest", "starts"]
        )

    recurring = (
        packed.join(wanted, F.col("doc_id") == F.col("wanted_id"), "left")
        .select("size", "packed", "wanted")
        .mapInArrow(cut_out, "anchor long, digest long, fragment binary")
        .groupBy("anchor")
        .applyInArrow(compare, "anchor long, digest long, starts array<long>")
        .where(F.size("starts") > 0)
    )
    copied = fragments.where("copies > 1").select("anchor", "digest").withColumn("copied", F.lit(True))
    spans = (
        places.join(copied, ["anchor", "digest"], "left")
        .join(recurring, ["anchor", "digest"], "left")
        .where("copied OR starts IS NOT NULL")
        .select(
            "doc_id",
            F.when(F.col("copied"), F.array("first", "last"))
            .otherwise(F.transform("starts", lambda s: s + F.col("first")))
            .alias("starts"),
        )
        .groupBy(F.col("doc_id").alias("covered_id"))
        .agg(F.flatten(F.collect_list("starts")).alias("starts"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, starts in zip(unpack(batch), batch.column("starts")):
                data = np.frombuffer(text, np.uint8)
                gone = np.zeros(len(data) + 1, np.int64)
                if starts.is_valid:
                    first, last = starts.values.to_numpy().reshape(-1, 2).T
                    np.add.at(gone, first, 1)
                    np.add.at(gone, last + length, -1)
                gone = np.cumsum(gone)[:-1] > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                runs.append(int((gone & ~np.append(False, gone)[:-1]).sum()))
                kept.append(data[~gone].tobytes())
            yield pa.record_batch(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    joined = packed.join(spans, F.col("doc_id") == F.col("covered_id"), "left").select("doc_id", "size", "packed", "starts")
    return joined.mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
