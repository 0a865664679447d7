"""Near-duplicate documents by SimHash fingerprints and covering codes.

A fingerprint has 64 bits, each the majority vote of the document's shingle
hashes. If two fingerprints differ in at most three bits, one of their halves
differs in at most one. The anchors for a half are the words of the perfect
Hamming code on 31 bits, which covers every value within one bit: a fingerprint
is filed at home under its nearest anchor and copied to every anchor within the
covering radius plus that one bit. Two such fingerprints thus always meet at the
home anchor of either, and only fingerprints at one anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import components
from tripmart.llm.documents import id_and_text, lower_words
from tripmart.session import workspace

SEED = 42
CODE_BITS = 31

# Fingerprints at one anchor that one task compares; larger sets are compared in parts.
TOGETHER = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority bits of the XXH64 values of all shingles of ``shingle`` lower-cased words.

    Repeated shingles count each time. A text of fewer words is one shingle; a
    text without words has fingerprint 0.
    """
    words = lower_words(text)
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(part, SEED) for part in parts), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` of every row; the 64 bits are kept in a signed integer."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def syndromes(values: np.ndarray) -> np.ndarray:
    """The XOR of the positions (from 1) of the set bits; 0 for a word of the code."""
    found = np.zeros(len(values), dtype=np.uint32)
    for bit in range(CODE_BITS):
        found ^= np.where(values >> np.uint32(bit) & np.uint32(1), np.uint32(bit + 1), np.uint32(0))
    return found


def flips_by_syndrome(reach: int) -> list[np.ndarray]:
    """For each syndrome the sets of at most ``reach`` bits whose flipping gives an anchor, fewest first."""
    flips: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    level = {(0, 0, 0)}  # flipped bits, their syndrome, highest position
    for _ in range(reach + 1):
        for bits, syndrome, _ in sorted(level):
            flips[syndrome].append(bits)
        level = {
            (bits | 1 << (at - 1), syndrome ^ at, at)
            for bits, syndrome, top in level
            for at in range(top + 1, CODE_BITS + 1)
        }
    return [np.array(f, dtype=np.uint32) for f in flips]


def anchors(prints: DataFrame, distance: int) -> DataFrame:
    """``anchor, fingerprint, home``: every anchor that a fingerprint must be filed under."""
    flips = flips_by_syndrome(1 + distance // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = batch.column("fingerprint").to_numpy().view(np.uint64)
            for half in (0, 1):
                part = (value >> np.uint64(32 * half)).astype(np.uint32) & np.uint32(2**CODE_BITS - 1)
                syndrome = syndromes(part)
                for s, flip in enumerate(flips):
                    own = np.flatnonzero(syndrome == s)
                    if len(own) and len(flip):
                        at = (part[own][:, None] ^ flip).astype(np.int64) | half << 32
                        yield pa.record_batch(
                            [
                                pa.array(at.ravel()),
                                pa.array(np.repeat(value[own].view(np.int64), len(flip))),
                                pa.array(np.tile(np.arange(len(flip)) == 0, len(own))),
                            ],
                            names=["anchor", "fingerprint", "home"],
                        )

    return prints.mapInArrow(run, "anchor long, fingerprint long, home boolean")


def star(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replaces links by as few as keep the same fingerprints connected."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def links_at_anchors(filed: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between fingerprints at most ``distance`` bits apart, enough to connect all that are linked.

    Where many fingerprints meet at one anchor, those at home there and the
    visitors are dealt out in parts, and each pair of parts is compared apart.
    """
    crowded = filed.groupBy("anchor").count().where(F.col("count") > TOGETHER)
    if crowded.isEmpty():
        dealt = filed.withColumn("cell", F.lit(0))
    else:
        split = crowded.select("anchor", F.ceil(F.col("count") / TOGETHER).cast("int").alias("parts"))
        parts, home = F.coalesce("parts", F.lit(1)), F.col("home")
        part = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")

        def cells(at_home: bool) -> Column:
            """At home a fingerprint meets every part of the visitors; as a visitor, every part of those at home."""
            return F.transform(
                F.sequence(F.lit(0), parts - 1),
                lambda other: F.struct(
                    (part * parts + other if at_home else other * parts + part).alias("cell"), F.lit(at_home).alias("home")
                ),
            )

        # Those at home also visit the other parts of those at home.
        both = F.when(parts > 1, F.concat(cells(True), cells(False))).otherwise(cells(True))
        dealt = (
            filed.join(split, "anchor", "left")
            .select("anchor", "fingerprint", F.explode(F.when(home, both).otherwise(cells(False))).alias("place"))
            .select("anchor", "fingerprint", "place.cell", "place.home")
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: pa.Table) -> pa.RecordBatch:
            anchor, cell = rows.column("anchor").to_numpy(), rows.column("cell").to_numpy()
            value = rows.column("fingerprint").to_numpy().view(np.uint64)
            group = np.cumsum(np.append(False, (anchor[1:] != anchor[:-1]) | (cell[1:] != cell[:-1])))
            left = np.flatnonzero(rows.column("home").to_numpy())  # homes come first in a group
            a, b = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
            step = 1
            while len(left):
                left = left[left + step < len(group)]
                left = left[group[left + step] == group[left]]
                near = left[np.bitwise_count(value[left] ^ value[left + step]) <= distance]
                a, b = np.append(a, value[near]), np.append(b, value[near + step])
                if len(a) > 1_000_000:
                    a, b = star(a, b)
                step += 1
            a, b = star(a, b)
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held is not None else rows
            last = held.column("anchor")[-1].as_py(), held.column("cell")[-1].as_py()
            anchor, cell = held.column("anchor").to_numpy(), held.column("cell").to_numpy()
            whole = int(np.argmax((anchor == last[0]) & (cell == last[1])))
            if whole:  # the last group may go on in the next batch
                yield linked(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield linked(held)

    return (
        dealt.repartition("anchor", "cell")
        .sortWithinPartitions("anchor", "cell", F.desc("home"))
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents linked by near fingerprints share a component.

    ``component_id`` is the smallest id in the component. Fingerprints are linked
    when they differ in at most ``distance`` bits; links chain. Equal
    fingerprints are compared once, however many documents have them. Rows that
    repeat each appear. An id that is null never names a component, unless all ids in it are null.
    """
    spark = docs.sparkSession
    path = workspace(spark, "fingerprints")
    fingerprints(docs, shingle, id_col, text_col).write.parquet(path)
    prints = spark.read.parquet(path)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    filed_path = workspace(spark, "anchors")
    anchors(distinct.select("fingerprint"), distance).write.parquet(filed_path)
    found = components(links_at_anchors(spark.read.parquet(filed_path), distance))
    joined = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    first = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(first, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
