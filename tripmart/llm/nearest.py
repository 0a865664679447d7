"""Exact top-k search by inner product, reading sorted lists without random access.

The stored vectors are compared in blocks. For every dimension a block has a list of
its entries in order, and a query reads each list from the end that suits the sign of
its own entry. What was read so far gives every vector a lower and an upper bound of
its score: an entry not yet reached is at best the last one read and at worst the
one at the other end of the list. Reading stops for a block once only few vectors can
still be among the best, and those are scored in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripmart.llm.vectors import as_rows
from tripmart.session import workspace

# Vectors in one block of sorted lists, and queries compared with a block at once.
BLOCK = 4096
TOGETHER = 1024
# Entries of all queries that one pass over the vectors searches (32 MB).
PASS = 2**22
# Parts in which the lists of a block are read.
STEPS = 8
# A block's remaining vectors are scored in full once at most one in so many pairs is open.
OPEN = 32


def exact_type(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The cheapest number type in which all inner products of whole numbers are exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64


def possible(queries: np.ndarray, vectors: np.ndarray, lists: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple:
    """Pairs ``(query, vector)`` that can be among a query's ``k`` best, as two arrays of positions.

    ``lists`` holds each dimension's entries in rising order. ``floor`` is a score that each query's k-th best reaches at least; ``own`` marks
    pairs of a query with itself, which do not count.
    """
    count = len(vectors)
    rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
    both = np.hstack([rising, falling])
    for step in range(1, STEPS + 1):
        read = -(-count * step // STEPS)
        high, low = lists[count - read], lists[read - 1]  # the last entries read from either end
        seen_high, seen_low = vectors >= high, vectors <= low
        best = np.hstack([np.where(seen_high, vectors, high), np.where(seen_low, vectors, low)])
        upper = both @ best.T
        if count > k:
            worst = np.hstack([np.where(seen_high, vectors, lists[0]), np.where(seen_low, vectors, lists[-1])])
            lower = both @ worst.T
            lower[own] = lower.min(initial=0) - 1
            floor = np.maximum(floor, np.partition(lower, count - k, axis=1)[:, count - k])
        still = (upper >= floor[:, None]) & ~own
        if np.count_nonzero(still) * OPEN <= still.size:
            break
    return np.nonzero(still)


def best_of(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of every query's ``k`` highest scores, ties to the smaller id, grouped by query."""
    order = np.lexsort((vec_id, -score, query))
    sorted_query = query[order]
    nth = np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query)
    return order[nth < k]


def search(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` of the vectors in ``batches`` for every query, as ``query, vec_id, score``."""
    query, ids, scores = (np.zeros(0, dtype=np.int64) for _ in range(3))
    floor = np.full(len(queries), np.iinfo(np.int64).min)
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            vec_ids = part.column("vec_id").to_numpy()
            vectors = as_rows(part.column("vector"), queries.shape[1])
            vectors = vectors.astype(exact_type(queries, vectors))
            lists = np.sort(vectors, axis=0)
            for start in range(0, len(queries), TOGETHER):
                asked = slice(start, start + TOGETHER)
                mine = queries[asked].astype(vectors.dtype)
                rows, columns = possible(mine, vectors, lists, query_ids[asked, None] == vec_ids, floor[asked], k)
                found = np.einsum("ij,ij->i", mine[rows], vectors[columns]).astype(np.int64)
                query, ids, scores = np.append(query, rows + start), np.append(ids, vec_ids[columns]), np.append(scores, found)
            kept = best_of(query, scores, ids, k)
            query, ids, scores = query[kept], ids[kept], scores[kept]
            last = np.searchsorted(query, np.arange(len(queries)), side="right") - 1
            full = np.bincount(query, minlength=len(queries)) >= k
            floor[full] = scores[last[full]]
    yield pa.record_batch([pa.array(a, pa.int64()) for a in (query, ids, scores)], names=["query", "vec_id", "score"])


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, exactly.

    Both tables have ``vec_id`` (long) and ``vector``, whole numbers without nulls;
    a shorter vector counts as filled up with zeros. The largest entries' product times the
    length of a vector must fit 64 bits.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id. A vector with the
    query's own id is never among its results. Rows without an id take no part. Repeated
    vectors count as often as they occur, and a repeated query is answered each time.
    Queries are searched in passes of bounded size over all vectors.
    """
    spark = queries.sparkSession
    path = workspace(spark, "nearest")
    queries = queries.select("vec_id", "vector").where(F.col("vec_id").isNotNull())
    vectors = vectors.select("vec_id", "vector").where(F.col("vec_id").isNotNull())
    width = queries.select("vector").unionAll(vectors.select("vector")).agg(F.max(F.size("vector"))).first()[0] or 0
    passes = math.ceil(queries.count() * max(1, width) / PASS)
    result = "query long, vec_id long, score long, query_id long, rank int"
    if not passes:
        return spark.createDataFrame([], result).select("query_id", "rank", "vec_id", "score")
    # Dealt out evenly, so every pass has its share and at most one more row from each input task.
    numbered = queries.repartition(passes).withColumn("pass", F.spark_partition_id())
    numbered.write.partitionBy("pass").parquet(f"{path}/queries")
    for number in range(passes):
        asked = spark.read.parquet(f"{path}/queries").where(F.col("pass") == number).toArrow().combine_chunks()
        ids = asked.column("vec_id").to_numpy()
        held = spark.sparkContext.broadcast((ids, as_rows(asked.column("vector").combine_chunks(), width)))

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            return search(batches, *held.value, k)

        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        found = vectors.mapInArrow(run, "query long, vec_id long, score long")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(pa.table({"query": np.arange(len(ids)), "query_id": ids}))
        ranked.join(names, "query").write.mode("append").parquet(f"{path}/found")
    return spark.read.schema(result).parquet(f"{path}/found").select("query_id", "rank", "vec_id", "score")
