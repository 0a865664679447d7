"""Whitening of vectors with distributed block matrices.

The covariance comes from the distinct vectors. They are centred and laid out in
blocks of rows; the transposed block matrix times itself gives the scatter matrix,
whose eigenvectors are found in one process, as it is only as large as a vector is
long. A second product of block matrices projects every row on them.

A product of block matrices brings all blocks that one result block needs to one
task. Blocks are therefore dealt over as many result blocks as there are tasks,
instead of the single one that the scatter matrix would be.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.vectors import as_rows
from tripmart.session import workspace

# Rows of a block; the last block of a task is filled up with zeros.
ROWS = 1024


def row_blocks(rows: DataFrame, total: int, sums: list[int]) -> tuple[DataFrame, int]:
    """Centred rows in stored blocks, ``block, ids, deviations, centred``, and the number of blocks.

    ``rows`` has an ``id`` and a ``vector`` of whole numbers. With mean ``sums / total``,
    a row's deviation is the squared length of ``total * vector - sums``, without rounding.
    Blocks are numbered from 0.
    """
    spark = rows.sparkSession
    id_type = rows.schema["id"].dataType.simpleString()
    centre = np.array(sums, dtype=np.int64)

    def squares(scaled: np.ndarray) -> pa.Array:
        largest = float(np.abs(scaled).max(initial=0))
        if largest**2 * scaled.shape[1] < 2**62:
            return pa.array(np.einsum("ij,ij->i", scaled, scaled)).cast(pa.decimal128(38, 0))
        return pa.array([Decimal(sum(int(v) ** 2 for v in row)) for row in scaled], pa.decimal128(38, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nth = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                scaled = as_rows(part.column("vector"), len(centre)).astype(np.int64) * total - centre
                block = np.zeros((ROWS, len(centre)))
                block[: len(scaled)] = scaled / total
                columns = [[part.column("id").to_pylist()], [squares(scaled).to_pylist()], [block.tobytes(order="F")], [nth]]
                types = [pa.list_(part.schema.field("id").type), pa.list_(pa.decimal128(38, 0)), pa.binary(), pa.int64()]
                yield pa.record_batch(list(map(pa.array, columns, types)), names=["ids", "deviations", "centred", "nth"])
                nth += 1

    schema = f"ids array<{id_type}>, deviations array<decimal(38,0)>, centred binary, nth long"
    path = workspace(spark, "row-blocks")
    rows.select("id", "vector").mapInArrow(run, schema).withColumn("task", F.spark_partition_id()).write.parquet(path)
    blocks = spark.read.parquet(path)
    # One row for each task that wrote blocks.
    counts = {r["task"]: r["count"] for r in blocks.groupBy("task").count().collect()}
    starts, start = [], 0
    for task in sorted(counts):
        starts.append((task, start))
        start += counts[task]
    starts = spark.createDataFrame(starts, "task int, start long")
    numbered = blocks.join(F.broadcast(starts), "task").withColumn("block", F.col("start") + F.col("nth"))
    return numbered.select("block", "ids", "deviations", "centred"), start


def matrices(blocks: DataFrame, width: int) -> RDD:
    """The numbered blocks of ``row_blocks`` as matrices."""
    pairs = blocks.select("block", "centred").rdd
    return pairs.map(lambda r: (r["block"], DenseMatrix(ROWS, width, np.frombuffer(r["centred"]))))


def scatter(blocks: RDD, count: int, width: int) -> np.ndarray:
    """The sum of every row's outer product with itself, over ``count`` numbered blocks of rows."""
    side = max(1, math.isqrt(blocks.getNumPartitions()))

    def dealt(column) -> BlockMatrix:
        placed = blocks.map(lambda b: ((b[0], column(b[0] % side**2)), b[1]))
        return BlockMatrix(placed, ROWS, width, count * ROWS, side * width)

    # Block k adds to one result block only, that at row (k mod side^2) / side and column k mod side.
    product = dealt(lambda k: k // side).transpose().multiply(dealt(lambda k: k % side))
    return product.blocks.map(lambda b: b[1].toArray()).treeReduce(np.add)


def projected(blocks: RDD, count: int, width: int, directions: np.ndarray) -> RDD:
    """``count`` numbered blocks of rows times the matrix ``directions``."""
    side = max(1, math.isqrt(blocks.getNumPartitions()))
    columns = directions.shape[1]
    placed = blocks.map(lambda b: ((b[0] // side, b[0] % side), b[1]))
    folded = BlockMatrix(placed, ROWS, width, math.ceil(count / side) * ROWS, side * width)
    local = DenseMatrix(width, columns, directions.ravel(order="F"))
    diagonal = blocks.context.parallelize([((k, k), local) for k in range(side)], 1)
    product = folded.multiply(BlockMatrix(diagonal, width, columns, side * width, side * columns))
    return product.blocks.map(lambda b: (b[0][0] * side + b[0][1], b[1]))


def whiten(vectors: DataFrame, most: int, id_col: str, vector_col: str) -> DataFrame:
    """Every row's coordinates along the ``most`` directions of largest variance, each scaled to variance 1.

    ``vector_col`` holds vectors of whole numbers (fixed-point values), without nulls; a
    shorter vector counts as filled up with zeros. Mean and covariance are those of
    the distinct vectors, with their number as divisor. Returns for each row and
    component ``id_col``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (the squared length of n times the centred row, exact),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the whitened distinct vectors is from
    the identity, at most). Directions without variance are no components, so an
    empty table and one of equal vectors give no rows. Repeated rows and rows without
    an id are returned like any other.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[id_col].dataType.simpleString()
    stored = workspace(spark, "vectors")
    vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).write.parquet(f"{stored}/rows")
    rows = spark.read.parquet(f"{stored}/rows")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows.select(padded.alias("vector")).distinct().select(F.lit(0).alias("id"), "vector").write.parquet(f"{stored}/fit")
    fit = spark.read.parquet(f"{stored}/fit")
    total = fit.count()
    by_place = fit.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum"))
    sums = [r["sum"] for r in by_place.orderBy("pos").collect()]

    schema = f"{id_col} {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not sums:
        return spark.createDataFrame([], schema)

    fit_table, fit_count = row_blocks(fit, total, sums)
    fit_blocks = matrices(fit_table, width)
    covariance = scatter(fit_blocks, fit_count, width) / total
    variances, directions = np.linalg.eigh(covariance)
    falling = np.argsort(-variances)[:most]
    falling = falling[variances[falling] > np.finfo(float).eps * width * variances.max()]
    if not len(falling):
        return spark.createDataFrame([], schema)
    scaled = directions[:, falling] / np.sqrt(variances[falling])
    explained = (variances[falling] / np.trace(covariance)).tolist()
    whitened_fit = projected(fit_blocks, fit_count, width, scaled)
    error = np.abs(scatter(whitened_fit, fit_count, len(falling)) / total - np.eye(len(falling))).max()

    blocks, count = row_blocks(rows, total, sums)
    found = projected(matrices(blocks, width), count, width, scaled).map(lambda b: (b[0], b[1].toArray().tolist()))
    joined = found.toDF("block long, whitened array<array<double>>").join(blocks.drop("centred"), "block")
    zipped = F.arrays_zip("ids", "deviations", F.slice("whitened", 1, F.size("ids")).alias("whitened"))
    each = joined.select(F.explode(zipped).alias("row"))
    flat = each.select("row.ids", "row.deviations", F.posexplode("row.whitened").alias("place", "whitened"))
    return flat.select(
        F.col("ids").alias(id_col),
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(total).cast("long").alias("n"),
        F.col("deviations").alias("deviation"),
        "whitened",
        F.get(F.array(*map(F.lit, explained)), F.col("place")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
