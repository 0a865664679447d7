"""Storing tables: views, sorted and partitioned rebuilds, appends, deletes, reports.

Every writer here lets Spark do the file work (overwrite, append); the library
itself never removes files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model by name without storing it; returns ``df`` unchanged."""
    df.createOrReplaceTempView(name)
    return df


def write_sorted(df: DataFrame, path: str, keys: Sequence[str], bounded: bool = False) -> None:
    """Rebuild a table at ``path`` ordered by ``keys`` (full replace).

    A global sort range-partitions on the keys, so files hold disjoint,
    ordered key ranges and Parquet min/max statistics can skip row groups.
    ``bounded=True`` is for tables whose size has a fixed bound (one row per
    zone of the seed, or per calendar day): their finished rows are moved to
    one task and written sorted as one file, which skips the sampling pass of
    a range sort. (A shuffle, not ``coalesce(1)``, so the aggregation that
    produces the rows keeps all of its tasks.)
    """
    ordered = df.repartition(1).sortWithinPartitions(*keys) if bounded else df.orderBy(*keys)
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    part_col: str,
    part_expr: Column,
    keys: Sequence[str],
    split_keys: Sequence[str] = (),
    ranged: bool = False,
) -> None:
    """Rebuild a partitioned table at ``path``, ordered by ``keys`` (full replace).

    Rows are range-partitioned on ``keys`` plus ``split_keys`` and sorted within
    each task, so the stored table is ordered by ``keys`` across files and
    within them. ``split_keys`` refine the range key so one very frequent key
    value can still be split over several tasks instead of landing in one.
    Partitioning by ``part_col`` alone would put a whole month in one task.
    ``ranged`` rows were range-partitioned before, when they had fewer columns.
    """
    range_keys = [*keys, *split_keys]
    rows = df.withColumn(part_col, part_expr)
    (
        (rows if ranged else rows.repartitionByRange(*range_keys))
        .sortWithinPartitions(part_col, *range_keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(part_col)
        .parquet(path)
    )


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reorder and cast ``df`` to ``schema``; columns it lacks become NULL."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def write_landing(raw: DataFrame, path: str, part_col: str = "source_file") -> None:
    """Store landed rows as a table partitioned by their landing file (full replace).

    The landing file is the unit that appends add. Rows are first
    rebalanced by landing file: adaptive execution gives each file's rows to
    as few tasks as their size needs, splitting a very large landing file and
    packing small ones, so partitions do not fill up with tiny files.
    """
    (
        raw.hint("rebalance", part_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(part_col)
        .parquet(path)
    )


def _published_deletes(spark: SparkSession, path: str) -> list[str]:
    """Ids of the deletes that took effect, one row each."""
    try:
        rows = spark.read.schema("delete_id string").parquet(f"{path}/_deletes/published").collect()
    except AnalysisException:  # nothing was ever deleted
        return []
    return [r["delete_id"] for r in rows]


def _landed_with_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Current rows of a landing table with the file that holds each, as ``landed_in``."""
    columns = [*schema.fieldNames(), F.col("_metadata.file_path").alias("landed_in")]
    landed = spark.read.schema(schema).option("basePath", path).parquet(path).select(*columns)
    deletes = _published_deletes(spark, path)
    if not deletes:
        return landed
    of_published = F.col("delete_id").isin(deletes)
    with_id = T.StructType([*schema.fields, T.StructField("delete_id", T.StringType())])
    rewritten = spark.read.schema(with_id).parquet(f"{path}/_deletes/rows").where(of_published).select(*columns)
    replaced = spark.read.schema("landed_in string, delete_id string").parquet(f"{path}/_deletes/files").where(of_published)
    return landed.unionByName(rewritten).join(replaced, "landed_in", "left_anti")


def read_landing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table stored by ``write_landing`` in ``schema``'s column order."""
    return _landed_with_files(spark, path, schema).select(*schema.fieldNames())


def append_rows(
    df: DataFrame, path: str, schema: T.StructType, part_col: str | None = "source_file"
) -> None:
    """Insert rows into a stored table; columns the rows omit become NULL.

    Adds new files only; existing files are untouched.
    """
    writer = align(df, schema).write.mode("append")
    if part_col:
        writer = writer.partitionBy(part_col)
    writer.parquet(path)


def delete_where(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    condition: Column,
    part_col: str = "source_file",
) -> int:
    """Delete the rows of a ``write_landing`` table where ``condition`` is true.

    Rows where the condition is NULL stay. The remaining rows of the files that hold
    deleted ones are written to new files beside the table, and one added row then
    makes readers take those instead. No stored file changes, so a job that stops
    before that row leaves the table as it was. Returns the number of replaced files.
    """
    delete_id = uuid.uuid4().hex
    table = _landed_with_files(spark, path, schema)
    hit = F.coalesce(condition, F.lit(False))
    files = f"{path}/_deletes/files"
    marked = table.where(hit).select("landed_in").distinct().withColumn("delete_id", F.lit(delete_id))
    marked.write.mode("append").partitionBy("delete_id").parquet(files)
    replaced = spark.read.schema("landed_in string, delete_id string").parquet(files).where(F.col("delete_id") == delete_id)
    count = replaced.count()
    if count:
        (
            table.where(~hit)
            .join(replaced.select("landed_in"), "landed_in", "left_semi")
            .drop("landed_in")
            .withColumn("delete_id", F.lit(delete_id))
            .hint("rebalance", part_col)
            .write.mode("append")
            .partitionBy("delete_id", part_col)
            .parquet(f"{path}/_deletes/rows")
        )
        _publish_delete(spark, path, delete_id)
        spark.catalog.refreshByPath(path)
    return count


def _publish_delete(spark: SparkSession, path: str, delete_id: str) -> None:
    """Makes a prepared delete take effect."""
    published = spark.createDataFrame([(delete_id,)], "delete_id string").coalesce(1)
    published.write.mode("append").parquet(f"{path}/_deletes/published")


def _plain_number(c: Column) -> Column:
    """A double as plain decimal text (no exponent), NULL as NULL."""
    text = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,12)").cast("string"), r"0+$", ""), r"\.$", ""
    )
    return (
        F.when(c.isNull(), F.lit(None))
        .when(F.isnan(c), F.lit("NaN"))
        .when(F.abs(c) >= F.lit(1e25), c.cast("string"))
        .otherwise(text)
    )


def export_report(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write ``df`` as one CSV report with a header, ordered by ``order_by``.

    Replaces the previous report. Dates are written as YYYY-MM-DD, doubles in
    plain decimal form (Spark's own CSV writer would use exponents from 1e7 on)
    and NULL as an empty field. Reports are small aggregates, so one file is
    written by one task after a global sort.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(_plain_number(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name))
    (
        df.orderBy(*order_by)
        .select(*cols)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV report written by ``export_report`` back with its column types."""
    return spark.read.schema(schema).option("header", True).option("nullValue", "").csv(path)
