"""Reading landed files and the lake trip table (ingest, scan, rebind, evolve)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.sources.schemas import LAKE_COLUMNS, LAKE_TRIPS, TABLES


def table_path(source_dir: str, name: str) -> str:
    """Path of an input table in a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table of a source folder with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(source_dir, name))


def to_lake(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Landed 19-column trip rows -> the 11 lake columns, renamed and typed.

    One output row per input row: no filter and no de-duplication; values are
    unchanged apart from the casts (all raw counts are whole numbers).
    ``carry`` names raw columns kept at the end, such as the landing file.
    """
    return raw.select(*[F.col(src).cast(t).alias(dst) for src, dst, t in LAKE_COLUMNS], *carry)


def write_lake(lake: DataFrame, path: str) -> None:
    """Store the lake table as a full replace.

    No shuffle: each input split writes its own file, so the write scales with
    the number of landed files and keeps their parallelism.
    """
    lake.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def scan_lake(spark: SparkSession, path: str) -> DataFrame:
    """Scan the stored lake table with its declared schema."""
    return spark.read.schema(LAKE_TRIPS).parquet(path)


def refresh_source(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Rebind a stored table so readers see the files written last.

    Drops cached file listings for the path, reads it again and replaces the
    temp view ``name``; returns the fresh DataFrame.
    """
    spark.catalog.refreshByPath(path)
    df = scan_lake(spark, path)
    df.createOrReplaceTempView(name)
    return df


def ingest_trips(spark: SparkSession, raw: DataFrame, path: str, view: str = "yellow_trips") -> DataFrame:
    """Land raw trips as the lake table at ``path`` (full replace) and rebind it."""
    write_lake(to_lake(raw), path)
    return refresh_source(spark, view, path)


# Widening order for columns whose type changed between file generations.
_WIDENING = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType()]


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    if a in _WIDENING and b in _WIDENING:
        return max(a, b, key=_WIDENING.index)
    raise TypeError(f"cannot widen {a.simpleString()} and {b.simpleString()}")


def scan_evolved(frames: Sequence[DataFrame]) -> DataFrame:
    """Read several generations of a table as one, aligning columns by name.

    The output keeps the first generation's column order, then columns that
    only later generations have. Each column takes the widest numeric type any
    generation uses; a generation that lacks a column gives NULL for it.
    Every generation is a lazy scan, so the union reads each file once.
    """
    if not frames:
        raise ValueError("no table generations given")
    target: dict[str, T.DataType] = {}
    for df in frames:
        for field in df.schema.fields:
            prev = target.get(field.name)
            target[field.name] = field.dataType if prev is None else _wider(prev, field.dataType)
    out = None
    for df in frames:
        have = set(df.columns)
        aligned = df.select(
            *[
                (F.col(name) if name in have else F.lit(None)).cast(t).alias(name)
                for name, t in target.items()
            ]
        )
        out = aligned if out is None else out.unionByName(aligned)
    return out
