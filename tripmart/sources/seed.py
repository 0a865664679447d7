"""The zone seed: a small, fixed lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.schemas import ZONE_SEED


def load_seed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load the zone seed with a declared schema.

    ``fmt='csv'`` reads a quoted CSV with a header (CRLF line ends are fine).
    Strings stay as written: 'N/A' and 'Unknown' are values, not NULLs.
    """
    reader = spark.read.schema(ZONE_SEED)
    if fmt == "csv":
        return reader.option("header", True).option("nullValue", "").csv(path)
    return reader.format(fmt).load(path)
