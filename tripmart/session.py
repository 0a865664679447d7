"""Session settings and the shared working folder.

Timestamps in the trip tables are wall-clock UTC stored as TIMESTAMP_NTZ; the
session time zone is pinned to UTC so that any conversion to TIMESTAMP agrees.
Stored tables and checkpoints of a job go below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never to a machine-local folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with
# partition coalescing and skew-join splitting.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on; returns the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Where the session names none, a run in a single local process gets a
    temporary folder; a cluster job raises, since its executors could not see
    one another's files.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="tripmart-")
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tripmart/{name}-{uuid.uuid4().hex[:12]}"
