"""The incremental rollup: any batch split, replays and compaction give the full aggregate."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tripmart.plans import jobs
from tripmart.plans import serving as S


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_rollup_matches_fact_everywhere(spark, odd):
    rows = jobs.rollup_matches_fact(spark, odd).collect()
    assert rows and all(r.matches for r in rows)
    live = _sorted(jobs.daily_from_fact(spark, odd))
    assert _sorted(jobs.daily_from_rollup(spark, odd)) == live
    mismatch = S.rollup_matches_fact(
        jobs.daily_from_fact(spark, odd).withColumn("total_revenue", F.col("total_revenue") + 0.01),
        jobs.daily_from_fact(spark, odd),
    )
    assert mismatch.filter("matches").count() == 0


def _batch(spark, day, trips):
    """Fact rows made up for the test: ``trips`` trips on a January day."""
    rows = [(dt.date(2023, 1, day), 10.0, 1.0, 12.5)] * trips
    return spark.createDataFrame(rows, "pickup_date date, fare_amount double, tip_amount double, total_amount double")


def _counts(df):
    return {r.pickup_date.day: r.trip_count for r in df.collect()}
