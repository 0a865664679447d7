"""Table I/O: appends and deletes on a landing table, reports, evolved scans, topic parsing."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from tripmart.plans import jobs
from tripmart.sources import tables as TB
from tripmart.sources.landing import read_table, scan_evolved
from tripmart.sources.schemas import RAW_TRIPS


def _sorted(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=repr)


def test_append_then_delete_restores_table(spark, sf0001, scratch_dir):
    path = f"{scratch_dir}/raw"
    original = read_table(spark, sf0001, "raw_trips")
    TB.write_landing(original, path)
    before = _sorted(TB.read_landing(spark, path, RAW_TRIPS))
    files_before = set(glob.glob(f"{path}/source_file=*/*.parquet"))
    TB.append_rows(jobs.drill_rows(spark, "manual_insert"), path, RAW_TRIPS)
    assert files_before <= set(glob.glob(f"{path}/source_file=*/*.parquet"))
    assert TB.read_landing(spark, path, RAW_TRIPS).count() == original.count() + 1
    assert TB.delete_where(spark, path, RAW_TRIPS, F.col("source_file") == "manual_insert") == 1
    assert _sorted(TB.read_landing(spark, path, RAW_TRIPS)) == before


def test_delete_keeps_null_condition_rows_and_is_idempotent(spark, odd, scratch_dir):
    path = f"{scratch_dir}/raw"
    TB.write_landing(read_table(spark, odd, "raw_trips"), path)
    cond = F.col("fare_amount") < 0
    expected = read_table(spark, odd, "raw_trips").filter(~F.coalesce(cond, F.lit(False)))
    untouched = {
        r[0] for r in read_table(spark, odd, "raw_trips").groupBy("source_file").agg(F.count_if(cond).alias("n")).filter("n = 0").collect()
    }
    files = {f for f in glob.glob(f"{path}/source_file=*/*.parquet") if any(u in f for u in untouched)}
    rewritten = TB.delete_where(spark, path, RAW_TRIPS, cond)
    assert rewritten > 0
    got = TB.read_landing(spark, path, RAW_TRIPS)
    assert got.count() == expected.count()
    assert got.filter(F.col("fare_amount").isNull()).count() == expected.filter(F.col("fare_amount").isNull()).count()
    assert files <= set(glob.glob(f"{path}/source_file=*/*.parquet"))
    assert TB.delete_where(spark, path, RAW_TRIPS, cond) == 0


def test_a_delete_that_stops_before_its_end_changes_nothing(spark, odd, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/raw"
    TB.write_landing(read_table(spark, odd, "raw_trips"), path)
    before = _sorted(TB.read_landing(spark, path, RAW_TRIPS))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(TB, "_publish_delete", stop)
        with pytest.raises(KeyboardInterrupt):
            TB.delete_where(spark, path, RAW_TRIPS, F.col("fare_amount") < 0)
    assert _sorted(TB.read_landing(spark, path, RAW_TRIPS)) == before
    assert TB.delete_where(spark, path, RAW_TRIPS, F.col("fare_amount") < 0) > 0
    assert TB.delete_where(spark, path, RAW_TRIPS, F.col("VendorID") == 2) > 0  # rewrites rewritten files
    left = read_table(spark, odd, "raw_trips").where("NOT coalesce(fare_amount < 0 OR VendorID = 2, false)")
    assert _sorted(TB.read_landing(spark, path, RAW_TRIPS)) == _sorted(left)


def test_appended_row_has_nulls_for_omitted_columns(spark, scratch_dir):
    path = f"{scratch_dir}/raw"
    TB.append_rows(jobs.drill_rows(spark), path, RAW_TRIPS)
    r = TB.read_landing(spark, path, RAW_TRIPS).first()
    assert r.VendorID == 1 and r.tpep_dropoff_datetime == dt.datetime(2023, 1, 15, 9, 0)
    assert r.source_file is None and r.source_row is None and r.airport_fee is None and r.RatecodeID is None


def test_report_round_trip_is_exact(spark, odd, scratch_dir):
    daily = jobs.lazy_daily(spark, odd).unionByName(
        spark.createDataFrame(
            [(dt.date(2030, 1, 1), 1, 12345678.91, None, 1e7, 0.1234, 1.5, None)], jobs.lazy_daily(spark, odd).schema
        )
    )
    path = f"{scratch_dir}/report"
    TB.export_report(daily, path, ["pickup_date"])
    text = open(glob.glob(f"{path}/*.csv")[0]).read()
    assert text.splitlines()[0] == ",".join(daily.columns)
    assert "E" not in text and "2030-01-01,1,12345678.91,,10000000," in text
    back = TB.read_report(spark, path, daily.schema)
    assert _sorted(back) == _sorted(daily)


def test_evolved_scan_widens_types(spark, sf0001):
    raw, legacy = read_table(spark, sf0001, "raw_trips"), read_table(spark, sf0001, "raw_trips_legacy")
    both = scan_evolved([raw, legacy])
    types = dict(both.dtypes)
    assert types["VendorID"] == "bigint" and types["passenger_count"] == "double" and types["RatecodeID"] == "double"
    assert both.columns == raw.columns
    assert both.count() == raw.count() + legacy.count()
    assert both.filter(F.col("source_file").contains("2022-12")).filter(F.col("airport_fee").isNotNull()).count() == 0


def test_command_line_lists_and_runs_jobs(spark, sf0001, capsys):
    from tripmart import cli

    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "build_marts" in listed and "recent_days" in listed and "build" not in listed
    assert cli.main(["low_trip_alert", sf0001, "--rows", "2"]) == 0
    assert "intended" in capsys.readouterr().out
