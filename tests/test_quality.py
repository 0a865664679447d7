"""Quality rules on hand-built tables: reconciliation, expectations, verdicts, declared rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmart.operators import checks as C
from tripmart.plans import jobs
from tripmart.plans import quality as Q
from tripmart.plans import serving as S
from tripmart.plans.runs import scheduled_run
from tripmart.sources.schemas import QUALITY_RULES

D1, D2 = dt.date(2023, 1, 1), dt.date(2023, 1, 2)


def facts(spark, n, day=D1):
    return spark.createDataFrame([(day,)] * n, "pickup_date date")


def daily(spark, rows):
    return spark.createDataFrame(rows, "pickup_date date, trip_count bigint")


def test_reconciliation_tolerance(spark):
    fct = facts(spark, 100)
    assert C.reconcile_counts(fct, daily(spark, [(D1, 99)]), "pickup_date").count() == 0
    bad = C.reconcile_counts(fct, daily(spark, [(D1, 98)]), "pickup_date").first()
    assert (bad.source_count, bad.agg_count, bad.count_diff, bad.pct_diff) == (100, 98, 2, 2.0)


def test_reconciliation_full_catches_missing_days(spark):
    fct = facts(spark, 100).unionByName(facts(spark, 5, D2))
    agg = daily(spark, [(D1, 100)])
    assert C.reconcile_counts(fct, agg, "pickup_date", how="inner").count() == 0
    lost = C.reconcile_counts(fct, agg, "pickup_date", how="full").first()
    assert (lost.pickup_date, lost.agg_count, lost.pct_diff) == (D2, 0, 100.0)
    extra = C.reconcile_counts(facts(spark, 1), daily(spark, [(D1, 1), (D2, 3)]), "pickup_date", how="full").first()
    assert (extra.pickup_date, extra.source_count, extra.pct_diff) == (D2, 0, None)


def test_zone_listed_three_times_is_one_unique_failure(spark):
    z = spark.createDataFrame([(7,), (7,), (7,), (8,), (None,), (None,)], "zone_id int")
    r = C.duplicate_values(z, "dim_zones", "zone_id").first()
    assert (r.failures, r.duplicate_rows) == (1, 3)


def test_alert_literal_and_intended(spark):
    agg = daily(spark, [(D1, 500)])
    rows = {r.variant: r for r in S.threshold_alert(agg, D1, 100).collect()}
    assert rows["literal"].value == 1 and rows["literal"].fired
    assert rows["intended"].value == 500 and not rows["intended"].fired
    none = {r.variant: r.value for r in S.threshold_alert(agg, D2, 100).collect()}
    assert none == {"literal": 0, "intended": 0}


def test_between_and_pair_expectations(spark):
    df = spark.createDataFrame(
        [(0.0, 1), (200.0, 2), (200.5, 3), (None, 4), (-0.1, 5)], "trip_distance double, k int"
    )
    r = C.expect_between(df, "trip_distance", 0, 200).first()
    assert (r.element_count, r.missing_count, r.unexpected_count, r.success) == (5, 1, 2, False)
    assert r.unexpected_percent == 50.0
    t = dt.datetime(2023, 1, 1, 10)
    pairs = spark.createDataFrame(
        [(t, t), (t, t + dt.timedelta(seconds=1)), (t, None)], "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
    )
    p = C.expect_pair_greater(pairs, "dropoff_datetime", "pickup_datetime").first()
    assert (p.element_count, p.unexpected_count, p.success) == (2, 1, False)


def test_row_count_bounds_inclusive(spark):
    df = facts(spark, 95)
    assert C.expect_row_count(df, 100, 0.05).first().success
    assert not C.expect_row_count(facts(spark, 94), 100, 0.05).first().success


def test_rolling_bounds_skip_short_history(spark):
    rows = [(D1 + dt.timedelta(days=i), v) for i, v in enumerate([10.0, 12.0, 11.0, None, 50.0])]
    rows.append((D1 + dt.timedelta(days=20), 10.0))
    df = spark.createDataFrame(rows, "pickup_date date, total_revenue double")
    out = {r.pickup_date: r for r in C.rolling_bounds(df, "pickup_date", "total_revenue", 7, 3).collect()}
    assert set(out) == {D1 + dt.timedelta(days=2), D1 + dt.timedelta(days=4)}
    spike = out[D1 + dt.timedelta(days=4)]
    assert spike.history_days == 3 and spike.outside


def test_suite_verdict_counts(spark):
    outcomes = spark.createDataFrame(
        [("m", "a", "error", "pass", 0), ("m", "b", "warn", "warn", 3), ("m", "c", "error", "fail", 1)], Q.SUITE_SCHEMA
    )
    v = Q.suite_verdict(outcomes).first()
    assert (v.passed, v.warned, v.failed, v.total, v.success) == (1, 1, 1, 3, False)
    ok = Q.suite_verdict(outcomes.filter(F.col("status") != "fail")).first()
    assert ok.success


def test_declared_rules_engine(spark):
    t = dt.datetime(2023, 1, 1, 10)
    fct = spark.createDataFrame(
        [(t, t + dt.timedelta(minutes=5), 1.0, 5, 1, 3), (t, t, 0.0, 0, 9, 12), (t, None, None, None, None, 1)],
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, trip_distance double,"
        " trip_duration_min bigint, payment_type int, passenger_count int",
    )
    # Rules made up for the test, in the declared-rules layout.
    rules = spark.createDataFrame(
        [
            (1, "fct_trips", "nn", " NOT_NULL ", "trip_distance", "ERROR ", None, True),
            (2, "fct_trips", "expr", "expression", None, "warn", '{"violation": "trip_duration_min <= 0"}', True),
            (3, "fct_trips", "between", "between", "trip_distance", "error", '{ "min_value" : 0 , "max_value" : 0.5 }', True),
            (4, "fct_trips", "accepted", "accepted_values", "payment_type", "warn", '{"values": [1, 2]}', True),
            (5, "fct_trips", "pair", "pair_greater", "dropoff_datetime", "warn", '{"other": "pickup_datetime"}', True),
            (6, "fct_trips", "bad", "not_null", None, "error", None, True),
            (7, "fct_trips", "off", "not_null", "trip_distance", "error", None, False),
            (8, "fct_trips", "uniq", "compound_unique", "pickup_datetime, payment_type", "warn", None, True),
        ],
        QUALITY_RULES,
    )
    out = {r.rule_id: r for r in Q.run_rule_table(rules, {"fct_trips": fct}).collect()}
    assert set(out) == {1, 2, 3, 4, 5, 6, 8}
    assert (out[1].failures, out[1].status, out[1].severity) == (1, "fail", "error")
    assert (out[2].failures, out[2].status) == (1, "warn")
    assert out[3].failures == 1
    assert out[4].failures == 1
    assert (out[5].failures, out[5].element_count) == (1, 2)
    assert out[6].status == "invalid" and out[6].failures is None
    assert out[8].failures == 0
    custom = {r.rule_id: r for r in Q.custom_rule_check(rules, {"fct_trips": fct}).collect()}
    assert set(custom) == {2} and custom[2].failures == 1 and custom[2].status == "warn"


def test_custom_rules_as_predicate_text_column_or_function(spark):
    df = spark.createDataFrame([(1, 5), (2, 50), (3, None), (4, 60)], "id int, v int")
    assert C.check_custom(df, "v > 10", "warn").first().status == "warn"
    assert C.check_custom(df, F.col("v") > 100).first().status == "pass"

    def top_heavy(d):
        # Rows whose value is above the table's mean: needs an aggregate, not a row predicate.
        mean = d.agg(F.avg("v")).scalar()
        return d.filter(F.col("v") > mean)

    out = C.check_custom(df, top_heavy, "error", "above_mean").first()
    assert (out.test_name, out.failures, out.status) == ("above_mean", 2, "fail")


def test_wide_borough_matrix_equals_long_form(spark, odd):

    wide = jobs.borough_matrix_wide(spark, odd)
    long = {(r.pickup_borough, r.dropoff_borough): r.trips for r in jobs.borough_matrix(spark, odd).collect()}
    cols = [c for c in wide.columns if c != "pickup_borough"]
    for row in wide.collect():
        for c in cols:
            key = (row.pickup_borough, "" if c == "unmatched" else c)
            assert row[c] == long.get(key, 0)
    assert sum(long.values()) == sum(sum(r[c] for c in cols) for r in wide.collect())


def test_rule_table_agrees_with_standalone_queries(spark, odd):

    rules = {r.test_name: r for r in jobs.run_rule_table(spark, odd).collect()}
    nulls = {(r.model_name, r.column_name): r.failures for r in jobs.null_checks(spark, odd).collect()}
    uniques = {(r.model_name, r.column_name): r.failures for r in jobs.unique_checks(spark, odd).collect()}
    for r in rules.values():
        if r.status == "invalid":
            continue
        if r.rule_type == "not_null":
            assert r.failures == nulls[(r.model_name, r.column_name)], r.test_name
        if r.rule_type == "unique":
            assert r.failures == uniques[(r.model_name, r.column_name)], r.test_name
    assert rules["assert_trip_distance_plausible"].failures == jobs.implausible_trips(spark, odd).count()
    assert rules["assert_trip_physics"].failures == jobs.impossible_trips(spark, odd).count()
    assert rules["assert_daily_count_match"].failures == jobs.excess_passengers(spark, odd).count()
    assert rules["assert_daily_agg_row_counts"].failures == jobs.daily_count_reconciliation(spark, odd).count()
    assert rules["expect_dropoff_after_pickup"].failures == jobs.dropoff_after_pickup(spark, odd).first().unexpected_count
    assert rules["expect_trip_unique"].failures == jobs.duplicate_trips(spark, odd).count()
    assert rules["expect_revenue_rolling"].failures == jobs.rolling_revenue_bounds(spark, odd).filter("outside").count()
    orphans = jobs.orphan_zones(spark, odd).filter(F.col("role") == "pickup").count()
    assert rules["relationships_fct_trips_pickup_zone_id"].failures == orphans
    expected = {r.column_name: r.unexpected_count for r in jobs.run_expectations(spark, odd).collect()}
    assert rules["expect_trip_distance_between_0_200"].failures == expected["trip_distance"]
    assert rules["expect_trip_duration_min_between_0_500"].failures == expected["trip_duration_min"]
    quant = jobs.fare_quantile_check(spark, odd).collect()
    assert rules["expect_fare_quantiles"].failures == sum(not q.in_range for q in quant)
    assert "expect_row_count" not in rules and "Not_Null_fct_trips_vendor_id" not in rules


def test_row_count_rule_in_the_row_aggregate(spark):
    df = facts(spark, 95)
    # Rules made up for the test.
    rules = spark.createDataFrame(
        [(1, "m", "ok", "row_count", None, "warn", '{"expected": 100, "tolerance": 0.05}', True),
         (2, "m", "off", "row_count", None, "warn", '{"expected": 200}', True)],
        QUALITY_RULES,
    )
    out = {r.rule_id: r for r in Q.run_rule_table(rules, {"m": df}).collect()}
    assert (out[1].failures, out[1].status, out[1].element_count) == (0, "pass", 95)
    assert (out[2].failures, out[2].status) == (1, "warn")


def test_a_scheduled_run_started_again_gives_the_same_row(spark, sf0001, scratch_dir):
    run_at = dt.datetime(2023, 2, 1)
    raw, seed = jobs.raw_trips(spark, sf0001), jobs.zone_seed(spark, sf0001)
    first = scheduled_run(spark, raw, seed, scratch_dir, run_at).collect()
    assert scheduled_run(spark, raw, seed, scratch_dir, run_at).collect() == first
    assert first[0].passed + first[0].warned + first[0].failed == 24


def test_rule_percentages(spark):
    """Ten made-up rows: half without a zone, the others with two known zones and one unknown."""
    rows = [(None,)] * 5 + [(1,)] * 2 + [(2,)] * 2 + [(9,)]
    models = {
        "m": spark.createDataFrame(rows, "zone int"),
        "z": spark.createDataFrame([(1,), (2,)], "zone_id int"),
    }
    rules = spark.createDataFrame(
        [
            (1, "m", "a", "not_null", "zone", "warn", "{}", True),
            (2, "m", "b", "relationships", "zone", "warn", '{"to": "z", "field": "zone_id"}', True),
            (3, "m", "c", "accepted_values", "zone", "warn", '{"values": [1, 2]}', True),
        ],
        "rule_id int, model_name string, test_name string, rule_type string, column_name string,"
        " severity string, params string, enabled boolean",
    )
    found = {r.rule_id: (r.failures, round(r.unexpected_percent, 3)) for r in Q.run_rule_table(rules, models).collect()}
    assert found == {1: (5, 50.0), 2: (1, 33.333), 3: (1, 20.0)}
