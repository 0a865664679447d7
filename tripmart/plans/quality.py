"""The data-quality suite: default tests, expectations, verdicts and history.

Row-level rules of one model (not-null, predicates, ranges, accepted values,
ordered pairs) are evaluated together in a single aggregate per model, so a
suite scans each model once however many rules it has. Key-level rules
(uniqueness, relationships, reconciliation, quantiles, row counts, rolling
bounds) are aggregates of their own. Only summary rows reach the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tripmart.functions import exact_money_sum, ntz_literal
from tripmart.operators import checks as C
from tripmart.operators.distribution import quantile_check, rank_quantiles

# Violation predicates of the singular tests, over fct_trips / int_trips_enriched columns.
IMPLAUSIBLE_TRIP = (
    "trip_duration_min <= 0"
    " OR (trip_distance > 0 AND trip_duration_min > 0 AND avg_speed_mph > 100)"
    " OR (trip_distance < 0.1 AND trip_duration_min < 1)"
)
IMPOSSIBLE_TRIP = "avg_speed_mph > 150 OR trip_duration_min < 0"
EXCESS_PASSENGERS = "passenger_count > 10"

IMPLAUSIBLE_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "trip_distance",
    "trip_duration_min",
    "avg_speed_mph",
    "total_amount",
]
IMPOSSIBLE_COLUMNS = ["vendor_id", "pickup_datetime", "trip_duration_min", "trip_distance", "avg_speed_mph"]
EXCESS_COLUMNS = ["vendor_id", "passenger_count"]

# The default suite's not-null columns per model.
NOT_NULL = {
    "stg_taxi_trips": ["pickup_datetime", "dropoff_datetime", "pickup_zone_id", "total_amount"],
    "stg_taxi_zones": ["zone_id", "zone_name"],
    "int_trips_enriched": ["trip_duration_min"],
    "dim_zones": ["zone_id", "borough"],
    "fct_trips": ["pickup_date", "pickup_zone_id", "dropoff_zone_id", "total_amount", "trip_duration_min"],
    "agg_daily_revenue": ["pickup_date", "trip_count", "total_revenue"],
}

# The default suite's unique columns as (model, column).
UNIQUE = [("stg_taxi_zones", "zone_id"), ("dim_zones", "zone_id"), ("agg_daily_revenue", "pickup_date")]

# The default suite's singular tests: (test_name, model, severity, predicate).
SINGULAR = [
    ("assert_trip_distance_plausible", "fct_trips", "warn", IMPLAUSIBLE_TRIP),
    ("assert_trip_physics", "int_trips_enriched", "warn", IMPOSSIBLE_TRIP),
    ("assert_daily_count_match", "int_trips_enriched", "error", EXCESS_PASSENGERS),
]
RECONCILE_TEST = ("assert_daily_agg_row_counts", "agg_daily_revenue", "error")

# The two physical-range expectations on fct_trips: (column, min, max).
RANGE_EXPECTATIONS = [("trip_distance", 0.0, 200.0), ("trip_duration_min", 0.0, 500.0)]

SUITE_SCHEMA = "model_name string, test_name string, severity string, status string, failures bigint"
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_at", T.TimestampNTZType(), True),
        T.StructField("model_name", T.StringType(), True),
        T.StructField("test_name", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("failures", T.LongType(), True),
    ]
)


# ------------------------------------------------------------ singular tests


def implausible_trips(fct: DataFrame) -> DataFrame:
    """Warn-level: fact trips with no positive duration, over 100 mph, or almost no distance and time."""
    return C.violations(fct, IMPLAUSIBLE_TRIP, IMPLAUSIBLE_COLUMNS)


def impossible_trips(enriched: DataFrame) -> DataFrame:
    """Warn-level: enriched trips over 150 mph or with negative duration."""
    return C.violations(enriched, IMPOSSIBLE_TRIP, IMPOSSIBLE_COLUMNS)


def excess_passengers(enriched: DataFrame) -> DataFrame:
    """Error-level: enriched trips with more than ten passengers."""
    return C.violations(enriched, EXCESS_PASSENGERS, EXCESS_COLUMNS)


def daily_count_reconciliation(fct: DataFrame, daily: DataFrame, how: str = "inner") -> DataFrame:
    """Days whose rollup trip count is off the fact row count by more than 1%."""
    return C.reconcile_counts(fct, daily, "pickup_date", "trip_count", 0.01, how)


def compare_validation_layers(fct: DataFrame) -> DataFrame:
    """Trips and revenue for every combination of data tests and expectations that fact trips fail.

    Returns a flag per check, ``caught_by`` (``both``, ``tests``, ``expectations`` or ``none``), ``trips`` and
    ``revenue``. A check that cannot be decided for lack of a value counts as passed.
    """
    tests = {"implausible": IMPLAUSIBLE_TRIP, "impossible": IMPOSSIBLE_TRIP, "excess_passengers": EXCESS_PASSENGERS}
    expectations = {
        f"{column.removeprefix('trip_').removesuffix('_min')}_out_of_range": f"{column} < {low} OR {column} > {high}"
        for column, low, high in RANGE_EXPECTATIONS
    }
    flags = [F.coalesce(F.expr(rule), F.lit(False)).alias(name) for name, rule in (tests | expectations).items()]
    counted = fct.select(*flags, "total_amount").groupBy(*tests, *expectations)
    counted = counted.agg(F.count(F.lit(1)).alias("trips"), exact_money_sum("total_amount").alias("revenue"))
    by_test, by_expectation = (F.greatest(*names) for names in (tests, expectations))
    caught_by = (
        F.when(by_test & by_expectation, "both").when(by_test, "tests").when(by_expectation, "expectations").otherwise("none")
    )
    return counted.select(*tests, *expectations, caught_by.alias("caught_by"), "trips", "revenue")


# ------------------------------------------------------------ rule evaluation


@dataclass
class RowRule:
    """A rule decided by one aggregate over the rows of a model.

    ``failures`` is an aggregate Column; ``element_count`` and ``missing`` are
    optional aggregates reported alongside.
    """

    rule_key: str
    failures: Column
    element_count: Column | None = None
    missing: Column | None = None


@dataclass
class ModelRules:
    """All row rules of one model, evaluated in one aggregate."""

    model: str
    rules: list[RowRule] = field(default_factory=list)


def evaluate_row_rules(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Evaluate many row rules of one model in a single scan.

    Output ``rule_key, failures, element_count, missing_count`` (one row per rule).
    """
    aggs = []
    for i, r in enumerate(rules):
        aggs.append(r.failures.cast("long").alias(f"f{i}"))
        aggs.append((r.element_count if r.element_count is not None else F.count(F.lit(1))).cast("long").alias(f"e{i}"))
        aggs.append((r.missing if r.missing is not None else F.lit(None)).cast("long").alias(f"m{i}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(r.rule_key).alias("rule_key"),
                F.col(f"f{i}").alias("failures"),
                F.col(f"e{i}").alias("element_count"),
                F.col(f"m{i}").alias("missing_count"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return one.select(F.inline(rows))


def _with_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", C.status_of(F.col("failures"), F.col("severity")))


def run_test_suite(models: Mapping[str, DataFrame], share_fact_scan: bool = True) -> DataFrame:
    """The 24 default tests over the models; one outcome row per test.

    Output ``model_name, test_name, severity, status, failures``. The 17
    not-null tests and the three singular row tests run as one aggregate per
    model; the uniqueness tests and the reconciliation are aggregates of their
    own.
    """
    spark = next(iter(models.values())).sparkSession
    row_rules: dict[str, list[RowRule]] = {m: [] for m in models}
    # Enrichment neither filters nor de-duplicates and the fact table only adds
    # the pickup date, so the enriched model's row rules are decided in the
    # same scan as the fact table's, without running the zone joins again.
    scan_of = dict(zip(models, models))
    if share_fact_scan and "fct_trips" in models and "int_trips_enriched" in models:
        scan_of["int_trips_enriched"] = "fct_trips"
    meta: dict[str, tuple[str, str, str]] = {}
    for model, cols in NOT_NULL.items():
        for c in cols:
            name = f"not_null_{model}_{c}"
            row_rules[scan_of[model]].append(RowRule(name, F.count_if(F.col(c).isNull())))
            meta[name] = (model, name, "error")
    for name, model, severity, predicate in SINGULAR:
        row_rules[scan_of[model]].append(RowRule(name, C.count_violations(models[model], predicate)))
        meta[name] = (model, name, severity)
    parts = []
    for model, rules in row_rules.items():
        if rules:
            parts.append(evaluate_row_rules(models[model], rules).select("rule_key", "failures"))
    for model, column in UNIQUE:
        name = f"unique_{model}_{column}"
        parts.append(
            C.duplicate_values(models[model], model, column).select(
                F.lit(name).alias("rule_key"), "failures"
            )
        )
        meta[name] = (model, name, "error")
    rec_name, rec_model, rec_sev = RECONCILE_TEST
    parts.append(
        daily_count_reconciliation(models["fct_trips"], models["agg_daily_revenue"])
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit(rec_name).alias("rule_key"), "failures")
    )
    meta[rec_name] = (rec_model, rec_name, rec_sev)
    outcomes = parts[0]
    for p in parts[1:]:
        outcomes = outcomes.unionByName(p)
    names = spark.createDataFrame(
        [(k, *v) for k, v in meta.items()], "rule_key string, model_name string, test_name string, severity string"
    )
    joined = outcomes.join(F.broadcast(names), "rule_key")
    return _with_status(joined).select("model_name", "test_name", "severity", "status", "failures")


def suite_tests() -> list[tuple[str, str, str]]:
    """The 24 default tests as (model_name, test_name, severity)."""
    tests = [(m, f"not_null_{m}_{c}", "error") for m, cols in NOT_NULL.items() for c in cols]
    tests += [(m, f"unique_{m}_{c}", "error") for m, c in UNIQUE]
    tests += [(m, name, sev) for name, m, sev, _ in SINGULAR]
    tests.append((RECONCILE_TEST[1], RECONCILE_TEST[0], RECONCILE_TEST[2]))
    return tests


def with_severity(history: DataFrame) -> DataFrame:
    """Stored outcomes of the default suite with each test's severity attached."""
    spark = history.sparkSession
    sev = spark.createDataFrame(suite_tests(), "model_name string, test_name string, severity string")
    return history.join(F.broadcast(sev), ["model_name", "test_name"]).select(
        "model_name", "test_name", "severity", "status", "failures"
    )


def run_expectations(fct: DataFrame) -> DataFrame:
    """The two physical-range expectations on the fact table as one validation run.

    Both are decided in one aggregate over the fact table; ``suite_success``
    is true only when both succeed and is repeated on both rows.
    """
    rules = []
    for column, lo, hi in RANGE_EXPECTATIONS:
        c = F.col(column)
        rules.append(
            RowRule(
                column,
                F.count_if(c.isNotNull() & ~c.between(F.lit(lo), F.lit(hi))),
                F.count(F.lit(1)),
                F.count_if(c.isNull()),
            )
        )
    res = evaluate_row_rules(fct, rules)
    spark = fct.sparkSession
    bounds = spark.createDataFrame(
        [(c, float(lo), float(hi)) for c, lo, hi in RANGE_EXPECTATIONS],
        "rule_key string, min_value double, max_value double",
    )
    nonnull = F.col("element_count") - F.col("missing_count")
    out = res.join(F.broadcast(bounds), "rule_key").select(
        F.col("rule_key").alias("column_name"),
        "min_value",
        "max_value",
        "element_count",
        "missing_count",
        F.col("failures").alias("unexpected_count"),
        F.when(nonnull > 0, F.col("failures") * F.lit(100.0) / nonnull).alias("unexpected_percent"),
        (F.col("failures") == 0).alias("success"),
    )
    return out.withColumn("suite_success", out.agg(F.bool_and("success")).scalar())


def expectation_outcomes(expectations: DataFrame) -> DataFrame:
    """Expectation rows as suite outcomes: error level, pass when successful, else fail."""
    return expectations.select(
        F.lit("fct_trips").alias("model_name"),
        F.concat(F.lit("expect_"), F.col("column_name"), F.lit("_between_"),
                 F.col("min_value").cast("int").cast("string"), F.lit("_"),
                 F.col("max_value").cast("int").cast("string")).alias("test_name"),
        F.lit("error").alias("severity"),
        F.when(F.col("success"), F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        F.col("unexpected_count").alias("failures"),
    )


def suite_verdict(outcomes: DataFrame) -> DataFrame:
    """Pass, warn and fail counts over suite outcomes; warnings never fail the run."""
    return outcomes.agg(
        F.count_if(F.col("status") == "pass").alias("passed"),
        F.count_if(F.col("status") == "warn").alias("warned"),
        F.count_if(F.col("status") == "fail").alias("failed"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("success", F.col("failed") == 0)


def history_rows(outcomes: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Suite outcomes as history rows stamped with one ``run_at`` (whole seconds)."""
    stamp = ntz_literal(run_at.replace(microsecond=0))
    return outcomes.select(
        stamp.alias("run_at"), "model_name", "test_name", "status", F.col("failures").cast("long")
    )


def store_results(outcomes: DataFrame, path: str, run_at: dt.datetime, run: str | None = None) -> None:
    """Add one run's outcomes to the history at ``path``.

    Outcomes stored again under the same ``run`` replace the earlier ones, so a
    job that is started again does not count twice. Without a name the run is new.
    """
    store_history(history_rows(outcomes, run_at), path, run or uuid.uuid4().hex)


def store_history(rows: DataFrame, path: str, run: str) -> None:
    """Store history rows as one run, in place of what that run stored before."""
    (
        rows.withColumn("run", F.lit(run))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str, run: str | None = None) -> DataFrame:
    """The stored test history, or that of one run."""
    schema = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("run", T.StringType())])
    rows = spark.read.schema(schema).parquet(path)
    return (rows if run is None else rows.filter(F.col("run") == run)).drop("run")


# ------------------------------------------------------------ declared rules


RULE_SUMMARY = (
    "rule_id int, model_name string, test_name string, rule_type string, column_name string,"
    " severity string, status string, failures bigint, element_count bigint,"
    " missing_count bigint, unexpected_percent double"
)


def normalized_rules(rules: DataFrame) -> DataFrame:
    """Rules with rule type and severity trimmed and lower-cased."""
    return rules.select(
        "rule_id",
        "model_name",
        "test_name",
        F.lower(F.trim("rule_type")).alias("rule_type"),
        "column_name",
        F.lower(F.trim("severity")).alias("severity"),
        "params",
        "enabled",
    )


def _params(text: str | None) -> dict:
    return json.loads(text) if text else {}


def custom_rule_check(rules: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
    """Run enabled 'expression' rules: count rows each rule's violation predicate selects.

    Rules are configuration (a handful of rows), so they are read on the
    driver; each model is scanned once for all of its rules.
    """
    spark = rules.sparkSession
    active = (
        normalized_rules(rules)
        .filter(F.col("enabled") & (F.col("rule_type") == "expression"))
        .select("rule_id", "model_name", "test_name", "severity", "params")
        .collect()
    )
    by_model: dict[str, list[RowRule]] = {}
    for r in active:
        predicate = _params(r["params"]).get("violation")
        by_model.setdefault(r["model_name"], []).append(
            RowRule(str(r["rule_id"]), C.count_violations(models[r["model_name"]], predicate))
        )
    parts = [evaluate_row_rules(models[m], rs) for m, rs in by_model.items()]
    meta = spark.createDataFrame(
        [(str(r["rule_id"]), r["rule_id"], r["test_name"], r["severity"]) for r in active],
        "rule_key string, rule_id int, test_name string, severity string",
    )
    if not parts:
        return spark.createDataFrame([], "rule_id int, test_name string, severity string, failures bigint, status string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _with_status(out.join(F.broadcast(meta), "rule_key")).select(
        "rule_id", "test_name", "severity", "failures", "status"
    )


def run_rule_table(rules: DataFrame, models: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate every enabled declared rule; one summary row per rule.

    Supported rule types: not_null, expression, between, accepted_values and
    pair_greater (row rules, one aggregate per model), and unique,
    compound_unique, relationships, reconcile, quantiles, row_count and
    rolling_bounds (one aggregate each). failures counts violating rows for
    row rules and violating keys, values or days for the others.
    """
    spark = rules.sparkSession
    active = normalized_rules(rules).filter(F.col("enabled")).collect()
    row_rules: dict[str, list[RowRule]] = {}
    keyed: list[DataFrame] = []
    invalid: list[str] = []
    for r in active:
        key = str(r["rule_id"])
        problem = rule_problem(r, models)
        if problem:
            invalid.append(key)
            continue
        kind, model, column, p = r["rule_type"], r["model_name"], r["column_name"], _params(r["params"])
        df = models[model]
        if kind == "not_null":
            c = F.col(column)
            rr = RowRule(key, F.count_if(c.isNull()), missing=F.count_if(c.isNull()))
        elif kind == "expression":
            rr = RowRule(key, C.count_violations(df, p["violation"]))
        elif kind == "between":
            c = F.col(column)
            rr = RowRule(
                key,
                F.count_if(c.isNotNull() & ~c.between(F.lit(float(p["min_value"])), F.lit(float(p["max_value"])))),
                missing=F.count_if(c.isNull()),
            )
        elif kind == "accepted_values":
            c = F.col(column)
            rr = RowRule(key, F.count_if(c.isNotNull() & ~c.isin(list(p["values"]))), missing=F.count_if(c.isNull()))
        elif kind == "pair_greater":
            a, b = F.col(column), F.col(p["other"])
            both = a.isNotNull() & b.isNotNull()
            rr = RowRule(key, F.count_if(both & ~(a > b)), element_count=F.count_if(both))
        elif kind == "row_count":
            expected, tol = int(p["expected"]), float(p.get("tolerance", 0.05))
            n = F.count(F.lit(1))
            inside = n.between(F.lit(expected * (1 - tol)), F.lit(expected * (1 + tol)))
            rr = RowRule(key, F.when(inside, F.lit(0)).otherwise(F.lit(1)))
        else:
            rr = None
        if rr is not None:
            row_rules.setdefault(model, []).append(rr)
            continue
        if kind == "unique":
            part = C.duplicate_values(df, model, column).select(
                "failures", F.lit(None).cast("long").alias("element_count"))
        elif kind == "compound_unique":
            cols = [c.strip() for c in column.split(",")]
            part = C.compound_duplicates(df, cols).agg(F.count(F.lit(1)).alias("failures")).select(
                "failures", F.lit(None).cast("long").alias("element_count"))
        elif kind == "relationships":
            parent = models[p["to"]]
            part = C.orphan_keys(df, {"child": column}, parent, p["field"], "__key").agg(
                F.count(F.lit(1)).alias("failures")
            ).withColumn("element_count", df.agg(F.count_distinct(column)).scalar())
        elif kind == "reconcile":
            part = C.reconcile_counts(
                models[p["source"]], df, p["key"], column, float(p.get("tolerance", 0.01))
            ).agg(F.count(F.lit(1)).alias("failures")).select(
                "failures", F.lit(None).cast("long").alias("element_count"))
        elif kind == "quantiles":
            q = quantile_check(df, column, p["quantiles"], p["ranges"])
            part = q.agg(
                F.count_if(~F.col("in_range")).alias("failures"),
                F.lit(None).cast("long").alias("element_count"),
            )
        elif kind == "rolling_bounds":
            rb = C.rolling_bounds(df, "pickup_date", column, int(p.get("days", 7)), float(p.get("k", 3)))
            part = rb.agg(
                F.count_if(F.col("outside")).alias("failures"),
                F.count(F.lit(1)).cast("long").alias("element_count"),
            )
        else:
            raise ValueError(f"rule {key}: unknown rule type {kind!r}")
        keyed.append(part.select(
            F.lit(key).alias("rule_key"), F.col("failures").cast("long").alias("failures"),
            F.col("element_count").cast("long").alias("element_count"),
            F.lit(None).cast("long").alias("missing_count")))
    parts = [
        evaluate_row_rules(models[m], rs)
        for m, rs in row_rules.items()
    ]
    if invalid:
        keyed.append(
            spark.createDataFrame(
                [(k,) for k in invalid], "rule_key string"
            ).select(
                "rule_key",
                F.lit(None).cast("long").alias("failures"),
                F.lit(None).cast("long").alias("element_count"),
                F.lit(None).cast("long").alias("missing_count"),
            )
        )
    results = None
    for p in [*parts, *keyed]:
        results = p if results is None else results.unionByName(p)
    meta = spark.createDataFrame(
        [
            (str(r["rule_id"]), r["rule_id"], r["model_name"], r["test_name"], r["rule_type"], r["column_name"], r["severity"])
            for r in active
        ],
        "rule_key string, rule_id int, model_name string, test_name string, rule_type string, column_name string, severity string",
    )
    if results is None:
        return spark.createDataFrame([], RULE_SUMMARY)
    # A not-null rule judges every row, the others only those with a value.
    skipped = F.when(F.col("rule_type") == "not_null", 0).otherwise(F.coalesce("missing_count", F.lit(0)))
    judged = F.col("element_count") - skipped
    status = F.when(F.col("rule_key").isin(invalid), F.lit("invalid")).otherwise(
        C.status_of(F.col("failures"), F.col("severity"))
    )
    return results.join(F.broadcast(meta), "rule_key").withColumn("status", status).select(
        "rule_id", "model_name", "test_name", "rule_type", "column_name", "severity", "status",
        "failures", "element_count", "missing_count",
        F.when(judged > 0, F.col("failures") * F.lit(100.0) / judged).alias("unexpected_percent"),
    )


# Rule types that name one column of their model, and the params each type needs.
_COLUMN_RULES = {"not_null", "unique", "between", "accepted_values", "pair_greater", "relationships",
                 "quantiles", "rolling_bounds", "reconcile"}
_REQUIRED_PARAMS = {
    "expression": ["violation"],
    "between": ["min_value", "max_value"],
    "accepted_values": ["values"],
    "pair_greater": ["other"],
    "relationships": ["to", "field"],
    "quantiles": ["quantiles", "ranges"],
    "row_count": ["expected"],
    "reconcile": ["source", "key"],
}


def rule_problem(rule, models: Mapping[str, DataFrame]) -> str | None:
    """Why a declared rule cannot be evaluated, or None when it can.

    A misdeclared rule (unknown model or type, missing column or parameter)
    is reported as 'invalid' instead of failing the whole run.
    """
    kind, model, column = rule["rule_type"], rule["model_name"], rule["column_name"]
    if model not in models:
        return f"unknown model {model!r}"
    known = _COLUMN_RULES | {"expression", "row_count", "compound_unique"}
    if kind not in known:
        return f"unknown rule type {kind!r}"
    try:
        params = _params(rule["params"])
    except ValueError:
        return "params are not JSON"
    missing = [k for k in _REQUIRED_PARAMS.get(kind, []) if k not in params]
    if missing:
        return f"missing params {missing}"
    cols = set(models[model].columns)
    if kind in _COLUMN_RULES and (column is None or column not in cols):
        return f"unknown column {column!r}"
    if kind == "compound_unique" and (column is None or any(c.strip() not in cols for c in column.split(","))):
        return f"unknown columns {column!r}"
    if kind == "pair_greater" and params["other"] not in cols:
        return f"unknown column {params['other']!r}"
    if kind == "relationships" and params["to"] not in models:
        return f"unknown model {params['to']!r}"
    if kind == "reconcile" and params["source"] not in models:
        return f"unknown model {params['source']!r}"
    return None


def quantile_rule(rules: DataFrame) -> tuple[list[float], list[list[float]]]:
    """Quantiles and ranges of the declared 'quantiles' rule."""
    row = (
        normalized_rules(rules).filter(F.col("rule_type") == "quantiles").orderBy("rule_id").select("params").first()
    )
    p = _params(row["params"]) if row else {}
    return [float(q) for q in p.get("quantiles", [])], [[float(a), float(b)] for a, b in p.get("ranges", [])]


def row_count_rule(rules: DataFrame) -> tuple[int, float]:
    """Expected count and tolerance of the declared 'row_count' rule."""
    row = (
        normalized_rules(rules).filter(F.col("rule_type") == "row_count").orderBy("rule_id").select("params").first()
    )
    p = _params(row["params"]) if row else {}
    return int(p.get("expected", 0)), float(p.get("tolerance", 0.05))


__all__ = [
    "custom_rule_check",
    "daily_count_reconciliation",
    "excess_passengers",
    "implausible_trips",
    "impossible_trips",
    "quantile_check",
    "rank_quantiles",
    "run_expectations",
    "run_rule_table",
    "run_test_suite",
    "suite_verdict",
]


def test_incidents(history: DataFrame) -> DataFrame:
    """Unbroken series of runs in which a test did not pass, from the stored history.

    Returns ``model_name, test_name, started_at, recovered_at`` (the run that passed again, NULL while
    open), ``runs``, ``status`` (``fail`` if any run failed, else ``warn``) and ``max_failures``. If one run left several
    outcomes of a test, the worst counts; outcomes other than pass, warn and fail are ignored.
    """
    test = ["model_name", "test_name"]
    severity = F.when(F.col("status") == "fail", 2).when(F.col("status") == "warn", 1).when(F.col("status") == "pass", 0)
    runs = history.withColumn("severity", severity).where(F.col("severity").isNotNull())
    runs = runs.groupBy(*test, "run_at").agg(F.max("severity").alias("severity"), F.max("failures").alias("failures"))
    # Passes before a run number the series; the pass that ends a series belongs to it.
    before = Window.partitionBy(*test).orderBy("run_at").rowsBetween(Window.unboundedPreceding, -1)
    passed = F.col("severity") == 0
    series = runs.withColumn("series", F.coalesce(F.count_if(passed).over(before), F.lit(0))).groupBy(*test, "series")
    found = series.agg(
        F.min(F.when(~passed, F.col("run_at"))).alias("started_at"),
        F.max(F.when(passed, F.col("run_at"))).alias("recovered_at"),
        F.count_if(~passed).alias("runs"),
        F.when(F.max("severity") == 2, "fail").otherwise("warn").alias("status"),
        F.max(F.when(~passed, F.col("failures"))).alias("max_failures"),
    )
    return found.where(F.col("runs") > 0).drop("series")
