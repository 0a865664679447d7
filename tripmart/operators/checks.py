"""Generic data-quality checks.

A check is either a violations DataFrame (rows that break a rule; none means
pass) or a one-row summary computed by aggregates, so no data rows ever reach
the driver. Checks take table and column names as arguments.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import round_half_even


def status_of(failures: Column, severity: Column | str) -> Column:
    """'pass' when there are no failures, else 'warn' or 'fail' by severity."""
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return (
        F.when(F.coalesce(failures, F.lit(0)) == 0, F.lit("pass"))
        .when(sev == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, the number of rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def null_counts(df: DataFrame, model_name: str, columns: Sequence[str]) -> DataFrame:
    """Rows and NULL counts of several columns of one model in a single scan.

    Output ``model_name, column_name, element_count, failures``. NaN and ''
    are values, not NULLs.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("element_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("failures"))
            for i, c in enumerate(columns)
        ]
    )
    return agg.select(
        F.lit(model_name).alias("model_name"), "element_count", F.inline(pairs)
    ).select("model_name", "column_name", "element_count", "failures")


def duplicate_values(df: DataFrame, model_name: str, column: str) -> DataFrame:
    """Repeated non-null values of a column, counted as values and as rows.

    Output ``model_name, column_name, failures, duplicate_rows``: failures is
    the number of distinct values that occur twice or more. The grouping
    pre-aggregates in each task, so one very frequent value costs one row per
    task in the shuffle.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).count().filter("count > 1")
    return counts.agg(
        F.count(F.lit(1)).alias("failures"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("duplicate_rows"),
    ).select(
        F.lit(model_name).alias("model_name"),
        F.lit(column).alias("column_name"),
        "failures",
        "duplicate_rows",
    )


def orphan_keys(
    fact: DataFrame, roles: Mapping[str, str], parent: DataFrame, parent_key: str, key_name: str
) -> DataFrame:
    """Non-null keys of ``fact`` that ``parent`` lacks, per role, with row counts.

    Output ``role, <key_name>, trips``. The fact side is aggregated to one row
    per (role, key) before the anti-join, so the join sees only distinct keys.
    """
    pairs = F.array(
        *[F.struct(F.lit(r).alias("role"), F.col(c).alias(key_name)) for r, c in roles.items()]
    )
    keys = (
        fact.select(F.inline(pairs))
        .filter(F.col(key_name).isNotNull())
        .groupBy("role", key_name)
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    known = parent.select(F.col(parent_key).alias(key_name)).filter(F.col(key_name).isNotNull()).distinct()
    return keys.join(known, key_name, "left_anti").select("role", key_name, "trips")


def unexpected_values(df: DataFrame, column: str, accepted: Sequence, count_name: str = "trips") -> DataFrame:
    """Distinct non-null values outside ``accepted``, with their row counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def violations(
    df: DataFrame,
    predicate: Column | str | Callable[[DataFrame], DataFrame],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Rows that break a rule, projected to ``columns``; none means the rule passes.

    ``predicate`` is a Column or SQL text over the columns of ``df`` (rows
    where it is true; NULL counts as false), or a ``DataFrame -> DataFrame``
    function returning the violating rows itself, for rules that need joins
    or aggregates.
    """
    if callable(predicate) and not isinstance(predicate, Column):
        out = df.transform(predicate)
    else:
        pred = F.expr(predicate) if isinstance(predicate, str) else predicate
        out = df.filter(F.coalesce(pred, F.lit(False)))
    return out.select(*columns) if columns else out


def check_custom(
    df: DataFrame,
    rule: Column | str | Callable[[DataFrame], DataFrame],
    severity: str = "error",
    name: str = "custom",
) -> DataFrame:
    """One outcome row for a user's rule: ``test_name, severity, status, failures``."""
    failures = violations(df, rule).agg(F.count(F.lit(1)).alias("failures"))
    return failures.select(
        F.lit(name).alias("test_name"),
        F.lit(severity).alias("severity"),
        status_of(F.col("failures"), F.lit(severity)).alias("status"),
        "failures",
    )


def count_violations(df: DataFrame, predicate: Column | str) -> Column:
    """Aggregate expression: number of rows of ``df`` where ``predicate`` is true."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return F.count_if(F.coalesce(pred, F.lit(False)))


def reconcile_counts(
    fact: DataFrame,
    agg: DataFrame,
    key: str,
    agg_count: str = "trip_count",
    tolerance: float = 0.01,
    how: str = "inner",
) -> DataFrame:
    """Keys whose aggregated count differs from the fact row count by more than ``tolerance``.

    Output ``key, source_count, agg_count, count_diff, pct_diff`` (pct_diff in
    percent, rounded half to even to 2 decimals). With ``how='inner'`` only keys
    on both sides are compared, so a key lost entirely passes; ``how='full'``
    compares keys on either side, counts a missing side as 0 and reports a
    missing key whatever the difference. Both sides are aggregated before the
    join, which then sees one row per key.
    """
    src = fact.groupBy(key).agg(F.count(F.lit(1)).alias("source_count"))
    tgt = agg.groupBy(key).agg(F.sum(agg_count).cast("long").alias("agg_count"))
    if how == "inner":
        joined = src.join(tgt, key, "inner")
        missing = F.lit(False)
    elif how == "full":
        joined = src.join(tgt, key, "full_outer")
        missing = F.col("source_count").isNull() | F.col("agg_count").isNull()
        joined = joined.withColumn("__missing", missing)
        missing = F.col("__missing")
        joined = joined.fillna(0, subset=["source_count", "agg_count"])
    else:
        raise ValueError(f"how must be 'inner' or 'full', not {how!r}")
    diff = F.abs(F.col("source_count") - F.col("agg_count"))
    ratio = F.when(F.col("source_count") != 0, diff.cast("double") / F.col("source_count"))
    return (
        joined.filter(missing | (F.coalesce(ratio, F.lit(0.0)) > F.lit(tolerance)) | (
            (F.col("source_count") == 0) & (diff > 0)
        ))
        .select(
            key,
            "source_count",
            "agg_count",
            diff.alias("count_diff"),
            round_half_even(ratio * F.lit(100.0), 2).alias("pct_diff"),
        )
    )


def expect_between(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """One summary row: non-null values of ``column`` outside [lo, hi] (inclusive bounds).

    No tolerated share: a single value outside the bounds fails.
    """
    c = F.col(column)
    agg = df.agg(
        F.count(F.lit(1)).alias("element_count"),
        F.count_if(c.isNull()).alias("missing_count"),
        F.count_if(c.isNotNull() & ~c.between(F.lit(lo), F.lit(hi))).alias("unexpected_count"),
    )
    nonnull = F.col("element_count") - F.col("missing_count")
    return agg.select(
        F.lit(column).alias("column_name"),
        F.lit(float(lo)).alias("min_value"),
        F.lit(float(hi)).alias("max_value"),
        "element_count",
        "missing_count",
        "unexpected_count",
        F.when(nonnull > 0, F.col("unexpected_count") * F.lit(100.0) / nonnull).alias("unexpected_percent"),
        (F.col("unexpected_count") == 0).alias("success"),
    )


def expect_pair_greater(df: DataFrame, greater: str, lesser: str) -> DataFrame:
    """One summary row: rows (both values non-null) where ``greater`` is not strictly above ``lesser``."""
    a, b = F.col(greater), F.col(lesser)
    both = a.isNotNull() & b.isNotNull()
    agg = df.agg(
        F.count_if(both).alias("element_count"),
        F.count_if(both & ~(a > b)).alias("unexpected_count"),
    )
    return agg.select(
        "element_count",
        "unexpected_count",
        F.when(
            F.col("element_count") > 0,
            F.col("unexpected_count") * F.lit(100.0) / F.col("element_count"),
        ).alias("unexpected_percent"),
        (F.col("unexpected_count") == 0).alias("success"),
    )


def expect_row_count(df: DataFrame, expected: int, tolerance: float = 0.05) -> DataFrame:
    """One summary row: the row count lies within ``expected`` ± ``tolerance`` (inclusive)."""
    low, high = expected * (1 - tolerance), expected * (1 + tolerance)
    return df.agg(F.count(F.lit(1)).alias("observed")).select(
        "observed",
        F.lit(int(expected)).cast("long").alias("expected"),
        F.lit(float(low)).alias("low"),
        F.lit(float(high)).alias("high"),
        F.col("observed").between(F.lit(low), F.lit(high)).alias("success"),
    )


def compound_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` (none NULL) occurring in two or more rows, with row_count."""
    not_null = F.lit(True)
    for c in columns:
        not_null = not_null & F.col(c).isNotNull()
    return (
        df.filter(not_null)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def rolling_bounds(
    daily: DataFrame, date_col: str, value_col: str, days: int = 7, k: float = 3.0
) -> DataFrame:
    """Flag days whose value lies outside mean ± k·sd of the previous ``days`` days.

    History of day d is the non-null values dated d-days .. d-1 that exist
    (missing days are not zeros); days with fewer than 2 history values are
    skipped. Each value is copied forward to the ``days`` following dates and
    grouped there, so the work is spread by date rather than sorted through a
    single task.
    """
    present = daily.filter(F.col(value_col).isNotNull()).select(
        F.col(date_col).alias("__d"), F.col(value_col).cast("double").alias("__v")
    )
    history = (
        present.select(F.explode(F.sequence(F.lit(1), F.lit(days))).alias("__lag"), "__d", "__v")
        .select(F.date_add("__d", F.col("__lag")).alias("__target"), "__v")
        .groupBy("__target")
        .agg(
            F.count("__v").alias("history_days"),
            F.avg("__v").alias("mean"),
            F.stddev_samp("__v").alias("sd"),
        )
        .filter(F.col("history_days") >= 2)
    )
    out = present.join(history, F.col("__d") == F.col("__target"), "inner")
    low = F.col("mean") - F.lit(float(k)) * F.col("sd")
    high = F.col("mean") + F.lit(float(k)) * F.col("sd")
    return out.select(
        F.col("__d").alias(date_col),
        F.col("__v").alias("value"),
        "mean",
        "sd",
        low.alias("low"),
        high.alias("high"),
        F.col("history_days").cast("long").alias("history_days"),
        ((F.col("__v") < low) | (F.col("__v") > high)).alias("outside"),
    )
