"""Rounding and exact money arithmetic on doubles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even.

    Scales the double, rounds to the nearest integer with ties to even and
    scales back, so 0.125 gives 0.12, 0.375 gives 0.38 and 1.015 (stored as
    1.01499...) gives 1.01. Spark's ``round`` rounds ties up and ``bround``
    works on the decimal text, which disagree with this on such values.
    """
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def round_half_away(v: Column) -> Column:
    """Nearest integer of a double, ties away from zero, as a double.

    The same result as Spark's ``round(v)``, which goes through a decimal for
    every value; this stays in double arithmetic.
    """
    nearest = F.rint(v)
    return F.when(F.abs(v - nearest) == F.lit(0.5), v + F.signum(v) * F.lit(0.5)).otherwise(nearest)


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def to_cents(x: Column | str) -> Column:
    """A finite money amount as whole cents (bigint); NULL for NULL, NaN, infinity or beyond 64 bits."""
    x = _col(x)
    return F.when(_finite(x), round_half_away(x * F.lit(100.0)).try_cast("long"))


# Whole amounts are added in two parts, split at this power of two.
_PART = float(2**24)


def _additive_parts(x: Column, unit: float, with_rest: bool) -> dict[str, Column]:
    """Aggregates that add up to the sum of the non-null values of ``x``, independent of row order.

    Every value is rounded to whole units of ``1 / unit``. Their low parts are added as
    64-bit integers and their high parts as doubles, without rounding as long as the
    sum stays below 2^77, so nothing overflows. ``rest`` adds what the rounding cut off
    and ``odd`` the NaN and infinite values.
    """
    ok = _finite(x)
    whole = round_half_away(x * F.lit(unit))
    counted = F.when(ok, whole)
    high = F.rint(counted / F.lit(_PART))
    return {
        "count": F.count(x),
        "high": F.sum(high),
        "low": F.sum((counted - high * F.lit(_PART)).cast("long")),
        "rest": F.sum(F.when(ok, x - whole / F.lit(unit))) if with_rest else F.lit(None).cast("double"),
        "odd": F.sum(F.when(~ok, x)),
    }


def _total(parts: Mapping[str, Column], unit: float) -> Column:
    whole = parts["high"] * F.lit(_PART) + parts["low"].cast("double")
    zero = F.lit(0.0)
    return F.coalesce(whole / F.lit(unit), zero) + F.coalesce(parts["rest"], zero) + F.coalesce(parts["odd"], zero)


_MICRO, _CENTS = 1e6, 100.0
# The type of ``mean_parts`` and ``money_parts``.
PARTS = "struct<count:bigint,high:double,low:bigint,rest:double,odd:double>"


def exact_mean(x: Column | str) -> Column:
    """Aggregate: the mean of the non-null values, independent of row order.

    Each value is split into whole micro-units, which are added exactly, and a
    residual below half a micro-unit, added as a double; the residual sum's
    rounding error is some 1e-22 of the mean, so partitioning or batch split
    cannot move the mean enough to flip a later rounding, as a plain
    floating-point mean can. NaN and infinite values carry into the mean.
    """
    parts = _additive_parts(_col(x).cast("double"), _MICRO, with_rest=True)
    return F.when(parts["count"] > 0, _total(parts, _MICRO) / parts["count"])


def exact_money_sum(x: Column | str) -> Column:
    """Aggregate: sum of money amounts, each rounded to whole cents, added exactly.

    Floating-point sums depend on row order, which Spark does not fix across
    partitions; adding whole cents gives the same result for any partitioning
    or batch split. NULLs are skipped and the result is NULL when every value
    is NULL. NaN and infinite amounts carry into the total.
    """
    parts = _additive_parts(_col(x).cast("double"), _CENTS, with_rest=False)
    return F.when(parts["count"] > 0, _total(parts, _CENTS))


def mean_parts(x: Column | str) -> Column:
    """Aggregate: what ``exact_mean`` needs to know of these rows, to be stored and merged with others."""
    return F.struct(*[c.alias(k) for k, c in _additive_parts(_col(x).cast("double"), _MICRO, with_rest=True).items()])


def money_parts(x: Column | str) -> Column:
    """Aggregate: what ``exact_money_sum`` needs to know of these rows, to be stored and merged with others."""
    return F.struct(*[c.alias(k) for k, c in _additive_parts(_col(x).cast("double"), _CENTS, with_rest=False).items()])


def _merged(parts: str) -> dict[str, Column]:
    return {name: F.sum(F.col(f"{parts}.{name}")) for name in ("count", "high", "low", "rest", "odd")}


def merged_mean(parts: str) -> Column:
    """Aggregate: the mean of all rows behind a column of ``mean_parts``; equals ``exact_mean`` of those rows."""
    merged = _merged(parts)
    return F.when(merged["count"] > 0, _total(merged, _MICRO) / merged["count"])


def merged_money_sum(parts: str) -> Column:
    """Aggregate: the sum of all rows behind a column of ``money_parts``; equals ``exact_money_sum`` of those rows."""
    merged = _merged(parts)
    return F.when(merged["count"] > 0, _total(merged, _CENTS))
