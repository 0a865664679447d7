"""Calendar parts of dates and timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_weekday(d: Column | str) -> Column:
    """Day of week with Monday = 1 through Sunday = 7."""
    return F.weekday(_col(d)) + F.lit(1)


def month_name(d: Column | str) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(_col(d), "MMMM")


def day_name(d: Column | str) -> Column:
    """Full English weekday name, e.g. 'Sunday'."""
    return F.date_format(_col(d), "EEEE")


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal holding the given wall-clock time.

    Built from ISO text, so no session or machine time zone shifts it.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_key(ts: Column | str) -> Column:
    """Integer month key yyyymm of a date or timestamp."""
    ts = _col(ts)
    return F.year(ts) * F.lit(100) + F.month(ts)
