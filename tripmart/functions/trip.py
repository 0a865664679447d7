"""Derived trip measures: duration, speed and tip percent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_index(ts: Column | str) -> Column:
    """Whole minutes from 1970-01-01 00:00 to the minute holding ``ts``.

    Computed from the wall-clock fields, so it does not depend on the session
    time zone and works on TIMESTAMP_NTZ directly.
    """
    ts = _col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(1440)
        + F.hour(ts).cast("long") * F.lit(60)
        + F.minute(ts).cast("long")
    )


def trip_duration_min(pickup: Column | str, dropoff: Column | str) -> Column:
    """Minute boundaries crossed between pickup and dropoff.

    Both ends are truncated to the minute first, so 10:00:50 to 10:01:10 is 1
    and a dropoff before the pickup gives a negative value.
    """
    return minute_index(dropoff) - minute_index(pickup)


def trip_speed(miles: Column | str, minutes: Column | str) -> Column:
    """Average speed in mph, or NULL when the duration is not positive."""
    miles, minutes = _col(miles), _col(minutes)
    return F.when(minutes > 0, miles / (minutes / F.lit(60.0)))


def tip_percent(tip: Column | str, fare: Column | str) -> Column:
    """Tip as a percent of the fare; 0 when the fare is not positive or NULL."""
    tip, fare = _col(tip), _col(fare)
    return F.when(fare > 0, tip / fare * F.lit(100.0)).otherwise(F.lit(0.0))
