"""Column expressions shared by the models, checks and serving queries.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from tripmart.functions.calendar import day_name, iso_weekday, month_key, month_name, ntz_literal
from tripmart.functions.numeric import (
    exact_mean,
    exact_money_sum,
    mean_parts,
    merged_mean,
    merged_money_sum,
    money_parts,
    round_half_even,
    to_cents,
)
from tripmart.functions.trip import minute_index, tip_percent, trip_duration_min, trip_speed

__all__ = [
    "day_name",
    "exact_mean",
    "exact_money_sum",
    "iso_weekday",
    "mean_parts",
    "merged_mean",
    "merged_money_sum",
    "minute_index",
    "money_parts",
    "month_key",
    "month_name",
    "ntz_literal",
    "round_half_even",
    "tip_percent",
    "to_cents",
    "trip_duration_min",
    "trip_speed",
]
