"""Dimension lookups with a checked broadcast."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task: at the ~100 bytes a zone-like row
# takes, about 10 MB, Spark's own default broadcast size. Beyond it the join
# shuffles, and adaptive execution may still pick a broadcast from runtime sizes.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``max_rows`` rows, else ``dim``.

    The count reads at most ``max_rows + 1`` rows of the dimension, so the
    check stays cheap even when the dimension is unexpectedly large.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def lookup_roles(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    roles: Mapping[str, str],
    fields: Mapping[str, str],
    fill: str | None = "",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left-join one dimension once per role and append its fields.

    ``roles`` maps a role prefix to the fact column holding the dimension key
    for that role (e.g. ``{"pickup": "pickup_zone_id"}``); ``fields`` maps a
    dimension column to the suffix of the output column (e.g.
    ``{"zone_name": "zone_name"}`` gives ``pickup_zone_name``). Unmatched rows
    get ``fill`` in every appended field (``None`` keeps SQL NULLs); a
    matched row keeps the dimension's value, NULL included. A key that
    the dimension lists k times multiplies the fact row by k for that role.

    The dimension is checked once and broadcast to both joins, so a hot key on
    the fact side never concentrates in one task.
    """
    side = bounded_broadcast(dim, max_broadcast_rows)
    out = fact
    for role, fact_key in roles.items():
        probe = f"__{role}_key"
        renamed = side.select(
            F.col(key).alias(probe),
            *[F.col(c).alias(f"{role}_{suffix}") for c, suffix in fields.items()],
        )
        out = out.join(renamed, out[fact_key] == renamed[probe], "left")
        if fill is not None:
            unmatched = F.col(probe).isNull()
            out = out.select(
                *[
                    F.when(unmatched, F.lit(fill)).otherwise(F.col(c)).alias(c)
                    if c in {f"{role}_{suffix}" for suffix in fields.values()}
                    else F.col(c)
                    for c in out.columns
                    if c != probe
                ]
            )
        else:
            out = out.drop(probe)
    return out
