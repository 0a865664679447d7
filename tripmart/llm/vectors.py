"""Reading columns of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and none of its entries is null, NaN or infinite."""
    infinite = F.lit(float("inf"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return F.coalesce(sound, F.lit(False))


def fixed_point(vector: Column, scale: int, shift: int = 0) -> Column:
    """Every entry as the whole number ``floor(scale * entry) + shift``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long") + F.lit(shift))


def as_rows(vectors: pa.ListArray, width: int) -> np.ndarray:
    """A column of vectors as the rows of a matrix; what a shorter vector lacks is zero."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    rows = np.zeros((len(lengths), width), dtype=flat.dtype)
    rows[np.arange(width) < lengths[:, None]] = flat
    return rows
