"""Property checks of the numeric rules against plain Python on random inputs."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripmart.functions import exact_money_sum, round_half_even

money = st.integers(min_value=-10_000_000, max_value=10_000_000).map(lambda c: c / 100.0)
noisy = st.tuples(money, st.sampled_from([0.0, 1e-12, -1e-12, 3e-15])).map(lambda t: t[0] + t[1])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(noisy, st.none()), min_size=0, max_size=60), st.integers(1, 9))
def test_exact_money_sum_matches_cents(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values] or [], "x double").repartition(parts)
    got = df.agg(exact_money_sum("x")).first()[0]
    present = [v for v in values if v is not None]
    if not present:
        assert got is None
    else:
        assert got == sum(round(v * 100) for v in present) / 100


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40), st.integers(0, 4))
def test_round_half_even_matches_numpy(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), digits)).collect()]
    scale = float(10**digits)
    want = [float(np.rint(v * scale) / scale) for v in values]
    assert all(g == w or (math.isnan(g) and math.isnan(w)) for g, w in zip(got, want))
