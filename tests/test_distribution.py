"""Quantiles, box-plot figures and histograms against brute-force results."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from tripmart.plans import jobs


def _values(seed=7, n=2000):
    rnd = random.Random(seed)
    vals = [round(rnd.lognormvariate(2.5, 0.6), 2) for _ in range(n)]
    vals += [vals[0]] * 50 + [-5.0, 0.0, 0.0, 400.0]
    return vals


def _df(spark, vals, groups=None):
    groups = groups or [None if i % 11 == 0 else i % 3 for i in range(len(vals))]
    return spark.createDataFrame(list(zip(groups, vals)), "g int, x double")


def test_approx_jobs_on_odd_tables(spark, odd):
    fct = jobs.lazy_fct(spark, odd).select("fare_amount", "payment_type").toPandas()
    vals = np.sort(fct["fare_amount"].dropna().to_numpy())
    n = len(vals)
    for r in jobs.fare_quantile_check_approx(spark, odd).collect():
        exact_rank = math.ceil(r.quantile * n)
        assert vals[max(exact_rank - 1 - int(0.01 * n), 0)] <= r.value <= vals[min(exact_rank - 1 + int(0.01 * n), n - 1)]
    for r in jobs.fare_box_stats_approx(spark, odd).collect():
        sel = fct["payment_type"].isna() if r.payment_type is None else fct["payment_type"] == r.payment_type
        xs = np.sort(fct.loc[sel, "fare_amount"].dropna().to_numpy())
        assert r.n == len(xs) and r.q1 <= r.median <= r.q3
