"""Whitening and top-k search against dense computations on small tables made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import nearest, whitening
from tripmart.llm.vectors import fixed_point, is_finite

SCHEMA = "vec_id long, vector array<long>, component int"


def made_up(seed, count, width, spread=200):
    return np.random.default_rng(seed).integers(-spread, spread, (count, width))


def frame(spark, rows):
    return spark.createDataFrame([(i, list(map(int, v)), 7) for i, v in rows], SCHEMA)


def test_only_whole_vectors_are_finite(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [math.nan]), (5, [-math.inf, 1.0]), (6, [])]
    table = spark.createDataFrame(rows, "id int, v array<float>").where(is_finite(F.col("v")))
    found = {r.id: r.x for r in table.select("id", fixed_point(F.col("v"), 256, 10).alias("x")).collect()}
    assert found == {1: [138, 7], 6: []}


@pytest.mark.parametrize("rows_of_a_block", [7, 1024])
def test_whitening_equals_a_dense_one(spark, monkeypatch, rows_of_a_block):
    monkeypatch.setattr(whitening, "ROWS", rows_of_a_block)
    values = made_up(1, 90, 6) + 1_000_000
    rows = [*enumerate(values), (5, values[5]), (None, values[0]), *((100 + k, values[3]) for k in range(60))]
    found = whitening.whiten(frame(spark, rows).repartition(5), 4, "vec_id", "vector").collect()
    assert len(found) == 4 * len(rows)

    total, sums = len(values), values.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(values.T, bias=True))
    for row in found:
        value = values[{None: 0}.get(row.vec_id, row.vec_id if row.vec_id is None or row.vec_id < 100 else 3)]
        along = (value - sums / total) @ directions[:, -row.component] / math.sqrt(variances[-row.component])
        assert abs(row.whitened) == pytest.approx(abs(along), abs=1e-9)
        assert row.explained == pytest.approx(variances[-row.component] / variances.sum())
        assert row.deviation == sum(int(x) ** 2 for x in total * value - sums)
        assert row.n == total and row.identity_error < 1e-9


def test_deviations_beyond_64_bits_are_exact(spark):
    far = [(1, [3_000_000_000, 0]), (2, [-3_000_000_000, 1]), (3, [5])]
    found = whitening.whiten(frame(spark, far), 1, "vec_id", "vector").collect()
    sums = np.array([5, 1])
    for row in found:
        vector = dict(far)[row.vec_id] + [0] * (2 - len(dict(far)[row.vec_id]))
        assert int(row.deviation) == sum((3 * v - int(s)) ** 2 for v, s in zip(vector, sums))


def test_vectors_without_variance_have_no_components(spark):
    same = frame(spark, [(1, [4, 4]), (2, [4, 4])])
    assert whitening.whiten(same, 2, "vec_id", "vector").count() == 0
    assert whitening.whiten(same.limit(0), 2, "vec_id", "vector").count() == 0


def plain_top_k(queries, rows, k):
    width = max(len(v) for _, v in rows)
    padded = [(i, [*map(int, v), *[0] * (width - len(v))]) for i, v in rows if i is not None]
    found = []
    for q, vector in queries:
        vector = [*map(int, vector), *[0] * (width - len(vector))]
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in padded if i != q)
        found += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("spread, scale", [(3, 1), (200, 1), (200, 10**5), (200, 10**6)])
def test_top_k_equals_scoring_every_pair(spark, monkeypatch, spread, scale):
    monkeypatch.setattr(nearest, "BLOCK", 40)
    monkeypatch.setattr(nearest, "TOGETHER", 3)
    monkeypatch.setattr(nearest, "PASS", 30)
    rows = [*enumerate(made_up(2, 150, 5, spread) * scale), (7, [scale] * 5), (None, [9 * scale] * 5), (200, []), (201, [scale])]
    queries = [(i, v) for i, v in rows if i is not None and i % 20 == 0]
    found = nearest.top_k(frame(spark, queries), frame(spark, rows).repartition(2), 5).collect()
    assert sorted(map(tuple, found)) == plain_top_k(queries, rows, 5)


def test_top_k_of_few_or_no_vectors(spark):
    rows = frame(spark, [(1, [1, 2]), (2, [0, 1]), (3, [0, 1])])
    found = nearest.top_k(rows.where("vec_id < 3"), rows, 5).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 2), (1, 2, 3, 2), (2, 1, 1, 2), (2, 2, 3, 1)]
    assert nearest.top_k(rows.limit(0), rows, 5).count() == 0
    assert nearest.top_k(rows, rows.limit(0), 5).count() == 0
