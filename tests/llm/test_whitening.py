"""Whitening against a dense eigendecomposition, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from feedlens.llm import whitening
from feedlens.llm.whitening import whiten

FIELDS = "vec_id bigint, embedding array<float>, x int, n int"


def _vectors(rows: int, size: int) -> list[list[float]]:
    rng = np.random.default_rng(3)
    return (rng.standard_normal((rows, size)) * np.linspace(3, 0.5, size)).astype(np.float32).tolist()


@pytest.mark.parametrize("size", [40, 6])
def test_coordinates_equal_a_dense_decomposition(spark, size):
    vectors = _vectors(300, size)
    odd = [None, [None] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1), [], [1.0, 2.0]]
    rows = [(i, v, 1, 2) for i, v in enumerate([*vectors, *vectors[:1] * 200, *odd])]
    got = whiten(spark.createDataFrame(rows, FIELDS), count=8).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * np.array(vectors, dtype=float)).astype(np.int64) + 1_000_000
    count = min(8, size)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(axis=0)) @ axes[:, ::-1][:, :count]) / np.sqrt(values[::-1][:count])
    want = np.concatenate([want, np.repeat(want[:1], 200, axis=0)])
    found = got.whitened.to_numpy().reshape(-1, count)
    signs = np.sign((found * want).sum(axis=0))
    assert np.abs(found * signs - want).max() < 1e-9
    assert np.allclose(got.explained[:count], values[::-1][:count] / values.sum(), rtol=1e-10)
    assert got.identity_error.max() < 1e-10 and set(got.n) == {300}
    assert list(got.deviation[::count][:300]) == ((x * 300 - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [float(i % 5), 1.0, -float(i % 5)], 1, 2) for i in range(20)]
    got = whiten(spark.createDataFrame(rows, FIELDS)).toPandas()
    assert set(got.component) == {1} and len(got) == 20 and math.isclose(got.explained[0], 1.0)
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, 2)] * 3, FIELDS)).count() == 0


def test_no_usable_vectors_give_no_rows(spark):
    assert whiten(spark.createDataFrame([], FIELDS)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, 1, 2), (2, [], 1, 2)], FIELDS)).columns == [f.split()[0] for f in whitening.OUT.split(", ")]


def test_components_that_do_not_settle_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MOST_FILTERS", 1)
    with pytest.raises(ArithmeticError):
        whiten(spark.createDataFrame([(i, v, 1, 2) for i, v in enumerate(_vectors(200, 40))], FIELDS), count=8)
