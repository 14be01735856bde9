"""Whitened vectors and the eigenpairs behind them against numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm.spectrum import count_above, leading_pairs, tridiagonal
from revlens.llm.whitening import on_grid, whiten

RNG = np.random.default_rng(5)
TURN = np.linalg.qr(RNG.standard_normal((40, 40)))[0]


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 40), 10.0 ** np.linspace(5, -5, 40), np.ones(40), np.repeat([5.0, 2.0, 0.0], [12, 20, 8]), -np.arange(40.0)])
def test_leading_pairs_are_eigenpairs(values):
    a = TURN @ np.diag(values) @ TURN.T
    a = (a + a.T) / 2
    found, vectors = leading_pairs(a, 15)
    assert np.allclose(found, np.sort(values)[::-1][:15], rtol=0, atol=1e-11 * max(1, np.abs(values).max()))
    assert np.abs(a @ vectors - vectors * found).max() < 1e-11 * max(1, np.abs(values).max())
    assert np.abs(vectors.T @ vectors - np.eye(15)).max() < 1e-9


def test_inertia_counts_eigenvalues():
    a = TURN @ np.diag(np.arange(40.0)) @ TURN.T
    assert count_above(*tridiagonal((a + a.T) / 2), np.array([-1, 0.5, 20.5, 38.5, 50])).tolist() == [40, 39, 19, 1, 0]


def rows_of(df):
    return {(r["vec_id"], r["component"]): r for r in df.collect()}


def test_whitened_vectors_equal_numpy(spark):
    c = RNG.standard_normal((300, 6)) @ RNG.standard_normal((6, 6))
    rows = [(i, [float(x) for x in v], "other") for i, v in enumerate(c)]
    odd = [(900, None, ""), (901, [1.0, None, *[1.0] * 4], ""), (902, [1.0, math.nan, *[1.0] * 4], ""), (903, [math.inf] * 6, ""),
           (904, [], ""), (905, [1.0, 2.0], ""), (None, [0.5] * 6, "a row without id")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component string").repartition(5)
    x = np.floor(64 * np.vstack([c, [[0.5] * 6]])).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - sums / n) @ vectors / np.sqrt(values)

    got = whiten(df.withColumn("x", on_grid(F.col("embedding"))), most=4).collect()
    assert len(got) == n * 4 and {r["n"] for r in got} == {n}
    for r in got:
        i = n - 1 if r["vec_id"] is None else r["vec_id"]
        assert int(r["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert abs(r["whitened"]) == pytest.approx(abs(expected[i, r["component"] - 1]), abs=1e-6)
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-8)
        assert r["identity_error"] < 1e-9


@pytest.mark.parametrize("vectors", [[], [[3, 4]], [[3, 4]] * 5, [None, []]])
def test_vectors_without_variance_have_no_component(spark, vectors):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, x array<long>")
    assert whiten(df).collect() == []


def test_repeated_vectors_count_each_time(spark):
    df = spark.createDataFrame([(1, [0, 0]), (1, [0, 0]), (2, [3, 0])], "vec_id long, x array<long>")
    got = whiten(df).collect()
    assert sorted((r["vec_id"], r["component"], r["n"], int(r["deviation"]), round(abs(r["whitened"]), 9)) for r in got) == [
        (1, 1, 3, 9, round(0.5**0.5, 9)), (1, 1, 3, 9, round(0.5**0.5, 9)), (2, 1, 3, 36, round(2**0.5, 9))]
