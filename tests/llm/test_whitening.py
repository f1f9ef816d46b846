"""Components against numpy's eigenvalues; whitened vectors have the identity as covariance."""

from __future__ import annotations

import numpy as np
import pytest

from sensorlens.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 7, 20])
def test_components_of_uneven_scales(size):
    rng = np.random.default_rng(size)
    points = rng.normal(size=(200, size)) @ rng.normal(size=(size, size)) * 10.0 ** rng.integers(-3, 4, size)
    covariance = np.cov(points.T, bias=True).reshape(size, size)
    values, vectors = whitening.principal_components(covariance)
    assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1], rtol=1e-7, atol=1e-12 * values[0])
    assert np.allclose(vectors @ vectors.T, np.eye(size), atol=1e-12)
    assert np.allclose(vectors.T * values @ vectors, covariance, atol=1e-10 * values[0])


def test_no_components_without_variance():
    low_rank = np.outer([1.0, 2, 0, 3], [1.0, 2, 0, 3])
    values, vectors = whitening.principal_components(low_rank)
    assert values == pytest.approx([14.0]) and np.abs(vectors[0]) * 14**0.5 == pytest.approx([1, 2, 0, 3])
    assert len(whitening.principal_components(np.zeros((3, 3)))[0]) == 0


def test_whitened_table(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 500
    rows = [(n, v.tolist(), "x") for n, v in enumerate(vectors)]
    rows += [(1000 + n, vectors[0].tolist(), "x") for n in range(300)]  # copies count once in the fit
    rows += [(2000, None, "x"), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (2002, [float("nan")] * 6, "x"), (2003, [float("inf")] * 6, "x"),
             (2004, [1.0], "x"), (2005, [], "x"), (2006, [1e300] * 6, "x"), (0, vectors[0].tolist(), "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")
    got = whitening.whiten(df, components=4).collect()
    x = np.floor(vectors * 64).astype(int) + 1_000_000
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    want = np.abs((x - x.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    assert len(got) == 701 and {r.n for r in got} == {400} and got[0].identity_error < 1e-9
    assert got[0].explained == pytest.approx(values[::-1][:4] / values.sum())
    deviation = ((400 * x - x.sum(0)) ** 2).sum(1)
    for r in got:
        at = r.vec_id if r.vec_id < 1000 else 0
        assert r.deviation == deviation[at] and np.abs(r.whitened) == pytest.approx(want[at], abs=1e-6)


def test_large_entries_and_tables_without_variance(spark):
    df = spark.createDataFrame([(1, [3e9, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 5.0])], "vec_id long, embedding array<double>")
    assert [r.deviation for r in whitening.whiten(df).orderBy("vec_id").collect()] == [None, None, None]
    assert whitening.whiten(df.limit(0)).count() == 0
    assert whitening.whiten(df.where("vec_id = 1")).count() == 0
