"""Whitening against NumPy on whole numbers."""

import numpy as np
import pytest

from ledgerline.llm.whitening import cross_products, fit_whitening, identity_error

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def test_common_bits_give_exact_cross_products():
    x = np.random.default_rng(1).integers(-(2**25), 2**25, (777, 6))
    exact = x.astype(object)
    assert (cross_products(x) == exact.T @ exact).all()
    assert (cross_products(x[:1]) == exact[:1].T @ exact[:1]).all()


def test_whitened_vectors_match_a_direct_computation(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(400, 10)) * np.linspace(0.05, 0.6, 10)).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    # Odd rows that take no part: NULL, empty, another length, NULL and non-finite entries.
    odd = [None, [], [0.5] * 3, [None] + [0.1] * 9, [float("nan")] + [0.1] * 9, [float("inf")] * 10]
    df = spark.createDataFrame(rows + [(1000 + i, v, "") for i, v in enumerate(odd)], SCHEMA).repartition(4)
    fit = fit_whitening(df, 8)
    x = np.floor(1024 * vectors.astype(np.float64)).astype(np.int64) + 100_000
    assert fit.n == 400 and fit.sums == x.sum(axis=0).tolist()
    covariance = np.cov(x.T, bias=True)
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    assert fit.explained == pytest.approx((values[:8] / values.sum()).tolist(), rel=1e-9)
    applied = fit.apply(df)
    got = {r.vec_id: r for r in applied.collect()}
    assert sorted(got) == list(range(400))
    deviation = ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(got[i].deviation) for i in range(400)] == deviation.tolist()
    whitened = np.array([got[i].whitened for i in range(400)])
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(8)).max() < 1e-9
    assert identity_error(applied, 8) < 1e-9
    back = covariance @ fit.components
    assert np.abs(back - fit.components * fit.eigenvalues).max() < 1e-6


def test_vectors_that_vary_in_one_direction_have_one_component(spark):
    df = spark.createDataFrame([(i, [i / 8, i / 8, 0.25], "") for i in range(6)] * 2, SCHEMA)
    assert len(fit_whitening(df, 8).explained) == 1


def test_equal_vectors_have_no_component_and_an_empty_table_no_fit(spark):
    fit = fit_whitening(spark.createDataFrame([(1, [0.5, 0.5], "")] * 3, SCHEMA), 8)
    assert fit.explained == [] and fit.n == 3
    assert fit_whitening(spark.createDataFrame([], SCHEMA), 8) is None
