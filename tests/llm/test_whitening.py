"""Whitening against an eigendecomposition of the gathered vectors."""

from __future__ import annotations

import numpy as np

from ratecraft.llm.whitening import covariance, fit_whitening, usable_vectors, whiten


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "clash")
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(5)


def whitened(spark, vectors, **options):
    rows = table(spark, vectors)
    fitted = fit_whitening(rows)
    found = {r.vec_id: r.whitened for r in whiten(rows, fitted, **options).collect()}
    return fitted, np.array([found[i] for i in range(len(vectors))])


def test_components_equal_an_eigendecomposition(spark):
    """Also for vectors far from zero whose spreads differ a thousandfold."""
    draw = np.random.default_rng(3)
    turn = np.linalg.qr(draw.normal(size=(6, 6)))[0]
    spread = np.array([1000, 300, 50, 9, 2, 1.0])
    vectors = draw.normal(size=(400, 6)) * spread @ turn + 1e6
    centred = vectors - vectors.mean(0)
    _, sizes, axes = np.linalg.svd(centred, full_matrices=False)
    fitted, found = whitened(spark, vectors)
    assert fitted.n == 400
    np.testing.assert_allclose(fitted.variances, sizes ** 2 / 400, rtol=1e-8)
    np.testing.assert_allclose(fitted.total_variance, (sizes ** 2).sum() / 400, rtol=1e-10)
    np.testing.assert_allclose(np.abs(found), np.abs(centred @ axes.T / sizes * 20), atol=1e-6)
    np.testing.assert_allclose(found.T @ found / 400, np.eye(6), atol=1e-9)
    assert whitened(spark, vectors, size=2)[1].shape == (400, 2)


def test_directions_without_spread_are_left_out(spark):
    draw = np.random.default_rng(4)
    flat = draw.normal(size=(50, 2))
    vectors = np.column_stack([flat, flat[:, 0], np.full(50, 7.0)])
    fitted, found = whitened(spark, vectors)
    assert found.shape == (50, 2)
    np.testing.assert_allclose(np.cov(found.T, bias=True), np.eye(2), atol=1e-8)
    for same in ([[1.0, 2.0]] * 3, [[5.0, 5.0]]):
        fitted, found = whitened(spark, same)
        assert fitted.n == len(same) and found.shape == (len(same), 0)


def test_unusable_vectors_and_empty_tables(spark):
    vectors = [None, [], [1, None], [1, float("nan")], [float("-inf"), 1], [3, 4]]
    usable = usable_vectors(table(spark, vectors))
    assert [r.vec_id for r in usable.collect()] == [5]
    nothing = fit_whitening(usable.where("false"))
    assert nothing.n == 0 and whiten(usable.where("false"), nothing).collect() == []
    assert covariance(usable.where("false"), "embedding").shape == (0, 0)
    fitted = fit_whitening(usable)
    assert {r.vec_id: r.whitened for r in whiten(table(spark, [None, [1, 2]]), fitted).collect()} == {0: None, 1: []}
