"""Backtest, gains per effect and taste components against direct calculations on made-up ratings."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from ratecraft.operators.components import rating_components

KEYS = ["movie_id", "user_id", "year_rated", "genre"]
SCHEMA = "movie_id long, user_id long, year_rated int, genre string, rating double"


def made_up(count: int, seed: int = 1) -> list[tuple]:
    draw = random.Random(seed)
    return [(draw.randrange(12), draw.choice([None, *range(30)]), 2000 + draw.randrange(5),
             draw.choice([None, "", "A", "B"]), draw.randrange(1, 11) / 2) for _ in range(count)]


def fitted(rows: list[tuple], penalty: float) -> tuple[float, list[dict]]:
    """Mean and effects of one key after another, row by row."""
    mean = sum(r[-1] for r in rows) / len(rows)
    left, stages = [r[-1] - mean for r in rows], []
    for j in range(len(KEYS)):
        sums: dict = defaultdict(lambda: [0.0, 0])
        for row, rest in zip(rows, left):
            sums[row[j]][0] += rest
            sums[row[j]][1] += 1
        stages.append({k: s / (n + penalty) for k, (s, n) in sums.items()})
        left = [rest - stages[-1][row[j]] for row, rest in zip(rows, left)]
    return mean, stages


@pytest.mark.parametrize("movies, users", [(6, 40), (150, 60)], ids=["few movies", "more movies than users"])
def test_components_equal_a_full_decomposition(spark, movies, users):
    draw = random.Random(movies)
    ratings = {(u, 5 * m): draw.randrange(1, 11) / 2 for u in range(users) for m in range(movies) if draw.random() < 0.4}
    matrix = np.full((users, movies), np.nan)
    for (u, m), rating in ratings.items():
        matrix[u, m // 5] = rating
    matrix = np.nan_to_num(matrix - np.nanmean(matrix, 0))[sorted({u for u, _ in ratings})]
    users = len(matrix)
    _, spreads, axes = np.linalg.svd(matrix, full_matrices=False)
    components, loadings = rating_components(spark.createDataFrame(
        [(u, m, r) for (u, m), r in ratings.items()], "user_id long, movie_id long, rating double"), 10)
    found = components.orderBy("component").collect()
    assert len(found) == min(10, movies)
    np.testing.assert_allclose([r.variance for r in found], spreads[:10] ** 2 / users, rtol=1e-6)
    np.testing.assert_allclose([r.variance_share for r in found], spreads[:10] ** 2 / (matrix ** 2).sum(), rtol=1e-6)
    own = np.zeros((len(found), movies))
    for r in loadings.collect():
        own[r.component - 1, r.movie_id // 5] = r.loading
    np.testing.assert_allclose(np.abs((own * axes[:len(found)]).sum(1)), 1, atol=1e-4)
    assert (own[np.arange(len(found)), np.abs(own).argmax(1)] > 0).all()


def test_equal_tastes_have_no_variance(spark):
    schema = "user_id long, movie_id long, rating double"
    components, loadings = rating_components(spark.createDataFrame([(u, m, 4.0) for u in range(3) for m in range(2)],
                                                                   schema), 10)
    assert [tuple(r) for r in components.collect()] == [(1, 0.0, None), (2, 0.0, None)]
    assert loadings.count() == 4
    assert [t.count() for t in rating_components(spark.createDataFrame([], schema), 10)] == [0, 0]
