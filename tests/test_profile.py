"""Quantiles, histograms, group-size filters and the yearly smooth."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ratecraft.operators import profile
from ratecraft.operators.quantiles import exact_quantiles
from ratecraft.operators.relational import filter_by_group_size


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(1)
    values = [rnd.choice([1.0, 2.0, 2.0, 7.5]) if rnd.random() < 0.3 else rnd.gauss(0, 100)
              for _ in range(2500)]
    other = [float(rnd.randrange(50)) for _ in range(2500)]
    df = spark.createDataFrame(list(zip(values, other)), "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.0, 0.25, 0.5, 0.75, 1.0], intervals=7)
    for col, data in (("a", values), ("b", other)):
        assert got[col] == pytest.approx(np.quantile(data, [0, 0.25, 0.5, 0.75, 1]).tolist())


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x long")
    assert exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"] == [1.75, 2.5, 3.25]
    summary = profile.column_summary(df).first()
    assert (summary.n, summary.n_null, summary.q1, summary.median, summary.q3) == (
        5, 1, 1.75, 2.5, 3.25)


def test_width_histogram_bins_are_right_closed_with_empty_bins(spark):
    df = spark.createDataFrame([(0.5,), (0.75,), (1.5,)], "x double")
    got = [tuple(r) for r in profile.histogram_by_width(df, "x", 0.5).orderBy("bin").collect()]
    assert got == [(1, 0.25, 0.75, 2), (2, 0.75, 1.25, 0), (3, 1.25, 1.75, 1)]


def test_count_histogram_adds_up(spark):
    rnd = random.Random(4)
    df = spark.createDataFrame([(rnd.expovariate(1.0),) for _ in range(500)], "x double")
    hist = profile.histogram_by_count(df, "x", 30).collect()
    assert sum(r.n for r in hist) == 500
    assert len(hist) <= 31
    same = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    one = profile.histogram_by_count(same, "x", 10).collect()
    assert [(r.bin, r.n) for r in one] == [(20, 2)]


def test_group_size_filter_keeps_whole_groups(spark):
    rows = [(1, i) for i in range(99)] + [(2, i) for i in range(100)]
    df = spark.createDataFrame(rows, "user_id long, i long")
    kept = filter_by_group_size(df, "user_id", 100)
    assert {r.user_id for r in kept.collect()} == {2} and kept.count() == 100


def _loess_direct(x, y, span):
    n = len(x)
    k = int(np.floor(span * n))
    out = []
    for x0 in x:
        d = np.abs(np.array(x, float) - x0)
        h = sorted(d)[k - 1]
        w = np.array([(1 - (di / h) ** 3) ** 3 if di < h else 0.0 for di in d])
        if (w > 0).sum() < 3:
            out.append(None)
            continue
        # Normal equations of the weighted quadratic fit, solved directly.
        X = np.column_stack([np.ones(n), d * np.sign(np.array(x) - x0),
                             (np.array(x) - x0) ** 2])
        W = np.diag(w)
        beta = np.linalg.solve(X.T @ W @ X, X.T @ W @ np.array(y, float))
        out.append(beta[0])
    return out


def test_smooth_trend_matches_weighted_least_squares(spark):
    x = list(range(1996, 2010))
    rnd = random.Random(2)
    y = [3.5 + 0.02 * (v - 2000) + rnd.gauss(0, 0.05) for v in x]
    df = spark.createDataFrame(list(zip(x, y)), "year_rated int, mean_rating double")
    got = {r.year_rated: r.fitted for r in
           profile.smooth_trend(df, "year_rated", "mean_rating", span=0.75).collect()}
    expected = dict(zip(x, _loess_direct(x, y, 0.75)))
    assert got.keys() == expected.keys()
    for k in x:
        assert got[k] == pytest.approx(expected[k], rel=1e-9)


def test_smooth_trend_needs_three_weighted_points(spark):
    df = spark.createDataFrame([(2000, 3.0), (2001, 3.5)], "year_rated int, mean_rating double")
    got = profile.smooth_trend(df, "year_rated", "mean_rating").collect()
    assert all(r.fitted is None for r in got)


def test_smooth_trend_fits_each_series_and_skips_missing_points(spark):
    x = [1, 2, 4, 7, 8, 11, 13]
    rows = [(name, v, scale * v * v) for name, scale in (("a", 1.0), (None, -2.0)) for v in x]
    df = spark.createDataFrame([*rows, ("a", 5, None), ("b", 1, 1.0)], "name string, x int, y double")
    found = {(r["name"], r.x): r.fitted for r in profile.smooth_trend(df, "x", "y", ["name"], 0.9).collect()}
    assert found.pop(("a", 5)) is None and found.pop(("b", 1)) is None
    # A quadratic series is its own local quadratic fit.
    assert found == {(name, v): pytest.approx(y, rel=1e-9) for name, v, y in rows}


def test_table_shape(spark):
    df = spark.createDataFrame([(1, "a")], "user_id long, title string")
    got = [tuple(r) for r in profile.table_shape(df).collect()]
    assert got == [(1, "user_id", "bigint", 1), (2, "title", "string", 1)]
