"""The additive bias estimator on hand-computed cases, and sweep identities."""

from __future__ import annotations

import math
import random

import pytest

from ratecraft.operators import effects as fx

TRAIN = [(1, 1, 5.0), (1, 2, 3.0), (2, 1, 4.0), (2, 3, 2.0), (3, 2, 1.0)]
TEST = [(1, 3, 3.0), (3, 1, 4.0)]
SCHEMA = "user_id long, movie_id long, rating double"


@pytest.fixture()
def train(spark):
    return spark.createDataFrame(TRAIN, SCHEMA)


@pytest.fixture()
def test_rows(spark):
    return spark.createDataFrame(TEST, SCHEMA)


def _effects(model, j):
    return {r[0]: r["effect"] for r in model.effects_table(j).collect()}


def _rmse(model, test_rows):
    row = fx.score_effects(model, test_rows, [(len(model.keys), 0)]).first()
    return row["n"], row["n_missing"], row["rmse"]


@pytest.mark.parametrize("keys,penalty,items,users,rmse", [
    ([], 0.0, None, None, 0.707107),
    (["movie_id"], 0.0, {1: 1.5, 2: -1.0, 3: -1.0}, None, 0.790569),
    (["movie_id", "user_id"], 0.0, {1: 1.5, 2: -1.0, 3: -1.0}, {1: 0.75, 2: -0.25, 3: -1.0},
     0.395285),
    (["movie_id", "user_id"], 1.0, {1: 1.0, 2: -2 / 3, 3: -0.5},
     {1: 5 / 9, 2: -1 / 6, 3: -2 / 3}, 0.473039),
])
def test_hand_computed_models(train, test_rows, keys, penalty, items, users, rmse):
    model = fx.fit_effects(train, keys, [penalty])
    assert model.mu == pytest.approx(3.0)
    if items:
        assert _effects(model, 0) == pytest.approx(items)
    if users:
        assert _effects(model, 1) == pytest.approx(users)
    n, missing, got = _rmse(model, test_rows)
    assert (n, missing) == (2, 0)
    assert got == pytest.approx(rmse, abs=1e-6)


def test_unseen_keys_give_null_prediction_and_null_rmse(spark, train):
    cold = spark.createDataFrame(TEST + [(4, 1, 2.0), (1, 9, 2.0)], SCHEMA)
    model = fx.fit_effects(train, ["movie_id", "user_id"], [0.0])
    assert _rmse(model, cold) == (4, 2, None)
    preds = fx.predict_effects(model, cold, 0.0, ["user_id", "movie_id", "rating"])
    assert fx.rmse(preds).first().asDict() == {"n": 4, "n_missing": 2, "rmse": None}


def test_null_keys_form_their_own_group(spark):
    rows = [(1, None, 4.0), (2, None, 2.0), (3, 7, 5.0)]
    df = spark.createDataFrame(rows, "user_id long, genre_id long, rating double")
    model = fx.fit_effects(df, ["genre_id"], [0.0])
    effects = {r["genre_id"]: r["effect"] for r in model.effects_table(0).collect()}
    assert effects == pytest.approx({None: 3.0 - 11 / 3, 7: 5.0 - 11 / 3})
    probe = spark.createDataFrame([(9, None, 3.0)], "user_id long, genre_id long, rating double")
    assert fx.score_effects(model, probe, [(1, 0)]).first()["n_missing"] == 0


def _random_split(spark, seed=7, n=400):
    rnd = random.Random(seed)
    rows = [(rnd.randrange(30), rnd.randrange(20), rnd.choice([None, 1990, 1995]),
             float(rnd.randrange(1, 11)) / 2) for _ in range(n)]
    schema = "user_id long, movie_id long, release_year long, rating double"
    return spark.createDataFrame(rows[:300], schema), spark.createDataFrame(rows[300:], schema)


def test_grid_fit_equals_separate_fits(spark):
    train, test = _random_split(spark)
    keys = ["movie_id", "user_id", "release_year"]
    grid = [0.0, 0.75, 3.0, 10.0]
    curve = {r["penalty"]: r["rmse"] for r in fx.sweep_effects(train, test, keys, grid).collect()}
    for p in grid:
        single = fx.score_effects(fx.fit_effects(train, keys, [p]), test, [(3, 0)]).first()
        assert curve[p] == pytest.approx(single["rmse"]) if single["rmse"] is not None \
            else curve[p] is None


def test_single_key_shortcut_equals_refit(spark):
    train, test = _random_split(spark, seed=3)
    test = test.join(train.select("movie_id").distinct(), "movie_id", "left_semi")
    grid = fx.penalty_grid(5.0, step=0.5)
    fast = {r["penalty"]: r["rmse"] for r in
            fx.sweep_single_key(train, test, "movie_id", grid).collect()}
    full = {r["penalty"]: r["rmse"] for r in
            fx.sweep_effects(train, test, ["movie_id"], grid).collect()}
    assert fast.keys() == full.keys()
    for p in grid:
        assert fast[p] == pytest.approx(full[p], rel=1e-9)


def test_shrinkage_never_grows_effects(spark):
    train, _ = _random_split(spark, seed=11)
    model = fx.fit_effects(train, ["movie_id"], [0.0, 1.0, 3.0, 20.0])
    mu = train.groupBy().avg("rating").first()[0]
    plain = {r["movie_id"]: r["avg(rating)"] - mu for r in
             train.groupBy("movie_id").avg("rating").collect()}
    previous = None
    for slot in range(4):
        effects = {r["movie_id"]: r["effect"] for r in model.effects_table(0, slot).collect()}
        if slot == 0:
            assert effects == pytest.approx(plain)
        if previous:
            assert all(abs(effects[k]) <= abs(previous[k]) + 1e-12 for k in effects)
        previous = effects


def test_best_penalty_skips_null_and_prefers_smallest(spark):
    curve = spark.createDataFrame([(0.0, None), (1.0, 1.0), (2.0, 1.0), (3.0, 1.5)],
                                  "penalty double, rmse double")
    assert tuple(fx.best_penalty(curve).first()) == (1.0, 1.0)
    empty = spark.createDataFrame([(0.0, None)], "penalty double, rmse double")
    assert fx.best_penalty(empty).count() == 0


@pytest.mark.parametrize("penalty", [-1.0, math.inf, math.nan])
def test_negative_or_non_finite_penalty_is_rejected(train, penalty):
    with pytest.raises(ValueError):
        fx.fit_effects(train, ["movie_id"], [penalty])


def test_penalties_with_long_decimals_fit_exactly(spark):
    rows = [(1, 5.0), (1, 3.0), (2, 1.0)]
    df = spark.createDataFrame(rows, "movie_id long, rating double")
    penalty = 1 / 3
    model = fx.fit_effects(df, ["movie_id"], [penalty])
    effects = {r["movie_id"]: r["effect"] for r in model.effects_table(0).collect()}
    assert effects == pytest.approx({1: 2.0 / (2 + penalty), 2: -2.0 / (1 + penalty)}, rel=1e-15)


def test_penalty_grid_has_no_drift():
    grid = fx.penalty_grid(20.0)
    assert len(grid) == 81 and grid[12] == 3.0 and grid[-1] == 20.0
    assert all(math.isclose(g, i * 0.25) for i, g in enumerate(grid))


def _brute_force_effects(rows, keys, penalty):
    """Stage-by-stage residual sums computed row by row in plain Python."""
    mu = sum(r[-1] for r in rows) / len(rows)
    stages = []
    for j in range(len(keys)):
        sums, counts = {}, {}
        for r in rows:
            resid = r[-1] - mu - sum(stages[i][r[i]] for i in range(j))
            sums[r[j]] = sums.get(r[j], 0.0) + resid
            counts[r[j]] = counts.get(r[j], 0) + 1
        stages.append({v: sums[v] / (counts[v] + penalty) for v in sums})
    return mu, stages


def test_regrouped_fit_equals_row_by_row_fit(spark):
    rnd = random.Random(5)
    # Three keys, each with a null value mixed in, and repeated rows.
    rows = [(rnd.choice([None, 1, 2, 3, 4, 5]), rnd.choice([None, 10, 11, 12]),
             rnd.choice([None, "a", "b"]), float(rnd.randrange(1, 11)) / 2) for _ in range(250)]
    rows += rows[:20]
    df = spark.createDataFrame(rows, "movie_id long, user_id long, genre string, rating double")
    keys = ["movie_id", "user_id", "genre"]
    grid = [0.0, 1.5, 7.0]
    model = fx.fit_effects(df, keys, grid)
    for slot, penalty in enumerate(grid):
        mu, expected = _brute_force_effects(rows, keys, penalty)
        assert model.mu == pytest.approx(mu)
        for j in range(len(keys)):
            got = {r[0]: r["effect"] for r in model.effects_table(j, slot).collect()}
            assert got == pytest.approx(expected[j], rel=1e-9, abs=1e-12)


def test_a_model_at_chosen_penalties_predicts_the_same_with_fewer_effects(spark):
    rows = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0), (2, 1, 5.0), (2, 2, 1.0), (2, 3, 3.5)],
                                 "movie_id long, user_id long, rating double")
    model = fx.fit_effects(rows, ["movie_id", "user_id"], [0.0, 1.0, 3.0])
    few = model.at([3.0, 0.0])
    assert {len(r["_eff1"]) for r in few.attach(rows).collect()} == {2}
    for penalty in (0.0, 3.0):
        whole, part = (sorted(map(tuple, fx.predict_effects(m, rows, penalty, ["movie_id", "user_id"]).collect()))
                       for m in (model, few))
        assert whole == part


def test_rows_are_scored_without_an_effect_per_penalty_of_their_movie(spark):
    rows = spark.createDataFrame([(1, 1, 4.0), (2, 1, 5.0)], "movie_id long, user_id long, rating double")
    model = fx.fit_effects(rows, ["movie_id", "user_id"], [0.0, 1.0])
    scored = fx.score_effects(model, rows, [(2, 0), (2, 1)])
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "_eff1" in plan and "_eff0" not in plan


def test_a_fit_writes_no_table_of_all_pairs_of_users_and_movies(spark, monkeypatch):
    ratings = spark.createDataFrame([(u, m, float(1 + (u * m) % 5)) for u in range(20) for m in range(20)], SCHEMA)
    written, write = {}, fx.materialize

    def counted(df, label, **options):
        table = write(df, label, **options)
        written[label] = table.count()
        return table

    monkeypatch.setattr(fx, "materialize", counted)
    fx.fit_effects(ratings, ["movie_id", "user_id"], [0.0, 3.0])
    assert written == {"key-statistics": 40, "effects-movie_id": 20, "effects-user_id": 20}
