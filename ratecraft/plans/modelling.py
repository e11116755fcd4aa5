"""Model fitting, scoring and tuning reports over one data folder.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
Train and test are the inner split of the development data (one row per
rating and genre); the final sweeps fit on development and score validation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import effects as fx
from ratecraft.operators import profile
from ratecraft.plans.pipeline import RatingPipeline
from ratecraft.plans.splits import leak_free_sides
from ratecraft.session import materialize, scratch_path, write_table

#: Penalty grids of the sweeps: 0 to 10 and 0 to 20 in steps of 0.25.
NARROW_GRID = fx.penalty_grid(10.0)
WIDE_GRID = fx.penalty_grid(20.0)
#: Penalty of the regularised movie model and default of the shrunken effects.
DEFAULT_PENALTY = 3.0

#: Leaderboard labels, in build order.
LEADERBOARD_METHODS = [
    "all_average",
    "Movie Model",
    "movies and user model",
    "movies+user+yearrating model",
    "movies+user+yearrating+premier model",
    "movies+user+yearrating+premier+genres model",
    "Regularized_Movie_Model",
    "movie_reg_lambda_d_rmses_model",
    "all_reg_lambda_d_rmses_model",
    "final_all_reg_lambda_d_rmses_model",
    "final_all_reg_lambda_w_rmses_model",
]


def _model_error(spark: SparkSession, data_dir: str, keys: list[str],
                 penalty: float = 0.0) -> DataFrame:
    pipe = RatingPipeline(spark, data_dir)
    model = fx.fit_effects(pipe.train, keys, [penalty])
    return fx.score_effects(model, pipe.test, [(len(keys), 0)]).select("n", "n_missing", "rmse")


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean rating of the genre-level training table."""
    train = RatingPipeline(spark, data_dir).train
    return train.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mu"))


def model_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of predicting the training mean."""
    return _model_error(spark, data_dir, [])


def model_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of mean plus movie effect."""
    return _model_error(spark, data_dir, fx.ALL_KEYS[:1])


def model_item_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of mean plus movie and user effects (all users)."""
    return _model_error(spark, data_dir, fx.ALL_KEYS[:2])


def model_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error after adding the rating-year effect."""
    return _model_error(spark, data_dir, fx.ALL_KEYS[:3])


def model_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error after adding the release-year effect."""
    return _model_error(spark, data_dir, fx.ALL_KEYS[:4])


def model_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of the unshrunk five-effect model."""
    return _model_error(spark, data_dir, fx.ALL_KEYS)


def model_item_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of mean plus a movie effect shrunk with penalty 3."""
    return _model_error(spark, data_dir, fx.ALL_KEYS[:1], DEFAULT_PENALTY)


def item_residual_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: sum of training residuals from the mean, and row count."""
    train = RatingPipeline(spark, data_dir).train
    mu = train.agg(F.avg("rating")).first()[0]
    return fx.residual_sums(train, fx.ITEM, mu)


def shrunken_item_effects(spark: SparkSession, data_dir: str,
                          penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Movie effects shrunk towards zero by ``penalty`` (default 3)."""
    return fx.shrunken_means(item_residual_sums(spark, data_dir), fx.ITEM, penalty)


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unshrunk movie effects: mean training residual per movie."""
    return shrunken_item_effects(spark, data_dir, 0.0)


def predict_ratings(spark: SparkSession, data_dir: str, penalty: float = 0.0) -> DataFrame:
    """Five-effect predictions for every genre-level test row."""
    pipe = RatingPipeline(spark, data_dir)
    model = fx.fit_effects(pipe.train, fx.ALL_KEYS, [penalty])
    return fx.predict_effects(model, pipe.test, penalty,
                              carry=["user_id", "movie_id", "genre", "rating"])


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the five-effect test predictions, with the count of unscored rows."""
    return fx.rmse(predict_ratings(spark, data_dir))


def sweep_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error curve of the shrunk movie-effect model, penalties 0 to 10."""
    pipe = RatingPipeline(spark, data_dir)
    return fx.sweep_single_key(pipe.train, pipe.test, fx.ITEM, NARROW_GRID)


def sweep_all_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error curve of the shrunk five-effect model, penalties 0 to 10."""
    pipe = RatingPipeline(spark, data_dir)
    return fx.sweep_effects(pipe.train, pipe.test, fx.ALL_KEYS, NARROW_GRID)


def final_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error curve of the five-effect model fitted on development, 0 to 10."""
    pipe = RatingPipeline(spark, data_dir)
    return fx.sweep_effects(pipe.development_model_rows, pipe.validation_model_rows,
                            fx.ALL_KEYS, NARROW_GRID)


def final_sweep_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error curve of the five-effect model fitted on development, 0 to 20."""
    pipe = RatingPipeline(spark, data_dir)
    return fx.sweep_effects(pipe.development_model_rows, pipe.validation_model_rows,
                            fx.ALL_KEYS, WIDE_GRID)


def best_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty with the lowest validation error on the wide grid, and that error."""
    return fx.best_penalty(final_sweep_wide(spark, data_dir))


def leaderboard(pipe: RatingPipeline) -> DataFrame:
    """The eleven models' hold-out errors, in build order, from two fits.

    Models 1-6 are prefixes of one unshrunk five-stage fit, model 7 and the
    movie-only curve are its first stage at other penalties, so one grid fit
    on train with one scoring pass gives rows 1-9.  One fit on development
    over the wide grid, scored once on validation, gives rows 10 and 11
    (the narrow grid is the first 41 points of the wide one).
    """
    inner = fx.fit_effects(pipe.train, fx.ALL_KEYS, NARROW_GRID)
    slots = range(len(NARROW_GRID))
    cases = ([(m, 0) for m in range(6)] + [(1, inner.slot(DEFAULT_PENALTY))]
             + [(1, s) for s in slots] + [(5, s) for s in slots])
    inner_scores = materialize(fx.score_effects(inner, pipe.test, cases), "inner-scores")
    outer = fx.fit_effects(pipe.development_model_rows, fx.ALL_KEYS, WIDE_GRID)
    outer_scores = materialize(fx.score_effects(
        outer, pipe.validation_model_rows, [(5, s) for s in range(len(WIDE_GRID))]),
        "outer-scores")

    def pick(step: int, scores: DataFrame, cond) -> DataFrame:
        return scores.where(cond).agg(F.min("rmse").alias("rmse")).select(
            F.lit(step).alias("step"), F.lit(LEADERBOARD_METHODS[step - 1]).alias("method"),
            "rmse")

    st, pen = F.col("stages"), F.col("penalty")
    parts = [pick(m + 1, inner_scores, (st == m) & (pen == 0.0)) for m in range(6)]
    parts.append(pick(7, inner_scores, (st == 1) & (pen == DEFAULT_PENALTY)))
    parts.append(pick(8, inner_scores, st == 1))
    parts.append(pick(9, inner_scores, st == 5))
    parts.append(pick(10, outer_scores, pen <= NARROW_GRID[-1]))
    parts.append(pick(11, outer_scores, F.lit(True)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("step").cast("int"), "method", "rmse")


def model_leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The eleven-model leaderboard of one data folder, written as ``leaderboard``.

    The table goes to ``out_dir`` or else to a new folder under the shared
    checkpoint folder.
    """
    return write_table(leaderboard(RatingPipeline(spark, data_dir)),
                       out_dir or scratch_path(spark, "leaderboard"), "leaderboard")


def _best_point(scores: DataFrame, cond) -> DataFrame:
    """One row ``(penalty, rmse)``: the lowest non-null error, the smallest penalty on ties.

    A global aggregate, so the row exists (with nulls) even when no error is defined.
    """
    best = scores.where(cond & F.col("rmse").isNotNull()).agg(
        F.min(F.struct("rmse", "penalty")).alias("b"))
    return best.select(F.col("b.penalty").alias("penalty"), F.col("b.rmse").alias("rmse"))


def leak_free_leaderboard(pipe: RatingPipeline) -> DataFrame:
    """The eleven models tuned without touching validation, with the penalty each used.

    Models 1-9 are fitted and scored on the leak-free inner split (drawn per
    rating, so no rating sits on both sides).  Models 10 and 11 take the
    penalty that minimises the five-effect inner test error over 0-10 and
    0-20, and report the validation error of the model fitted on development
    at that penalty.  The penalties are matched by a join, so the choice never
    leaves the cluster.
    """
    sides = materialize(leak_free_sides(pipe), "leak-free-sides")
    train = sides.where(F.col("side") == "train").drop("side")
    test = sides.where(F.col("side") == "test").drop("side")
    inner = fx.fit_effects(train, fx.ALL_KEYS, WIDE_GRID)
    narrow = range(len(NARROW_GRID))
    first = ([(m, 0) for m in range(6)] + [(1, inner.slot(DEFAULT_PENALTY))]
             + [(1, s) for s in narrow] + [(5, s) for s in narrow])
    rest = [(5, s) for s in range(len(NARROW_GRID), len(WIDE_GRID))]
    inner_scores = materialize(fx.score_effects(inner, test, first).unionByName(
        fx.score_effects(inner, test, rest)), "leak-free-scores")
    outer = fx.fit_effects(pipe.development_model_rows, fx.ALL_KEYS, WIDE_GRID)
    outer_scores = materialize(fx.score_effects(
        outer, pipe.validation_model_rows, [(5, s) for s in range(len(WIDE_GRID))]),
        "outer-scores")

    def label(step: int) -> list:
        return [F.lit(step).alias("step"), F.lit(LEADERBOARD_METHODS[step - 1]).alias("method")]

    def fixed(step: int, stages: int, penalty: float) -> DataFrame:
        rows = inner_scores.where((F.col("stages") == stages) & (F.col("penalty") == penalty))
        return rows.agg(F.min("rmse").alias("rmse")).select(
            *label(step), F.lit(penalty).alias("penalty"), "rmse")

    def tuned(step: int, stages: int, stop: float) -> DataFrame:
        cond = (F.col("stages") == stages) & (F.col("penalty") <= stop)
        return _best_point(inner_scores, cond).select(*label(step), "penalty", "rmse")

    def validated(step: int, stop: float) -> DataFrame:
        chosen = _best_point(inner_scores, (F.col("stages") == 5) & (F.col("penalty") <= stop))
        scored = outer_scores.select(F.col("penalty").alias("_p"), F.col("rmse").alias("_r"))
        return chosen.join(scored, chosen["penalty"] == scored["_p"], "left").select(
            *label(step), "penalty", F.col("_r").alias("rmse"))

    parts = [fixed(m + 1, m, 0.0) for m in range(6)]
    parts.append(fixed(7, 1, DEFAULT_PENALTY))
    parts.append(tuned(8, 1, NARROW_GRID[-1]))
    parts.append(tuned(9, 5, NARROW_GRID[-1]))
    parts.append(validated(10, NARROW_GRID[-1]))
    parts.append(validated(11, WIDE_GRID[-1]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("step").cast("int"), "method", F.col("penalty").cast("double"),
                      F.col("rmse").cast("double"))


def leak_free_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard tuned on the leak-free inner split; validation is only scored."""
    return leak_free_leaderboard(RatingPipeline(spark, data_dir))


def final_model(pipe: RatingPipeline) -> tuple[fx.EffectsModel, int | None]:
    """The five-stage model fitted on development, and the slot of its best validation penalty.

    The wide-grid fit holds every stage at every grid penalty, so the chosen
    penalty's slot is read out rather than refitted.  The slot is None if no
    penalty gives a validation error.
    """
    model = fx.fit_effects(pipe.development_model_rows, fx.ALL_KEYS, WIDE_GRID)
    curve = fx.score_effects(model, pipe.validation_model_rows,
                             [(5, s) for s in range(len(WIDE_GRID))])
    best = fx.best_penalty(curve.select("penalty", "rmse")).first()
    return model, None if best is None else model.slot(best["penalty"])


def final_effects(pipe: RatingPipeline) -> DataFrame:
    """Effect tables of the five-stage model at the best validation penalty.

    There are no rows if no penalty gives a validation error.
    """
    model, slot = final_model(pipe)
    n_dev = model.n_train
    parts = [model.stages[0].sparkSession.range(1).select(
        F.lit(0).alias("stage"), F.lit("mu").alias("key_name"),
        F.lit(None).cast("string").alias("key_value"), F.lit(model.mu).alias("effect"),
        F.lit(n_dev).cast("bigint").alias("n"))]
    for j, key in enumerate(model.keys):
        parts.append(model.effects_table(j, slot or 0).select(
            F.lit(j + 1).alias("stage"), F.lit(key).alias("key_name"),
            F.col(key).cast("string").alias("key_value"), "effect", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.limit(0) if slot is None else out


def final_model_effects(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Published effect tables of the final model (stage 0 is the mean).

    Writes the table ``effects_mu`` and one per stage, such as
    ``effects_movie_id``, to a folder chosen as for the leaderboard.
    """
    out_dir = out_dir or scratch_path(spark, "final-effects")
    effects = final_effects(RatingPipeline(spark, data_dir))
    return reduce(DataFrame.unionByName, [
        write_table(effects.where(F.col("stage") == stage), out_dir, f"effects_{key}")
        for stage, key in enumerate(["mu", *fx.ALL_KEYS])])


def genre_effect_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, the final model's genre effect at the chosen penalty and its rows.

    The genre stage comes last, so its effect is what a genre moves a
    prediction after movie, user and both year effects; null genre is a row.
    """
    stage = final_effects(RatingPipeline(spark, data_dir)).where(
        F.col("stage") == len(fx.ALL_KEYS))
    return stage.select(F.col("key_value").alias("genre"), "effect", "n")


def item_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-bin histogram of the unshrunk movie effects."""
    return profile.histogram_by_count(item_effects(spark, data_dir), "effect", 10)
