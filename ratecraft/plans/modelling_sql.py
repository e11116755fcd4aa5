"""DuckDB statements of the results of the bias models, their sweeps and reports.

Models are written the direct way: one grouped CTE per stage, the penalty
grid as a table joined to every stage, and predictions by chained left joins
with ``IS NOT DISTINCT FROM`` so that null keys match null.
"""

from __future__ import annotations

from ratecraft.plans.pipeline_sql import LEAK_FREE_SPLIT_SQL, MODEL_TABLES_SQL, with_tables

ALL_KEYS = ["movie_id", "user_id", "year_rated", "release_year", "genre"]


def _grid_sql(stop_quarters: int) -> str:
    return f"SELECT CAST(i AS DOUBLE) * 0.25 AS penalty FROM range({stop_quarters + 1}) t(i)"


def _stage_ctes(keys: list[str], train: str, grid: str, prefix: str) -> str:
    """CTEs ``{prefix}mu`` and ``{prefix}b1 .. b{m}`` with one effect per (penalty, key)."""
    ctes = [f"{prefix}grid AS ({grid})",
            f"{prefix}mu AS (SELECT avg(rating) AS mu FROM {train})"]
    for j, key in enumerate(keys, start=1):
        joins, earlier = "", ""
        for i in range(1, j):
            joins += (f" JOIN {prefix}b{i} ON {prefix}b{i}.penalty = g.penalty"
                      f" AND t.{keys[i - 1]} IS NOT DISTINCT FROM {prefix}b{i}.k")
            earlier += f" - {prefix}b{i}.b"
        ctes.append(
            f"{prefix}b{j} AS (SELECT g.penalty, t.{key} AS k, "
            f"sum(t.rating - m.mu{earlier}) / (count(*) + g.penalty) AS b, count(*) AS n "
            f"FROM {train} t CROSS JOIN {prefix}mu m CROSS JOIN {prefix}grid g{joins} "
            f"GROUP BY g.penalty, t.{key})")
    return ",\n".join(ctes)


def prediction_cte(keys: list[str], test: str, prefix: str, name: str, carry: str) -> str:
    joins, pred = "", "m.mu"
    for j, key in enumerate(keys, start=1):
        joins += (f" LEFT JOIN {prefix}b{j} ON {prefix}b{j}.penalty = g.penalty"
                  f" AND t.{key} IS NOT DISTINCT FROM {prefix}b{j}.k")
        pred += f" + {prefix}b{j}.b"
    return (f"{name} AS (SELECT g.penalty, {carry}, {pred} AS prediction "
            f"FROM {test} t CROSS JOIN {prefix}mu m CROSS JOIN {prefix}grid g{joins})")


def _curve_select(name: str) -> str:
    return (f"SELECT penalty, CASE WHEN count(*) = count(prediction) AND count(*) > 0 THEN "
            f"sqrt(avg((prediction - rating) * (prediction - rating))) END AS rmse "
            f"FROM {name} GROUP BY penalty")


def model_sql(keys: list[str], penalty_quarters: int = 0) -> str:
    """One-row hold-out error ``(n, n_missing, rmse)`` of one model on train/test."""
    grid = f"SELECT CAST({penalty_quarters} AS DOUBLE) * 0.25 AS penalty"
    ctes = _stage_ctes(keys, "train", grid, "f_")
    ctes += ",\n" + prediction_cte(keys, "test", "f_", "scored", "t.rating")
    select = ("SELECT CAST(count(*) AS BIGINT) AS n, "
              "CAST(count(*) - count(prediction) AS BIGINT) AS n_missing, "
              "CASE WHEN count(*) = count(prediction) AND count(*) > 0 THEN "
              "sqrt(avg((prediction - rating) * (prediction - rating))) END AS rmse FROM scored")
    return with_tables(select, ctes_with(ctes))


def ctes_with(extra: str) -> str:
    """The modelling tables followed by ``extra`` CTEs."""
    return MODEL_TABLES_SQL + ",\n" + extra


def sweep_sql(keys: list[str], stop_quarters: int, train: str, test: str) -> str:
    """Error curve ``(penalty, rmse)`` over penalties 0, 0.25, ..., stop."""
    ctes = _stage_ctes(keys, train, _grid_sql(stop_quarters), "s_")
    ctes += ",\n" + prediction_cte(keys, test, "s_", "scored", "t.rating")
    return with_tables(_curve_select("scored"), ctes_with(ctes))


GLOBAL_MEAN_SQL = with_tables(
    "SELECT CAST(count(*) AS BIGINT) AS n, avg(rating) AS mu FROM train")

MODEL_MEAN_SQL = model_sql([])
MODEL_ITEM_SQL = model_sql(["movie_id"])
MODEL_ITEM_USER_SQL = model_sql(["movie_id", "user_id"])
MODEL_RATING_YEAR_SQL = model_sql(["movie_id", "user_id", "year_rated"])
MODEL_RELEASE_YEAR_SQL = model_sql(["movie_id", "user_id", "year_rated", "release_year"])
MODEL_GENRE_SQL = model_sql(ALL_KEYS)
MODEL_ITEM_REGULARIZED_SQL = model_sql(["movie_id"], penalty_quarters=12)

ITEM_EFFECTS_SQL = with_tables(
    "SELECT movie_id, avg(rating - (SELECT avg(rating) FROM train)) AS effect, "
    "CAST(count(*) AS BIGINT) AS n FROM train GROUP BY movie_id")

SHRUNKEN_ITEM_EFFECTS_SQL = with_tables(
    "SELECT movie_id, sum(rating - (SELECT avg(rating) FROM train)) / (count(*) + 3.0) AS effect, "
    "CAST(count(*) AS BIGINT) AS n FROM train GROUP BY movie_id")

ITEM_RESIDUAL_SUMS_SQL = with_tables(
    "SELECT movie_id, sum(rating - (SELECT avg(rating) FROM train)) AS residual_sum, "
    "CAST(count(*) AS BIGINT) AS n FROM train GROUP BY movie_id")

PREDICT_RATINGS_SQL = with_tables(
    "SELECT user_id, movie_id, genre, rating, prediction FROM predicted",
    ctes_with(_stage_ctes(ALL_KEYS, "train", "SELECT 0.0::DOUBLE AS penalty", "p_") + ",\n"
              + prediction_cte(ALL_KEYS, "test", "p_", "predicted",
                                "t.user_id, t.movie_id, t.genre, t.rating")))

PREDICTION_RMSE_SQL = MODEL_GENRE_SQL

SWEEP_ITEM_SQL = sweep_sql(["movie_id"], 40, "train", "test")
SWEEP_ALL_EFFECTS_SQL = sweep_sql(ALL_KEYS, 40, "train", "test")
FINAL_SWEEP_SQL = sweep_sql(ALL_KEYS, 40, "development_features", "validation_features")
FINAL_SWEEP_WIDE_SQL = sweep_sql(ALL_KEYS, 80, "development_features", "validation_features")

BEST_PENALTY_SQL = FINAL_SWEEP_WIDE_SQL.replace(
    _curve_select("scored"),
    f"SELECT penalty, rmse FROM ({_curve_select('scored')}) c WHERE rmse IS NOT NULL "
    "ORDER BY rmse, penalty LIMIT 1")


def _curve_ctes(name: str, keys: list[str], grid: str, train: str, test: str) -> str:
    """CTEs ending in ``name`` with one ``(penalty, rmse)`` row per grid penalty."""
    prefix = f"{name}_"
    ctes = _stage_ctes(keys, train, grid, prefix)
    ctes += ",\n" + prediction_cte(keys, test, prefix, f"{prefix}scored", "t.rating")
    return ctes + f",\n{name} AS ({_curve_select(prefix + 'scored')})"


_ZERO = "SELECT 0.0::DOUBLE AS penalty"
_THREE = "SELECT 3.0::DOUBLE AS penalty"
_LEADERBOARD_PARTS = [
    ("lb1", [], _ZERO, "train", "test", "all_average"),
    ("lb2", ALL_KEYS[:1], _ZERO, "train", "test", "Movie Model"),
    ("lb3", ALL_KEYS[:2], _ZERO, "train", "test", "movies and user model"),
    ("lb4", ALL_KEYS[:3], _ZERO, "train", "test", "movies+user+yearrating model"),
    ("lb5", ALL_KEYS[:4], _ZERO, "train", "test", "movies+user+yearrating+premier model"),
    ("lb6", ALL_KEYS, _ZERO, "train", "test", "movies+user+yearrating+premier+genres model"),
    ("lb7", ALL_KEYS[:1], _THREE, "train", "test", "Regularized_Movie_Model"),
    ("lb8", ALL_KEYS[:1], _grid_sql(40), "train", "test", "movie_reg_lambda_d_rmses_model"),
    ("lb9", ALL_KEYS, _grid_sql(40), "train", "test", "all_reg_lambda_d_rmses_model"),
    ("lb10", ALL_KEYS, _grid_sql(40), "development_features", "validation_features",
     "final_all_reg_lambda_d_rmses_model"),
    ("lb11", ALL_KEYS, _grid_sql(80), "development_features", "validation_features",
     "final_all_reg_lambda_w_rmses_model"),
]

MODEL_LEADERBOARD_SQL = with_tables(
    "\nUNION ALL\n".join(
        f"SELECT {i + 1} AS step, '{label}' AS method, (SELECT min(rmse) FROM {name}) AS rmse"
        for i, (name, *_, label) in enumerate(_LEADERBOARD_PARTS)),
    ctes_with(",\n".join(_curve_ctes(name, keys, grid, tr, te)
                         for name, keys, grid, tr, te, _ in _LEADERBOARD_PARTS)))

_FINAL_STAGES = "\nUNION ALL\n".join(
    f"SELECT {j} AS stage, '{key}' AS key_name, CAST(k AS VARCHAR) AS key_value, b AS effect, "
    f"CAST(n AS BIGINT) AS n FROM fe_b{j} WHERE penalty = (SELECT penalty FROM fe_best)"
    for j, key in enumerate(ALL_KEYS, start=1))

FINAL_MODEL_CTES = ctes_with(
    _curve_ctes("fe", ALL_KEYS, _grid_sql(80), "development_features", "validation_features")
    + ",\nfe_best AS (SELECT penalty FROM fe WHERE rmse IS NOT NULL "
      "ORDER BY rmse, penalty LIMIT 1)")

FINAL_MODEL_EFFECTS_SQL = with_tables(
    "SELECT 0 AS stage, 'mu' AS key_name, NULL::VARCHAR AS key_value, mu AS effect, "
    "(SELECT CAST(count(*) AS BIGINT) FROM development_features) AS n FROM fe_mu\n"
    "UNION ALL\n" + _FINAL_STAGES, FINAL_MODEL_CTES)

GENRE_EFFECT_TABLE_SQL = with_tables(
    "SELECT k AS genre, b AS effect, CAST(n AS BIGINT) AS n FROM fe_b5 "
    "WHERE penalty = (SELECT penalty FROM fe_best)", FINAL_MODEL_CTES)


def _best_sql(curve: str, stop: float) -> str:
    """One row ``(penalty, rmse)``: lowest non-null error up to ``stop``, smallest penalty on ties."""
    return (f"(SELECT b.penalty, b.rmse FROM (SELECT 1) one LEFT JOIN ("
            f"SELECT penalty, rmse FROM {curve} WHERE rmse IS NOT NULL AND penalty <= {stop} "
            f"ORDER BY rmse, penalty LIMIT 1) b ON true)")


_LEAK_FREE_CTES = ",\n".join(
    [_curve_ctes(name, keys, grid, "lf_train", "lf_test")
     for name, keys, grid, *_ in _LEADERBOARD_PARTS[:7]]
    + [_curve_ctes("lfi_item", ALL_KEYS[:1], _grid_sql(40), "lf_train", "lf_test"),
       _curve_ctes("lfi", ALL_KEYS, _grid_sql(80), "lf_train", "lf_test"),
       _curve_ctes("lfo", ALL_KEYS, _grid_sql(80), "development_features",
                   "validation_features")])

_FIXED_PENALTIES = [0.0] * 6 + [3.0]

LEAK_FREE_MODEL_LEADERBOARD_SQL = with_tables(
    "\nUNION ALL\n".join(
        [f"SELECT {i + 1} AS step, '{label}' AS method, {p}::DOUBLE AS penalty, "
         f"(SELECT min(rmse) FROM {name}) AS rmse"
         for i, ((name, *_, label), p) in enumerate(zip(_LEADERBOARD_PARTS[:7],
                                                        _FIXED_PENALTIES))]
        + [f"SELECT 8, '{_LEADERBOARD_PARTS[7][-1]}', b.penalty, b.rmse "
           f"FROM {_best_sql('lfi_item', 10)} b",
           f"SELECT 9, '{_LEADERBOARD_PARTS[8][-1]}', b.penalty, b.rmse FROM {_best_sql('lfi', 10)} b"]
        + [f"SELECT {step}, '{_LEADERBOARD_PARTS[step - 1][-1]}', b.penalty, o.rmse "
           f"FROM {_best_sql('lfi', stop)} b LEFT JOIN lfo o ON o.penalty = b.penalty"
           for step, stop in [(10, 10), (11, 20)]]),
    ctes_with(LEAK_FREE_SPLIT_SQL + ",\n" + _LEAK_FREE_CTES))
