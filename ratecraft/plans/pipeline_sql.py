"""DuckDB statements of the results of the modelling tables of ``pipeline``.

Each constant is a list of common table expressions over views named after
the input tables (``movie_ratings``, ``movies``); ``with_tables`` prefixes a
final SELECT with them.  The statements state what each stage returns in the
most direct way - global windows, IN subqueries - and serve as an
independent check of the distributed plans.
"""

from __future__ import annotations

#: Distinct valid ratings, then one current row per (user, movie).
CURRENT_RATINGS_SQL = """
valid AS (
  SELECT DISTINCT user_id, movie_id, rating, ts FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND ts >= 788918400 AND ts < 1577836800),
current_ranked AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
  FROM valid),
current AS (
  SELECT user_id, movie_id, rating, ts, CAST(n_versions AS BIGINT) AS n_versions
  FROM current_ranked WHERE rn = 1)"""

#: One tidy catalogue row per movie.
CLEAN_CATALOGUE_SQL = """
catalogue_versions AS (
  SELECT DISTINCT movie_id,
    regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS title,
    CASE WHEN genres IS NULL THEN NULL ELSE array_to_string(list_filter(
      list_transform(string_split(genres, '|'), lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')),
      lambda p: p <> ''), '|') END AS genres
  FROM movies),
catalogue_ranked AS (
  SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_versions,
         row_number() OVER (PARTITION BY movie_id ORDER BY title, genres NULLS LAST) AS rn
  FROM catalogue_versions),
catalogue AS (
  SELECT movie_id, title, genres, CAST(n_versions AS BIGINT) AS n_versions
  FROM catalogue_ranked WHERE rn = 1)"""

ENRICHED_SQL = """
enriched AS (
  SELECT c.user_id, c.movie_id, c.rating, c.ts, k.title, k.genres
  FROM current c LEFT JOIN catalogue k ON c.movie_id = k.movie_id)"""

#: The outer 10% stratified hold-out and the development/validation sides.
OUTER_SPLIT_SQL = """
outer_breaks AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS b
  FROM enriched),
outer_keyed AS (
  SELECT e.*, 1 + len(list_filter(b[2:], lambda x: e.rating > x)) AS stratum,
         md5(concat_ws('|', '1', CAST(user_id AS VARCHAR), CAST(movie_id AS VARCHAR))) AS h
  FROM enriched e, outer_breaks),
holdout AS (
  SELECT user_id, movie_id, rating, ts, title, genres,
         row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, movie_id)
           <= ceil(count(*) OVER (PARTITION BY stratum) * 0.1) AS is_holdout
  FROM outer_keyed),
outer_rest AS (SELECT * FROM holdout WHERE NOT is_holdout),
outer_split AS (
  SELECT user_id, movie_id, rating, ts, title, genres,
    CASE WHEN is_holdout AND movie_id IN (SELECT movie_id FROM outer_rest)
              AND user_id IN (SELECT user_id FROM outer_rest)
         THEN 'validation' ELSE 'development' END AS side
  FROM holdout),
development AS (
  SELECT user_id, movie_id, rating, ts, title, genres FROM outer_split WHERE side = 'development'),
validation AS (
  SELECT user_id, movie_id, rating, ts, title, genres FROM outer_split WHERE side = 'validation')"""

#: Genre-level feature rows of both sides.
FEATURES_SQL = """
development_features AS (
  SELECT user_id, movie_id, rating, ts, title, genres,
    CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year_rated,
    TRY_CAST(NULLIF(regexp_extract(title, '[0-9]{4}'), '') AS INTEGER) AS release_year,
    unnest(coalesce(list_distinct(string_split(genres, '|')), [NULL])) AS genre
  FROM development),
validation_features AS (
  SELECT user_id, movie_id, rating, ts, title, genres,
    CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year_rated,
    TRY_CAST(NULLIF(regexp_extract(title, '[0-9]{4}'), '') AS INTEGER) AS release_year,
    unnest(coalesce(list_distinct(string_split(genres, '|')), [NULL])) AS genre
  FROM validation)"""

#: The inner 20% stratified hold-out of the genre-level development rows.
INNER_SPLIT_SQL = """
inner_breaks AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS b
  FROM development_features),
inner_keyed AS (
  SELECT d.*, 1 + len(list_filter(b[2:], lambda x: d.rating > x)) AS stratum,
         md5(concat_ws('|', '1', CAST(user_id AS VARCHAR), CAST(movie_id AS VARCHAR), genre)) AS h
  FROM development_features d, inner_breaks),
inner_holdout AS (
  SELECT * EXCLUDE (stratum, h),
         row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, movie_id, genre NULLS FIRST)
           <= ceil(count(*) OVER (PARTITION BY stratum) * 0.2) AS is_holdout
  FROM inner_keyed),
inner_rest AS (SELECT * FROM inner_holdout WHERE NOT is_holdout),
inner_split AS (
  SELECT * EXCLUDE (is_holdout), 'train' AS side FROM inner_holdout WHERE NOT is_holdout
  UNION ALL
  SELECT * EXCLUDE (is_holdout), 'test' AS side FROM inner_holdout
  WHERE is_holdout AND movie_id IN (SELECT movie_id FROM inner_rest)
    AND user_id IN (SELECT user_id FROM inner_rest)),
train AS (SELECT * EXCLUDE (side) FROM inner_split WHERE side = 'train'),
test AS (SELECT * EXCLUDE (side) FROM inner_split WHERE side = 'test')"""

#: The leak-free inner split: a 20% stratified hold-out of the rating-level
#: development rows, cold test ratings dropped, then the genre explode.
LEAK_FREE_SPLIT_SQL = """
lf_breaks AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS b
  FROM development),
lf_keyed AS (
  SELECT d.*, 1 + len(list_filter(b[2:], lambda x: d.rating > x)) AS stratum,
         md5(concat_ws('|', '1', CAST(user_id AS VARCHAR), CAST(movie_id AS VARCHAR))) AS h
  FROM development d, lf_breaks),
lf_holdout AS (
  SELECT user_id, movie_id, rating, ts, title, genres,
         row_number() OVER (PARTITION BY stratum ORDER BY h, user_id, movie_id)
           <= ceil(count(*) OVER (PARTITION BY stratum) * 0.2) AS is_holdout
  FROM lf_keyed),
lf_sides AS (
  SELECT * EXCLUDE (is_holdout), 'train' AS side FROM lf_holdout WHERE NOT is_holdout
  UNION ALL
  SELECT * EXCLUDE (is_holdout), 'test' AS side FROM lf_holdout WHERE is_holdout
    AND movie_id IN (SELECT movie_id FROM lf_holdout WHERE NOT is_holdout)
    AND user_id IN (SELECT user_id FROM lf_holdout WHERE NOT is_holdout)),
lf_features AS (
  SELECT user_id, movie_id, rating, ts, title, genres,
    CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year_rated,
    TRY_CAST(NULLIF(regexp_extract(title, '[0-9]{4}'), '') AS INTEGER) AS release_year,
    unnest(coalesce(list_distinct(string_split(genres, '|')), [NULL])) AS genre, side
  FROM lf_sides),
lf_train AS (SELECT * EXCLUDE (side) FROM lf_features WHERE side = 'train'),
lf_test AS (SELECT * EXCLUDE (side) FROM lf_features WHERE side = 'test')"""

#: Every stage up to train and test, in dependency order.
MODEL_TABLES_SQL = ",".join([CURRENT_RATINGS_SQL, CLEAN_CATALOGUE_SQL, ENRICHED_SQL,
                             OUTER_SPLIT_SQL, FEATURES_SQL, INNER_SPLIT_SQL])


def with_tables(select: str, ctes: str = MODEL_TABLES_SQL) -> str:
    """Prefix ``select`` with the common table expressions ``ctes``."""
    return f"WITH {ctes}\n{select}"
