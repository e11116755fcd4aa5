"""DuckDB statements of the results of curation, split and profile reports.

Views are named after the input tables; ``pipeline_sql`` supplies the shared
stages (current ratings, catalogue, splits, features).
"""

from __future__ import annotations

from ratecraft.plans.pipeline_sql import (CLEAN_CATALOGUE_SQL, CURRENT_RATINGS_SQL,
                                          ENRICHED_SQL, LEAK_FREE_SPLIT_SQL, MODEL_TABLES_SQL,
                                          with_tables)

_CURATED = ",".join([CURRENT_RATINGS_SQL, CLEAN_CATALOGUE_SQL, ENRICHED_SQL])

CLEAN_RATINGS_SQL = with_tables("SELECT * FROM valid", CURRENT_RATINGS_SQL)

RATING_QUARANTINE_REPORT_SQL = """
WITH checked AS (
  SELECT *, CASE
    WHEN user_id IS NULL THEN 'null_user' WHEN movie_id IS NULL THEN 'null_movie'
    WHEN rating IS NULL THEN 'null_rating' WHEN ts IS NULL THEN 'null_ts'
    WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'rating_out_of_range'
    WHEN ts < 788918400 OR ts >= 1577836800 THEN 'ts_out_of_range' END AS reason
  FROM movie_ratings),
distinct_valid AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM checked WHERE reason IS NULL),
counted AS (
  SELECT reason, count(*) AS n FROM checked WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT 'valid', count(*) FROM distinct_valid
  UNION ALL SELECT 'repeated_row',
    (SELECT count(*) FROM checked WHERE reason IS NULL) - (SELECT count(*) FROM distinct_valid)),
reasons AS (SELECT * FROM (VALUES ('null_user'), ('null_movie'), ('null_rating'), ('null_ts'),
  ('rating_out_of_range'), ('ts_out_of_range'), ('repeated_row'), ('valid')) t(reason))
SELECT r.reason, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM reasons r LEFT JOIN counted c USING (reason)
"""

LATEST_RATING_PER_PAIR_SQL = with_tables("SELECT * FROM current", CURRENT_RATINGS_SQL)

CLEAN_CATALOGUE_TABLE_SQL = with_tables("SELECT * FROM catalogue", CLEAN_CATALOGUE_SQL)

ORPHAN_RATED_MOVIES_SQL = with_tables(
    "SELECT movie_id, CAST(count(*) AS BIGINT) AS n, avg(rating) AS mean_rating FROM current "
    "WHERE movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL) "
    "GROUP BY movie_id", CURRENT_RATINGS_SQL)

ENRICH_RATINGS_SQL = with_tables("SELECT * FROM enriched", _CURATED)

_YEARS = ("CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year_rated, "
          "TRY_CAST(NULLIF(regexp_extract(title, '[0-9]{4}'), '') AS INTEGER) AS release_year")
_GENRE = "unnest(coalesce(list_distinct(string_split(genres, '|')), [NULL])) AS genre"

RATING_FEATURES_SQL = with_tables(
    f"SELECT user_id, movie_id, rating, ts, title, genres, {_YEARS}, {_GENRE} FROM enriched",
    _CURATED)

STRATIFIED_HOLDOUT_SQL = with_tables("SELECT * FROM holdout")
OUTER_SPLIT_TABLE_SQL = with_tables("SELECT * FROM outer_split")
INNER_SPLIT_TABLE_SQL = with_tables("SELECT * FROM inner_split")

COLD_HOLDOUT_ROWS_SQL = with_tables("""
SELECT user_id, movie_id, rating, unseen_user, unseen_movie FROM (
  SELECT user_id, movie_id, rating,
         user_id NOT IN (SELECT user_id FROM outer_rest) AS unseen_user,
         movie_id NOT IN (SELECT movie_id FROM outer_rest) AS unseen_movie
  FROM holdout WHERE is_holdout) WHERE unseen_user OR unseen_movie""")

ACTIVE_USER_ROWS_SQL = with_tables(
    "SELECT * FROM train WHERE user_id IN "
    "(SELECT user_id FROM train GROUP BY user_id HAVING count(*) >= 100)")

PREVIEW_RATINGS_SQL = with_tables(
    "SELECT * FROM enriched ORDER BY user_id, movie_id LIMIT 6", _CURATED)

RERATED_PAIRS_SQL = with_tables(
    "SELECT user_id, movie_id, CAST(count(*) AS BIGINT) AS n_versions, min(rating) AS min_rating, "
    "max(rating) AS max_rating, min(ts) AS first_ts, max(ts) AS last_ts FROM valid "
    "GROUP BY user_id, movie_id HAVING count(*) >= 2", CURRENT_RATINGS_SQL)

HOT_KEY_SHARE_SQL = with_tables("""
SELECT kind, CAST(rank AS INTEGER) AS rank, key_id, n, n / (SELECT count(*) FROM current) AS share
FROM (
  SELECT kind, key_id, n, row_number() OVER (PARTITION BY kind ORDER BY n DESC, key_id) AS rank
  FROM (SELECT 'movie' AS kind, movie_id AS key_id, CAST(count(*) AS BIGINT) AS n
        FROM current GROUP BY movie_id
        UNION ALL
        SELECT 'user', user_id, CAST(count(*) AS BIGINT) FROM current GROUP BY user_id))
WHERE rank <= 10""", CURRENT_RATINGS_SQL)

TABLE_SHAPE_SQL = with_tables("""
SELECT CAST(position AS INTEGER) AS position, column_name, data_type,
       (SELECT CAST(count(*) AS BIGINT) FROM development) AS n_rows
FROM (VALUES (1, 'user_id', 'bigint'), (2, 'movie_id', 'bigint'), (3, 'rating', 'double'),
             (4, 'ts', 'bigint'), (5, 'title', 'string'), (6, 'genres', 'string'))
     t(position, column_name, data_type)""")


def _numeric_summary(col: str) -> str:
    v = f"CAST({col} AS DOUBLE)"
    return (f"SELECT '{col}' AS column_name, CAST(count(*) AS BIGINT) AS n, "
            f"CAST(count(*) - count({col}) AS BIGINT) AS n_null, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS q1, quantile_cont({v}, 0.5) AS median, "
            f"avg({v}) AS mean, quantile_cont({v}, 0.75) AS q3, max({v}) AS max FROM development")


def _text_summary(col: str) -> str:
    return (f"SELECT '{col}', CAST(count(*) AS BIGINT), CAST(count(*) - count({col}) AS BIGINT), "
            "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE "
            "FROM development")


COLUMN_SUMMARY_SQL = with_tables("\nUNION ALL\n".join(
    [_numeric_summary(c) for c in ("user_id", "movie_id", "rating", "ts")]
    + [_text_summary(c) for c in ("title", "genres")]))

DISTINCT_COUNTS_SQL = with_tables("""
SELECT CAST(count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS n_users,
       CAST(count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS n_movies
FROM development""")

RATINGS_PER_MOVIE_SQL = with_tables(
    "SELECT movie_id, CAST(count(*) AS BIGINT) AS n FROM development GROUP BY movie_id")
RATINGS_PER_USER_SQL = with_tables(
    "SELECT user_id, CAST(count(*) AS BIGINT) AS n FROM development GROUP BY user_id")
RATINGS_PER_RELEASE_YEAR_SQL = with_tables(
    f"SELECT release_year, CAST(count(*) AS BIGINT) AS n FROM (SELECT {_YEARS} FROM development) "
    "GROUP BY release_year")
MEAN_RATING_BY_YEAR_SQL = with_tables(
    f"SELECT year_rated, CAST(count(*) AS BIGINT) AS n, avg(rating) AS mean_rating FROM "
    f"(SELECT rating, {_YEARS} FROM development) GROUP BY year_rated")
GENRE_STATS_SQL = with_tables(
    "SELECT genre, CAST(count(*) AS BIGINT) AS n, avg(rating) AS mean_rating "
    "FROM development_features GROUP BY genre")
GENRE_YEAR_MEANS_SQL = with_tables(
    "SELECT genre, year_rated, CAST(count(*) AS BIGINT) AS n, avg(rating) AS mean_rating "
    "FROM development_features GROUP BY genre, year_rated")
ACTIVE_USER_MEANS_SQL = with_tables(
    "SELECT user_id, CAST(count(*) AS BIGINT) AS n, avg(rating) AS mean_rating FROM train "
    "GROUP BY user_id HAVING count(*) >= 100")


def histogram_sql(values: str, bins: int | None = None, width: float | None = None,
                  log10: bool = False, ctes: str = MODEL_TABLES_SQL) -> str:
    """Histogram by the centred, right-closed bin rule over ``values`` (column ``x``)."""
    x = "log10(x)" if log10 else "CAST(x AS DOUBLE)"
    if width is not None:
        w = f"CAST({width} AS DOUBLE)"
    else:
        w = f"CASE WHEN max(v) = min(v) THEN 0.1 ELSE (max(v) - min(v)) / {bins - 1} END"
    edge = "pow(10.0, {e})" if log10 else "{e}"
    select = f"""
h_values AS (SELECT {x} AS v FROM ({values}) WHERE x IS NOT NULL),
h_stats AS (SELECT min(v) AS lo, {w} AS w FROM h_values),
h_binned AS (SELECT greatest(ceil(v / w - 0.5 - 1e-8), floor(lo / w + 0.5)) AS bin
             FROM h_values, h_stats),
h_counts AS (SELECT bin, count(*) AS n FROM h_binned GROUP BY bin),
h_span AS (SELECT unnest(generate_series(CAST(min(bin) AS BIGINT), CAST(max(bin) AS BIGINT))) AS bin
           FROM h_counts)
SELECT CAST(s.bin AS BIGINT) AS bin, {edge.format(e='(s.bin - 0.5) * w')} AS lower,
       {edge.format(e='(s.bin + 0.5) * w')} AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM h_span s CROSS JOIN h_stats LEFT JOIN h_counts c ON s.bin = c.bin"""
    return f"WITH {ctes},{select}"


RATING_HISTOGRAM_SQL = histogram_sql("SELECT rating AS x FROM development", width=0.5)
ACTIVITY_HISTOGRAM_MOVIES_SQL = histogram_sql(
    "SELECT count(*) AS x FROM development GROUP BY movie_id", bins=30, log10=True)
ACTIVITY_HISTOGRAM_USERS_SQL = histogram_sql(
    "SELECT count(*) AS x FROM development GROUP BY user_id", bins=30, log10=True)
ACTIVITY_HISTOGRAM_RELEASE_YEARS_SQL = histogram_sql(
    f"SELECT count(*) AS x FROM (SELECT {_YEARS} FROM development) GROUP BY release_year",
    bins=30, log10=True)
ITEM_EFFECT_HISTOGRAM_SQL = histogram_sql(
    "SELECT avg(rating - (SELECT avg(rating) FROM train)) AS x FROM train GROUP BY movie_id",
    bins=10)
ACTIVE_USER_MEAN_HISTOGRAM_SQL = histogram_sql(
    "SELECT avg(rating) AS x FROM train GROUP BY user_id HAVING count(*) >= 100", bins=30)

MOVIE_PROFILE_SQL = with_tables(f"""
SELECT movie_id, max(title) AS title, max(release_year) AS release_year,
       CAST(count(*) AS BIGINT) AS n, avg(rating) AS mean_rating,
       min(year_rated) AS first_year, max(year_rated) AS last_year
FROM (SELECT movie_id, rating, title, {_YEARS} FROM enriched) GROUP BY movie_id""", _CURATED)

USER_PROFILE_SQL = with_tables(f"""
SELECT e.user_id, CAST(count(*) AS BIGINT) AS n, avg(rating) AS mean_rating,
       min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(coalesce(any_value(g.n_genres), 0) AS BIGINT) AS n_genres
FROM enriched e LEFT JOIN (
  SELECT user_id, count(DISTINCT genre) AS n_genres
  FROM (SELECT user_id, {_GENRE} FROM enriched) GROUP BY user_id) g ON e.user_id = g.user_id
GROUP BY e.user_id""", _CURATED)

LEAK_FREE_INNER_SPLIT_SQL = with_tables(
    "SELECT * FROM lf_features", MODEL_TABLES_SQL + "," + LEAK_FREE_SPLIT_SQL)

#: Rating-line rule: strip one BOM and one CR, trim spaces and tabs, four '::' fields.
_RATING_LINE_FIELDS = """
rl_text AS (
  SELECT source, line_no, regexp_replace(regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''),
           '\\r$', ''), '^[ \\t]+|[ \\t]+$', '', 'g') AS text
  FROM rating_lines),
rl_fields AS (
  SELECT source, line_no, text, string_split(text, '::') AS f FROM rl_text WHERE text <> ''),
rl_trimmed AS (
  SELECT source, line_no, len(f) AS nf,
    regexp_replace(f[1], '^ +| +$', '', 'g') AS u, regexp_replace(f[2], '^ +| +$', '', 'g') AS m,
    regexp_replace(f[3], '^ +| +$', '', 'g') AS r, regexp_replace(f[4], '^ +| +$', '', 'g') AS t
  FROM rl_fields)"""

INGEST_RATING_LINES_SQL = f"""
WITH {_RATING_LINE_FIELDS}
SELECT source, line_no, TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(m AS BIGINT) AS movie_id,
       CAST(r AS DOUBLE) AS rating, TRY_CAST(t AS BIGINT) AS ts
FROM rl_trimmed
WHERE nf = 4 AND regexp_full_match(u, '[0-9]+') AND regexp_full_match(m, '[0-9]+')
  AND regexp_full_match(r, '[0-9]+(\\.[0-9]+)?') AND regexp_full_match(t, '[0-9]+')
  AND TRY_CAST(u AS BIGINT) IS NOT NULL AND TRY_CAST(m AS BIGINT) IS NOT NULL
  AND TRY_CAST(t AS BIGINT) IS NOT NULL"""

RATING_LINE_QUARANTINE_SQL = f"""
WITH {_RATING_LINE_FIELDS}
SELECT source, line_no, line, reason FROM (
  SELECT p.source, p.line_no, src.line, CASE
    WHEN p.nf <> 4 THEN 'field_count'
    WHEN NOT regexp_full_match(p.u, '[0-9]+') THEN 'bad_user_id'
    WHEN NOT regexp_full_match(p.m, '[0-9]+') THEN 'bad_movie_id'
    WHEN NOT regexp_full_match(p.r, '[0-9]+(\\.[0-9]+)?') THEN 'bad_rating'
    WHEN NOT regexp_full_match(p.t, '[0-9]+') THEN 'bad_ts'
    WHEN TRY_CAST(p.u AS BIGINT) IS NULL OR TRY_CAST(p.m AS BIGINT) IS NULL
      OR TRY_CAST(p.t AS BIGINT) IS NULL THEN 'beyond_64_bits' END AS reason
  FROM rl_trimmed p JOIN rating_lines src ON p.source = src.source AND p.line_no = src.line_no)
WHERE reason IS NOT NULL"""

INGEST_MOVIE_LINES_SQL = """
WITH ml_text AS (
  SELECT source, line_no,
         regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS text
  FROM movie_lines),
ml_cut AS (
  SELECT source, line_no, text, strpos(text, '::') AS p1 FROM ml_text
  WHERE NOT regexp_full_match(text, '\\s*')),
ml_parts AS (
  SELECT source, line_no,
    CASE WHEN p1 = 0 THEN text ELSE substr(text, 1, p1 - 1) END AS id_text,
    CASE WHEN p1 = 0 THEN NULL ELSE substr(text, p1 + 2) END AS rest
  FROM ml_cut),
ml_pieces AS (
  SELECT source, line_no, regexp_replace(id_text, '^ +| +$', '', 'g') AS id_text,
    coalesce(CASE WHEN strpos(rest, '::') = 0 THEN rest
                  ELSE substr(rest, 1, strpos(rest, '::') - 1) END, '') AS title,
    coalesce(CASE WHEN strpos(rest, '::') = 0 THEN '' ELSE substr(rest, strpos(rest, '::') + 2) END,
             '') AS genres
  FROM ml_parts)
SELECT source, line_no, TRY_CAST(id_text AS BIGINT) AS movie_id, title, genres FROM ml_pieces
WHERE regexp_full_match(id_text, '[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL"""

STREAM_MOVIE_STATS_SQL = with_tables(
    "SELECT movie_id, CAST(count(*) AS BIGINT) AS n, avg(rating) AS mean_rating FROM valid "
    "GROUP BY movie_id", CURRENT_RATINGS_SQL)

STREAM_GENRE_STATS_SQL = with_tables(f"""
SELECT genre, CAST(count(*) AS BIGINT) AS n, avg(rating) AS mean_rating FROM (
  SELECT v.rating, {_GENRE.replace('genres', 'k.genres')}
  FROM valid v LEFT JOIN catalogue k ON v.movie_id = k.movie_id) GROUP BY genre""",
    ",".join([CURRENT_RATINGS_SQL, CLEAN_CATALOGUE_SQL]))
