"""DuckDB statements of the results of ``recommending``, scoring every pair directly."""

from __future__ import annotations

from ratecraft.plans.modelling_sql import ALL_KEYS, FINAL_MODEL_CTES, prediction_cte
from ratecraft.plans.pipeline_sql import MODEL_TABLES_SQL, with_tables

_SIMILAR_CTES = """,
deviations AS (
  SELECT user_id, movie_id, rating, rating - avg(rating) OVER (PARTITION BY movie_id) AS d
  FROM development),
spreads AS (SELECT movie_id, sum(d * d) AS s, avg(rating) AS mean FROM deviations GROUP BY movie_id),
common AS (
  SELECT a.movie_id, b.movie_id AS similar_id, sum(a.d * b.d) AS product, count(*) AS n_common
  FROM deviations a JOIN deviations b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY ALL),
alike AS (
  SELECT c.movie_id, similar_id, round(product / sqrt(a.s * b.s), 6) AS similarity, n_common
  FROM common c JOIN spreads a ON a.movie_id = c.movie_id JOIN spreads b ON b.movie_id = similar_id
  WHERE a.s > 1e-9 AND b.s > 1e-9 AND round(product / sqrt(a.s * b.s), 6) > 0)"""


def _with_similar(select: str) -> str:
    return with_tables(select, MODEL_TABLES_SQL + _SIMILAR_CTES)


SIMILAR_MOVIES_SQL = _with_similar("""
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS rank,
       similar_id, similarity, n_common
FROM alike QUALIFY rank <= 10""")

NEIGHBOUR_PREDICTIONS_SQL = _with_similar("""
SELECT v.user_id, v.movie_id, any_value(v.rating) AS rating,
       any_value(m.mean) + coalesce(sum(s.similarity * d.d) / sum(s.similarity), 0) AS prediction,
       count(s.similarity) AS n_neighbours
FROM validation v JOIN spreads m ON m.movie_id = v.movie_id
LEFT JOIN deviations d ON d.user_id = v.user_id
LEFT JOIN alike s ON s.movie_id = v.movie_id AND s.similar_id = d.movie_id
GROUP BY v.user_id, v.movie_id""")

_SCORE_CTES = FINAL_MODEL_CTES + """,
chosen AS (SELECT penalty FROM fe_best),
movie_genres AS (
  SELECT movie_id, title, TRY_CAST(NULLIF(regexp_extract(title, '[0-9]{4}'), '') AS INTEGER) AS year,
         unnest(coalesce(list_distinct(string_split(genres, '|')), [NULL])) AS genre
  FROM catalogue),
movie_scores AS (
  SELECT g.movie_id, any_value(g.title) AS title,
         any_value(b1.b) + any_value(b4.b) + avg(b5.b) AS part
  FROM movie_genres g CROSS JOIN chosen c
  JOIN fe_b1 b1 ON b1.penalty = c.penalty AND b1.k = g.movie_id
  JOIN fe_b4 b4 ON b4.penalty = c.penalty AND b4.k IS NOT DISTINCT FROM g.year
  JOIN fe_b5 b5 ON b5.penalty = c.penalty AND b5.k IS NOT DISTINCT FROM g.genre
  GROUP BY g.movie_id),
scores AS (
  SELECT u.k AS user_id, m.movie_id, m.title, round(mu.mu + u.b + m.part, 6) AS score
  FROM fe_b2 u JOIN chosen c ON u.penalty = c.penalty CROSS JOIN fe_mu mu CROSS JOIN movie_scores m)"""

RECOMMEND_MOVIES_SQL = with_tables("""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank,
       movie_id, title, score
FROM scores s ANTI JOIN current c ON c.user_id = s.user_id AND c.movie_id = s.movie_id
QUALIFY rank <= 10""", _SCORE_CTES)

RANKING_QUALITY_SQL = with_tables("""
SELECT method, (SELECT count(DISTINCT user_id) FROM likes) AS n_users, count(*) AS n_recommended,
       count(l.user_id) AS n_hits, count(l.user_id) / count(*) AS precision,
       count(l.user_id) / (SELECT count(*) FROM likes) AS recall
FROM (
  SELECT method, user_id, movie_id FROM candidates c
  WHERE user_id IN (SELECT user_id FROM likes)
  QUALIFY row_number() OVER (PARTITION BY method, user_id ORDER BY score DESC, movie_id) <= 10) r
LEFT JOIN likes l USING (user_id, movie_id)
GROUP BY method""", _SCORE_CTES + """,
likes AS (SELECT user_id, movie_id FROM validation WHERE rating >= 4),
rated AS (SELECT movie_id, count(*) AS n FROM development GROUP BY movie_id),
candidates AS (
  SELECT m.method, s.user_id, s.movie_id, CASE m.method WHEN 'most_rated' THEN r.n ELSE s.score END AS score
  FROM scores s JOIN rated r USING (movie_id)
  CROSS JOIN (VALUES ('most_rated'), ('final_model')) m(method)
  ANTI JOIN development d ON d.user_id = s.user_id AND d.movie_id = s.movie_id)""")

SHRINKAGE_BY_SUPPORT_SQL = with_tables("""
SELECT key_name, CAST(pow(10, length(CAST(support AS VARCHAR)) - 1) AS BIGINT) AS ratings_from,
       count(*) AS n,
       CASE WHEN count(plain) = count(*) THEN sqrt(avg(plain)) END AS rmse_plain,
       CASE WHEN count(shrunk) = count(*) THEN sqrt(avg(shrunk)) END AS rmse_shrunk
FROM errors GROUP BY ALL""", FINAL_MODEL_CTES + ",\n" + prediction_cte(
    ALL_KEYS, "validation_features", "fe_", "predicted", "t.user_id, t.movie_id, t.genre, t.rating") + """,
paired AS (
  SELECT a.user_id, a.movie_id, pow(a.prediction - a.rating, 2) AS plain,
         pow(b.prediction - b.rating, 2) AS shrunk
  FROM predicted a JOIN predicted b ON a.user_id = b.user_id AND a.movie_id = b.movie_id
   AND a.genre IS NOT DISTINCT FROM b.genre
  WHERE a.penalty = 0 AND b.penalty = (SELECT penalty FROM fe_best)),
errors AS (
  SELECT 'movie_id' AS key_name, plain, shrunk,
         (SELECT count(*) FROM development d WHERE d.movie_id = p.movie_id) AS support FROM paired p
  UNION ALL
  SELECT 'user_id', plain, shrunk,
         (SELECT count(*) FROM development d WHERE d.user_id = p.user_id) FROM paired p)""")
