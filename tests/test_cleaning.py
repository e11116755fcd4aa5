"""Validation, de-duplication, upsert and catalogue tidying."""

from __future__ import annotations

import random
from pyspark.sql import functions as F

from ratecraft.operators import cleaning
from ratecraft.plans.pipeline import RatingPipeline

SCHEMA = "user_id long, movie_id long, rating double, ts long"
T0 = 946684800


def _ratings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_quarantine_reasons_and_counts_add_up(spark):
    rows = [(None, 1, 3.0, T0), (1, None, 3.0, T0), (1, 1, None, T0), (1, 1, 3.0, None),
            (1, 1, 3.3, T0), (1, 1, 6.0, T0), (1, 1, 0.0, T0), (1, 1, 3.0, 0),
            (1, 1, 3.0, 1893456000), (1, 1, 3.0, T0), (1, 1, 3.0, T0), (1, 1, 3.0, T0),
            (2, 1, 4.5, T0)]
    report = dict(cleaning.quarantine_report(_ratings(spark, rows)).collect())
    assert report == {"null_user": 1, "null_movie": 1, "null_rating": 1, "null_ts": 1,
                      "rating_out_of_range": 3, "ts_out_of_range": 2, "repeated_row": 2,
                      "valid": 2}
    assert sum(report.values()) == len(rows)


def test_latest_rating_wins_whatever_the_order(spark):
    rows = [(1, 1, 3.0, T0), (1, 1, 3.0, T0), (1, 1, 5.0, T0 + 10), (1, 1, 2.0, T0 + 10),
            (1, 1, 4.0, T0 + 5), (2, 1, 1.0, T0), (2, 2, 0.5, T0 + 1)]
    expected = {(1, 1): (5.0, T0 + 10, 4), (2, 1): (1.0, T0, 1), (2, 2): (0.5, T0 + 1, 1)}
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        got = cleaning.current_ratings(_ratings(spark, shuffled).repartition(3)).collect()
        assert {(r.user_id, r.movie_id): (r.rating, r.ts, r.n_versions) for r in got} == expected


def test_rerated_pairs(spark):
    rows = [(1, 1, 3.0, T0), (1, 1, 3.0, T0), (1, 1, 5.0, T0 + 10), (2, 1, 1.0, T0)]
    got = cleaning.rerated_pairs(_ratings(spark, rows)).collect()
    assert [(r.user_id, r.movie_id, r.n_versions, r.min_rating, r.max_rating, r.first_ts,
             r.last_ts) for r in got] == [(1, 1, 2, 3.0, 5.0, T0, T0 + 10)]


def test_clean_catalogue_normalises_and_picks_one_version(spark):
    rows = [(1, "Alpha (1999)", "Drama"), (1, "Alpha (1999) ", "Drama"),
            (2, " Beta  Two (2000)", " Comedy||Drama | "), (2, "Beta  Two (2000)", None),
            (3, "Zed", None), (3, "Ayy", "x"), (4, "Solo", "")]
    df = spark.createDataFrame(rows, "movie_id long, title string, genres string")
    got = {r.movie_id: (r.title, r.genres, r.n_versions)
           for r in cleaning.clean_catalogue(df).collect()}
    assert got == {1: ("Alpha (1999)", "Drama", 1), 2: ("Beta  Two (2000)", "Comedy|Drama", 2),
                   3: ("Ayy", "x", 2), 4: ("Solo", "", 1)}


def test_ratings_are_dealt_once_to_as_many_tasks_as_their_number_needs(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_RATINGS", 100)
    rows = [(u, m, 3.0, 1_000_000_000 + u) for u in range(100) for m in (1, 1, 1, 1, 1, 1, 1, 2, 3, 4)]
    current = cleaning.current_ratings(_ratings(spark, rows))
    assert current._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert current.rdd.getNumPartitions() == 10
    held = current.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).agg(F.max("n"), F.sum("n")).first()
    assert held[0] < 200 and held[1] == 400


def test_titles_are_attached_without_sending_ratings_again(spark):
    rows = [(user, movie, 4.0, 10 ** 9) for user in range(1, 30) for movie in range(1, 6)]
    movies = spark.createDataFrame([(m, f"Film {m} (1999)", "Drama") for m in range(1, 5)],
                                   "movie_id long, title string, genres string")
    pipe = RatingPipeline(spark, ratings=_ratings(spark, rows), movies=movies)
    pipe.__dict__["catalogue"] = movies
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = pipe.enriched._jdf.queryExecution().executedPlan().toString()
        got = {(r.user_id, r.movie_id): r.title for r in pipe.enriched.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2  # the ratings, and the movies to meet them
    assert got == {(u, m): f"Film {m} (1999)" if m < 5 else None for u, m, _, _ in rows}
