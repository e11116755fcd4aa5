"""The exact stratified hold-out against a direct ranking, and split properties."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from ratecraft.operators import split

SCHEMA = "user_id long, movie_id long, rating double"


def _rows(n=3000, seed=5):
    rnd = random.Random(seed)
    # A skewed table: one movie and one user hold a large share of rows.
    pairs = set()
    while len(pairs) < n:
        movie = 7 if rnd.random() < 0.35 else rnd.randrange(1, 400)
        user = 1 if rnd.random() < 0.2 else rnd.randrange(2, 900)
        pairs.add((user, movie))
    return [(u, m, rnd.choice([1.0, 2.0, 3.0, 3.5, 4.0, 4.0, 5.0])) for u, m in sorted(pairs)]


def _direct(rows, fraction):
    ratings = np.array([r[2] for r in rows])
    qs = np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1.0])
    breaks = sorted(set(qs.tolist()))
    strata = {}
    for u, m, r in rows:
        s = 1 + sum(r > b for b in breaks[1:])
        h = hashlib.md5(f"1|{u}|{m}".encode()).hexdigest()
        strata.setdefault(s, []).append((h, u, m))
    held = set()
    for members in strata.values():
        members.sort()
        take = math.ceil(len(members) * fraction)
        held.update((u, m) for _, u, m in members[:take])
    return held


def test_holdout_matches_direct_ranking_under_any_partitioning(spark):
    rows = _rows()
    expected = _direct(rows, 0.1)
    for parts, digits in ((1, 4), (7, 4), (3, 1), (5, 2)):
        df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        flagged = split.stratified_holdout(df, "rating", 0.1, ["user_id", "movie_id"],
                                           digits=digits)
        got = {(r.user_id, r.movie_id) for r in flagged.where("is_holdout").collect()}
        assert got == expected
        assert flagged.count() == len(rows)


def test_hashes_of_all_rows_are_counted_once_for_large_strata(spark, monkeypatch):
    counted, count = [], split._hash_counts
    monkeypatch.setattr(split, "_hash_counts", lambda *args: counted.append(1) or count(*args))
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    for digits, times in ((2, 1), (4, 2)):
        flagged = split.stratified_holdout(df, "rating", 0.1, ["user_id", "movie_id"], digits=digits)
        assert {(r.user_id, r.movie_id) for r in flagged.where("is_holdout").collect()} == _direct(rows, 0.1)
        assert len(counted) == times
        counted.clear()


def test_sides_are_disjoint_conserve_rows_and_cover_keys(spark):
    rows = _rows(seed=9)
    flagged = split.stratified_holdout(spark.createDataFrame(rows, SCHEMA), "rating", 0.1,
                                       ["user_id", "movie_id"])
    sides = split.split_return_cold(flagged, ["movie_id", "user_id"]).collect()
    assert len(sides) == len(rows)
    assert len({(r.user_id, r.movie_id) for r in sides}) == len(rows)
    dev = [r for r in sides if r.side == "development"]
    val = [r for r in sides if r.side == "validation"]
    assert {r.movie_id for r in val} <= {r.movie_id for r in dev}
    assert {r.user_id for r in val} <= {r.user_id for r in dev}
    dropped = split.split_drop_cold(flagged, ["movie_id", "user_id"]).collect()
    assert len(dropped) <= len(rows)
    cold = split.cold_holdout_rows(flagged, ["movie_id", "user_id"]).count()
    assert len(dropped) + cold == len(rows)


def test_null_id_hash_matches_concat_ws(spark):
    df = spark.createDataFrame([(2, 3, None)], "user_id long, movie_id long, genre string")
    got = df.select(split.split_hash("1", ["user_id", "movie_id", "genre"])).first()[0]
    assert got == hashlib.md5(b"1|2|3").hexdigest()


def test_keys_are_known_from_rows_that_are_not_held_out(spark):
    rows = [(1, 1, False), (1, 2, True), (2, 1, True), (None, 1, True), (3, None, False), (3, None, True)]
    flagged = spark.createDataFrame(rows, "user_id long, movie_id long, is_holdout boolean")
    found = split.holdout_split(flagged, ["movie_id", "user_id"]).collect()
    assert {(r.user_id, r.movie_id): (r.known_user_id, r.known_movie_id) for r in found} == {
        (1, 2): (True, False), (2, 1): (False, True), (None, 1): (False, True), (3, None): (True, True)}
