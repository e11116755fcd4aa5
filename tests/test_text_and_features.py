"""Parsing rules for raw lines and the derived rating features."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratecraft.functions.features import release_year, utc_year
from ratecraft.functions.text import split_fixed
from ratecraft.operators.relational import rating_features
from ratecraft.sources import lines

RATING_LINES = [
    (1, "﻿1::2::3.5::964982703"),
    (2, " 1 :: 2 :: 3 :: 4 "),
    (3, "1\t2\t3\t4"),
    (4, "1::2::NA::4"),
    (5, "1::2::3,5::4"),
    (6, "x1::2::3::4"),
    (7, "1:2::3::4"),
    (8, "1::2::3::4::5"),
    (9, "1::2::3::4.0"),
    (10, ""),
    (11, "   \t "),
    (12, "7::8::4::100\r"),
    (13, "99999999999999999999::1::1::1"),
    (14, "1::2::.5::4"),
]


def test_rating_line_rule(spark):
    df = spark.createDataFrame(RATING_LINES, "line_no long, line string").withColumn(
        "source", F.lit("log"))
    good = {r["line_no"]: r for r in lines.parse_rating_lines(df, ["line_no"]).collect()}
    assert sorted(good) == [1, 2, 12]
    assert (good[1]["user_id"], good[1]["movie_id"], good[1]["rating"], good[1]["ts"]) == (
        1, 2, 3.5, 964982703)
    assert (good[2]["user_id"], good[2]["rating"], good[2]["ts"]) == (1, 3.0, 4)
    assert good[12]["ts"] == 100
    bad = {r["line_no"]: r["reason"] for r in
           lines.malformed_rating_lines(df, ["line_no"]).collect()}
    assert sorted(bad) == [3, 4, 5, 6, 7, 8, 9, 13, 14]
    assert bad[3] == "field_count" and bad[8] == "field_count"
    assert bad[4] == "bad_rating" and bad[9] == "bad_ts" and bad[13] == "beyond_64_bits"
    outcomes = {r["line_no"]: r["outcome"] for r in
                lines.rating_line_outcomes(df, ["line_no"]).collect()}
    assert outcomes[10] == "blank" and outcomes[11] == "blank"


def test_movie_line_rule(spark):
    rows = [(1, "2::T::A::B"), (2, "3::Only"), (3, '1::"Q" x: y (1999)::A|B'),
            (4, "#12::Name (1990)::Drama"), (5, "::No id::Drama"), (6, "  "),
            (7, "﻿5::Bom (2001)::Comedy\r"), (8, " 6 :: Spaced ::X")]
    df = spark.createDataFrame(rows, "line_no long, line string")
    good = {r["line_no"]: (r["movie_id"], r["title"], r["genres"])
            for r in lines.parse_movie_lines(df, ["line_no"]).collect()}
    assert good == {1: (2, "T", "A::B"), 2: (3, "Only", ""), 3: (1, '"Q" x: y (1999)', "A|B"),
                    7: (5, "Bom (2001)", "Comedy"), 8: (6, " Spaced ", "X")}
    bad = sorted(r["line_no"] for r in lines.malformed_movie_lines(df, ["line_no"]).collect())
    assert bad == [4, 5]


def test_split_fixed_pads_and_keeps_remainder(spark):
    df = spark.createDataFrame([("a::b::c::d",), ("a",)], "s string")
    got = df.select(*[c.alias(f"p{i}") for i, c in enumerate(split_fixed(F.col("s"), "::", 3))])
    assert [tuple(r) for r in got.collect()] == [("a", "b", "c::d"), ("a", "", "")]


def test_utc_year_ignores_session_zone(spark):
    df = spark.createDataFrame([(946684799,), (946684800,)], "ts long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in df.select(utc_year(F.col("ts"))).collect()] == [1999, 2000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_release_year_takes_first_four_digits(spark):
    df = spark.createDataFrame([("blue bolt (1949)",), ("Unit 30000 (1990)",), ("no digits",),
                                (None,)], "title string")
    assert [r[0] for r in df.select(release_year(F.col("title"))).collect()] == [
        1949, 3000, None, None]


def test_genre_rows(spark):
    rows = [(1, 1, 4.0, 946684800, "A (2000)", "a|b"), (1, 2, 3.0, 946684800, "B (2001)", ""),
            (1, 3, 2.0, 946684800, None, None), (1, 4, 5.0, 946684800, "C", "x|x|y")]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long, "
                                     "title string, genres string")
    got = sorted((r["movie_id"], r["genre"]) for r in rating_features(df).collect())
    assert got == [(1, "a"), (1, "b"), (2, ""), (3, None), (4, "x"), (4, "y")]
