"""The named tables that reports leave behind, and merging deliveries into one of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratecraft.plans import archives, curation
from ratecraft.session import merge_rows, read_table

RATINGS = "user_id long, movie_id long, rating double, ts long"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ratings_and_quarantine_are_written(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame([(1, 1, 4.0, 10**9), (1, 1, 4.0, 10**9), (1, 2, 7.0, 10**9)],
                          RATINGS).write.parquet(f"{source}/movie_ratings.parquet")
    assert _rows(curation.clean_ratings(spark, source, out)) == [(1, 1, 4.0, 10**9)]
    assert _rows(read_table(spark, out, "clean_ratings")) == [(1, 1, 4.0, 10**9)]
    assert [r["movie_id"] for r in read_table(spark, out, "rating_quarantine").collect()] == [2]


def test_merging_deliveries(spark, tmp_path):
    first, second, out = (str(tmp_path / name) for name in ("first", "second", "out"))
    spark.createDataFrame([(1, 1, 4.0, 10**9), (2, 1, 3.0, 10**9)], RATINGS).write.parquet(
        f"{first}/movie_ratings.parquet")
    spark.createDataFrame([(1, 1, 5.0, 10**9 + 1), (2, 1, 3.0, 10**9)], RATINGS).write.parquet(
        f"{second}/movie_ratings.parquet")
    once = _rows(curation.latest_rating_per_pair(spark, first, out))
    assert once == [(1, 1, 4.0, 10**9, 1), (2, 1, 3.0, 10**9, 1)]
    assert _rows(curation.latest_rating_per_pair(spark, first, out)) == once
    merged = [(1, 1, 5.0, 10**9 + 1, 2), (2, 1, 3.0, 10**9, 1)]
    assert _rows(curation.latest_rating_per_pair(spark, second, out)) == merged
    assert _rows(curation.latest_rating_per_pair(spark, first, out)) == merged
    assert read_table(spark, out, "rating_versions").count() == 3


def test_deliveries_are_compared_with_their_own_years(spark, tmp_path):
    year, out = F.floor(F.col("ts") / 100), str(tmp_path)
    old = spark.createDataFrame([(1, 1, 4.0, 150), (1, 2, 4.0, 250)], RATINGS)
    new = spark.createDataFrame([(1, 2, 4.0, 250), (1, 2, 5.0, 251), (1, 2, 5.0, 251)], RATINGS)
    merge_rows(old, out, "versions", year)
    assert _rows(merge_rows(new, out, "versions", year)) == [
        (1, 1, 4.0, 150), (1, 2, 4.0, 250), (1, 2, 5.0, 251)]
    assert len(list((tmp_path / "versions.parquet" / "part=1").glob("*.parquet"))) == 1


def test_malformed_lines_are_written(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    lines = spark.createDataFrame([("log", 1, "1::2::3::4"), ("log", 2, "1::2"), ("log", 3, "")],
                                  "source string, line_no long, line string")
    lines.write.parquet(f"{source}/rating_lines.parquet")
    archives.ingest_rating_lines(spark, source, out)
    assert _rows(read_table(spark, out, "ratings")) == [("log", 1, 1, 2, 3.0, 4)]
    assert _rows(read_table(spark, out, "rating_line_quarantine")) == [
        ("log", 2, "1::2", "field_count")]
