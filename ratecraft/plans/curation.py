"""Curation reports over the typed rating log and the catalogue of one data folder.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
Those with an ``out_dir`` also write named tables there; without one they use a
new folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.operators import cleaning, relational
from ratecraft.plans.pipeline import RatingPipeline
from ratecraft.session import merge_rows, read_table, scratch_path, write_table

#: Average length of a year, which places rating versions in yearly folders.
YEAR_SECONDS = 31_556_952
#: Keys per kind reported by ``hot_key_share``.
HOT_KEYS = 10
#: Relative standard deviation of the distinct-count sketches (well under 5%).
SKETCH_RSD = 0.01
#: Accuracy of the quantile sketches: rank error at most n / accuracy.
SKETCH_ACCURACY = 10000


def clean_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct valid rating rows.

    Writes them as ``clean_ratings``, and the invalid rows with the first rule
    that each fails as ``rating_quarantine``.
    """
    out_dir = out_dir or scratch_path(spark, "clean-ratings")
    write_table(rating_quarantine(spark, data_dir), out_dir, "rating_quarantine")
    return write_table(cleaning.clean_ratings(read_table(spark, data_dir, "movie_ratings")),
                       out_dir, "clean_ratings")


def rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows failing validation, with the first failed rule."""
    return cleaning.quarantined_rows(read_table(spark, data_dir, "movie_ratings"))


def rating_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows per cleaning outcome; all eight reasons, adding up to the input."""
    return cleaning.quarantine_report(read_table(spark, data_dir, "movie_ratings"))


def latest_rating_per_pair(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Current rating per (user, movie): latest ts wins, then the greater rating.

    Merges the delivery into ``rating_versions``, the distinct valid versions
    of all deliveries to ``out_dir``, and returns the current row of each pair
    among them.  Merging a delivery again changes nothing.  Versions are held
    by year of rating, so a delivery is compared with its own years only.
    """
    out_dir = out_dir or scratch_path(spark, "latest-ratings")
    valid = cleaning.valid_rows(read_table(spark, data_dir, "movie_ratings"))
    return cleaning.latest_per_pair(merge_rows(
        valid.select(*cleaning.RATING_COLUMNS), out_dir, "rating_versions",
        F.floor(F.col("ts") / YEAR_SECONDS)))


def clean_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One tidy catalogue row per movie, written as ``clean_catalogue``."""
    return write_table(RatingPipeline(spark, data_dir).catalogue,
                       out_dir or scratch_path(spark, "clean-catalogue"), "clean_catalogue")


def orphan_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movies missing from the catalogue, with pair count and mean rating."""
    pipe = RatingPipeline(spark, data_dir)
    return relational.orphan_rated_movies(pipe.current, pipe.movies)


def enrich_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current ratings with catalogue title and genres (nulls when unlisted).

    Written as ``enriched_ratings``.
    """
    return write_table(RatingPipeline(spark, data_dir).enriched,
                       out_dir or scratch_path(spark, "enriched-ratings"), "enriched_ratings")


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched ratings with rating year, release year and one row per genre."""
    return relational.rating_features(RatingPipeline(spark, data_dir).enriched)


def rerated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, movie) pairs with several distinct clean rows, and their spread."""
    return cleaning.rerated_pairs(cleaning.valid_rows(read_table(spark, data_dir, "movie_ratings")))


def preview_ratings(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first ``n`` enriched ratings by (user_id, movie_id)."""
    return relational.preview_rows(RatingPipeline(spark, data_dir).enriched,
                                   ["user_id", "movie_id"], n)


def hot_key_share(spark: SparkSession, data_dir: str, k: int = HOT_KEYS) -> DataFrame:
    """The ``k`` most rated movies and users and their share of current ratings."""
    current = RatingPipeline(spark, data_dir).current
    total = current.count()
    parts = []
    for kind, key in (("movie", "movie_id"), ("user", "user_id")):
        top = (current.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), F.asc(key)).limit(k))
        parts.append(top.select(F.lit(kind).alias("kind"), F.col(key).alias("key_id"), "n"))
    ranked = parts[0].unionByName(parts[1])
    w = Window.partitionBy("kind").orderBy(F.desc("n"), F.asc("key_id"))
    return ranked.select("kind", F.row_number().over(w).cast("int").alias("rank"), "key_id", "n",
                         (F.col("n") / F.lit(float(total))).alias("share"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of distinct users and movies among clean rows."""
    clean = cleaning.valid_rows(read_table(spark, data_dir, "movie_ratings"))
    return clean.agg(
        F.approx_count_distinct("user_id", SKETCH_RSD).cast("bigint").alias("n_users"),
        F.approx_count_distinct("movie_id", SKETCH_RSD).cast("bigint").alias("n_movies"))


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles of rating and ts among clean rows (actual column values)."""
    clean = cleaning.clean_ratings(read_table(spark, data_dir, "movie_ratings"))
    probs = [0.25, 0.5, 0.75]
    q = clean.agg(
        F.percentile_approx(F.col("rating"), probs, SKETCH_ACCURACY).alias("r"),
        F.percentile_approx(F.col("ts"), probs, SKETCH_ACCURACY).alias("t"))
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 *[F.col(c)[i].cast("double").alias(label)
                   for i, label in enumerate(["q1", "median", "q3"])])
        for name, c in (("rating", "r"), ("ts", "t"))])
    return q.select(F.explode(rows).alias("x")).select("x.*")
