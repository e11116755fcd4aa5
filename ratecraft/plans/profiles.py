"""Profiles of the development data of one data folder.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"Development" is the outer-split development side, one row per rating;
genre-level profiles use its feature rows (one row per rating and genre).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import profile, relational
from ratecraft.plans.pipeline import RatingPipeline
from ratecraft.plans.splits import ACTIVE_MIN_ROWS

DEVELOPMENT_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres"]
#: Bin width of the rating histogram, in stars.
RATING_BIN_WIDTH = 0.5
#: Bin counts of the activity and mean histograms.
ACTIVITY_BINS = 30
TREND_SPAN = 0.75


def _development(spark: SparkSession, data_dir: str) -> DataFrame:
    return RatingPipeline(spark, data_dir).development.select(*DEVELOPMENT_COLUMNS)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and column names and types of the development table."""
    return profile.table_shape(_development(spark, data_dir))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, missing values, min, exact quartiles, mean and max per development column."""
    return profile.column_summary(_development(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and movies in development."""
    return profile.distinct_counts(_development(spark, data_dir),
                                   {"n_users": "user_id", "n_movies": "movie_id"})


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development ratings per movie."""
    return profile.count_by_key(_development(spark, data_dir), "movie_id")


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development ratings per user."""
    return profile.count_by_key(_development(spark, data_dir), "user_id")


def _development_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.add_year_features(_development(spark, data_dir))


def ratings_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development ratings per release year taken from the title (null its own row)."""
    return profile.count_by_key(_development_years(spark, data_dir), "release_year")


def mean_rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean rating per UTC year in which the rating was given."""
    return profile.mean_by_key(_development_years(spark, data_dir), ["year_rated"])


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre-level rows and mean rating per single genre in development."""
    feats = RatingPipeline(spark, data_dir).development_features
    return profile.mean_by_key(feats, ["genre"])


def genre_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre-level rows and mean rating per genre and rating year."""
    feats = RatingPipeline(spark, data_dir).development_features
    return profile.mean_by_key(feats, ["genre", "year_rated"])


def active_user_means(spark: SparkSession, data_dir: str,
                      min_rows: int = ACTIVE_MIN_ROWS) -> DataFrame:
    """Mean training rating of users with at least ``min_rows`` genre-level rows."""
    train = RatingPipeline(spark, data_dir).train
    return profile.mean_by_key(train, ["user_id"]).where(F.col("n") >= min_rows)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of development ratings, bins half a star wide."""
    return profile.histogram_by_width(_development(spark, data_dir), "rating", RATING_BIN_WIDTH)


def activity_histogram_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale histogram of ratings per movie."""
    return profile.activity_histogram(_development(spark, data_dir), "movie_id", ACTIVITY_BINS)


def activity_histogram_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale histogram of ratings per user."""
    return profile.activity_histogram(_development(spark, data_dir), "user_id", ACTIVITY_BINS)


def activity_histogram_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale histogram of ratings per release year."""
    return profile.activity_histogram(_development_years(spark, data_dir), "release_year",
                                      ACTIVITY_BINS)


def active_user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of the mean ratings of active users."""
    return profile.histogram_by_count(active_user_means(spark, data_dir), "mean_rating",
                                      ACTIVITY_BINS)


def yearly_trend_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local quadratic smooth of the yearly mean development rating."""
    yearly = mean_rating_by_year(spark, data_dir).where(F.col("year_rated").isNotNull())
    return profile.smooth_trend(yearly, "year_rated", "mean_rating", span=TREND_SPAN)


def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: title, release year, ratings, mean rating, first and last year."""
    rows = relational.add_year_features(RatingPipeline(spark, data_dir).enriched)
    return rows.groupBy("movie_id").agg(
        F.max("title").alias("title"), F.max("release_year").alias("release_year"),
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"),
        F.min("year_rated").alias("first_year"), F.max("year_rated").alias("last_year"))


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, mean rating, first and last time, and distinct genres rated."""
    pipe = RatingPipeline(spark, data_dir)
    per_rating = pipe.enriched.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    genres = (relational.rating_features(pipe.enriched)
              .where(F.col("genre").isNotNull())
              .select("user_id", "genre").distinct()
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_genres")))
    return (per_rating.join(genres, "user_id", "left")
            .select("user_id", "n", "mean_rating", "first_ts", "last_ts",
                    F.coalesce(F.col("n_genres"), F.lit(0)).cast("bigint").alias("n_genres")))
