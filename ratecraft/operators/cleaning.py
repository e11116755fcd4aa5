"""Validation, de-duplication and upsert of rating events and catalogue rows.

Repeated rows and re-ratings are collapsed by hash aggregation.  Nearly all
rows differ, so combining them before the shuffle would only fill the memory of
the tasks that read the files.  Ratings are dealt by movie and user instead,
once, to as many tasks as keep each one's table small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.features import tidy_genres, trim_white_space

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
PAIR = ["user_id", "movie_id"]

#: Allowed star values: half steps from 0.5 to 5.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
#: Accepted rating times, epoch seconds: [1995-01-01, 2020-01-01) UTC.
TS_MIN, TS_END = 788918400, 1577836800

#: Ratings, about, that one task combines.
TASK_RATINGS = 1_000_000
#: Parts, by user, into which the ratings of each movie are dealt: no task gets all of a popular one.
MOVIE_PARTS = 8

#: Reasons reported for typed rating rows, in the order they are tested.
INVALID_REASONS = ["null_user", "null_movie", "null_rating", "null_ts",
                   "rating_out_of_range", "ts_out_of_range"]
REPORT_REASONS = INVALID_REASONS + ["repeated_row", "valid"]


def invalid_reason(df: DataFrame) -> Column:
    """First failed validation rule of a typed rating row, or null when valid."""
    return (
        F.when(df.user_id.isNull(), F.lit("null_user"))
        .when(df.movie_id.isNull(), F.lit("null_movie"))
        .when(df.rating.isNull(), F.lit("null_rating"))
        .when(df.ts.isNull(), F.lit("null_ts"))
        .when(~df.rating.isin(VALID_RATINGS), F.lit("rating_out_of_range"))
        .when((df.ts < TS_MIN) | (df.ts >= TS_END), F.lit("ts_out_of_range"))
    )


def with_reason(ratings: DataFrame) -> DataFrame:
    return ratings.select(*RATING_COLUMNS, invalid_reason(ratings).alias("reason"))


def valid_rows(ratings: DataFrame) -> DataFrame:
    """Rows passing every rule, repeats still present; the rules reach the file scan as filters."""
    return ratings.where(
        ratings.user_id.isNotNull() & ratings.movie_id.isNotNull()
        & ratings.rating.isin(VALID_RATINGS) & (ratings.ts >= TS_MIN) & (ratings.ts < TS_END)
    ).select(*RATING_COLUMNS)


def quarantined_rows(ratings: DataFrame) -> DataFrame:
    """Rows failing a rule, with the first failed rule as ``reason``."""
    checked = with_reason(ratings)
    return checked.where(checked.reason.isNotNull())


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct valid rating rows (exact repeats kept once)."""
    return valid_rows(ratings).dropDuplicates(RATING_COLUMNS)


def quarantine_report(ratings: DataFrame) -> DataFrame:
    """Rows per cleaning outcome: each invalid reason, extra copies, distinct valid rows.

    All eight reasons are always present and the counts add up to the input.
    """
    checked = with_reason(ratings)
    invalid = checked.where(checked.reason.isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n"))
    copies = (checked.where(checked.reason.isNull())
              .groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies")))
    valid = copies.agg(F.sum(F.col("copies") - 1).alias("repeated_row"),
                       F.count(F.lit(1)).alias("valid"))
    valid = valid.select(F.explode(F.create_map(
        F.lit("repeated_row"), F.col("repeated_row"),
        F.lit("valid"), F.col("valid"))).alias("reason", "n"))
    reasons = ratings.sparkSession.createDataFrame(
        [(i + 1, r) for i, r in enumerate(REPORT_REASONS)], "ordinal int, reason string")
    found = invalid.unionByName(valid)
    return (F.broadcast(reasons).join(found, "reason", "left")
            .select("reason", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "ordinal")
            .orderBy("ordinal").drop("ordinal"))


def latest_per_pair(clean: DataFrame, flags: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """One current row per (user, movie): greatest ts, then greatest rating.

    ``clean`` holds validated rows (half-star ratings, ts in range) and may
    still hold exact repeats; they count once in ``n_versions``.  A version is
    packed into one BIGINT, ``ts * 16 + 2 * rating``, whose maximum wins.  That
    keeps the aggregation a hash aggregation (a struct maximum would force a sort).
    Each of the boolean columns ``flags`` is true if it is in any row of the pair.
    With ``tasks``, rows are dealt to that many by movie and part of its users,
    before they are combined, and keep the number of that part as ``movie_part``.
    """
    held = [F.max(flag).alias(flag) for flag in flags]
    packed = F.col("ts") * 16 + (F.col("rating") * 2).cast("bigint")
    versions, keys = clean.select(*PAIR, packed.alias("_version"), *flags), PAIR
    if tasks:
        keys = [*PAIR, "movie_part"]
        versions = versions.withColumn("movie_part", movie_part()).repartition(tasks, "movie_id", "movie_part")
    distinct = versions.groupBy(*keys, "_version").agg(*held) if held else versions.distinct()
    latest = distinct.groupBy(*keys).agg(F.max("_version").alias("_top"),
                                         F.count(F.lit(1)).alias("n_versions"), *held)
    return latest.select(*PAIR, (F.col("_top").bitwiseAND(15) / 2.0).alias("rating"),
                         F.shiftright("_top", 4).alias("ts"), "n_versions", *flags, *keys[len(PAIR):])


def consolidate_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """One current rating per (user, movie) over several feeds of typed rows.

    Valid rows of all feeds count alike, and a version that several deliver
    counts once, so neither order nor repetition of feeds matters.
    ``in_<feed>`` tells whether a feed holds any valid row of the pair.
    """
    flags = [f"in_{name}" for name in feeds]
    rows = None
    for name, feed in feeds.items():
        marked = valid_rows(feed).select(
            *RATING_COLUMNS, *[F.lit(flag == f"in_{name}").alias(flag) for flag in flags])
        rows = marked if rows is None else rows.unionByName(marked)
    return latest_per_pair(rows, flags)


def movie_part() -> Column:
    """The part of its movie's ratings that a rating belongs to, by user."""
    return F.pmod(F.xxhash64("user_id"), F.lit(MOVIE_PARTS)).cast("int")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Validate typed rows and keep the latest version of each (user, movie).

    ``ratings`` is counted first, so pass a written table.
    """
    return dealt_ratings(ratings).drop("movie_part")


def dealt_ratings(ratings: DataFrame) -> DataFrame:
    """``current_ratings``, dealt by movie and ``movie_part``, so that a join by both leaves them in place."""
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, -(-ratings.count() // TASK_RATINGS))
    return latest_per_pair(valid_rows(ratings), tasks=tasks)


def rerated_pairs(clean: DataFrame) -> DataFrame:
    """Pairs with at least two distinct clean rows and the spread of their versions."""
    distinct = clean.select(*RATING_COLUMNS).distinct()
    return (distinct.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .where(F.col("n_versions") >= 2))


def normalise_catalogue_rows(movies: DataFrame) -> DataFrame:
    """Trim titles and tidy genre lists; null genres stay null."""
    return movies.select("movie_id", trim_white_space(F.col("title")).alias("title"),
                         tidy_genres(F.col("genres")).alias("genres"))


def clean_catalogue(movies: DataFrame) -> DataFrame:
    """One row per movie id from a listing with repeats and re-listings.

    Among the distinct normalised (title, genres) versions of a movie the
    smallest title wins, then the smallest genres with null last;
    ``n_versions`` counts those versions.
    """
    versions = normalise_catalogue_rows(movies).distinct()
    best = versions.groupBy("movie_id").agg(
        F.min(F.struct("title", F.col("genres").isNull().alias("no_genres"), "genres"))
        .alias("best"),
        F.count(F.lit(1)).alias("n_versions"))
    return best.select("movie_id", F.col("best.title").alias("title"),
                       F.col("best.genres").alias("genres"), "n_versions")
