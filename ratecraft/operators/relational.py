"""Joins, key coverage tests and row filters used between pipeline stages.

Join strategy is left to Catalyst and adaptive execution: a side is broadcast
only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(adaptive execution re-checks that with the actual shuffle sizes), and hot
keys on the probe side of a sort-merge join are split by the skew-join rule.
Nothing here forces a broadcast of a table that grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.features import genre_pieces, release_year, utc_year
from ratecraft.operators.cleaning import MOVIE_PARTS
from ratecraft.session import materialize

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
ENRICHED_COLUMNS = RATING_COLUMNS + ["title", "genres"]
FEATURE_COLUMNS = ENRICHED_COLUMNS + ["year_rated", "release_year", "genre"]


def enrich_ratings(current: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Attach title and genres to each rating; unlisted movies get nulls."""
    listed = catalogue.select("movie_id", "title", "genres")
    return current.select(*RATING_COLUMNS).join(listed, "movie_id", "left").select(
        *ENRICHED_COLUMNS)


def enrich_dealt_ratings(dealt: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``enrich_ratings`` for ratings dealt by movie and ``movie_part``, in order of movies within each part.

    A catalogue too large for every task goes to each part of a movie's ratings, which are far more and stay.
    """
    listed = catalogue.select("movie_id", "title", "genres", F.explode(
        F.sequence(F.lit(0), F.lit(MOVIE_PARTS - 1))).alias("movie_part"))
    keys = ["movie_id", "movie_part"]
    return dealt.select(*RATING_COLUMNS, "movie_part").sortWithinPartitions(*keys).join(listed, keys, "left").select(
        *ENRICHED_COLUMNS)


def orphan_rated_movies(current: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movies never listed in the catalogue, with pair count and mean rating.

    Ratings are aggregated per movie first (partial aggregation absorbs the
    hot movies), so the anti join only sees one row per rated movie.
    """
    per_movie = current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))
    listed = movies.select("movie_id").where(F.col("movie_id").isNotNull())
    return per_movie.join(listed, "movie_id", "left_anti")


def add_year_features(enriched: DataFrame) -> DataFrame:
    """Add the UTC rating year and the release year taken from the title."""
    return enriched.withColumns({
        "year_rated": utc_year(F.col("ts")),
        "release_year": release_year(F.col("title")),
    })


def rating_features(enriched: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Rating year, release year and one row per distinct genre piece.

    '' gives one row with genre '' and null genres one row with null genre, so
    no rating is lost; a rating with g genres appears g times.  No shuffle.
    ``carry`` names extra columns kept after the feature columns.
    """
    return (add_year_features(enriched)
            .withColumn("genre", F.explode_outer(genre_pieces(F.col("genres"))))
            .select(*FEATURE_COLUMNS, *carry))


def known_key_flags(rows: DataFrame, held: str, keys: Sequence[str]) -> DataFrame:
    """Add ``known_<key>``: does the key value occur in a row whose flag ``held`` is false?

    Each key is tested on its own (not the pair); a null key is a value like
    others.  One pass finds the values that only held rows have.  They are few
    as a rule, and the rows then meet them without a shuffle.
    """
    unseen = materialize(rows.groupingSets([[key] for key in keys], *keys).agg(
        F.grouping_id().alias("_gid"), F.bool_and(held).alias("_all_held")).where("_all_held"), "unseen-keys")
    out = rows
    for i, key in enumerate(keys):
        alone = (1 << len(keys)) - 1 - (1 << (len(keys) - 1 - i))
        values = unseen.where(F.col("_gid") == alone).select(
            F.col(key).alias("_unseen_key"), F.lit(False).alias(f"known_{key}"))
        out = (out.join(values, out[key].eqNullSafe(values["_unseen_key"]), "left").drop("_unseen_key")
               .withColumn(f"known_{key}", F.coalesce(f"known_{key}", F.lit(True))))
    return out


def filter_by_group_size(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    """All rows of the key groups holding at least ``min_rows`` rows.

    Group sizes come from a partially aggregated count, and the rows are kept
    with a semi join, so a hot key is never gathered into one window task.  The
    keys are written, as Spark only leaves the rows in place if it knows how few
    they are.
    """
    big = materialize(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                      .where(F.col("_n") >= min_rows).select(F.col(key).alias("_big_key")), "large-groups")
    return df.join(big, df[key].eqNullSafe(big["_big_key"]), "left_semi")


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 6) -> DataFrame:
    """The first ``n`` rows in key order (distributed top-k, no full sort)."""
    return df.orderBy(*order_by).limit(n)
