"""Main directions of taste: principal components of a users-by-movies matrix.

The matrix is never made: Spark's distributed solver multiplies the sparse rows
of the users by a few vectors over movies at a time.  A user's row holds at most
one entry per movie.  The driver holds some dozens of vectors with one number
per movie of the catalogue, not per user or rating.
"""

from __future__ import annotations

import numpy as np
from pyspark.mllib.linalg import VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ratecraft.operators.neighbours import movie_moments
from ratecraft.operators.ranking import number_rows
from ratecraft.session import materialize, scratch_path

#: Directions with less than this part of the greatest spread hold rounding errors only.
NO_SPREAD = 1e-9


def user_rows(ratings: DataFrame, movies: DataFrame, size: int) -> DataFrame:
    """Sparse row ``deviations`` of every user: rating minus the movie's mean, at the movie's ``position``.

    Entries are written in the layout of a sparse vector and read as one, which
    spares a Python call per user.
    """
    entries = ratings.join(movies, "movie_id").groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct(
        (F.col("position") - 1).cast("int").alias("at"), (F.col("rating") - F.col("mean")).alias("value")))).alias("e"))
    path = scratch_path(ratings.sparkSession, "user-rows")
    entries.select(F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(size).alias("size"),
                            F.col("e.at").alias("indices"), F.col("e.value").alias("values")).alias("deviations")
                   ).write.parquet(path)
    vectors = StructType([StructField("deviations", VectorUDT())])
    return ratings.sparkSession.read.schema(vectors).parquet(path)


def _orthonormal(found: np.ndarray, count: int) -> np.ndarray:
    """The given orthonormal columns and others orthogonal to them, ``count`` in all."""
    if found.shape[1] >= count:
        return found[:, :count]
    basis, _ = np.linalg.qr(np.column_stack([found, np.eye(len(found), 2 * count)]))
    return np.column_stack([found, basis[:, found.shape[1]:count]])


def rating_components(ratings: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """The first ``count`` principal components of the deviations, or as many as there are users or movies.

    ``ratings`` has one row per user and movie; a missing rating deviates by 0.
    Returns the components with ``variance`` and ``variance_share``, and their
    ``loading`` on every movie, the greatest of which is positive.
    """
    spark = ratings.sparkSession
    movies = materialize(number_rows(movie_moments(ratings), ["movie_id"], "position").select(
        "movie_id", "position", "mean", "spread"), "movie-positions")
    size, total = movies.agg(F.count("*"), F.sum("spread")).first()
    if not size:
        return (spark.createDataFrame([], "component int, variance double, variance_share double"),
                spark.createDataFrame([], "component int, movie_id long, loading double"))
    rows = user_rows(ratings, movies.select("movie_id", "position", "mean"), size).persist()
    users = rows.count()
    count = min(count, size, users)
    spreads, axes = np.zeros(count), np.zeros((size, 0))
    if total > 0:
        solved = RowMatrix(rows, users, size).computeSVD(count, rCond=NO_SPREAD)
        axes = solved.V.toArray()
        spreads[:axes.shape[1]] = solved.s.toArray()
    rows.unpersist()
    axes = _orthonormal(axes, count)
    axes = axes * np.where(axes[np.abs(axes).argmax(0), np.arange(count)] < 0, -1, 1)
    variances = spreads ** 2 / users
    components = spark.createDataFrame(
        [(k + 1, float(v), float(v * users / total) if total > 0 else None) for k, v in enumerate(variances)],
        "component int, variance double, variance_share double")
    table = spark.createDataFrame([(i + 1, row) for i, row in enumerate(axes.tolist())],
                                  "position long, loadings array<double>")
    loadings = movies.join(table, "position").select("movie_id", F.posexplode("loadings").alias("at", "loading"))
    return components, loadings.select((F.col("at") + 1).alias("component"), "movie_id", "loading")
