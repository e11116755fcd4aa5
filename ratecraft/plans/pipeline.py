"""The modelling tables of one data folder, built once per pipeline object.

Stages, each a DataFrame derived from the previous one::

    movie_ratings -> current ratings (valid, latest per user and movie)
    movies        -> clean catalogue (one row per movie)
    current + catalogue -> enriched -> hold-out flags (10%)
        -> development / validation (cold hold-out rows returned)
        -> genre-level features of both sides
        -> inner hold-out flags (20%) -> train / test (cold test rows dropped)

Tables that later stages read more than once are written as parquet to shared
storage, which cuts their lineage, lets later stages read only the columns they
need, and gives adaptive execution measured sizes.  Those of a data folder are
kept in a ``StageStore``, so that all reports over it share one split, and a job
that was stopped goes on after the last finished stage.  Tables read once stay
lazy views over the written ones.  So do those that follow from a written table
without a shuffle, such as hold-out flags and the rows per genre: a written copy
would be far larger than its source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import cleaning, relational, split
from ratecraft.session import materialize, read_table, table_path
from ratecraft.stages import StageStore

OUTER_FRACTION = 0.1
INNER_FRACTION = 0.2
SPLIT_SEED = "1"
PAIR_IDS = ["user_id", "movie_id"]
GENRE_IDS = ["user_id", "movie_id", "genre"]
COVERAGE_KEYS = ["movie_id", "user_id"]
#: What the stored stages depend on beside their input; raise the version when their meaning changes.
STAGE_SETTINGS = {"version": 3, "outer": OUTER_FRACTION, "inner": INNER_FRACTION, "seed": SPLIT_SEED}


class RatingPipeline:
    """Lazily built, materialised stages over the tables of ``data_dir``.

    ``ratings`` and ``movies`` may be given to run the same stages on other
    inputs (for example ratings unpacked from export archives).
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 ratings: DataFrame | None = None, movies: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._ratings = ratings
        self._movies = movies

    @classmethod
    def from_tables(cls, spark: SparkSession, current: DataFrame,
                    catalogue: DataFrame) -> "RatingPipeline":
        """Start from already curated current ratings and a one-row-per-movie catalogue."""
        pipe = cls(spark)
        pipe.__dict__["dealt"] = current.withColumn("movie_part", cleaning.movie_part())
        pipe.__dict__["catalogue"] = catalogue
        return pipe

    # -- written stages -------------------------------------------------------
    @cached_property
    def _store(self) -> StageStore | None:
        if self.data_dir is None or self._ratings is not None or self._movies is not None:
            return None
        paths = [table_path(self.data_dir, name) for name in ("movie_ratings", "movies")]
        return StageStore(self.spark, paths, STAGE_SETTINGS)

    def keep(self, stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The written table of a stage: kept for later runs over a data folder, else for this one."""
        return materialize(build(), stage) if self._store is None else self._store.table(stage, build)

    def _flagged(self, stage: str, rows: DataFrame, fraction: float, ids: Sequence[str]) -> DataFrame:
        """Rows over a written table with the stratified hold-out flag (lazy)."""
        hashed = split.with_split_hash(rows, ids, SPLIT_SEED)
        limits = self.keep(f"{stage}-limits", lambda: split.holdout_limits(hashed, "rating", fraction))
        return split.mark_holdout(hashed, "rating", limits)

    # -- inputs ---------------------------------------------------------------
    @cached_property
    def ratings(self) -> DataFrame:
        """Typed rating rows as delivered."""
        if self._ratings is not None:
            return self._ratings
        return read_table(self.spark, self.data_dir, "movie_ratings")

    @cached_property
    def movies(self) -> DataFrame:
        """Catalogue rows as listed."""
        if self._movies is not None:
            return self._movies
        return read_table(self.spark, self.data_dir, "movies")

    # -- curation -------------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        """Distinct valid rating rows (lazy)."""
        return cleaning.clean_ratings(self.ratings)

    @cached_property
    def dealt(self) -> DataFrame:
        """Current ratings, dealt by movie and part of its users."""
        return cleaning.dealt_ratings(self.ratings)

    @cached_property
    def current(self) -> DataFrame:
        """One current rating per (user, movie) with its version count."""
        return self.dealt.drop("movie_part")

    @cached_property
    def catalogue(self) -> DataFrame:
        """One catalogue row per movie."""
        return cleaning.clean_catalogue(self.movies)

    @cached_property
    def enriched(self) -> DataFrame:
        """Current ratings with title and genres (lazy), in order of movies within each part.

        Current ratings are dealt by movie already, so a written copy holds each title a few times, not once per rating.
        """
        return relational.enrich_dealt_ratings(self.dealt, self.catalogue)

    # -- outer split ----------------------------------------------------------
    @cached_property
    def holdout(self) -> DataFrame:
        """Enriched ratings flagged with the 10% stratified hold-out (over a written table)."""
        return self._flagged("enriched", self.keep("enriched", lambda: self.enriched), OUTER_FRACTION, PAIR_IDS)

    @cached_property
    def outer(self) -> DataFrame:
        """Every enriched rating with side 'development' or 'validation' (written)."""
        return self.keep("outer-split", lambda: split.split_return_cold(
            self.holdout, COVERAGE_KEYS, kept="validation", rest="development"))

    @cached_property
    def development(self) -> DataFrame:
        """Development ratings, one row per rating."""
        return self.outer.where(F.col("side") == "development").drop("side")

    @cached_property
    def validation(self) -> DataFrame:
        """Validation ratings, one row per rating."""
        return self.outer.where(F.col("side") == "validation").drop("side")

    @cached_property
    def development_features(self) -> DataFrame:
        """Development rows with features, one per rating and genre (lazy)."""
        return relational.rating_features(self.development)

    @cached_property
    def validation_features(self) -> DataFrame:
        """Validation rows with features, one per rating and genre (lazy)."""
        return relational.rating_features(self.validation)

    # -- inner split ----------------------------------------------------------
    @cached_property
    def inner_flagged(self) -> DataFrame:
        """Genre-level development rows with the 20% hold-out flag (lazy)."""
        return self._flagged("development-features", self.development_features, INNER_FRACTION, GENRE_IDS)

    @cached_property
    def train(self) -> DataFrame:
        """Genre-level training rows: a filter over the inner flags.

        The fit reads its training rows once, so a copy would cost a write
        and save nothing.
        """
        return self.inner_flagged.where(~F.col("is_holdout")).drop("is_holdout")

    @cached_property
    def test(self) -> DataFrame:
        """Genre-level test rows: hold-out rows whose movie and user occur in train."""
        def covered() -> DataFrame:
            tested = split.holdout_split(self.inner_flagged, COVERAGE_KEYS)
            return tested.where("known_movie_id AND known_user_id").select(self.train.columns)

        return self.keep("test", covered)

    @cached_property
    def inner(self) -> DataFrame:
        """Genre-level development rows with side 'train' or 'test'."""
        return (self.train.withColumn("side", F.lit("train"))
                .unionByName(self.test.withColumn("side", F.lit("test"))))

    @cached_property
    def development_model_rows(self) -> DataFrame:
        """Genre-level development rows for the final fit.

        Left lazy: the fit reads them once (one grouping-sets pass), so the
        genre explode runs once over the materialised outer split.
        """
        return self.development_features

    @cached_property
    def validation_model_rows(self) -> DataFrame:
        """Genre-level validation rows for the final score, read once (lazy)."""
        return self.validation_features
