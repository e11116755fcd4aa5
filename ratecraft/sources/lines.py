"""Typed rows from raw rating and catalogue text lines.

The input is any DataFrame with a ``line`` column plus identifying columns
(``source, line_no`` for the text tables, ``path, member, line_no`` for
unpacked archives).  Parsing is a projection of JVM-side expressions; blank
lines are skipped and malformed non-blank lines go to a quarantine with a
reason, so every input line is accounted for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.text import movie_line_fields, rating_line_fields

RATING_VALUES = ["user_id", "movie_id", "rating", "ts"]
MOVIE_VALUES = ["movie_id", "title", "genres"]


def _parsed_ratings(lines: DataFrame) -> DataFrame:
    fields = rating_line_fields(F.col("line"))
    return lines.withColumns({f"_{k}": v for k, v in fields.items()})


def parse_rating_lines(lines: DataFrame, ids: Sequence[str]) -> DataFrame:
    """One typed row per well-formed rating line: ``ids`` plus the four values."""
    good = _parsed_ratings(lines).where(F.col("_reason").isNull())
    return good.select(*ids, *[F.col(f"_{c}").alias(c) for c in RATING_VALUES])


def malformed_rating_lines(lines: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Non-blank rating lines that are not well formed, with ``line`` and ``reason``."""
    parsed = _parsed_ratings(lines)
    bad = parsed.where(~F.col("_blank") & F.col("_reason").isNotNull())
    return bad.select(*ids, "line", F.col("_reason").alias("reason"))


def rating_line_outcomes(lines: DataFrame, ids: Sequence[str]) -> DataFrame:
    """``ids`` plus ``outcome``: 'good', 'bad' or 'blank' for every line."""
    parsed = _parsed_ratings(lines)
    outcome = (F.when(F.col("_blank"), F.lit("blank"))
               .when(F.col("_reason").isNull(), F.lit("good")).otherwise(F.lit("bad")))
    return parsed.select(*ids, outcome.alias("outcome"))


def _parsed_movies(lines: DataFrame) -> DataFrame:
    fields = movie_line_fields(F.col("line"))
    return lines.withColumns({f"_{k}": v for k, v in fields.items()})


def parse_movie_lines(lines: DataFrame, ids: Sequence[str]) -> DataFrame:
    """One catalogue row per usable catalogue line: ``ids``, movie_id, title, genres."""
    parsed = _parsed_movies(lines)
    good = parsed.where(~F.col("_blank") & F.col("_reason").isNull())
    return good.select(*ids, *[F.col(f"_{c}").alias(c) for c in MOVIE_VALUES])


def malformed_movie_lines(lines: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Non-blank catalogue lines without a usable movie id, with ``line`` and ``reason``."""
    parsed = _parsed_movies(lines)
    bad = parsed.where(~F.col("_blank") & F.col("_reason").isNotNull())
    return bad.select(*ids, "line", F.col("_reason").alias("reason"))
