"""Derived rating features: calendar year, release year and genre pieces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

#: Default release-year pattern: the first four consecutive ASCII digits.
RELEASE_YEAR_PATTERN = "[0-9]{4}"

#: Separator of the genres of one movie.
GENRE_SEPARATOR = r"\|"


def utc_year(epoch_seconds: Column) -> Column:
    """UTC calendar year of an epoch-seconds value, whatever the session zone."""
    days = F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.year(F.date_from_unix_date(days))


def utc_day(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def release_year(title: Column, pattern: str = RELEASE_YEAR_PATTERN) -> Column:
    """The first match of ``pattern`` anywhere in the title, as INT; else null.

    A number inside the name wins over the bracketed year ('Unit 30000 (1990)'
    gives 3000), as in the original analysis.
    """
    return F.regexp_substr(title, F.lit(pattern)).try_cast("int")


def genre_pieces(genres: Column) -> Column:
    """Distinct '|'-separated pieces in order of first appearance; null stays null."""
    return F.array_distinct(F.split(genres, GENRE_SEPARATOR, -1))


def tidy_genres(genres: Column) -> Column:
    """Trim each genre piece, drop empty ones and re-join; '' if none remain."""
    pieces = F.transform(F.split(genres, GENRE_SEPARATOR, -1), trim_white_space)
    return F.array_join(F.filter(pieces, lambda p: p != F.lit("")), "|")


def trim_white_space(col: Column) -> Column:
    """Remove leading and trailing white space, keeping inner spaces."""
    return F.regexp_replace(col, r"\A\s+|\s+\z", "")
