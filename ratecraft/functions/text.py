"""Column expressions that turn raw ``::``-delimited text lines into typed values.

Everything here is a JVM-side ``Column`` expression, so parsing stays inside
whole-stage code generation and runs wherever the lines already are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Field separator of the rating and catalogue text formats.
DELIMITER = "::"

_LEADING_BOM = r"\A\x{FEFF}"
_TRAILING_CR = r"\r\z"
_EDGE_SPACES_TABS = r"\A[ \t]+|[ \t]+\z"
_EDGE_SPACES = r"\A +| +\z"
_DIGITS = r"\A[0-9]+\z"
_PLAIN_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"
_ONLY_WHITE_SPACE = r"\A\s*\z"
_NO_RATING_TEXT = r"\A\x{FEFF}?[ \t]*\r?\z"
_RATING_LINE = (r"\A\x{FEFF}?[ \t]*[0-9]+ *:: *[0-9]+ *:: *[0-9]+(?:\.[0-9]+)? *:: *[0-9]+"
                r"[ \t]*\r?\z")
#: Characters that a well-formed rating line may hold around its values.
_PADDING = "\ufeff \t\r"


def strip_line_marks(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, _LEADING_BOM, ""), _TRAILING_CR, "")


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing ASCII spaces only (tabs are kept)."""
    return F.regexp_replace(col, _EDGE_SPACES, "")


def trim_spaces_tabs(col: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(col, _EDGE_SPACES_TABS, "")


def is_blank(col: Column) -> Column:
    """True for an empty string or one made only of white space."""
    return col.rlike(_ONLY_WHITE_SPACE)


def parse_long(text: Column) -> Column:
    """Digits to BIGINT; null when not all digits or beyond 64 bits."""
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def split_fixed(col: Column, pattern: str, n: int) -> list[Column]:
    """Split into exactly ``n`` pieces; the last keeps the remainder, missing ones are ''."""
    parts = F.split(col, pattern, n)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)]


def _malformed_reason(line: Column) -> Column:
    """The first rule that a rating line outside the expected pattern fails."""
    fields = F.split(trim_spaces_tabs(strip_line_marks(line)), DELIMITER, -1)
    user_id, movie_id, rating, ts = (trim_spaces(F.get(fields, i)) for i in range(4))
    return (F.when(F.size(fields) != 4, F.lit("field_count"))
            .when(~user_id.rlike(_DIGITS), F.lit("bad_user_id"))
            .when(~movie_id.rlike(_DIGITS), F.lit("bad_movie_id"))
            .when(~rating.rlike(_PLAIN_DECIMAL), F.lit("bad_rating"))
            .when(~ts.rlike(_DIGITS), F.lit("bad_ts")))


def rating_line_fields(line: Column) -> dict[str, Column]:
    """Parse one raw rating line ``user::movie::rating::ts``.

    Returns a blank flag, the four typed values and ``reason``: null for a
    well-formed line, otherwise why it is malformed.  A line is cleaned by
    dropping one leading byte-order mark and one trailing CR and trimming
    spaces and tabs; it is well formed when it has exactly four ``::`` fields
    which, trimmed of spaces, are digits that fit 64 bits (user, movie, ts) and
    a plain decimal number (rating).  The values mean nothing on other lines.

    One pattern accepts well-formed lines, and their values are cut out
    without further patterns; only lines that it rejects are taken apart
    rule by rule.
    """
    plain = F.translate(line, _PADDING, "")
    user_id, movie_id, rating, ts = (
        F.split_part(plain, F.lit(DELIMITER), F.lit(i + 1)).try_cast(kind)
        for i, kind in enumerate(["bigint", "bigint", "double", "bigint"]))
    return {
        "blank": line.rlike(_NO_RATING_TEXT),
        "user_id": user_id,
        "movie_id": movie_id,
        "rating": rating,
        "ts": ts,
        "reason": F.when(~line.rlike(_RATING_LINE), _malformed_reason(line)).when(
            user_id.isNull() | movie_id.isNull() | ts.isNull(), F.lit("beyond_64_bits")),
    }


def movie_line_fields(line: Column) -> dict[str, Column]:
    """Parse one raw catalogue line ``movie::title::genres``.

    One byte-order mark and one trailing CR are dropped; lines then empty or
    white space are blank.  The line is cut at its first two ``::``; the last
    piece keeps any further ``::`` and missing pieces are ''.  The id, trimmed
    of spaces, must be digits within 64 bits; title and genres stay as written.
    """
    text = strip_line_marks(line)
    id_text, title, genres = split_fixed(text, DELIMITER, 3)
    movie_id = parse_long(trim_spaces(id_text))
    return {
        "blank": is_blank(text),
        "movie_id": movie_id,
        "title": title,
        "genres": genres,
        "reason": F.when(movie_id.isNull(), F.lit("bad_movie_id")),
    }
