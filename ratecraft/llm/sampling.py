"""Bounded samples of rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """About ``size`` rows, or all if there are fewer, chosen by a hash of their key."""
    total = rows.select(key).count()
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 11) * F.lit(2.0 ** -53)
    return rows.where(draw < size / max(total, 1))
