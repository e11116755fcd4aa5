"""Short digests of texts whose difference tells how alike the texts are.

A text is read as spaced byte triplets, each hashed into one of ``BUCKETS``.
The digest holds, in two bits per bucket, the quarter of the buckets that its
count ranks in, and the length of the text in one byte.  It doesn't depend on
the length of a text, and moves with the share of it that changes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.blocks import Block, map_texts, mix

BUCKETS = 512
#: Distance between the bytes of a triplet: it spans a word's end more often than not.
STEP = 3
#: Mean difference between two ranks from 0 to 3 that have nothing to do with each other.
UNRELATED = 1.25
#: Steps of the length code for a text of twice the bytes, and the most that lengths add to a difference.
LENGTH_STEPS, LENGTH_LIMIT = 8, 32
_SCALES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _bucket_counts(block: Block) -> np.ndarray:
    """Triplets of each text per bucket, one from every byte; beyond the end of a text lie zeros."""
    rows = len(block.offsets) - 1
    row = np.repeat(np.arange(rows), np.diff(block.offsets))
    values = np.arange(256, dtype=np.uint64)[:, None] * _SCALES
    hashed = values[block.data, 0]
    for k in (1, 2):
        at = np.flatnonzero(row[k * STEP:] == row[:-k * STEP])
        hashed[at] += values[block.data[at + k * STEP], k]
    cell = row * BUCKETS + (mix(hashed) % np.uint64(BUCKETS)).astype(np.int64)
    return np.bincount(cell, minlength=rows * BUCKETS).reshape(rows, BUCKETS)


def _digests(block: Block) -> list[str]:
    counts = _bucket_counts(block)
    quarters = [BUCKETS * k // 4 - 1 for k in (1, 2, 3)]
    limits = np.partition(counts, quarters, axis=1)[:, quarters]
    ranks = sum((counts > limits[:, k:k + 1]).astype(np.uint8) for k in range(3))
    packed = ranks[:, 0::4] | ranks[:, 1::4] << 2 | ranks[:, 2::4] << 4 | ranks[:, 3::4] << 6
    length = np.minimum(np.rint(LENGTH_STEPS * np.log2(np.diff(block.offsets) + 1)), 255).astype(np.uint8)
    return [row.tobytes().hex() for row in np.column_stack([length, packed])]


def fingerprint_texts(docs: DataFrame, column: str = "text", name: str = "fingerprint") -> DataFrame:
    """All columns and ``name``, the digest of the whole text in ``column``.

    Equal texts have equal digests; a null text counts as empty.  A column
    that already has the new name is replaced.
    """
    return map_texts(docs, lambda block: {name: _digests(block)}, f"`{name}` string", column=column)


def _ranks(digests: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Length codes and bucket ranks of digests."""
    data = np.frombuffer(bytes.fromhex("".join(digests)), np.uint8).reshape(len(digests), 1 + BUCKETS // 4)
    ranks = np.stack([data[:, 1:] >> k & 3 for k in (0, 2, 4, 6)], 2)
    return data[:, 0].astype(np.int64), ranks.reshape(len(digests), BUCKETS).astype(np.int64)


def likeness_of(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike the texts of two digests are, see ``likeness``."""
    known = a.notna() & b.notna()
    result = pd.Series(np.nan, a.index)
    if known.any():
        (length, ranks), (other_length, other) = _ranks(a[known]), _ranks(b[known])
        apart = np.abs(ranks - other).sum(1) + np.minimum(np.abs(length - other_length), LENGTH_LIMIT)
        bound = np.clip((ranks + other).sum(1), 1, UNRELATED * BUCKETS)
        result[known] = 1 - np.minimum(apart / bound, 1)
    return result


def likeness(a: str, b: str) -> Column:
    """Likeness of two digest columns, from 0 (as far apart as unrelated texts, or more) to 1 (equal).

    The difference adds up the ranks between the two counts of every bucket,
    and the lengths within a limit.  Null if a digest is null.
    """
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return likeness_of(a, b)

    return F.pandas_udf(compare, "double")(F.col(a), F.col(b))
