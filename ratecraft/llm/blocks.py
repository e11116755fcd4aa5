"""Whole texts of Arrow batches as flat byte arrays, split into hashed words.

Executor-side code of this package works on blocks: consecutive rows of an
Arrow batch whose texts lie one after another in one ``uint8`` array.  A block
closes once it holds ``BLOCK_BYTES``, so memory is bounded by that figure or
by the longest single text, and every step below is one pass over the array
rather than one Python call per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_table(pattern_bytes: Iterable[int]) -> np.ndarray:
    """Boolean table over the 256 byte values, true for the given ones."""
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return table


#: Bytes of words that end at ASCII white space.
SPACED_WORD = ~byte_table([0x20, *range(0x09, 0x0E)])
#: Lower-cases A-Z and leaves every other byte alone.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[0x41:0x5B] += 0x20


@dataclass
class Block:
    """Some rows of a batch; row ``i`` owns ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


@dataclass
class Words:
    """Words of a block: byte bounds, and the index of each row's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of whole texts; a null text is empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())
        texts = texts.fill_null("") if texts.null_count else texts
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
            if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = int(np.searchsorted(bounds, bounds[at] + block_bytes, "right")) - 1
            to = min(max(to, at + 1), len(texts))
            yield Block(batch.slice(at, to - at), data[bounds[at]:bounds[to]],
                        bounds[at:to + 1] - bounds[at])
            at = to


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Maximal runs of word bytes; no word crosses from one row into the next."""
    inside = is_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(31))
    values *= np.uint64(0x7FB5D329728EA185)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x81DADEF4BC2DD44D)
    values ^= values >> np.uint64(33)
    return values


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each run ``values[start:end]``, equal for equal runs.

    One running sum of ``value * base^position`` serves every run, however
    many overlap; the inverse power removes the dependence on the position.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _powers_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    found = (sums[ends] - sums[starts]) * inverse[starts]
    return mix(found + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """64-bit hash of every word of a block."""
    return span_hashes(_BYTE_VALUES[data], words.starts, words.ends)


class SortedTable:
    """Sorted array of distinct well-mixed 64-bit keys with vectorised lookup.

    The leading bits of a key index its neighbourhood in the array, so a
    lookup takes a step or two whatever the number of keys.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys.astype(np.uint64), np.uint64(_MASK))
        self.shift = np.uint64(64 - max(4, int(len(keys)).bit_length() + 1))
        edges = np.arange((1 << (64 - int(self.shift))), dtype=np.uint64) << self.shift
        self.near = np.searchsorted(self.keys[:-1], edges).astype(np.int32)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Index of each wanted key, or -1 where it is not in the table."""
        at = self.near[wanted >> self.shift]
        behind = np.flatnonzero(self.keys[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < wanted[behind]]
        last = len(self.keys) - 1
        return np.where((self.keys[at] == wanted) & (at < last), at, -1)


def per_row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[i]:first[i + 1]]`` for every row ``i``."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def whole_groups(batches: Iterable[pa.RecordBatch], column: str, rows: int = 1) -> Iterator[pa.Table]:
    """Join sorted batches into tables of whole groups, of at least ``rows`` rows but for the last."""
    held: list[pa.Table] = []
    for batch in batches:
        if batch.num_rows:
            held.append(pa.Table.from_batches([batch]))
        if sum(t.num_rows for t in held) < rows or not held:
            continue
        table = pa.concat_tables(held)
        key = table[column].combine_chunks()
        starts = np.flatnonzero(np.append(True, pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)))
        at = 0
        for start in starts[1:]:
            if start - at >= rows:
                yield table.slice(at, start - at)
                at = int(start)
        held = [table.slice(at)]
    if held:
        yield pa.concat_tables(held)


def map_texts(docs: DataFrame, compute: Callable[[Block], dict], fields: str,
              keep: list[str] | None = None, column: str = "text",
              block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Append ``fields`` computed from whole texts, block by block.

    ``compute`` gets a block and returns one array or list per new field.
    ``keep`` names the input columns to pass through (all by default); a kept
    column with the name of a new field is replaced by it.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    source = docs.select(*(F.col(f"`{c}`") for c in kept),
                         F.col(f"`{column}`").cast("string").alias("__text"))
    schema = StructType(source.schema.fields[:-1] + new.fields)
    types = [to_arrow_type(f.dataType) for f in new]

    def run(batches):
        for block in text_blocks(batches, "__text", block_bytes):
            found = compute(block)
            columns = [block.rows.column(i) for i in range(len(kept))]
            columns += [_arrow(found[f.name], t) for f, t in zip(new, types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)


def _arrow(values, kind: pa.DataType) -> pa.Array:
    found = values if isinstance(values, pa.Array) else pa.array(values, from_pandas=False)
    return found if found.type == kind else found.cast(kind)
