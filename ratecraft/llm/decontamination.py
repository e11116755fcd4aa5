"""Find benchmark passages in documents with a Wu-Manber search over words.

Patterns are windows of consecutive benchmark words.  Patterns of one length
are searched together: a table from two-word blocks to safe shifts moves the
search over positions where no pattern can end, a zero shift leads to the
patterns that end in that block, found by their hash, and only a direct
comparison of the words counts as an occurrence.  Many positions of a block of
texts advance at once, each over its own stretch of words.

The tables are flat arrays made once on Spark's driver and sent to all tasks,
which only read them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.blocks import (ASCII_LOWER, Block, Words, byte_table, map_texts, mix,
                                  per_row_sums, span_hashes, split_words, word_hashes)
from ratecraft.session import materialize

#: Letters and digits of ASCII and every character beyond it.
PLAIN_WORD = ~byte_table([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Benchmark text that one search table may hold; a larger benchmark takes several passes.
PART_BYTES = 16 << 20
#: Stretches of words that are searched side by side.
LANES = 2048

_TABLE_BITS = 20


def _plain_words(block: Block) -> tuple[np.ndarray, Words]:
    data = ASCII_LOWER[block.data]
    return data, split_words(data, block.offsets, PLAIN_WORD)


def _word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A code per word from its length and first eight bytes; ``data`` has eight spare bytes."""
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)[starts].copy().view(np.uint64)[:, 0]
    length = (ends - starts).astype(np.uint64)
    unused = np.uint64(8) * (np.uint64(8) - np.minimum(length, np.uint64(8)))
    return mix((eight << unused) + length)


class WordSearch:
    """Search tables for the benchmark windows of ``size`` words that start at words ``first``."""

    def __init__(self, size: int, data: np.ndarray, words: Words, first: np.ndarray):
        self.size, self.width = size, min(2, size)
        codes = _word_codes(data, words.starts, words.ends)
        self.shifts = np.full(1 << _TABLE_BITS, size - self.width + 1, np.uint8 if size < 256 else np.int64)
        for distance in range(size - self.width, -1, -1):  # the least distance is written last
            self.shifts[self._slots(codes, first + size - 1 - distance)] = distance
        hashes = span_hashes(word_hashes(data, words), first, first + size)
        by = np.argsort(hashes, kind="stable")
        self.keys, self.begins = np.unique(hashes[by], return_index=True)
        self.begins = np.append(self.begins, len(by))
        self.first, self.items = first[by], words.rows()[first[by]]

    def _slots(self, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Table slots of the word blocks that end at the given words."""
        code = codes[at] if self.width == 1 else mix(codes[at] + (codes[at - 1] << np.uint64(1)))
        return (code >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def ends(self, codes: np.ndarray) -> np.ndarray:
        """Words at which a pattern may end."""
        total = len(codes)
        stretch = -(-total // LANES)
        at = np.arange(self.size - 1, total, max(1, stretch))
        stop = np.minimum(at + stretch, total)
        found = [np.zeros(0, np.int64)]
        while len(at):
            shift = self.shifts[self._slots(codes, at)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        return np.concatenate(found)


class BenchmarkSearch:
    """The searches of a part of the benchmark: one for each length of its patterns.

    Patterns have ``window`` words, or all words of a shorter item.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.names = [name for name, _ in items]
        bodies = [(text or "").encode() for _, text in items]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in bodies])]).astype(np.int64)
        self.data = ASCII_LOWER[np.frombuffer(b"".join(bodies) + bytes(8), np.uint8)]
        self.words = split_words(self.data, offsets, PLAIN_WORD)
        sizes = np.minimum(self.words.counts, window)[self.words.rows()]
        at = np.arange(len(sizes))
        whole = at + sizes <= self.words.first[1:][self.words.rows()]
        self.searches = [WordSearch(int(k), self.data, self.words, at[whole & (sizes == k)])
                         for k in np.unique(sizes)]

    def occurrences(self, data: np.ndarray, words: Words) -> Iterator[tuple[int, int, set[int]]]:
        """First word, length and items of every occurrence; ``data`` has eight spare bytes."""
        codes, row = _word_codes(data, words.starts, words.ends), words.rows()
        hashes = word_hashes(data, words)
        for search in self.searches:
            first = search.ends(codes) - search.size + 1
            first = first[row[first] == row[first + search.size - 1]]
            found = span_hashes(hashes, first, first + search.size)
            near = np.minimum(np.searchsorted(search.keys, found), len(search.keys) - 1)
            for start, k in zip(first[search.keys[near] == found].tolist(),
                                near[search.keys[near] == found].tolist()):
                text = _joined(data, words, start, search.size)
                same = slice(search.begins[k], search.begins[k + 1])
                if text == _joined(self.data, self.words, search.first[same.start], search.size):
                    yield start, search.size, set(search.items[same].tolist())


def _joined(data: np.ndarray, words: Words, first: int, size: int) -> bytes:
    return b" ".join(data[a:b].tobytes() for a, b in zip(words.starts[first:first + size],
                                                         words.ends[first:first + size]))


def _parts(benchmark: DataFrame, item: str, text: str, part_bytes: int):
    """The benchmark in lists of rows of at most ``part_bytes`` of text, or of one row."""
    part, held = [], 0
    for row in benchmark.select(F.col(item).cast("string"), text).distinct().toLocalIterator():
        size = len(row[1] or "") * 4
        if part and held + size > part_bytes:
            yield part
            part, held = [], 0
        part.append((row[0], row[1]))
        held += size
    yield part


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                   keep: list[str] | None = None, item: str = "item_id", text: str = "text",
                   part_bytes: int = PART_BYTES) -> DataFrame:
    """Mark the words of each document that lie inside a benchmark passage.

    Adds ``n_words``; ``hit_spans``, the merged ranges of hit words as an array
    of ``[start, end)`` pairs; ``n_hit``, the words in them; and ``items``, the
    distinct ids (as strings, sorted) of items with an occurring window.  Items
    without words have no window; an item with a null id marks words but isn't
    listed.  Documents without words get zeros and empty arrays.  ``keep``
    names the document columns to pass through (all by default).

    The benchmark is read in parts of bounded size.  One part is the common
    case and takes one pass without a shuffle; further parts add their hits to
    those already found.
    """
    kept = [c for c in (docs.columns if keep is None else keep)
            if c.lower() not in ("n_words", "hit_spans", "n_hit", "items")]
    spark, found = docs.sparkSession, None
    for part in _parts(benchmark, item, text, part_bytes):
        if found is None:
            source = docs.select(*kept, F.col("text").alias("__body"),
                                 F.array().cast("array<array<int>>").alias("__spans"),
                                 F.array().cast("array<string>").alias("__items"))
        else:
            source = materialize(found, "benchmark-hits").select(
                *kept, "__body", F.col("hit_spans").alias("__spans"), F.col("items").alias("__items"))
        found = _search_pass(source, spark.sparkContext.broadcast(BenchmarkSearch(part, window)))
    return found.drop("__body", "__spans", "__items")


def _search_pass(source: DataFrame, shared: Broadcast) -> DataFrame:
    def compute(block: Block) -> dict:
        names = shared.value.names
        data, words = _plain_words(block)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        row_of, counts = words.rows(), words.counts
        edge = np.zeros(len(words.starts) + 1, np.int64)
        items = [set(x) for x in block.rows.column("__items").to_pylist()]
        for row, spans in enumerate(block.rows.column("__spans").to_pylist()):
            for a, b in spans:
                edge[words.first[row] + a] += 1
                edge[words.first[row] + b] -= 1
        for first, size, owners in shared.value.occurrences(padded, words):
            edge[first] += 1
            edge[first + size] -= 1
            items[row_of[first]].update(names[k] for k in owners if names[k] is not None)
        hit = np.cumsum(edge[:-1]) > 0
        n_hit = per_row_sums(hit.astype(np.int64), words.first)
        return {"n_words": counts, "n_hit": n_hit, "items": [sorted(x) for x in items],
                "hit_spans": [_runs(hit[words.first[i]:words.first[i + 1]]) if n else []
                              for i, n in enumerate(n_hit)]}

    return map_texts(source, compute, "n_words long, n_hit long, hit_spans array<array<int>>, "
                     "items array<string>", column="__body")


def _runs(flags: np.ndarray) -> list[list[int]]:
    """``[start, end)`` of every run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges.reshape(-1, 2).tolist()


def items_digest(items: list[str]) -> str:
    """SHA-256 of item ids joined by commas."""
    return hashlib.sha256(",".join(items).encode()).hexdigest()


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Documents without any benchmark passage, with their own columns; those with a null text stay."""
    names = {c: f"__kept_{i}" for i, c in enumerate(docs.columns)}
    plain = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()),
                        F.col("text"))
    clean = benchmark_hits(plain, benchmark, window, keep=list(names.values())).where("n_hit = 0")
    return clean.select(*(F.col(n).alias(c) for c, n in names.items()))
