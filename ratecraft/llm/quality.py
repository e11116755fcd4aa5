"""Quality rules: text statistics and perplexity bands of an n-gram language model.

The model is an interpolated modified Kneser-Ney model over four symbols,
counted by Spark over every text of a language.  A symbol is a letter, digit,
mark or gap; accented and non-Latin letters fall into 32 classes, so a language
has at most 64^4 entries and the broadcast model is bounded whatever the size
of the corpus.  Probabilities lie in one sorted array of hashed n-grams.
Documents whose perplexity leaves the band of their language are rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.blocks import (SPACED_WORD, Block, SortedTable, Words, map_texts, mix,
                                  per_row_sums, span_hashes, split_words, word_hashes)
from ratecraft.llm.ngrams import count_grams
from ratecraft.session import materialize

ORDER = 4
_BITS = 6
_GRAM_BITS = ORDER * _BITS

#: Bytes to symbols: gap 0, letters 1-26 in either case, digits 27, marks 28,
#: and for bytes that continue a character 32 classes that also fold its case.
SYMBOLS = np.zeros(256, np.uint8)
SYMBOLS[0x21:0x7F] = 28
SYMBOLS[0x30:0x3A] = 27
SYMBOLS[0x41:0x5B] = SYMBOLS[0x61:0x7B] = np.arange(1, 27)
SYMBOLS[0x80:0xC0] = 32 + (np.arange(64) & 31)

MARKS = np.zeros(256, bool)
MARKS[list(b"#*$%&|<>")] = True
_LEAD = np.arange(256) >= 0xC0
_NOT_LEAD = ~_LEAD
_NEW_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Packed four-symbol grams of a block and each row's first gram; none crosses rows."""
    solid = _NOT_LEAD[block.data]
    symbols = SYMBOLS[block.data[solid]].astype(np.uint32)
    ends = np.concatenate([[0], np.cumsum(solid)])[block.offsets]
    if len(symbols) < ORDER:
        return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
    packed = symbols[ORDER - 1:].copy()
    for back in range(1, ORDER):
        packed |= symbols[ORDER - 1 - back:len(symbols) - back] << np.uint32(_BITS * back)
    keep = np.ones(len(packed), bool)
    for back in range(1, ORDER):
        crossing = ends[1:-1] - back
        keep[crossing[(crossing >= 0) & (crossing < len(packed))]] = False
    before = np.concatenate([[0], np.cumsum(keep)])
    return packed[keep], before[np.minimum(ends, len(packed))]


def _language(lang: str):
    return F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang")


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more."""
    n1, n2, n3, n4 = (max(1, int((counts == k).sum())) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3],
                   [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per order from 1 up: sorted grams, their probabilities, and their weight as a context.

    The weight of a context is the share it passes on to the next lower order.
    Lower orders count the distinct symbols seen before a gram.
    """
    levels = [(keys, counts)]
    for order in range(ORDER - 1, 0, -1):
        levels.append(np.unique(levels[-1][0] & np.uint32((1 << (_BITS * order)) - 1),
                                return_counts=True))
    tables, lower = [], None
    for order, (gram, count) in enumerate(reversed(levels), 1):
        discount = _discounts(count)
        taken = discount[np.minimum(count, 3)]
        context, at = np.unique(gram >> np.uint32(_BITS), return_inverse=True)
        total = np.bincount(at, count)
        passed = np.bincount(at, taken) / total
        if order == 1:
            below = np.full(len(gram), 1 / (1 << _BITS))
        else:
            suffix = gram & np.uint32((1 << (_BITS * (order - 1))) - 1)
            below = lower[1][np.searchsorted(lower[0], suffix)]
            tables[-1] = (*tables[-1][:2], _spread(lower[0], context, passed))
        share = (count - taken) / total[at] + passed[at] * below
        if order == 1:
            tables.append((np.zeros(1, np.uint32), np.full(1, 1 / (1 << _BITS)), passed))
        lower = (gram, share)
        tables.append((gram, share, np.ones(len(gram))))
    return tables


def _spread(gram: np.ndarray, context: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of the grams that are contexts; a gram never seen as one passes everything on."""
    found = np.ones(len(gram))
    at = np.minimum(np.searchsorted(gram, context), len(gram) - 1)
    same = gram[at] == context
    found[at[same]] = weight[same]
    return found


class PerplexityModel:
    """Log probabilities of all languages in one sorted hash array per order."""

    def __init__(self, languages: list[str], tables: list[list[tuple]]):
        self.codes = {name: i for i, name in enumerate(languages)}
        self.levels = []
        for order in range(ORDER + 1):
            own = [t[order] for t in tables]
            keys = np.concatenate([self._keys(t[0], i) for i, t in enumerate(own)]) \
                if own else np.zeros(0, np.uint64)
            by = np.argsort(keys)
            join = lambda k: np.log(np.concatenate([t[k] for t in own]))[by].astype(np.float32) \
                if own else np.zeros(0, np.float32)
            self.levels.append((keys[by], join(1), join(2)))

    @staticmethod
    def _keys(gram: np.ndarray, code) -> np.ndarray:
        return mix(gram.astype(np.uint64) + (np.asarray(code).astype(np.uint64) + np.uint64(1)
                                             << np.uint64(_GRAM_BITS)))

    def open(self) -> None:
        self.tables = [SortedTable(keys) for keys, _, _ in self.levels]

    def log_probability(self, gram: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Natural log of each gram's last symbol given the ones before it.

        An unseen gram backs off: the weight of its context, if that was
        seen, times the probability at the next lower order.
        """
        out = np.zeros(len(gram), np.float32)
        left = np.arange(len(gram))
        for order in range(ORDER, -1, -1):
            part = gram[left] & np.uint32((1 << (_BITS * order)) - 1)
            at = self.tables[order].find(self._keys(part, code[left]))
            seen = at >= 0
            out[left[seen]] += self.levels[order][1][at[seen]]
            left, part = left[~seen], part[~seen]
            if not len(left) or not order:
                break
            at = self.tables[order - 1].find(self._keys(part >> np.uint32(_BITS), code[left]))
            known = at >= 0
            out[left[known]] += self.levels[order - 1][2][at[known]]
        return out


def fit_model(docs: DataFrame, lang: str = "lang") -> PerplexityModel:
    """Count all texts with Spark and estimate one model per language."""
    counted = count_grams(docs.select(_language(lang), "text"), grams).toArrow()
    languages = sorted(set(counted["lang"].unique().to_pylist()))
    tables = []
    for name in languages:
        own = counted.filter(pc.equal(counted["lang"], name)).sort_by("gram")
        tables.append(kneser_ney(own["gram"].to_numpy().astype(np.uint32), own["n"].to_numpy()))
    return PerplexityModel(languages, tables)


def text_statistics(block: Block) -> dict:
    """Words, their characters, marks, repeated lines and words in repeated word triples."""
    words = split_words(block.data, block.offsets, SPACED_WORD)
    hashes, row = word_hashes(block.data, words), words.rows()
    letters = np.concatenate([[0], np.cumsum(_NEW_CHARACTER[block.data])])
    triple = np.flatnonzero(row[2:] == row[:-2]) if len(row) > 2 else np.zeros(0, np.int64)
    keys = span_hashes(hashes, triple, triple + 3) + mix(row[triple].astype(np.uint64))
    repeated = triple[~_firsts(keys, alone=True)]
    inside = np.zeros(len(row), np.int64)
    for k in range(3):
        inside[repeated + k] = 1
    return {"n_words": words.counts,
            "word_chars": per_row_sums(letters[words.ends] - letters[words.starts], words.first),
            "n_symbols": per_row_sums(MARKS[block.data], block.offsets),
            "n_dup_lines": _repeated_lines(block, words.starts),
            "n_repeat_words": per_row_sums(inside, words.first)}


def _firsts(keys: np.ndarray, alone: bool = False) -> np.ndarray:
    """True for the first of equal keys, or with ``alone`` for keys that occur once."""
    order = np.argsort(keys, kind="stable")
    held = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = held[1:] != held[:-1]
    if alone and len(keys):
        new &= np.append(new[1:], True)
    out = np.empty(len(keys), bool)
    out[order] = new
    return out


def _repeated_lines(block: Block, word_starts: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    lines = split_words(block.data, block.offsets, np.arange(256) != 0x0A)
    at = np.searchsorted(word_starts, lines.starts)
    filled = np.append(word_starts, len(block.data))[at] < lines.ends
    rows = lines.rows()[filled]
    keys = word_hashes(block.data, Words(lines.starts[filled], lines.ends[filled], lines.first))
    again = ~_firsts(keys + mix(rows.astype(np.uint64)))
    return np.bincount(rows[again], minlength=len(block.offsets) - 1)


def judge_quality(docs: DataFrame, lang: str = "lang", min_words: int = 50,
                  max_repeat_percent: int = 50, band_width: float = 4.5,
                  key: str = "doc_id") -> DataFrame:
    """Text statistics, perplexity and verdict of every document.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` of them in repeated word triples.  A text with
    ``log_perplexity`` (per symbol) outside the band of its language isn't
    ``kept`` either.  The band reaches ``band_width`` interquartile ranges beyond
    the quartiles of the language's texts that pass the base rules.  Texts of
    fewer than four symbols have no perplexity.  A null language is one of its
    own, and a null text is empty.  Returns ``key``, ``lang`` and the new columns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_model(docs, lang))
    opened: list[PerplexityModel] = []

    def compute(block: Block) -> dict:
        if not opened:
            opened.append(shared.value)
            opened[0].open()
        model, out = opened[0], text_statistics(block)
        found, first = grams(block)
        codes = np.array([model.codes[x] for x in block.rows.column("lang").to_pylist()])
        size = np.diff(first)
        total = per_row_sums(model.log_probability(found, np.repeat(codes, size)), first)
        cost = -total / np.maximum(size, 1)
        return out | {"log_perplexity": pa.array(cost, pa.float64(), mask=size == 0)}

    scored = materialize(map_texts(
        docs.select(F.col(key), _language(lang), "text"), compute,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "log_perplexity double", keep=[key, "lang"]), "quality-scores").withColumn(
            "base_failed", (F.col("n_words") < min_words) |
            (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    quartiles = (scored.where("not base_failed").groupBy("lang")
                 .agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000).alias("q")))
    reach = band_width * (F.col("q")[1] - F.col("q")[0])
    bands = quartiles.select("lang", (F.col("q")[0] - reach).alias("band_low"),
                             (F.col("q")[1] + reach).alias("band_high"))
    outside = ~F.coalesce(F.col("log_perplexity").between(F.col("band_low"), F.col("band_high")),
                          F.lit(True))
    return (scored.join(F.broadcast(bands), "lang", "left")  # one row per language of the model
            .withColumn("kept", ~F.col("base_failed") & ~outside))
