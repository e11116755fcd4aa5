"""Language identification by prediction by partial matching (PPM).

Every language has a context tree over the last three bytes.  The tree codes a
byte by the longest context in which it was seen; each longer context that was
seen without it costs an escape.  Statistics are frozen after training, so the
code length of a text under a language is exact and adds up byte by byte, and
the language with the shortest code wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.blocks import Block, SortedTable, map_texts, mix
from ratecraft.llm.ngrams import count_grams

#: Bytes of context.
DEPTH = 3
#: Texts per language that training takes, about.
TEXTS_PER_LANGUAGE = 2_000
#: Bytes of evidence beyond which more text doesn't raise the score.
EVIDENCE_BYTES = 100
UNDETERMINED = "und"

#: Lower-case letters, one gap for all other ASCII, other bytes as they are.
_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[0x80:] = np.arange(0x80, 256)
_FOLD[0x41:0x5B] = _FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)


def folded(data: np.ndarray) -> np.ndarray:
    """Lower-cased bytes, with Latin-1 capitals (0xC3 0x80-0x9E) lower-cased too."""
    out = _FOLD[data]
    capital = np.flatnonzero((out[1:] - np.uint8(0x80) <= 0x1E) & (out[:-1] == 0xC3)) + 1
    out[capital] += 0x20
    return out


def byte_grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its three predecessors as one integer; rows start after a gap."""
    data = folded(block.data).astype(np.uint32)
    packed = data.copy()
    for back in range(1, DEPTH + 1):
        before = np.full(len(data), 0x20, np.uint32)
        before[back:] = data[:-back]
        for k in range(back):
            edge = block.offsets[:-1] + k
            before[edge[edge < block.offsets[1:]]] = 0x20
        packed |= before << np.uint32(8 * back)
    return packed, block.offsets


def _keys(gram: np.ndarray) -> np.ndarray:
    return mix(gram.astype(np.uint64) + np.uint64(1))


class ContextTrees:
    """Code lengths in bits of all languages, by context length."""

    def __init__(self, languages: list[str], counts: list[tuple[np.ndarray, np.ndarray]]):
        self.languages = languages
        size = len(languages)
        gram = np.unique(np.concatenate([g for g, _ in counts])) if counts else np.zeros(0, np.uint32)
        seen = np.zeros((len(gram), size))
        for k, (own, n) in enumerate(counts):
            seen[np.searchsorted(gram, own), k] = n
        levels = [(gram, seen)]
        for order in range(DEPTH - 1, -1, -1):
            shorter, at = np.unique(levels[-1][0] & np.uint32((1 << (8 * (order + 1))) - 1),
                                    return_inverse=True)
            total = np.zeros((len(shorter), size))
            np.add.at(total, at, levels[-1][1])
            levels.append((shorter, total))
        self.levels, below = [], None
        for order, (gram, seen) in enumerate(reversed(levels)):
            context, at = np.unique(gram >> np.uint32(8), return_inverse=True)
            total, distinct = np.zeros((2, len(context), size))
            np.add.at(total, at, seen)
            np.add.at(distinct, at, seen > 0)
            known = np.maximum(total + distinct, 1)
            escape = np.where(total > 0, -np.log2(np.maximum(distinct, 1) / known), 0)
            lower = 8.0 if below is None else below[1][np.searchsorted(
                below[0], gram & np.uint32((1 << (8 * order)) - 1))]
            bits = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / known[at]), escape[at] + lower)
            below = (gram, bits)
            self.levels.append(tuple(self._sorted(g, b) for g, b in ((gram, bits), (context, escape))))

    @staticmethod
    def _sorted(gram: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = _keys(gram)
        by = np.argsort(keys)
        return keys[by], bits[by].astype(np.float32)

    def open(self) -> None:
        self.tables = [[SortedTable(keys) for keys, _ in level] for level in self.levels]

    def bits(self, gram: np.ndarray) -> np.ndarray:
        """Code length of every gram's last byte under every language."""
        out = np.zeros((len(gram), len(self.languages)), np.float32)
        left = np.arange(len(gram))
        for order in range(DEPTH, -1, -1):
            (_, bits), (_, escape) = self.levels[order]
            part = gram[left] & np.uint32((1 << (8 * (order + 1))) - 1 & 0xFFFFFFFF)
            at = self.tables[order][0].find(_keys(part))
            seen = at >= 0
            out[left[seen]] += bits[at[seen]]
            left, part = left[~seen], part[~seen]
            if not len(left):
                return out
            at = self.tables[order][1].find(_keys(part >> np.uint32(8)))
            out[left[at >= 0]] += escape[at[at >= 0]]
        out[left] += 8.0
        return out


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> ContextTrees:
    """Train on rows with ``doc_id``, ``text`` and ``lang``; rows with a null ``lang`` are left out.

    About ``texts_per_language`` whole texts of each language are taken, chosen
    by a hash of their id.  Without labelled rows no language is known.
    """
    known = labelled.where("lang is not null and text is not null")
    sizes = dict(known.groupBy("lang").count().collect())
    if not sizes:
        return ContextTrees([], [])
    share = F.lit(0.0)
    for name, size in sizes.items():
        share = F.when(F.col("lang") == name, texts_per_language / size).otherwise(share)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 11) * F.lit(2.0 ** -53)
    counted = count_grams(known.where(draw < share), byte_grams).toArrow()
    languages, counts = [], []
    for name in sorted(counted["lang"].unique().to_pylist()):
        own = counted.filter(pc.equal(counted["lang"], name))
        languages.append(name)
        counts.append((own["gram"].to_numpy().view(np.uint32), own["n"].to_numpy()))
    return ContextTrees(languages, counts)


#: From this score on, the language found counts more than a document's label.
SURE_SCORE = 0.99

_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[0x41:0x5B] = _ASCII_LETTER[0x61:0x7B] = True


def identify_language(docs: DataFrame, trees: ContextTrees,
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, the language with the shortest code, and its ``score``.

    The score is the language's share of probability when at most
    ``EVIDENCE_BYTES`` bytes count at the text's average code length, so a
    long mixed text isn't certain.  Texts that are null or have no letter get
    ``und`` with score 0, as do all if no language is known; of equal code
    lengths the first language in alphabetical order wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    opened: list[ContextTrees] = []

    def compute(block: Block) -> dict:
        if not opened:
            opened.append(shared.value)
            opened[0].open()
        model, size = opened[0], np.diff(block.offsets)
        letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[block.data])])[block.offsets]
        written = np.diff(letters) > 0
        for i in np.flatnonzero(~written & (size > 0)):
            written[i] = any(map(str.isalpha, block.text(i).decode()))
        if not model.languages:
            return {"lang_pred": [UNDETERMINED] * len(size), "score": np.zeros(len(size))}
        sums = np.zeros((len(block.data) + 1, len(model.languages)))
        np.cumsum(model.bits(byte_grams(block)[0]), axis=0, dtype=np.float64, out=sums[1:])
        bits = np.diff(sums[block.offsets], axis=0)
        best = bits.argmin(1)
        excess = (bits - bits.min(1, keepdims=True)) * np.minimum(
            1, EVIDENCE_BYTES / np.maximum(size, 1))[:, None]
        score = 1 / np.exp2(-excess).sum(1)
        names = np.array([*model.languages, UNDETERMINED], object)
        return {"lang_pred": pa.array(names[np.where(written, best, -1)], pa.string()),
                "score": np.where(written, score, 0.0)}

    return map_texts(docs, compute, "lang_pred string, score double", keep)


def drop_unidentified(docs: DataFrame, trees: ContextTrees, min_score: float = 0.0) -> DataFrame:
    """Documents in a known language with a score of ``min_score`` or more, with their own columns.

    ``lang``, if there is one, then names the language found: where it was null, and where the text
    tells surely (a score of ``SURE_SCORE``) that it was wrong.  Texts that are null or have no letter go, and so do all if no language is known.
    """
    names = {c: f"__kept_{i}" for i, c in enumerate(docs.columns)}
    plain = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()), F.col("text"))
    found = identify_language(plain, trees, list(names.values()))
    own = {c: F.col(n) for c, n in names.items()}
    if "lang" in own:
        own["lang"] = F.coalesce(F.when(F.col("score") >= SURE_SCORE, F.col("lang_pred")), own["lang"], "lang_pred")
    return (found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score))
            .select(*(value.alias(c) for c, value in own.items())))
