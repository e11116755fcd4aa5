"""Remove passages that an earlier document already holds, found by phrase automata.

A passage is any window of consecutive words.  Every window names one of its
phrases, the one with the smallest hash, so equal windows name equal phrases.
Spark confirms which named phrases recur in several documents.  Automata
compiled from the confirmed phrases of a block of documents then stream
through the words of that block and locate every occurrence; only windows that
name a located phrase are compared, each by the hash of all its words, with
the windows of all other documents.  A passage that many documents share is
settled inside each block first, so it meets once per block and not once per
document.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.blocks import (SPACED_WORD, Block, map_texts, mix, per_row_sums, span_hashes,
                                  split_words, text_blocks, word_hashes)
from ratecraft.session import materialize

WINDOW = 50
#: Words of a phrase.
PHRASE = 5
#: Phrases whose documents are dealt over several places, and the number of places.
FREQUENT, SPREAD = 1000, 64

_PLACE_BITS = np.uint64(28)
_PLACE = np.uint64((1 << 28) - 1)


def _named_phrases(hashes: np.ndarray, row: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows, and the first word of the phrase that each names.

    Of equal phrases in a window the first is named.
    """
    starts = np.arange(max(0, len(hashes) - window + 1))
    starts = starts[row[starts] == row[starts + window - 1]]
    if not len(starts):
        return starts, starts
    at = np.arange(len(hashes) - PHRASE + 1)
    least = span_hashes(hashes, at, at + PHRASE) >> _PLACE_BITS << _PLACE_BITS | at.astype(np.uint64)
    width, choices = 1, window - PHRASE + 1
    while width * 2 <= choices:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < choices:
        least = np.minimum(least[:width - choices], least[choices - width:])
    return starts, (least[starts] & _PLACE).astype(np.int64)


def _codes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def document_phrases(docs: DataFrame, window: int = WINDOW, key: str = "doc_id") -> DataFrame:
    """Per document its words' digest and the distinct phrases that its windows name."""
    def compute(block: Block) -> dict:
        words = split_words(block.data, block.offsets, SPACED_WORD)
        hashes = word_hashes(block.data, words)
        _, named = _named_phrases(hashes, words.rows(), window)
        named = np.unique(named)
        packed = np.lib.stride_tricks.sliding_window_view(_codes(hashes), PHRASE)[named] \
            if len(named) else np.zeros((0, PHRASE), np.uint32)
        values = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(4 * PHRASE), len(named), [None, pa.py_buffer(np.ascontiguousarray(packed))])
        bounds = pa.array(np.searchsorted(named, words.first).astype(np.int32))
        return {"words_key": [hashlib.md5(hashes[a:b].tobytes()).digest()
                              for a, b in zip(words.first, words.first[1:])],
                "phrases": pa.ListArray.from_arrays(bounds, values.cast(pa.binary()))}

    return map_texts(docs, compute, "words_key binary, phrases array<binary>", keep=[key])


def _settled_in_block(found: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """True for windows that a document of smaller ``rank`` in the same block holds too."""
    by = np.lexsort((rank, found))
    new = np.append(True, found[by][1:] != found[by][:-1])[:len(by)]
    least = rank[by][np.flatnonzero(new)][np.cumsum(new) - 1]
    settled = np.zeros(len(by), bool)
    settled[by] = rank[by] > least
    return settled


def _candidate_windows(texts: DataFrame, window: int, key: str) -> DataFrame:
    """The windows that name a confirmed phrase, as ``window`` (hash), ``key`` and ``starts``.

    A row is one window to be compared with other blocks, with every start in
    its document, or with ``settled`` all windows of a document that repeat a
    smaller one of its own block.
    These have a made-up hash that only spreads them over tasks.
    """
    def run(batches):
        for block in text_blocks(batches):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
            phrases = block.rows.column(2).flatten().unique().to_pylist()
            for phrase in phrases:
                automaton.add_word(tuple(np.frombuffer(phrase, np.uint32).tolist()))
            automaton.make_automaton()
            words = split_words(block.data, block.offsets, SPACED_WORD)
            hashes = word_hashes(block.data, words)
            located = np.zeros(len(hashes), bool)
            located[[end - PHRASE + 1 for end, _ in
                     automaton.iter(tuple(_codes(hashes).tolist()))]] = True
            row = words.rows()
            starts, named = _named_phrases(hashes, row, window)
            starts = starts[located[named]]
            if not len(starts):
                continue
            ids, owner = block.rows.column(0), row[starts]
            found = span_hashes(hashes, starts, starts + window)
            place = (starts - words.first[owner]).astype(np.int32)
            settled = _settled_in_block(found, pc.rank(ids, tiebreaker="dense").to_numpy()[owner])
            alone = np.flatnonzero(~settled)
            alone = alone[np.lexsort((owner[alone], found[alone]))]
            new = np.flatnonzero((np.diff(found[alone], prepend=~found[alone[:1]]) != 0)
                                 | (np.diff(owner[alone], prepend=-1) != 0))
            opened = alone[new]
            together = np.flatnonzero(settled)
            first = together[np.flatnonzero(np.diff(owner[together], prepend=-1))]
            spread = mix(found[first] + mix(owner[first].astype(np.uint64)))
            bounds = np.concatenate([new, len(alone) + np.searchsorted(together, first),
                                     [len(found)]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([found[opened], spread]).view(np.int64)),
                 ids.take(pa.array(np.concatenate([owner[opened], owner[first]]))),
                 pa.ListArray.from_arrays(bounds, place[np.concatenate([alone, together])]),
                 pa.array(np.arange(len(bounds) - 1) >= len(opened))],
                names=["window", key, "starts", "settled"])

    source = texts.select(key, "text", "phrases")
    kind = source.schema[key].dataType.simpleString()
    return source.mapInArrow(run, f"window long, `{key}` {kind}, starts array<int>, settled boolean")


def _recurring_phrases(named: DataFrame, key: str) -> DataFrame:
    """The rows of ``named`` whose phrase several documents name.

    Documents of the most frequent phrases are dealt over ``SPREAD`` places, as
    a third of all documents may share one.
    """
    recurring = named.groupBy("phrase").agg(F.min(key).alias("a"), F.max(key).alias("b"),
                                            F.count(F.lit(1)).alias("n")).where("a < b")
    frequent = F.broadcast(recurring.orderBy(F.desc("n"), "phrase").limit(FREQUENT).select(
        "phrase", F.lit(SPREAD).alias("places")))
    places = F.coalesce("places", F.lit(1))
    dealt = named.join(frequent, "phrase", "left").select(
        key, "phrase", F.pmod(F.xxhash64(key), places).cast("int").alias("place"))
    met = recurring.join(frequent, "phrase", "left").select(
        "phrase", F.explode(F.sequence(F.lit(0), places - 1)).alias("place"))
    return dealt.join(met, ["phrase", "place"]).select(key, "phrase")


def repeated_spans(docs: DataFrame, window: int = WINDOW, key: str = "doc_id") -> DataFrame:
    """First words of all windows that also start in a document with a smaller key.

    Returns ``key``, ``copy_of`` (the smallest key with the same sequence of
    words, if that is another document) and ``starts`` for documents with any
    such window; ``starts`` is null for copies, of which every window repeats.
    Keys are unique.
    """
    known = materialize(document_phrases(docs, window, key), "phrases")
    firsts = known.groupBy("words_key").agg(F.min(key).alias("copy_of"))
    traced = known.select(key, "words_key").join(firsts, "words_key")
    copies = traced.where(F.col(key) != F.col("copy_of")).select(
        key, "copy_of", F.lit(None).cast("array<int>").alias("starts"))
    named = known.join(firsts.select(F.col("copy_of").alias(key)), key, "left_semi").select(
        key, F.explode("phrases").alias("phrase"))
    lists = _recurring_phrases(named, key).groupBy(key).agg(F.collect_list("phrase").alias("phrases"))
    texts = docs.select(key, "text").join(materialize(lists, "recurring-phrases"), key)
    first = F.min(F.when(~F.col("settled"), F.col(key))).over(Window.partitionBy("window"))
    repeated = (_candidate_windows(texts, window, key).withColumn("__first", first)
                .where(F.col("settled") | (F.col("__first") < F.col(key)))
                .groupBy(key).agg(F.flatten(F.collect_list("starts")).alias("starts")))
    return copies.unionByName(repeated.withColumn("copy_of", F.lit(None).cast(
        copies.schema["copy_of"].dataType)))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, key: str = "doc_id") -> DataFrame:
    """Texts without the words of windows that an earlier document holds.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept_text``, the other
    words joined by single spaces.  Texts shorter than a window lose nothing; a
    null text has no words and gives an empty one.
    """
    spans = repeated_spans(docs, window, key)
    joined = docs.select(key, "text").join(spans, key, "left")

    def compute(block: Block) -> dict:
        words = split_words(block.data, block.offsets, SPACED_WORD)
        edge = np.zeros(len(words.starts) + 1, np.int64)
        copies = block.rows.column("copy_of").is_valid().to_pylist()
        for i, starts in enumerate(block.rows.column("starts")):
            first, count = words.first[i], words.counts[i]
            if copies[i] and count >= window:
                edge[first] += 1
                edge[first + count] -= 1
            elif starts.is_valid:
                at = first + starts.values.to_numpy()
                edge[at] += 1
                np.subtract.at(edge, at + window, 1)
        gone = np.cumsum(edge[:-1]) > 0
        texts = []
        for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
            kept = np.flatnonzero(~gone[a:b]) + a
            body = block.data
            texts.append(b" ".join([body[x:y].tobytes() for x, y in zip(
                words.starts[kept].tolist(), words.ends[kept].tolist())]))
        return {"n_words": words.counts, "n_removed": per_row_sums(gone.astype(np.int64), words.first),
                "kept_text": pa.array(texts, pa.binary()).cast(pa.string())}

    return map_texts(joined, compute, "n_words long, n_removed long, kept_text string",
                     keep=[key, "copy_of", "starts"]).drop("copy_of", "starts")
