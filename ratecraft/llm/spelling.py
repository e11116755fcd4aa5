"""Group spelling variants: words of a corpus that differ by one edit.

Words meet in groups that share everything outside a middle part, and each
group is searched as one sorted list.  Two words within one edit, the shorter
of ``m`` characters, agree in their first ``a`` or in their last ``m - a`` of
them, for any ``a``; so halving the middle sends every such pair into one group
or the other, and a group that is still too large is halved again.

A sorted list is searched with edit-matrix rows of three cells, all that one
edit allows.  Neighbours in the list share a prefix, whose rows are computed
once for all of them; a range of the list is left as soon as the prefix it
shares is more than one edit away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.blocks import whole_groups
from ratecraft.session import materialize

#: Words made of the letters A to Z and those from À to ÿ.
LETTER_RUN = "[A-Za-zÀ-ÿ]+"
#: Groups with more words than this are split again.
GROUP_WORDS = 50_000
#: Words of whole groups that one search takes together.
SEARCH_WORDS = 20_000
#: Words looked up at once, which bounds the ranges held in memory.
LOOKUPS = 2_000
_FAR = 2


def letter_runs(docs: DataFrame, key: str = "doc_id", column: str = "text") -> DataFrame:
    """``key`` and ``word`` of every maximal run of letters, A-Z in lower case.

    A null or empty text has no runs.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(F.col(f"`{column}`").cast("string"), upper, upper.lower())
    return docs.select(F.col(f"`{key}`"), F.explode(
        F.regexp_extract_all(lowered, F.lit(LETTER_RUN), F.lit(0))).alias("word"))


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its number of rows ``n``, for words long and common enough.  Null is no word."""
    return (words.where(F.length("word") >= min_length).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _halves(groups: DataFrame) -> DataFrame:
    """Each word of a group in the two groups that halve its middle part.

    ``size`` is the length of the shorter words, ``head`` and ``tail`` count
    the shared characters at both ends.  Pairs that share ``known`` leading
    characters have met elsewhere.
    """
    first = "int((size - head - tail + 1) div 2)"
    left = groups.selectExpr("word", "n", "size", f"head + {first} as head", "tail", "known")
    right = groups.selectExpr("word", "n", "size", "head",
                              f"tail + (size - head - tail) - {first} as tail", f"head + {first} as known")
    return left.where("head < known").union(right).withColumn("part", F.expr(
        "concat_ws(':', size, head, tail, known, left(word, head), right(word, tail))"))


def _word_groups(vocabulary: DataFrame, group_words: int) -> DataFrame:
    """All words in groups of bounded size, such that each near pair meets exactly once."""
    sizes = vocabulary.select("word", "n", F.explode(F.array(
        F.length("word"), F.length("word") - 1)).alias("size")).where("size > 0")
    whole = sizes.selectExpr("word", "n", "size", "0 as head", "0 as tail", "size + 2 as known")
    open_groups, done = materialize(_halves(whole), "spelling"), None
    while True:
        large = open_groups.where("size - head - tail > 1").groupBy("part").count().where(
            F.col("count") > group_words).select("part")
        if large.isEmpty():
            return open_groups if done is None else done.union(open_groups)
        small = open_groups.join(large, "part", "left_anti").select(open_groups.columns)
        done = small if done is None else done.union(small)
        open_groups = materialize(_halves(open_groups.join(large, "part", "left_semi")), "spelling")


def _shared_prefixes(chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                     group: np.ndarray) -> np.ndarray:
    """Leading characters that each word shares with the one before it in its group."""
    shared = np.zeros(len(starts), np.int64)
    same = np.flatnonzero(group[1:] == group[:-1]) + 1
    depth = 0
    while len(same):
        same = same[(lengths[same] > depth) & (lengths[same - 1] > depth)]
        same = same[chars[starts[same] + depth] == chars[starts[same - 1] + depth]]
        depth += 1
        shared[same] = depth
    return shared


def near_pairs(words: list[str], group: np.ndarray, size: np.ndarray,
               known: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of words of one group that are exactly one edit apart.

    ``words`` are distinct and sorted within each group.  Of a pair, one word
    has the length ``size``; pairs sharing ``known`` leading characters are
    left out.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    chars = np.append(chars, np.uint32(0))
    shared = _shared_prefixes(chars, starts, lengths, group)
    ends = np.searchsorted(group, group, "right")
    # Per depth: where ranges that share one more character begin, and the number of each word's range.
    ranges: list[tuple[np.ndarray, np.ndarray]] = []
    for at in range(0, len(words), LOOKUPS):
        word = np.arange(at, min(at + LOOKUPS, len(words)))
        low, high = np.searchsorted(group, group[word]), ends[word]
        row = np.tile(np.array([_FAR, 0, 1]), (len(word), 1))
        depth = 0
        while len(word):
            if depth == len(ranges):
                begins = np.concatenate([shared <= depth, [True]])
                begins[np.searchsorted(group, np.unique(group))] = True
                ranges.append((np.flatnonzero(begins), np.cumsum(begins) - 1))
            begins, number = ranges[depth]
            counts = number[high] - number[low]
            parent = np.repeat(np.arange(len(word)), counts)
            child = np.arange(len(parent)) - np.repeat(np.cumsum(counts) - counts, counts) + number[low][parent]
            low, high = begins[child], begins[child + 1]
            later = high - 1 > word[parent]  # each pair is found once, from its first word
            parent, low, high = parent[later], low[later], high[later]
            word, row = word[parent], row[parent]
            ended = lengths[low] == depth
            if ended.any():
                offset = lengths[word] - depth
                one = ended & (low > word) & (np.abs(offset) <= 1) & (
                    np.minimum(lengths[word], depth) == size[word])
                one[one] = row[one, offset[one] + 1] == 1
                yield word[one], low[one]
                word, low, high, row = word[~ended], low[~ended], high[~ended], row[~ended]
            row = _next_row(row, chars[starts[low] + depth], word, depth, chars, starts, lengths)
            depth += 1
            near = (row.min(1) < _FAR) & ~((row[:, 1] == 0) & (known[word] == depth))
            word, low, high, row = word[near], low[near], high[near], row[near]


def _next_row(row: np.ndarray, char: np.ndarray, word: np.ndarray, depth: int, chars: np.ndarray,
              starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The edit-matrix row after one more character of the list, for the three word lengths around it."""
    found = np.full((len(word), 3), _FAR)
    for cell in range(3):
        column = depth + cell  # characters of the looked-up word that this cell covers
        exists = (column <= lengths[word]) & (column > 0)
        differs = chars[np.where(exists, starts[word] + column - 1, 0)] != char
        cost = row[:, cell] + differs
        if cell < 2:
            cost = np.minimum(cost, row[:, cell + 1] + 1)
        if cell > 0:
            cost = np.minimum(cost, found[:, cell - 1] + 1)
        if column == 0:
            cost = np.minimum(row[:, 1] + 1, _FAR)
            exists = np.ones(len(word), bool)
        found[:, cell] = np.where(exists, np.minimum(cost, _FAR), _FAR)
    return found


def _search(rows: pa.Table) -> pa.RecordBatch:
    """Number of near words, and the most frequent one, of each word in whole groups."""
    words, n = rows["word"].combine_chunks(), rows["n"].to_numpy()
    part = rows["part"].combine_chunks().dictionary_encode().indices.to_numpy()
    head, size = rows["head"].to_numpy(), rows["size"].to_numpy()
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in near_pairs(rows["middle"].to_pylist(), part,
                           size - head - rows["tail"].to_numpy(), rows["known"].to_numpy() - head):
        first += [a, b]
        second += [b, a]
    word, near = np.concatenate(first), np.concatenate(second)
    order = np.lexsort((pc.rank(words, tiebreaker="dense").to_numpy()[near], -n[near], word))
    word, near = word[order], near[order]
    _, at, counts = np.unique(word, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(word[at])), pa.array(counts), words.take(pa.array(near[at])), pa.array(n[near[at]])],
        names=["word", "n_near", "form", "form_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word reaches, by joining ever longer steps."""
    steps = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")


def spelling_variants(vocabulary: DataFrame, ratio: float = 2, group_words: int = GROUP_WORDS) -> DataFrame:
    """Lead every word to the more common spelling that it probably stands for.

    ``vocabulary`` has distinct words ``word``, none of them null or empty, and their
    counts ``n``.  Two words are near if they differ by one inserted, deleted or
    replaced character.  ``form`` is the near word with the largest count (the smallest
    word among equals) if it has at least ``ratio`` times the word's own, which must be
    over 1, else null.  ``root`` is where following the forms ends, the word itself if it
    has none.  ``n_near`` counts near words and ``form_n`` is the count of the form.  An
    empty vocabulary gives no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1, or forms could lead in a circle")
    vocabulary = materialize(vocabulary.select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    groups = _word_groups(vocabulary, group_words).withColumn(
        "middle", F.expr("substring(word, head + 1, length(word) - head - tail)"))
    found = (groups.repartition("part").sortWithinPartitions("part", "middle")
             .mapInArrow(lambda batches: map(_search, whole_groups(batches, "part", SEARCH_WORDS)),
                         "word string, n_near long, form string, form_n long")
             .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(
                 (-F.col("form_n")).alias("order"), "form")).alias("best")))
    chosen = materialize(vocabulary.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.expr(f"if(-best.order >= {ratio} * n, best, null)").alias("best")), "near")
    roots = _roots(chosen.where("best is not null").select("word", "best.form"))
    return chosen.join(roots, "word", "left").select(
        "word", "best.form", F.coalesce("root", "word").alias("root"), "n", "n_near",
        (-F.col("best.order")).alias("form_n"))
