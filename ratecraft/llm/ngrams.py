"""Occurrences of packed n-grams per language, added up by Spark."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.blocks import Block, text_blocks

#: Distinct grams of a language that a task holds before it adds equal ones up.
HELD_GRAMS = 1 << 21


def count_grams(docs: DataFrame,
                grams: Callable[[Block], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Occurrences of every gram per language over all texts: ``lang``, ``gram``, ``n``.

    ``docs`` has ``lang`` and ``text``.  ``grams`` packs the grams of a block
    into unsigned 32-bit integers and tells where each row's grams begin.
    Tasks add up their own grams first, so the shuffle carries distinct grams
    per task rather than occurrences.
    """
    def run(batches):
        sums: dict[str, list] = {}

        def add(name, keys, counts, limit=HELD_GRAMS):
            held = sums.setdefault(name, [[], [], 0])
            held[0].append(keys)
            held[1].append(counts)
            held[2] += len(keys)
            if held[2] > limit:
                keys, at = np.unique(np.concatenate(held[0]), return_inverse=True)
                counts = np.bincount(at, np.concatenate(held[1])).astype(np.int64)
                sums[name] = [[keys], [counts], 0]

        for block in text_blocks(batches):
            found, first = grams(block)
            names = block.rows.column("lang").to_pylist()
            for name in dict.fromkeys(names):
                rows = [i for i, x in enumerate(names) if x == name]
                own = found if len(rows) == len(names) else np.concatenate(
                    [found[first[i]:first[i + 1]] for i in rows])
                add(name, *np.unique(own, return_counts=True))
        for name in list(sums):
            add(name, np.zeros(0, np.uint32), np.zeros(0, np.int64), -1)
            keys, counts = sums.pop(name)[:2]
            for at in range(0, len(keys[0]), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(keys[0][part]), pa.string()),
                     pa.array(keys[0][part].view(np.int32)), pa.array(counts[0][part])],
                    names=["lang", "gram", "n"])

    return (docs.select("lang", "text").mapInArrow(run, "lang string, gram int, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


