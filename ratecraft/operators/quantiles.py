"""Exact quantiles with linear interpolation, without sorting and without a table of values.

``percentile`` keeps a map of every distinct value in one aggregation buffer,
which does not scale to a timestamp column of a large table.  Here the values
at the wanted ranks are closed in on.  One pass over all columns counts the
rows of equally wide intervals between the smallest and largest value; the
next one cuts up only the intervals that hold a wanted rank, until each holds
a single value.  Ratings need one pass, timestamps two or three.  Counts are
combined in every task first, and a few rows per column reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Intervals that one pass cuts a range of values into.
INTERVALS = 4096


@dataclass(frozen=True)
class _Range:
    """Values of a column from ``low`` to ``high``, ``before`` of them smaller, that hold wanted ranks."""

    column: str
    low: float
    high: float
    before: int
    ranks: tuple[int, ...]


def _wanted_ranks(n: int, probs: Sequence[float]) -> list[tuple[int, int, float]]:
    """Ranks on both sides of each quantile's position, and its distance from the first."""
    positions = [(n - 1) * p for p in probs]
    return [(math.floor(at), min(math.floor(at) + 1, n - 1), at - math.floor(at)) for at in positions]


def _cut_ranges(df: DataFrame, ranges: list[_Range], intervals: int) -> list[_Range]:
    """The intervals of all ranges that hold their wanted ranks, from one pass."""
    found = []
    for column in dict.fromkeys(r.column for r in ranges):
        value = F.col(column).cast("double")
        number = F.lit(None).cast("int")
        for i, r in enumerate(ranges):
            if r.column == column:
                number = F.when(value.between(r.low, r.high), i).otherwise(number)
        found.append(F.struct(number.alias("range"), value.alias("value")))
    table = df.sparkSession.createDataFrame(
        [(i, r.low, r.high, r.before, list(r.ranks)) for i, r in enumerate(ranges)],
        "range int, low double, high double, before long, ranks array<long>")
    rows = df.select(F.explode(F.array(*found)).alias("v")).select("v.range", "v.value").where("range is not null")
    place = F.least(F.floor((F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * intervals),
                    F.lit(intervals - 1))
    counts = rows.join(F.broadcast(table), "range").groupBy("range", place.alias("place")).agg(
        F.count("*").alias("n"), F.min("value").alias("least"), F.max("value").alias("most"))
    smaller = Window.partitionBy("range").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    held = (counts.withColumn("smaller", F.coalesce(F.sum("n").over(smaller), F.lit(0)))
            .join(F.broadcast(table.select("range", "before", "ranks")), "range")
            .withColumn("start", F.col("before") + F.col("smaller"))
            .withColumn("ranks", F.expr("filter(ranks, r -> r >= start and r < start + n)"))
            .where("size(ranks) > 0").collect())
    return [_Range(ranges[h["range"]].column, h["least"], h["most"], h["start"], tuple(h["ranks"])) for h in held]


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    intervals: int = INTERVALS) -> dict[str, list[float | None]]:
    """Exact quantiles of each numeric column over its non-null values, which are finite.

    The quantile at ``p`` is the value at 0-based position ``(m - 1) p`` of the
    ``m`` sorted values, interpolating linearly between neighbours
    (so 1, 2, 3, 4 give 1.75, 2.5, 3.25 for the quartiles).  Columns without
    values give ``None``.  ``df`` is read a few times, so pass a written table.
    """
    ends = df.agg(*(end(F.col(c).cast("double")).alias(f"{name}{i}") for i, c in enumerate(columns)
                    for name, end in (("n", F.count), ("low", F.min), ("high", F.max)))).first()
    sizes = {c: ends[f"n{i}"] for i, c in enumerate(columns)}
    wanted = {c: _wanted_ranks(n, probs) for c, n in sizes.items() if n}
    ranges = [_Range(c, ends[f"low{i}"], ends[f"high{i}"], 0,
                     tuple(sorted({r for low, high, _ in wanted[c] for r in (low, high)})))
              for i, c in enumerate(columns) if sizes[c]]
    values: dict[tuple[str, int], float] = {}
    while ranges:
        values |= {(r.column, rank): r.low for r in ranges if r.low == r.high for rank in r.ranks}
        ranges = [r for r in ranges if r.low < r.high]
        ranges = _cut_ranges(df, ranges, intervals) if ranges else []
    return {c: [values[c, low] + part * (values[c, high] - values[c, low]) for low, high, part in wanted[c]]
            if c in wanted else [None] * len(probs) for c in columns}
