"""Shard placement by a hierarchical weighted hash tree, in DataFrame functions only.

A tree is a tuple of regions, a region a tuple of racks, a rack a tuple of
``(shard, weight)`` pairs.  A row descends region, rack and shard levels; on
each level every child draws ``-ln(u) / weight`` with ``u`` hashed from the
row's key and the child's name, and the smallest draw wins.  A child wins in
proportion to its weight, and a change of one weight moves rows only into or
out of that child: draws of the others stay as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Rack = tuple[tuple[int, float], ...]
Tree = tuple[tuple[Rack, ...], ...]

#: Rows that one task numbers at a time, about.
ROWS_PER_BUCKET = 50_000


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """Equal weights: ``regions`` of ``racks`` of ``shards`` each, numbered from 0."""
    number = iter(range(regions * racks * shards))
    return tuple(tuple(tuple((next(number), 1.0) for _ in range(shards)) for _ in range(racks))
                 for _ in range(regions))


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    No existing subtree changes its weight, so the new shard takes rows from
    all others and nothing else moves.
    """
    number = 1 + max(shard for region in tree for rack in region for shard, _ in rack)
    return (*tree, (((number, weight),),))


def _children(nodes: list[tuple[int, float]], level: str) -> Column:
    """A level's children as an array of constants; a child without weight never wins."""
    weighed = [F.struct(F.lit(number).alias("number"), F.lit(float(weight)).alias("weight"),
                        F.lit(f"{level}.{number}").alias("name"))
               for number, weight in nodes if weight > 0]
    return F.array(*weighed)


def _winner(key: Column, children: Column) -> Column:
    """Number of the child with the smallest weighted draw, or null if there is none."""
    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11).cast("double")
        return F.struct((-F.log((bits + 0.5) * F.lit(2.0 ** -53)) / child["weight"]).alias("draw"),
                        child["number"].alias("number"))
    return F.array_min(F.transform(children, draw))["number"]


def shard_of(docs: DataFrame, tree: Tree, key: str = "doc_id", into: str = "shard") -> DataFrame:
    """Add the shard that the key descends to; rows with a null key share one shard."""
    known = F.coalesce(F.col(key).cast("string"), F.lit(""))
    weights = [[sum(w for _, w in rack) for rack in region] for region in tree]
    regions = _children([(i, sum(w)) for i, w in enumerate(weights)], "region")
    racks = F.array(*[_children(list(enumerate(w)), f"rack.{i}") for i, w in enumerate(weights)])
    shards = F.array(*[F.array(*[_children(list(rack), "shard") for rack in region])
                       for region in tree])
    return (docs.withColumn("__region", _winner(known, regions))
            .withColumn("__rack", _winner(known, racks[F.col("__region")]))
            .withColumn(into, _winner(known, shards[F.col("__region")][F.col("__rack")]))
            .drop("__region", "__rack"))


def number_slots(placed: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Number the rows of every shard from 0 without gaps, as ``slot``.

    A shard may hold far more rows than one task can sort, so its rows are
    dealt into hash buckets: a small count per bucket gives the bucket's first
    slot, and only rows of one bucket are ordered together.  Rows with equal
    keys may swap slots with each other.
    """
    total = placed.select(key).count()
    buckets = max(1, -(-total // (shards * ROWS_PER_BUCKET)))
    rest = [c for c in placed.columns if c not in ("shard", key)]
    bucketed = placed.withColumn("__bucket", F.pmod(
        F.xxhash64(F.lit("slot"), *(F.col(c) for c in (key, *rest))), F.lit(buckets)))
    first = (bucketed.groupBy("shard", "__bucket").count()
             .withColumn("__first", F.sum("count").over(
                 Window.partitionBy("shard").orderBy("__bucket")) - F.col("count"))
             .drop("count"))
    within = F.row_number().over(Window.partitionBy("shard", "__bucket").orderBy(key, *rest))
    return (bucketed.withColumn("__within", within).join(first, ["shard", "__bucket"])
            .withColumn("slot", (F.col("__first") + F.col("__within") - 1).cast("long"))
            .drop("__bucket", "__first", "__within"))
