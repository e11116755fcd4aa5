"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.session import materialize


def _to_smallest(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of every node to the smallest of them and the node itself.

    With ``large`` only neighbours above the node move, otherwise only those
    below it; ``links`` has ``a > b``.
    """
    both = links.union(links.select("b", "a")) if large else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = both.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes of a table of links, two columns, with the smallest node they reach, as ``component``.

    Each round moves links towards the smallest node; it ends when every node
    is linked to that node alone.  Links only ever get fewer.
    """
    links = links.toDF("a", "b")
    links = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        moved = materialize(_to_smallest(_to_smallest(links, large=True), large=False), "links")
        roots = moved.select(F.col("b").alias("a")).distinct()
        settled = moved.groupBy("a").count().where("count > 1").isEmpty() and \
            moved.join(roots, "a", "left_semi").isEmpty()
        links = moved
        if settled:
            break
    found = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.union(found.select(F.col("component").alias("id"), "component").distinct())
