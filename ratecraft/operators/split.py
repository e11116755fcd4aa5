"""Repeatable, exactly sized, stratified hold-out splits.

A stratum of ``n`` rows holds out its first ``ceil(n * fraction)`` rows when
ordered by the hex md5 of ``seed|id_1|id_2|...`` and then by the id columns.
That order does not depend on partitioning or arrival order.

A global ``row_number`` over a stratum would put a whole stratum (a quarter of
the data or more) in one task.  Instead the hash of a stratum's last held-out
row is searched for: counting rows by their leading hash digits, which are
uniform whatever the keys' skew, names the bucket that holds it, and the hashes
of that bucket are counted by further digits until one is left.  A large
stratum's bucket can be told within a few beforehand, so the first count keeps
their hashes and mostly is the only one over all rows.  Each count returns one
row per stratum to the driver.  The flag is then a plain
comparison with that hash, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ratecraft.operators.quantiles import exact_quantiles
from ratecraft.operators.relational import known_key_flags
from ratecraft.session import materialize

#: Quantiles whose distinct values cut the target into strata.
STRATUM_PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]
#: Hex digits by which each count narrows the search: 16^3 buckets a stratum.
DIGITS = 3
#: Buckets on either side of the expected one whose hashes are kept by the first count.
LIKELY = 8


def stratum_breaks(df: DataFrame, target: str) -> list[float]:
    """Distinct values of the 0, 25, 50, 75 and 100% quantiles of ``target``."""
    qs = exact_quantiles(df, [target], STRATUM_PROBS)[target]
    return sorted({q for q in qs if q is not None})


def stratum_of(value: Column, breaks: Sequence[float]) -> Column:
    """1-based interval of ``value``; intervals are closed on the right and the
    first also holds the minimum.  Null values get a null stratum."""
    count_above = F.lit(1)
    for b in breaks[1:]:
        count_above = count_above + F.when(value > F.lit(b), 1).otherwise(0)
    return F.when(value.isNotNull(), count_above)


def split_hash(seed: str, id_cols: Sequence[str]) -> Column:
    """Lower-case hex md5 of ``seed|id_1|...``; null ids are left out with their bar."""
    return F.md5(F.concat_ws("|", F.lit(seed), *[F.col(c).cast("string") for c in id_cols]))


def with_split_hash(df: DataFrame, id_cols: Sequence[str], seed: str = "1") -> DataFrame:
    """Add ``_hash``, which orders the rows of a split.

    Working it out again costs less than writing it, so ``df`` is a written table rather than the result.
    """
    return df.withColumn("_hash", split_hash(seed, id_cols))


def _in_stratum(stratum: Column, edges: Sequence[Row], field: str) -> Column:
    """``field`` of the edge that belongs to the row's stratum, null without one."""
    value = F.lit(None)
    for edge in edges:
        value = F.when(stratum.eqNullSafe(F.lit(edge["_stratum"]).cast("int")), F.lit(edge[field])).otherwise(value)
    return value


def _likely_buckets(fraction: float, digits: int) -> list[str]:
    """Leading digits of the hashes around ``fraction`` of all, where a large stratum's last held-out row is."""
    at = int(fraction * 16 ** digits)
    return [f"{i:0{digits}x}" for i in range(max(at - LIKELY, 0), min(at + LIKELY + 1, 16 ** digits))]


def _hash_counts(keyed: DataFrame, hashes: Column) -> DataFrame:
    counts = keyed.groupBy("_stratum", hashes.alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
    return materialize(counts, "hash-counts")


def _last_held_out(keyed: DataFrame, fraction: float, digits: int) -> list[Row]:
    """One row per stratum whose ``_high`` is the hash of its last held-out row.

    The first count, over all rows, takes whole hashes in the likely buckets and leading digits elsewhere.
    Only if a last held-out row lies elsewhere, all rows are read again for the whole hashes of its bucket.
    """
    stratum = Window.partitionBy("_stratum")
    earlier = stratum.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.ceil(F.sum("_rows").over(stratum) * F.lit(fraction))
    leading = F.substring("_hash", 1, digits)
    rows = _hash_counts(keyed, F.when(leading.isin(_likely_buckets(fraction, digits)), F.col("_hash")).otherwise(leading))
    known = digits
    while True:
        bucket = F.substring("_hash", 1, known)
        counts = rows.groupBy("_stratum", bucket.alias("_bucket")).agg(
            F.sum("_rows").alias("_rows"), F.min("_hash").alias("_low"), F.max("_hash").alias("_high"))
        edges = (counts
                 .withColumn("_wanted", wanted - F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
                 .where("_wanted BETWEEN 1 AND _rows").collect())
        whole = all(len(e["_high"]) > digits for e in edges)
        if whole and all(e["_low"] == e["_high"] or e["_wanted"] == e["_rows"] for e in edges):
            return edges
        inside = bucket == _in_stratum(F.col("_stratum"), edges, "_bucket")
        rows = rows.where(inside) if whole else _hash_counts(keyed.where(inside), F.col("_hash"))
        wanted = _in_stratum(F.col("_stratum"), edges, "_wanted")
        known += digits


def holdout_limits(hashed: DataFrame, target: str, fraction: float, digits: int = DIGITS) -> DataFrame:
    """Per stratum, the largest ``value`` in it and the hash of its ``last`` held-out row.

    A handful of rows; ``value`` is null for the rows without a target value.  Only the target and the
    hash of ``hashed`` are read, the hash once or twice.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    breaks = stratum_breaks(hashed, target)
    keyed = hashed.select(stratum_of(F.col(target), breaks).alias("_stratum"), "_hash")
    tops = breaks[1:] or breaks
    return hashed.sparkSession.createDataFrame(
        [(None if e["_stratum"] is None else tops[e["_stratum"] - 1], e["_high"])
         for e in _last_held_out(keyed, fraction, digits)], "value double, last string")


def mark_holdout(hashed: DataFrame, target: str, limits: DataFrame) -> DataFrame:
    """Replace ``_hash`` by ``is_holdout``, a plain comparison with the limit of the row's stratum."""
    last = F.lit(None).cast("string")
    for limit in limits.orderBy(F.desc_nulls_last("value")).collect():
        inside = F.col(target).isNull() if limit["value"] is None else F.col(target) <= limit["value"]
        last = F.when(inside, F.lit(limit["last"])).otherwise(last)
    return hashed.withColumn("is_holdout", F.coalesce(F.col("_hash") <= last, F.lit(False))).drop("_hash")


def stratified_holdout(df: DataFrame, target: str, fraction: float, id_cols: Sequence[str],
                       seed: str = "1", digits: int = DIGITS) -> DataFrame:
    """Add ``is_holdout``: the first ``ceil(n * fraction)`` rows of each stratum.

    ``id_cols`` must identify a row; rows with equal ids stay on one side.
    ``df`` is read a few times, so pass a written table.
    """
    hashed = with_split_hash(df, id_cols, seed)
    return mark_holdout(hashed, target, holdout_limits(hashed, target, fraction, digits))


def holdout_split(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``known_<key>`` flags to the hold-out rows of a flagged table.

    Each key of a hold-out row is tested against the rows that are not held
    out.  Returns only the hold-out rows.
    """
    return known_key_flags(flagged, "is_holdout", keys).where("is_holdout")


def _tested(flagged: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column, list[str]]:
    """All rows with their ``known_<key>`` flags, whether all keys are known, and the columns to return."""
    covered = F.lit(True)
    for k in keys:
        covered = covered & F.col(f"known_{k}")
    return (known_key_flags(flagged, "is_holdout", keys), covered,
            [c for c in flagged.columns if c != "is_holdout"])


def split_return_cold(flagged: DataFrame, keys: Sequence[str],
                      kept: str = "validation", rest: str = "development") -> DataFrame:
    """Label every row ``kept`` or ``rest``: hold-out rows with an unseen key go back to ``rest``."""
    rows, covered, cols = _tested(flagged, keys)
    side = F.when(F.col("is_holdout") & covered, F.lit(kept)).otherwise(F.lit(rest))
    return rows.select(*cols, side.alias("side"))


def split_drop_cold(flagged: DataFrame, keys: Sequence[str],
                    kept: str = "test", rest: str = "train") -> DataFrame:
    """Label rows ``rest`` or ``kept``; hold-out rows with an unseen key are dropped."""
    rows, covered, cols = _tested(flagged, keys)
    side = F.when(F.col("is_holdout"), F.lit(kept)).otherwise(F.lit(rest))
    return rows.where(~F.col("is_holdout") | covered).select(*cols, side.alias("side"))


def cold_holdout_rows(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hold-out rows with at least one key unseen among the other rows."""
    tested = holdout_split(flagged, keys)
    unseen = F.lit(False)
    for k in keys:
        unseen = unseen | ~F.col(f"known_{k}")
    return tested.where(unseen)
