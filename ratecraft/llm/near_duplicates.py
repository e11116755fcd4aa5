"""Near-duplicate groups by MinHash bands, odd sketches and exact comparison.

A document is its set of distinct word shingles.  Texts with equal sets are
folded into one.  MinHash samples in bands put similar sets into shared
buckets, where every member is compared with the one that has the smallest
key.  An odd sketch, the parity bitmap of the MinHash samples, estimates each
such pair from the population count of an exclusive or; pairs that may be
similar are decided on their full sets.

That joins most groups.  Where the other members of a bucket still belong to
several groups, the bucket is open.  Members of open buckets that hang together
form a block.  In a block those outside its largest group, mostly few, are
compared with all, on full sets, tile by tile: a task gets two tiles of bounded
size, counts the shared shingles and returns only links that join groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.blocks import (ASCII_LOWER, SPACED_WORD, Block, map_texts, mix, span_hashes,
                                  split_words, whole_groups, word_hashes)
from ratecraft.llm.components import connected_components
from ratecraft.session import materialize

BANDS, BAND_ROWS = 30, 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_WORDS = 16
#: Pairs estimated this far below the wanted similarity are not compared in full.
MARGIN = 0.3
#: Size of a tile of sets: their shingles, and ``SET_COST`` for every set.
TILE_SIZE, SET_COST = 1 << 18, 100
#: Shingles looked up at once within a tile.
TILE_STEP = 1 << 15

_FACTORS = np.random.default_rng(7).integers(0, 1 << 32, SAMPLES, dtype=np.uint64).astype(
    np.uint32) | np.uint32(1)
_SALTS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))


def shingle_sets(block: Block, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    data = ASCII_LOWER[block.data]
    words = split_words(data, block.offsets, SPACED_WORD)
    hashes = word_hashes(data, words)
    at = np.arange(len(hashes))
    last = words.first[1:][words.rows()]
    whole = (at + width <= last) | (at == words.first[:-1][words.rows()])
    at = at[whole]
    shingles = span_hashes(hashes, at, np.minimum(at + width, last[at]))
    bounds = np.searchsorted(at, words.first)
    return [np.unique(shingles[a:b]) for a, b in zip(bounds, bounds[1:])]


def _pack(shingles: np.ndarray) -> bytes:
    """A sorted set by the upper 48 bits of its hashes, enough to tell the shingles of two texts apart."""
    upper = np.unique(shingles >> np.uint64(16))
    return upper.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    data = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, 6)
    return np.pad(data, ((0, 0), (0, 2))).view("<u8").ravel()


def _sketch_block(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketches of non-empty sets."""
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])[:-1]
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat(values * f, first) for f in _FACTORS], 1).astype(np.uint64)
    keys = np.zeros((len(sets), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys + least[:, k::BAND_ROWS])
    bit = mix(least + _SALTS) >> np.uint64(64 - int(math.log2(64 * SKETCH_WORDS)))
    odd = np.zeros((len(sets), 64 * SKETCH_WORDS), np.uint8)
    np.add.at(odd, (np.arange(len(sets))[:, None], bit.astype(np.int64)), 1)
    return keys.view(np.int64), np.packbits(odd & 1, axis=1).view(np.int64)


def sketch_documents(docs: DataFrame, width: int, key: str = "doc_id") -> DataFrame:
    """Set size, a digest of the set, band keys and the odd sketch of every document."""
    def compute(block: Block) -> dict:
        sets = shingle_sets(block, width)
        full = [i for i, s in enumerate(sets) if len(s)]
        bands: list = [None] * len(sets)
        sketch: list = [None] * len(sets)
        if full:
            for i, b, s in zip(full, *_sketch_block([sets[i] for i in full])):
                bands[i], sketch[i] = b, s
        digest = [None if not len(s) else np.array(
            [s.sum(), mix(s).sum()], np.uint64).tobytes() for s in sets]
        return {"n_shingles": [len(s) for s in sets], "set_key": digest, "bands": pa.array(
            bands, pa.list_(pa.int64())), "sketch": pa.array(sketch, pa.list_(pa.int64()))}

    return map_texts(docs, compute, "n_shingles long, set_key binary, bands array<long>, "
                     "sketch array<long>", keep=[key])


def _estimate(a: str, b: str) -> Column:
    """Similarity of two sets from the differing bits of their odd sketches."""
    size = 64 * SKETCH_WORDS
    bits = sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_WORDS)),
               F.lit(0))
    left = F.greatest(1 - 2 * bits / F.lit(float(size)), F.lit(1e-9))
    return 1 + F.log(left) * F.lit(size / (4 * SAMPLES))


def _maybe_similar(pairs: DataFrame, sketches: DataFrame, limit: float) -> DataFrame:
    """Distinct pairs ``center``, ``id`` whose estimated similarity reaches the limit."""
    return (pairs.where("id != center").distinct()
            .join(sketches.select("id", F.col("sketch").alias("s")), "id")
            .join(sketches.select(F.col("id").alias("center"), F.col("sketch").alias("t")), "center")
            .where(_estimate("s", "t") >= limit).select("center", "id"))


def _compare(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full sets are linked."""
    percent = round(100 * similarity)

    def linked(batches):
        for batch in batches:
            found = []
            for a, b in zip(batch.column(2), batch.column(3)):
                center, member = _unpack(a), _unpack(b)
                shared = len(np.intersect1d(center, member, assume_unique=True))
                found.append(100 * shared >= percent * (len(center) + len(member) - shared))
            yield batch.select([0, 1]).filter(pa.array(found, pa.bool_()))

    kind = pairs.schema["id"].dataType.simpleString()
    return (pairs.join(sets.select("id", F.col("shingles").alias("own")), "id")
            .join(sets.select(F.col("id").alias("center"), F.col("shingles").alias("its")), "center")
            .select("center", "id", "its", "own").mapInArrow(linked, f"center {kind}, id {kind}"))


def _blocks(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """``id``, ``component`` and ``block`` of the members of open buckets.

    In an open bucket the members beside the center belong to several groups,
    so that some of them have not met.  Groups that share one are in one block.
    """
    members = materialize(buckets.where("id != center").join(groups, "id", "left").select(
        "id", "bucket", F.coalesce("component", "id").alias("component")), "members")
    hubs = members.groupBy("bucket").agg(F.min("component").alias("hub"), F.max("component").alias("last")).where(
        "hub < last").select("bucket", "hub")
    members = materialize(members.join(hubs, "bucket"), "members")
    blocks = connected_components(members.where("hub != component").select("hub", "component").distinct())
    return materialize(members.select("id", "component").distinct().join(
        blocks.select(F.col("id").alias("component"), F.col("component").alias("block")), "component"), "blocks")


def _tiles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Sets of all members of each block, dealt over pairs of tiles.

    Every pair of members of different groups meets in one of them: an
    ``outer`` one, from outside the largest group of the block, and any other.
    """
    sized = members.join(sets.select("id", (F.octet_length("shingles") / 6 + SET_COST).alias("size")), "id")
    largest = F.max(F.struct("size", "component"))
    blocks = (sized.groupBy("block", "component").agg(F.sum("size").alias("size")).groupBy("block")
              .agg(F.sum("size").alias("all"), largest.alias("main"))
              .select("block", F.col("main.component").alias("main"), F.ceil(F.col("all") / TILE_SIZE).alias("tiles"),
                      F.ceil((F.col("all") - F.col("main.size")) / TILE_SIZE).alias("outer_tiles")))
    dealt = members.join(blocks, "block").withColumn("draw", F.xxhash64(F.lit("tile"), "id"))
    each = "id", "component", "block"
    inner = dealt.select(*each, F.lit(False).alias("outer"), F.expr("pmod(draw, tiles)").alias("tile"),
                         F.explode(F.expr("sequence(0, outer_tiles - 1)")).alias("outer_tile"))
    outer = dealt.where("component != main").select(
        *each, F.lit(True).alias("outer"), F.explode(F.expr("sequence(0, tiles - 1)")).alias("tile"),
        F.expr("pmod(draw, outer_tiles)").alias("outer_tile"))
    return inner.union(outer).join(sets.select("id", "shingles"), "id").select(
        F.xxhash64("block", "tile", "outer_tile").alias("unit"), "id", "component", "outer", "shingles")


def _shared_counts(outer: list[np.ndarray], inner: list[np.ndarray]):
    """Yield the number of shared shingles of some outer sets, from the first on, with every inner set."""
    owner = np.repeat(np.arange(len(inner)), [len(s) for s in inner])
    shingles, at = np.unique(np.concatenate(inner), return_inverse=True)
    owner = owner[np.argsort(at, kind="stable")]
    counts = np.bincount(at, minlength=len(shingles))
    first = np.cumsum(counts) - counts
    # Shingles of many sets are counted by a product of matrices, the others one by one.
    common = np.flatnonzero(counts > len(inner) / 32)
    column = np.full(len(shingles), -1)
    column[common] = np.arange(len(common))
    matrix = np.zeros((len(common), len(inner)), np.float32)
    matrix[np.repeat(np.arange(len(common)), counts[common]),
           np.concatenate([owner[first[c]:first[c] + counts[c]] for c in common] or [owner[:0]])] = 1
    ends = np.cumsum([len(s) for s in outer])
    start = 0
    while start < len(outer):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + TILE_STEP)))
        row = np.repeat(np.arange(stop - start), [len(s) for s in outer[start:stop]])
        wanted = np.concatenate(outer[start:stop])
        found = np.minimum(np.searchsorted(shingles, wanted), len(shingles) - 1)
        row, found = row[shingles[found] == wanted], found[shingles[found] == wanted]
        dense = column[found] >= 0
        own = np.zeros((stop - start, len(common)), np.float32)
        own[row[dense], column[found[dense]]] = 1
        row, found = row[~dense], found[~dense]
        repeats = counts[found]
        place = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        cell = np.repeat(row, repeats) * len(inner) + owner[np.repeat(first[found], repeats) + place]
        yield (own @ matrix).astype(np.int64) + np.bincount(
            cell, minlength=(stop - start) * len(inner)).reshape(stop - start, len(inner))
        start = stop


def joining_links(outer: list[np.ndarray], inner: list[np.ndarray], groups: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """Pairs of an outer and an inner set that are linked and join two groups.

    ``groups`` numbers the groups of all outer, then of all inner sets.  There
    are fewer pairs than groups.
    """
    groups, found, at = groups.copy(), [], 0
    sizes = np.array([len(s) for s in inner])
    for shared in _shared_counts(outer, inner):
        for row in shared:
            linked = np.flatnonzero(100 * row >= percent * (len(outer[at]) + sizes - row))
            joined, first = np.unique(groups[len(outer) + linked], return_index=True)
            new = joined != groups[at]
            if new.any():
                found += [(at, int(i)) for i in linked[first[new]]]
                groups[np.isin(groups, joined[new])] = groups[at]
            at += 1
    return found


def _tile_links(tiles: DataFrame, similarity: float) -> DataFrame:
    """Links that join groups within the tiles."""
    percent = round(100 * similarity)
    kind = tiles.schema["id"].dataType.simpleString()

    def search(rows: pa.Table) -> pa.RecordBatch:
        outer, inner = rows.filter(rows["outer"]), rows.filter(pc.invert(rows["outer"]))
        groups = pa.concat_tables([outer, inner])["component"].combine_chunks().dictionary_encode().indices
        pairs = joining_links([_unpack(s) for s in outer["shingles"]], [_unpack(s) for s in inner["shingles"]],
                              groups.to_numpy(), percent) if len(outer) and len(inner) else []
        ids = [side["id"].combine_chunks().take(pa.array([pair[k] for pair in pairs], pa.int64()))
               for k, side in enumerate((outer, inner))]
        return pa.RecordBatch.from_arrays(ids, names=["center", "id"])

    return tiles.repartition("unit").sortWithinPartitions("unit").mapInArrow(
        lambda batches: map(search, whole_groups(batches, "unit")), f"center {kind}, id {kind}")


def near_duplicate_groups(docs: DataFrame, width: int = 5, similarity: float = 0.8,
                          key: str = "doc_id") -> DataFrame:
    """Group documents whose shingle sets are linked, directly or through others.

    Words end at white space and A-Z are lower-cased.  Two documents are
    linked if the intersection of their sets of ``width``-word shingles has at
    least ``similarity`` (in whole percent) of their union.  Returns ``key``,
    ``n_shingles`` and ``component_id``, the smallest key of the group.
    Documents without words, or with a null text, are groups of their own.
    Keys are unique.
    """
    known = materialize(sketch_documents(docs, width, key).withColumnRenamed(key, "id"), "sketches")
    firsts = known.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first"))
    sketches = known.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
    buckets = sketches.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("center"), F.max("id").alias("last")).where(
        "center < last").select("bucket", "center")
    buckets = materialize(buckets.join(shared, "bucket"), "buckets")
    near = docs.select(F.col(key).alias("id"), "text").join(buckets.select("id").distinct(), "id")
    sets = materialize(map_texts(near, lambda block: {"shingles": [
        _pack(s) for s in shingle_sets(block, width)]}, "shingles binary", keep=["id"]), "sets")
    likely = _maybe_similar(buckets.select("center", "id"), sketches, similarity - MARGIN)
    groups = connected_components(_compare(likely, sets, similarity))
    blocks = _blocks(buckets, groups)
    if not blocks.isEmpty():
        joining = _tile_links(_tiles(blocks, sets), similarity)
        groups = connected_components(groups.toDF("center", "id").union(joining))
    traced = (known.join(firsts, "set_key", "left")
              .select("id", "n_shingles", F.coalesce("first", "id").alias("first"))
              .join(groups.withColumnRenamed("id", "first"), "first", "left"))
    return traced.select(F.col("id").alias(key), "n_shingles",
                         F.coalesce("component", "first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8,
                         key: str = "doc_id") -> DataFrame:
    """One row of each group, the one with the smallest key, with all its columns.

    Keys may be null or repeated: rows are numbered before they are grouped,
    and a row with a key goes before one without.
    """
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicate_groups(rows, width, similarity, "__row")
    kept = groups.join(rows.select("__row", F.col(key).alias("own")), "__row").groupBy(
        "component_id").agg(F.min(F.struct(F.col("own").isNull(), "own", "__row")).alias("least"))
    return rows.join(kept.select(F.col("least.__row").alias("__row")), "__row", "left_semi").select(
        *(F.col(f"`{c}`") for c in docs.columns))
