"""Large sets of similar texts, few of them linked, are grouped as by comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ratecraft.llm import near_duplicates

BOILERPLATE = [f"w{i}" for i in range(300)]


def forms(count: int, values: int) -> list[str]:
    """Made-up forms of 20 fields: links are few, and most pairs fall just short."""
    draw, texts = random.Random(values), []
    for _ in range(count):
        words = list(BOILERPLATE)
        words[5:285:14] = [f"f{k}v{draw.randrange(values)}" for k in range(20)]
        texts.append(" ".join(words))
    return texts


def edited_copies(count: int, edits: int) -> list[str]:
    """Made-up copies of one text with words of their own, two copies in three sharing some."""
    draw, texts = random.Random(edits), []
    for i in range(count):
        words = list(BOILERPLATE)
        for at in draw.sample(range(5, 295, 3), edits):
            words[at] = f"e{at}x{i if i % 3 else 0}"
        texts.append(" ".join(words))
    return texts


def all_pairs_groups(texts: list[str]) -> list[int]:
    sets = [{" ".join(t.split()[i:i + 3]) for i in range(len(t.split()) - 2)} for t in texts]
    column = {s: k for k, s in enumerate(sorted(set().union(*sets)))}
    matrix = np.zeros((len(texts), len(column)), np.float32)
    for row, own in zip(matrix, sets):
        row[[column[s] for s in own]] = 1
    shared, size = matrix @ matrix.T, matrix.sum(1)
    linked = 100 * shared >= 85 * (size[:, None] + size - shared)
    group = np.arange(len(texts))
    while True:
        least = np.where(linked, group, len(texts)).min(1)
        if (least == group).all():
            return group.tolist()
        group = least


@pytest.mark.parametrize("texts, tile_size", [
    (forms(300, 3), 40_000), (forms(600, 4), near_duplicates.TILE_SIZE), (edited_copies(600, 5), 40_000)],
    ids=["forms of 3 values", "forms of 4 values", "edited copies"])
def test_groups_equal_all_pairs(spark, monkeypatch, texts, tile_size):
    """Also where blocks are dealt over several tiles."""
    monkeypatch.setattr(near_duplicates, "TILE_SIZE", tile_size)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, 3, 0.85).collect()}
    assert [found[i] for i in range(len(texts))] == all_pairs_groups(texts)


def test_tiles_grow_with_the_members_of_a_block(spark, monkeypatch):
    """With a few members outside the largest group, a block of many tiles sends each member about once."""
    monkeypatch.setattr(near_duplicates, "TILE_SIZE", 5_000)
    members = spark.createDataFrame([(i, min(i, 10), 0) for i in range(1000)], "id long, component long, block long")
    sets = members.selectExpr("id", "cast(repeat('x', 600) as binary) as shingles")
    tiles = near_duplicates._tiles(members, sets)
    assert tiles.select("unit").distinct().count() == 40
    assert tiles.where("not outer").count() == 1000 and tiles.where("outer").count() == 10 * 40


def test_links_of_a_tile_only_join_groups():
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in range(0, 60, 2)]
    links = near_duplicates.joining_links(sets, sets, np.tile(np.arange(30), 2), 80)
    assert len(links) == 29
    assert all(abs(a - b) * 2 <= 11 for a, b in links)
