"""Text digests tell edited texts from unrelated ones."""

from __future__ import annotations

import random

from ratecraft.llm.fingerprints import fingerprint_texts, likeness
from tests.llm.conftest import invented_text


def on_own_topic(seed: int, words: int) -> str:
    """Made-up prose in which 80 words of its own come again and again."""
    return " ".join(random.Random(seed).choices(invented_text(seed, 80).split(), k=words))


def compared(spark, pairs):
    """Likeness of pairs of texts, by way of their digests; a column named like the result must not matter."""
    rows = [(i, a, b, "clash") for i, (a, b) in enumerate(pairs)]
    table = spark.createDataFrame(rows, "id long, a string, b string, fingerprint string")
    digests = fingerprint_texts(fingerprint_texts(table, "a"), "b", "other")
    found = digests.select("id", "fingerprint", "other", likeness("fingerprint", "other").alias("like"))
    return found.orderBy("id").collect()


def test_equal_texts_have_equal_digests(spark, odd_texts):
    for row in compared(spark, [(t, t or "") for t in odd_texts]):
        assert row.fingerprint == row.other and row.like == 1


def test_likeness_falls_with_the_share_that_changed(spark):
    pairs = []
    for seed, size in enumerate([40, 300, 4000]):
        text, other = on_own_topic(seed, size), on_own_topic(seed + 50, size)
        pairs += [(text, text[:len(text) * k // 4] + other[len(text) * k // 4:]) for k in (3, 2, 1, 0)]
    found = [r.like for r in compared(spark, pairs)]
    for a in range(0, len(found), 4):
        assert found[a:a + 4] == sorted(found[a:a + 4], reverse=True)
        assert found[a] > found[a + 3] + 0.4


def test_short_texts_differ(spark):
    short = [r.like for r in compared(spark, [("a", "b"), ("ok", "no"), ("", "word"), ("yes", "yes!"), (None, None)])]
    assert short[0] == short[2] == 0 and max(short[1], short[3]) < 0.6 and short[4] == 1


def test_missing_digests_and_empty_tables(spark):
    table = spark.createDataFrame([(None, None)], "a string, b string")
    assert table.select(likeness("a", "b").alias("like")).first().like is None
    assert fingerprint_texts(table.where("false"), "a").collect() == []
