"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random

import pytest

from ratecraft.llm.spelling import count_words, letter_runs, spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    """Word to form, root, n, n_near and form_n, by looking at every pair."""
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[word]:
            forms[word] = best
    found = {}
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        found[word] = (form, root, n, len(near[word]), counts.get(form))
    return found


@pytest.mark.parametrize("group_words", [50_000, 3])
def test_variants_equal_all_pairs(spark, group_words):
    """Also where groups are so small that they must be split again and again."""
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(250)}
    words |= {"🙂bc", "z" * 3000, "z" * 2999, "z" * 1500 + "y" + "z" * 1499, "zz", "z"}
    counts = {w: draw.choice([1, 2, 3, 4, 8, 8, 50]) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling_variants(table, group_words=group_words).collect()
    assert len(found) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(counts)


def test_chains_of_forms_end_at_the_last(spark):
    counts = {"a" * k: 2 ** k for k in range(1, 12)}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.root for r in found} == {"a" * 11}


def test_words_of_odd_texts(spark):
    texts = [None, "", "ÀB–ab Àb", "ÀB", "x1y", "straße STRASSE", "word " * 3]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, word string")
    runs = letter_runs(docs)
    assert sorted((r.doc_id, r.word) for r in runs.collect()) == [
        (2, "ab"), (2, "Àb"), (2, "Àb"), (3, "Àb"), (4, "x"), (4, "y"), (5, "strasse"), (5, "straße"),
        (6, "word"), (6, "word"), (6, "word")]
    assert [tuple(r) for r in count_words(runs, 2, 3).orderBy("word").collect()] == [("word", 3), ("Àb", 3)]
    assert spelling_variants(count_words(runs.where("false"))).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(count_words(runs), ratio=1)
