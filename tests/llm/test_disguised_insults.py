"""Insults with inserted, missing or separated characters are found in otherwise clean texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from ratecraft.llm.blocks import text_blocks
from ratecraft.llm.toxicity import joined_words, score_toxicity, train_toxicity
from tests.llm.conftest import invented_text

#: Made-up insults, so that no real one is needed.
INSULTS = ["blorfhead", "snargle", "wumpkin", "grotzer", "quibnark"]


def with_word(text: str, word: str) -> str:
    words = text.split(" ")
    return " ".join([*words[:len(words) // 2], word, *words[len(words) // 2:]])


@pytest.fixture(scope="module")
def model(spark):
    """Trained on made-up sentences, a quarter of them with an insult."""
    rows = [(i, with_word(invented_text(i, 40), INSULTS[i % 5]) if i % 4 == 0 else invented_text(i, 40), int(i % 4 == 0))
            for i in range(600)]
    return train_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))


@pytest.mark.parametrize("disguise", [
    lambda w, i, c: w, lambda w, i, c: w[:i] + c + w[i:], lambda w, i, c: w[:i] + "7" + w[i:],
    lambda w, i, c: w[:i] + "*" + w[i + 1:], lambda w, i, c: ".".join(w), lambda w, i, c: " ".join(w)],
    ids=["plain", "letter", "digit", "star", "dots", "spaces"])
def test_most_disguises_are_seen_through(spark, model, disguise):
    draw = random.Random(8)
    texts = [with_word(invented_text(1000 + k, 40), disguise(w, draw.randrange(2, len(w) - 1), draw.choice("aeklmuz")))
             for k, w in enumerate(INSULTS * 4)]
    scores = score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    assert scores.where("score >= 0.3").count() >= 18


def test_nearly_all_clean_texts_stay_below(spark, model):
    texts = [(i, invented_text(2000 + i, 40)) for i in range(100)] + [(100, None), (101, ""), (102, "1 2 . a")]
    scores = score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), model)
    assert scores.where("score >= 0.3").count() <= 5


def test_pieces_are_put_together():
    texts = ["a w*o.r-d, plain words.", None, "x i d i o t s y end", "", "é.é a1b2 1.5 -- z"]
    [block] = text_blocks([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})])
    joined = joined_words(block)
    assert [joined.text(i).decode() for i in range(5)] == ["word ", "", "xidiotsy ", "", "éé ab "]
    assert np.diff(joined.offsets).sum() == len(joined.data)
