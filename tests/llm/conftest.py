"""Small documents for the corpus operators."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["the", "on", "er", "in", "tion", "ea", "st", "ou", "re", "an", "é", "ñ", "ü"]


def invented_text(seed: int, words: int) -> str:
    """Made-up prose; equal seeds give equal texts."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, tiny, very long, repeated and control-character texts."""
    return [None, "", "   \n\t ", "a", "one two", "\x1c\x1d \x85 x", "é" * 5, "🙂 ok 🙂",
            "word " * 60, "x" * 5000, invented_text(1, 30_000), invented_text(2, 80),
            invented_text(2, 80), "<|endoftext|> a\n\n<|endoftext|>", "line one\nline one\n\n"]
