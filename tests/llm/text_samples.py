"""Small made-up documents for the tests of the text operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Component string"
SYLLABLES = {
    "en": "the and ing tion er on at en to ly with was".split(),
    "de": "der und sch ung ein ich keit ver ge zu über das".split(),
    "fr": "les des eau ment que ou tion é la aux et une".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Invented text of so many words, always the same for a seed."""
    rng = random.Random(f"{seed}{lang}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, texts, langs=None, sources=None):
    """A table like ``documents``, with a column whose name differs from a computed one by case only."""
    n = len(texts)
    rows = zip(range(n), texts, langs or ["en"] * n, sources or ["a"] * n, [0] * n, ["x"] * n, strict=True)
    return spark.createDataFrame(list(rows), SCHEMA)


ODD_TEXTS = [None, "", " ", "\n\t \x0b", "a", "é▁ x", "same text here", "same text here", "x" * 300_000, "word " * 50_000]
