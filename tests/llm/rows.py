"""Small made-up tables that the corpus tests share."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _found string"

#: Texts that are easy to get wrong: null, empty, white space alone, one word, a long one, bytes outside ASCII.
ODD_TEXTS = [None, "", " \n\t ", "word", "Straße ça 日本語 🎉", "x" * 5000, "a b " * 4000, "!!! ??? 123", "\x1c\xa0　"]


def documents(spark, texts, lang="en", source="web"):
    """A documents table with an extra column; ids count from 0."""
    rows = [(k, t, lang, source, len(t or ""), "extra") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentences(words: list[str], count: int, length: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) for _ in range(length)) for _ in range(count)]
