"""Documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards pack boxes with liquor jugs and old maps of Köln".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

#: Null, empty, blank, one word, odd white space, other scripts, control characters, marker characters.
ODD_TEXTS = [None, "", " ", "\n\n", "word", "  two  words ", "a\tb\x0bc d　e", "漢字 かな 🎉👍🏽", "\x00 zero", "▁x ▁ y",
             "<|endoftext|> <s></s>", "don't DON'T we'll", "ΟΔΟΣ ΑΣ", "one. two! three? " * 3]


def prose(n_words: int, seed: int) -> str:
    """Sentences of random words; the same seed gives the same text."""
    pick = random.Random(seed)
    words = [pick.choice(WORDS) + str(pick.randrange(60)) for _ in range(n_words)]
    return " ".join(word + (".\n" if pick.random() < 0.05 else "." if pick.random() < 0.08 else "") for word in words)


def documents(spark, texts, **columns):
    """Documents 0, 1, ... with these texts; keyword arguments replace columns by lists."""
    rows = [(columns.get("doc_id", range(len(texts)))[i], text, "en", columns.get("source", ["site"] * len(texts))[i],
             None if text is None else len(text)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Odd texts, a very long one, repeated rows, a repeated id, a null id and clashing extra columns."""
    texts = ODD_TEXTS + [prose(60_000, 1), prose(300, 2), prose(300, 2), "twice", "twice"]
    ids = [*range(len(texts) - 3), len(texts) - 4, None, None]
    extra = {name: "'x'" for name in ("label", "ids", "block", "root", "text_key", "_id", "row", "lines", "part", "length", "score", "kept", "site", "total")}
    docs = documents(spark, texts, doc_id=ids)
    return docs.selectExpr("*", *[f"{value} AS {name}" for name, value in extra.items()]), texts
