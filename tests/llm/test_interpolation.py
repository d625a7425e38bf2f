"""Deleted interpolation against a word-by-word version with dictionaries."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from llm import ngram_blocks
from llm.interpolation import interpolated_scores, learn_weights
from tests.llm.rows import documents, odd_documents, prose


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
    return ["<start>", *re.findall(r"[^\x20\x09-\x0D]+", lower), "<end>"]


def counted(texts: list[str | None]) -> Counter:
    """Frequencies of all one- to three-word sequences, as tuples."""
    found = Counter()
    for words in map(tokens, texts):
        found.update(tuple(words[max(i - n + 1, 0):i + 1]) for i in range(len(words)) for n in (1, 2, 3) if n == 1 or i >= n - 1)
    return found


def chances(words: list[str], i: int, counts: Counter, n_tokens: int, n_words: int) -> tuple[tuple[int, int], list[float]]:
    """Bucket of the context and relative frequencies of the sequences that end at word i."""
    found = [(counts[words[i],] + 0.5) / (n_tokens + 0.5 * (n_words + 1))]
    bucket = (0, 0)
    for n in (2, 3):
        # the first word of a text has the start mark as its whole context
        context, whole = tuple(words[max(i - n + 1, 0):i]), tuple(words[max(i - n + 1, 0):i + 1])
        seen = counts[context]
        found.append(counts[whole] / seen if seen else 0)
        bucket = (n - 1, int(math.log2(seen))) if seen else bucket
    return bucket, found


def expected_scores(texts, trained, deleted):
    """Base score and score per text, with expectation-maximisation token by token."""
    counts = counted([text for text, used in zip(texts, trained) if used])
    rest = counted([text for text, used, out in zip(texts, trained, deleted) if used and not out])
    singles = {key[0]: n for key, n in counts.items() if len(key) == 1 and key[0] != "<start>"}
    size = sum(singles.values()), len(singles)
    held = defaultdict(list)
    for text in [text for text, used, out in zip(texts, trained, deleted) if used and out]:
        words = tokens(text)
        for i in range(1, len(words)):
            bucket, found = chances(words, i, rest, *size)
            held[bucket].append(found)
    weights = {}
    for level in range(3):
        for power in range(64):
            if (level, power) not in held and power:
                weights[level, power] = weights[level, power - 1]
                continue
            found = np.array(held.get((level, power), np.zeros((0, 3))))[:, :level + 1]
            share = np.full(level + 1, 1 / (level + 1))
            for _ in range(100):
                parts = found * share
                share = ((parts / parts.sum(1, keepdims=True)).sum(0) + 1) / (len(found) + level + 1)
            weights[level, power] = share
    for text in texts:
        words = tokens(text)
        base = score = 0.0
        for i in range(1, len(words)):
            bucket, found = chances(words, i, counts, *size)
            base += math.log10(found[0])
            score += math.log10(sum(weight * chance for weight, chance in zip(weights[bucket], found)))
        yield len(words) - 1, sum(word in singles for word in words[1:]), size[0], base, score


@pytest.mark.parametrize("small", [False, True])
def test_scores_equal_a_version_with_dictionaries(spark, monkeypatch, small):
    if small:  # many blocks and many hash ranges give the same result
        monkeypatch.setattr(ngram_blocks, "BLOCK_TOKENS", 1500)
        monkeypatch.setattr(ngram_blocks, "RANGE_KEYS", 4000)
    texts = [prose(200 + i, i % 35) for i in range(40)] + [None, "", "  A\x0bb\x1cc\td ", "The THE the é É"]
    docs = documents(spark, texts)
    found = interpolated_scores(docs, F.col("doc_id") % 5 != 1, F.col("doc_id") % 5 == 2).orderBy("doc_id").collect()
    expected = list(expected_scores(texts, [i % 5 != 1 for i in range(44)], [i % 5 == 2 for i in range(44)]))
    assert [(row.n_tokens, row.n_known, row.train_tokens) for row in found] == [row[:3] for row in expected]
    assert [row.base_score for row in found] == pytest.approx([row[3] for row in expected], rel=1e-9)
    assert [row.score for row in found] == pytest.approx([row[4] for row in expected], rel=2e-3)


def test_weights_follow_the_useful_length():
    cells = pd.DataFrame({"bucket": [64, 64, 65], "ratio2": [50.0, 0.0, 0.1], "n": [900, 100, 1000]})
    weights = learn_weights(cells, 2)
    assert weights[64, 1] > 0.8 and weights[65, 1] < 0.01 and (weights[66] == weights[65]).all()
    assert np.allclose(weights.sum(1), 1)


def test_held_out_texts_gain_from_context(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    scores = interpolated_scores(docs, F.col("doc_id") % 4 != 0, F.col("doc_id") % 4 == 1).where("doc_id % 4 = 0")
    base, score = scores.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.9 * base


def test_odd_rows_and_empty_table(spark):
    docs, texts = odd_documents(spark)
    always, never = F.lit(True), F.lit(False)
    found = interpolated_scores(docs, always, never).collect()
    assert sorted(row.n_tokens for row in found) == sorted(len(tokens(text)) - 1 for text in texts)
    assert all(row.score <= 0 and row.n_known == row.n_tokens for row in found)
    assert all(row.n_known == 0 for row in interpolated_scores(docs, never, never).collect())
    assert interpolated_scores(docs.limit(0), always, never).count() == 0
