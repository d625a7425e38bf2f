"""Quality, toxicity and repetition: held-out accuracy, brute force and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from llm.chunks import ChunkTable
from llm.quality import AdditiveModel, fit_quality_model, keep_good, quality_scores, score_quality
from llm.repetition import describe_texts, longest_repeats, repetition_rules
from llm.toxicity import (FactorizationMachine, drop_toxic, fit_toxicity_model, score_toxicity, text_terms, toxicity_scores,
                          word_terms)
from tests.llm.rows import ODD_TEXTS, odd_documents, prose


def held_out_accuracy(scores, labels, label):
    known = {r.doc_id: r[label] for r in labels.collect() if r[label] is not None}
    rows = [r for r in scores.collect() if r.held_out and r.doc_id in known]
    return rows, np.mean([r.predicted == known[r.doc_id] for r in rows]), known


def test_classifiers_on_held_out_documents(spark, data_root):
    source = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{source}/labels.parquet")
    rows, accuracy, _ = held_out_accuracy(quality_scores(spark, source), labels, "quality")
    assert len(rows) > 100 and accuracy > 0.97
    _, accuracy, _ = held_out_accuracy(toxicity_scores(spark, source), labels, "toxic")
    assert accuracy > 0.97


@pytest.mark.xfail(reason="some 300 toxic examples are too few to learn the insults of every language")
def test_toxicity_catches_most_and_spares_the_rest(spark, data_root):
    source = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{source}/labels.parquet")
    rows, _, known = held_out_accuracy(toxicity_scores(spark, source), labels, "toxic")
    assert np.mean([r.predicted for r in rows if known[r.doc_id] == 1]) > 0.85
    assert not any(r.predicted for r in rows if known[r.doc_id] == 0)


def test_additive_model_learns_an_interaction():
    random_rows = np.random.default_rng(1).random((4000, 4))
    labels = ((random_rows[:, 0] > 0.5) ^ (random_rows[:, 2] > 0.5)).astype(float)
    model = AdditiveModel().fit(random_rows[:3000], labels[:3000])
    assert (0, 2) in model.tables
    assert np.mean((model.score(random_rows[3000:]) > 0.5) == labels[3000:]) > 0.95


def test_factorization_machine_learns_a_pair_of_terms():
    """Made-up texts: a slur word counts only beside the mention of a group."""
    pick = random.Random(2)
    texts, labels = [], []
    for _ in range(3000):
        words = pick.sample([f"plain{i}" for i in range(60)], 8)
        slur, group = pick.random() < 0.5, pick.random() < 0.5
        texts.append(" ".join(words + ["slurword"] * slur + ["groupname"] * group))
        labels.append(float(slur and group))
    table = ChunkTable(lambda chunks: list(map(word_terms, chunks)), np.int64)
    model = FactorizationMachine(epochs=200).fit(*text_terms(pa.array(texts), table), np.array(labels))
    score = lambda text: model.score(*text_terms(pa.array([text]), table), 1)[0]
    assert score("plain1 slurword groupname") > 0.7 > 0.3 > max(score("plain1 slurword"), score("plain1 groupname"))


def test_scores_of_odd_rows(spark, data_root):
    docs, texts = odd_documents(spark)
    labelled = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    for fit, score, choose in ((fit_quality_model, score_quality, keep_good), (fit_toxicity_model, score_toxicity, drop_toxic)):
        model = fit(labelled, labels)
        rows = score(docs, model).collect()
        assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
        assert score(docs.limit(0), model).count() == 0
        assert choose(docs, model).columns == docs.columns
        untrained = fit(labelled, labels.limit(0))
        assert {r.score for r in score(docs, untrained).collect()} == {0.5}


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def repetitive_texts():
    pick = random.Random(3)
    return [" ".join(pick.choice("abc") for _ in range(pick.randrange(120))) for _ in range(60)] + [
        "same line here\n" * 4, "word " * 500, "x\n \nx\n", "### | <b> &", *ODD_TEXTS, prose(200, 5) * 2]


def test_repetition_counts_match_brute_force():
    texts = repetitive_texts()
    found = describe_texts(pa.array(texts, pa.string()))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert list(zip(*[found[name].tolist() for name in names])) == [brute_force(text) for text in texts]


def test_longest_repeats_match_brute_force():
    pick = random.Random(6)
    rows = [[pick.randrange(3) for _ in range(pick.randrange(1, 40))] for _ in range(30)]
    words = np.array([w for row in rows for w in row])
    texts = np.repeat(np.arange(len(rows)), list(map(len, rows)))

    def longest(row, i):
        return max((next((k for k in range(len(row)) if i + k >= len(row) or j + k >= len(row) or row[i + k] != row[j + k]), len(row))
                    for j in range(len(row)) if j != i), default=0)

    assert longest_repeats(words, texts).tolist() == [longest(row, i) for row in rows for i in range(len(row))]


def test_repetition_verdicts(spark):
    docs, texts = odd_documents(spark)
    rows = repetition_rules(docs).collect()
    assert len(rows) == len(texts) and all(r.base_failed for r in rows if r.n_words < 10)
    assert all(not r.kept for r in rows if r.base_failed)
    assert {r.kept for r in rows if r.n_words == 60_000} == {True}
    assert repetition_rules(docs.limit(0)).count() == 0
