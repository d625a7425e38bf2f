"""Toxicity from a factorization machine over hashed terms.

Besides a weight, every term has a short vector; the product of two terms' vectors is the weight of
their meeting in one text. So an insult beside the mention of a group can count for more than both do
alone. Terms are words and their first letters, which stand for a word's other endings.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.batches import rows_where, small_batches
from llm.chunks import ChunkTable
from llm.labelled import held_out, training_texts

SCORES = "doc_id bigint, held_out boolean, score double, predicted int"
LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
BITS = 22


def word_terms(chunk: str) -> list[int]:
    """Hashes of a chunk's words in lower case, and of their stems."""
    found = []
    for word in LETTERS.findall(chunk.lower()):
        found += [word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)]
    return [xxhash.xxh32_intdigest(term) >> (32 - BITS) for term in found]


def text_terms(texts: pa.Array, table: ChunkTable) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of every text in one array, and the number of the text of each."""
    texts = pc.fill_null(texts, "")
    ids, offsets = table.encode(pc.split_pattern(pc.replace_substring(texts, "\n", " "), " "))
    keys = np.unique(np.repeat(np.arange(len(texts)), np.diff(offsets)) << 32 | ids)
    return keys & 0xFFFFFFFF, keys >> 32


@dataclass
class FactorizationMachine:
    """Binary classifier on sets of terms: bias, one weight per term, one vector per term."""

    factors: int = 8
    epochs: int = 100
    rate: float = 0.1
    decay: float = 1e-5
    most_terms: int = 4096
    surprise: float = 4.0
    seed: int = 7
    vocabulary: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    bias: float = 0.0
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    vectors: np.ndarray = field(default_factory=lambda: np.empty((0, 8)))

    def _choose(self, terms: np.ndarray, docs: np.ndarray, labels: np.ndarray) -> None:
        """Keep the terms whose share among the two classes differs by more than chance makes likely."""
        names, rows = np.unique(terms, return_inverse=True)
        seen = np.bincount(rows)
        toxic = np.bincount(rows, labels[docs])
        share = labels.mean()
        surprise = (toxic - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
        strongest = np.argsort(-np.abs(surprise), kind="stable")[:self.most_terms]
        self.vocabulary = np.sort(names[strongest[(np.abs(surprise) > self.surprise)[strongest]]])

    def margin(self, rows: np.ndarray, docs: np.ndarray, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the sum of its terms' vectors."""
        vectors = self.vectors[rows]
        sums = np.column_stack([np.bincount(docs, column, n_docs) for column in vectors.T])
        squares = np.bincount(docs, (vectors ** 2).sum(1), n_docs)
        linear = np.bincount(docs, self.weights[rows], n_docs)
        return self.bias + linear + ((sums ** 2).sum(1) - squares) / 2, sums

    def fit(self, terms: np.ndarray, docs: np.ndarray, labels: np.ndarray) -> FactorizationMachine:
        """Full-batch training with step sizes adapted to each weight's past gradients."""
        if len(labels) == 0 or labels.min() == labels.max():
            self.bias = 0.0 if len(labels) == 0 else float(labels[0] * 8 - 4)
            return self
        self._choose(terms, docs, labels)
        rows, docs = self.rows(terms, docs)
        random = np.random.default_rng(self.seed)
        self.weights = np.zeros(len(self.vocabulary))
        self.vectors = random.normal(0, 0.05, (len(self.vocabulary), self.factors))
        past = [np.full(1, 1e-6), np.full(len(self.weights), 1e-6), np.full(self.vectors.shape, 1e-6)]
        for _ in range(self.epochs):
            margin, sums = self.margin(rows, docs, len(labels))
            error = (1 / (1 + np.exp(-margin)) - labels) / len(labels)
            pull = error[docs]
            towards = pull[:, None] * (sums[docs] - self.vectors[rows])
            steps = [error.sum(keepdims=True), np.bincount(rows, pull, len(self.weights)) + self.decay * self.weights,
                     np.column_stack([np.bincount(rows, column, len(self.weights)) for column in towards.T])
                     + self.decay * self.vectors]
            for seen, step in zip(past, steps):
                seen += step ** 2
                step *= self.rate / np.sqrt(seen)
            self.bias -= float(steps[0][0])
            self.weights -= steps[1]
            self.vectors -= steps[2]
        return self

    def rows(self, terms: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the terms in the vocabulary; terms outside it go."""
        if not len(self.vocabulary):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == terms
        return at[known], docs[known]

    def score(self, terms: np.ndarray, docs: np.ndarray, n_docs: int) -> np.ndarray:
        """Chance of label 1 for each text."""
        return 1 / (1 + np.exp(-self.margin(*self.rows(terms, docs), n_docs)[0]))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> FactorizationMachine:
    """Learn from at most `per_class` labelled documents of each class, leaving out the held-out third."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(lambda chunks: list(map(word_terms, chunks)), np.int64)
        for batch in small_batches(batches):
            terms, rows = text_terms(batch["text"], table)
            ends = np.searchsorted(rows, np.arange(len(batch) + 1))
            terms = terms.astype(np.int32)
            yield pa.record_batch({"terms": pa.array([terms[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                                   "label": batch["label"]})

    rows = training_texts(docs, labels, "toxic", per_class).mapInArrow(describe, "terms binary, label int").toPandas()
    rows = rows.sort_values(["label", "terms"])
    terms = [np.frombuffer(found, np.int32) for found in rows["terms"]]
    return FactorizationMachine().fit(np.concatenate([np.empty(0, np.int64), *terms]),
                                      np.repeat(np.arange(len(terms)), list(map(len, terms))), rows["label"].to_numpy(float))


def text_scorer(model: FactorizationMachine) -> Callable[[pa.Array], np.ndarray]:
    """Scores texts, looking up the terms of each distinct word once."""
    known = set(model.vocabulary.tolist())
    table = ChunkTable(lambda chunks: [[t for t in word_terms(c) if t in known] for c in chunks], np.int64)
    return lambda texts: model.score(*text_terms(texts, table), len(texts))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, reject: float = 0.7) -> DataFrame:
    """Chance that each document is toxic, and 1 in `predicted` if that is at least `reject`.

    One row per input row, repeated ones included. A null text is scored as an empty one, by the model's
    bias alone; other columns than doc_id and text are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = text_scorer(model)
        for batch in small_batches(batches):
            scores = scorer(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": scores,
                                   "predicted": (scores >= reject).astype(np.int32)})

    return docs.select(F.col("doc_id").cast("bigint"), held_out(F.col("doc_id")).alias("held_out"), "text") \
        .mapInArrow(score, SCORES)


def drop_toxic(docs: DataFrame, model: FactorizationMachine, reject: float = 0.7) -> DataFrame:
    """The rows whose texts are toxic with a chance below `reject`, unchanged."""
    scorers: list[Callable[[pa.Array], np.ndarray]] = []  # made on the executor, at the first batch

    def keep(texts: pa.Array) -> np.ndarray:
        if not scorers:
            scorers.append(text_scorer(model))
        return scorers[0](texts) < reject

    return rows_where(docs, keep)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model learnt from the labelled ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return score_toxicity(docs, fit_toxicity_model(docs, labels))
