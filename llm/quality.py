"""Document quality from a generalised additive model with pairwise interactions.

The score is a sum of lookup tables: one per feature and one per chosen pair of features. Boosting
visits the tables in turn and adds a shallow tree's leaf values each time, so every effect can be read
off its table, and scoring is a few table lookups and additions per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.batches import rows_where, small_batches
from llm.labelled import held_out, training_texts
from llm.text_features import FEATURES, text_features

SCORES = "doc_id bigint, held_out boolean, score double, predicted int"


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values of a small regression tree over the cells of a table with one or two axes."""
    total, mass = gradient.sum(), weight.sum() + 1.0
    best, cut = total ** 2 / mass + 1e-6, None
    for axis in range(gradient.ndim if depth else 0):
        other = tuple(a for a in range(gradient.ndim) if a != axis)
        left, left_mass = gradient.sum(other).cumsum()[:-1], weight.sum(other).cumsum()[:-1] + 1.0
        gain = left ** 2 / left_mass + (total - left) ** 2 / (mass + 1.0 - left_mass)
        if len(gain) and gain.max() > best:
            best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
    if cut is None:
        return np.full(gradient.shape, total / mass)
    halves = zip(np.split(gradient, [cut[1]], cut[0]), np.split(weight, [cut[1]], cut[0]))
    return np.concatenate([shallow_tree(g, w, depth - 1) for g, w in halves], cut[0])


@dataclass
class AdditiveModel:
    """Bin edges of each feature, and a table of effects for each feature and chosen pair."""

    bins: int = 24
    rounds: int = 120
    rate: float = 0.15
    pairs: int = 6
    edges: list[np.ndarray] = field(default_factory=list)
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)
    intercept: float = 0.0

    def _binned(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, features.T)])

    def _cells(self, binned: np.ndarray, key: tuple[int, ...]) -> np.ndarray:
        return np.ravel_multi_index(binned[:, key].T, (self.bins,) * len(key))

    def _boost(self, binned: np.ndarray, labels: np.ndarray, keys: list[tuple[int, ...]], margin: np.ndarray) -> None:
        cells = {key: self._cells(binned, key) for key in keys}
        for key in keys:
            self.tables.setdefault(key, np.zeros((self.bins,) * len(key)))
        for _ in range(self.rounds):
            for key in keys:
                chance = 1 / (1 + np.exp(-margin))
                shape, size = self.tables[key].shape, self.tables[key].size
                step = self.rate * shallow_tree(
                    np.bincount(cells[key], labels - chance, size).reshape(shape),
                    np.bincount(cells[key], chance * (1 - chance), size).reshape(shape), depth=2)
                self.tables[key] += step
                margin += step.ravel()[cells[key]]

    def fit(self, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Single-feature tables first; then tables for the pairs that explain most of what is left."""
        if not len(labels):
            self.edges = [np.empty(0)] * features.shape[1]
            return self
        quantiles = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, quantiles)) for column in features.T]
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.intercept = float(np.log(share / (1 - share)))
        binned, margin = self._binned(features), np.full(len(labels), self.intercept)
        self._boost(binned, labels, [(i,) for i in range(features.shape[1])], margin)
        left = labels - 1 / (1 + np.exp(-margin))
        size = self.bins ** 2

        def explained(pair: tuple[int, int]) -> float:
            cells = self._cells(binned, pair)
            return float((np.bincount(cells, left, size) ** 2 / (np.bincount(cells, minlength=size) + 5)).sum())

        strongest = sorted(combinations(range(features.shape[1]), 2), key=explained)[-self.pairs:]
        self._boost(binned, labels, strongest, margin)
        return self

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        binned = self._binned(features)
        margin = np.full(len(features), self.intercept)
        for key, table in self.tables.items():
            margin += table.ravel()[self._cells(binned, key)]
        return 1 / (1 + np.exp(-margin))


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = 6000) -> AdditiveModel:
    """Learn from at most `per_class` labelled documents of each class, leaving out the held-out third."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = text_features(batch["text"]).tolist()
            yield pa.record_batch({"features": pa.array(rows, pa.list_(pa.float64())), "label": batch["label"]})

    sample = training_texts(docs, labels, "quality", per_class)
    rows = sample.mapInArrow(describe, "features array<double>, label int").toPandas()
    rows = rows.sort_values("label").reset_index(drop=True)
    features = np.array(rows["features"].tolist(), float).reshape(len(rows), len(FEATURES))
    return AdditiveModel().fit(features, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, keep: float = 0.5) -> DataFrame:
    """Chance that each document is good, and 1 in `predicted` if that is at least `keep`.

    One row per input row, repeated ones included. A null text is scored as an empty one; other columns
    than doc_id and text are ignored. A model without training rows gives 0.5 to all.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = model.score(text_features(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "score": scores,
                                   "predicted": (scores >= keep).astype(np.int32)})

    return docs.select(F.col("doc_id").cast("bigint"), held_out(F.col("doc_id")).alias("held_out"), "text") \
        .mapInArrow(score, SCORES)


def keep_good(docs: DataFrame, model: AdditiveModel, keep: float = 0.5) -> DataFrame:
    """The rows whose texts are good with a chance of at least `keep`, unchanged."""
    return rows_where(docs, lambda texts: model.score(text_features(texts)) >= keep)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, by a model learnt from the labelled ones."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return score_quality(docs, fit_quality_model(docs, labels))
