"""Gradient-boosted decision trees for two classes, fitted on a bounded sample and scored anywhere."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Complete trees of equal depth over binned features; each tree corrects the sum of those before it."""

    trees: int = 60
    depth: int = 4
    bins: int = 32
    rate: float = 0.2
    edges: list[np.ndarray] = field(default_factory=list)
    fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def _binned(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(edges, column, "left") for edges, column in zip(self.edges, features.T)])

    def _tree(self, binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature and bin of every split, level by level, and the leaves' values."""
        n, width = binned.shape
        features, cuts, node = [], [], np.zeros(n, np.int64)
        for level in range(self.depth):
            shape = (1 << level, width, self.bins)
            cells = ((node[:, None] * width + np.arange(width)) * self.bins + binned).ravel()
            left, mass = (np.bincount(cells, np.repeat(values, width), np.prod(shape)).reshape(shape).cumsum(2)
                          for values in (gradient, weight))
            total, whole = left[:, :, -1:], mass[:, :, -1:]
            gain = left ** 2 / (mass + 1) + (total - left) ** 2 / (whole - mass + 1)
            best = gain.reshape(1 << level, -1).argmax(1)
            features.append(best // self.bins)
            cuts.append(best % self.bins)
            node = 2 * node + (binned[np.arange(n), features[-1][node]] > cuts[-1][node])
        leaves = np.bincount(node, gradient, 1 << self.depth) / (np.bincount(node, weight, 1 << self.depth) + 1)
        return np.concatenate(features), np.concatenate(cuts), leaves * self.rate

    def _value(self, binned: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        features, cuts, leaves = tree
        rows, node = np.arange(len(binned)), np.zeros(len(binned), np.int64)
        for level in range(self.depth):
            split = node + (1 << level) - 1
            node = 2 * node + (binned[rows, features[split]] > cuts[split])
        return leaves[node]

    def fit(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        quantiles = np.linspace(0, 1, self.bins)[1:-1]
        self.edges = [np.unique(np.quantile(column, quantiles)) for column in features.T]
        binned, margin = self._binned(features), np.zeros(len(labels))
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-margin))
            self.fitted.append(self._tree(binned, labels - chance, chance * (1 - chance)))
            margin += self._value(binned, self.fitted[-1])
        return self

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row."""
        binned, total = self._binned(features), np.zeros(len(features))
        for tree in self.fitted:
            total += self._value(binned, tree)
        return total
