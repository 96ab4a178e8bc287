"""Gradient-boosted trees for yes-or-no questions, small enough to fit in the driver."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees: the children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        every, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner] if node.size else 0
        return total


def fit(rows: np.ndarray, yes: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32, penalty: float = 1.0) -> BoostedTrees:
    """Fit log-odds by Newton steps on histograms of binned features."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T, strict=True)])
    n, width = binned.shape
    inner = (1 << depth) - 1
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log((yes.sum() + 1) / ((~yes).sum() + 1))))
    score = np.full(n, model.start)
    flat = binned + np.arange(width) * bins
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = yes - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first = (1 << level) - 1
            cells = ((node - first)[:, None] * (width * bins) + flat).ravel()
            shape = (1 << level, width, bins)
            size = int(np.prod(shape))
            g = np.bincount(cells, np.repeat(slope, width), size).reshape(shape).cumsum(axis=2)
            h = np.bincount(cells, np.repeat(bend, width), size).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            for k, own in enumerate(gain):
                feature, cut = np.unravel_index(own.argmax(), own.shape)
                if own[feature, cut] > 1e-6 and cut < len(edges[feature]):
                    model.feature[t, first + k], model.threshold[t, first + k] = feature, edges[feature][cut]
            node = 2 * node + 1 + (rows[np.arange(n), model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        model.value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + penalty)
        score += model.value[t][leaf]
    return model
