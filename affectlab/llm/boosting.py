"""Gradient-boosted decision trees for two classes, trained and applied with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: split features, thresholds and leaf values."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while inner and (node[0] if len(node) else inner) < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - inner]
        return out


def fit_boosted(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
    """Fit log-odds of ``y`` by Newton boosting over quantile bins of the features."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], 1)
    inner = 2**depth - 1
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    score = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for k in range(inner):
            own = np.flatnonzero(node == k)
            best = 1e-6
            for f, c in enumerate(cuts):
                if not len(own) or not len(c):
                    continue
                left = np.cumsum(np.bincount(binned[own, f], slope[own], len(c) + 1))
                weight = np.cumsum(np.bincount(binned[own, f], bend[own], len(c) + 1))
                total, mass = left[-1], weight[-1]
                left, weight = left[:-1], weight[:-1]
                gain = left**2 / (weight + 1) + (total - left) ** 2 / (mass - weight + 1) - total**2 / (mass + 1)
                if gain.max() > best:
                    best, at = gain.max(), int(gain.argmax())
                    features[t, k], thresholds[t, k] = f, c[at]
            node[own] = 2 * k + 1 + (x[own, features[t, k]] > thresholds[t, k])
        slot = node - inner
        leaves[t] = rate * np.bincount(slot, slope, inner + 1) / (np.bincount(slot, bend, inner + 1) + 1)
        score += leaves[t][slot]
    return BoostedTrees(start, features, thresholds, leaves)
