"""Gradient-boosted trees for two classes, grown level by level on binned features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees: per tree and inner node a feature and threshold, per leaf a value."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - inner]
        return out


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.2, penalty: float = 1.0) -> BoostedTrees:
    """Boost on the logistic loss; ``y`` is 0 or 1."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], 1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    score, base = np.full(len(y), np.log(share / (1 - share))), float(np.log(share / (1 - share)))
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        feature, threshold = np.zeros(2**depth - 1, np.int64), np.full(2**depth - 1, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            best = np.full(width, 1e-6)
            for k, edge in enumerate(edges):
                cell = (node - first) * BINS + binned[:, k]
                g = np.bincount(cell, slope, width * BINS).reshape(width, BINS).cumsum(1)
                h = np.bincount(cell, curve, width * BINS).reshape(width, BINS).cumsum(1)
                gain = g**2 / (h + penalty) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + penalty) - g[:, -1:] ** 2 / (h[:, -1:] + penalty)
                at = gain[:, : len(edge)].argmax(1) if len(edge) else np.zeros(width, np.int64)
                top = gain[np.arange(width), at]
                for n in np.flatnonzero(top > best) if len(edge) else ():
                    best[n], feature[first + n], threshold[first + n] = top[n], k, edge[at[n]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        leaf = node - (2**depth - 1)
        value = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, curve, 2**depth) + penalty)
        score += value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(value)
    return BoostedTrees(np.array(features), np.array(thresholds), np.array(leaves), base)
