"""Gradient-boosted trees on binned features, kept as flat arrays.

Every tree is complete: node i has the children 2i + 1 and 2i + 2. All rows go
down one level at a time, so scoring is a handful of numpy lookups a tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """start: log-odds without any tree; the others have one row per tree."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            at = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(len(leaves)))):
                at = 2 * at + 1 + (x[rows, features[at]] > thresholds[at])
            total += leaves[at - len(features)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15,
              bins: int = 64, least_rows: int = 20, ridge: float = 1.0) -> Trees:
    """Fits log loss with second-order steps; a split is the best boundary of a histogram.

    Rows with equal values are never told apart by their order, so the same rows
    give the same trees. With no rows, or one class only, the trees add nothing.
    """
    share = np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999)
    inner = 2**depth - 1
    out = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64),
                np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if len(np.unique(y)) < 2:
        return out
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    total = np.full(len(y), out.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        at = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, cuts in enumerate(edges):
                cell = (at - first) * bins + binned[:, f]
                g, h, n = (np.cumsum(np.bincount(cell, w, width * bins).reshape(width, bins), axis=1)
                           for w in (slope, curve, None))
                value = lambda a, b: a * a / (b + ridge)
                gain = value(g, h) + value(g[:, -1:] - g, h[:, -1:] - h) - value(g[:, -1:], h[:, -1:])
                gain[(n < least_rows) | (n[:, -1:] - n < least_rows)] = 0
                cut = gain.argmax(axis=1)
                for node in np.flatnonzero(gain[np.arange(width), cut] > best):
                    best[node] = gain[node, cut[node]]
                    out.features[t, first + node] = f
                    out.thresholds[t, first + node] = cuts[cut[node]]
            at = 2 * at + 1 + (x[np.arange(len(y)), out.features[t, at]] > out.thresholds[t, at])
        leaf = at - inner
        out.leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        total += out.leaves[t, leaf]
    return out
