"""Histogram gradient-boosted trees for two classes, in numpy.

Feature values are replaced by their bin, and a split is searched over the bins' sums of gradients and
second derivatives.  A trained model is five arrays with one row per tree and one column per node in heap
order (children of node i: 2i + 1 and 2i + 2), so all rows walk down a tree together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    start: float  # log odds before the first tree
    feature: np.ndarray
    threshold: np.ndarray  # rows above it go right; infinite where a node has no split
    value: np.ndarray  # what a leaf adds; inner nodes hold the value of their only path, or 0
    depth: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def bin_edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
    """Per feature, up to ``bins - 1`` edges between quantiles of its distinct values."""
    edges = []
    for column in x.T:
        seen = np.unique(column)
        if len(seen) > bins:
            seen = np.unique(np.quantile(column, np.linspace(0, 1, bins), method="nearest"))
        edges.append((seen[:-1] + seen[1:]) / 2)
    return edges


def train(x: np.ndarray, y: np.ndarray, n_trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64,
          least_rows: int = 20, penalty: float = 1.0) -> Trees:
    """Boost trees of one depth on the logistic loss of labels ``y`` (0 or 1).

    With labels of one class only, every score is that class's share, moved towards one half as if one
    more row of each class were there.
    """
    n, n_features = x.shape
    share = (y.sum() + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    if not n or y.min() == y.max():
        n_trees = 0
    edges = bin_edges(x, bins)
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T, strict=True)], 1) if n_trees else x
    n_nodes = 2 ** (depth + 1) - 1
    feature, value = np.zeros((n_trees, n_nodes), np.int64), np.zeros((n_trees, n_nodes))
    threshold = np.full((n_trees, n_nodes), np.inf)
    total = np.full(n, start)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        sums = np.stack([p - y, p * (1 - p), np.ones(n)])
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            key = (node - first) * bins
            # gradient, second derivative and rows per node, feature and bin, summed from the lowest bin up
            below = np.stack([[np.bincount(key + b, s, width * bins).reshape(width, bins) for b in binned.T]
                              for s in sums]).transpose(0, 2, 1, 3).cumsum(3)
            whole = below[..., -1:]
            above = whole - below
            gain = sum(g * g / (h + penalty) for g, h in ((below[0], below[1]), (above[0], above[1])))
            gain -= whole[0] ** 2 / (whole[1] + penalty)
            gain[(below[2] < least_rows) | (above[2] < least_rows)] = 0
            flat = gain.reshape(width, -1)
            best = flat.argmax(1)
            for i in np.flatnonzero(flat[np.arange(width), best] > 1e-9):
                f, b = divmod(int(best[i]), bins)
                feature[t, first + i], threshold[t, first + i] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        g, h = (np.bincount(node, s, n_nodes) for s in sums[:2])
        value[t] = -rate * g / (h + penalty)
        total += value[t, node]
    return Trees(start, feature, threshold, value, depth)
