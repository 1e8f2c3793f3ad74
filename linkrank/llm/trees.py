"""Small histogram gradient-boosted trees for yes/no questions.

Training takes a bounded sample of numbers; the fitted trees are flat arrays
that score any number of rows with a few numpy steps per tree level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth, one row of each array per tree.

    The children of node ``i`` are ``2i + 1`` (feature at most the threshold)
    and ``2i + 2``; the last level holds the leaves' values.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of "yes" for each row of ``x``."""
        rows = np.arange(len(x))
        total = np.full(len(x), self.bias)
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while inner and len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def _best_splits(codes, node, grad, hess, nodes, bins, l2, least):
    """For each node of a level: gain, feature and last bin that goes left."""
    best = np.full(nodes, 1e-6), np.zeros(nodes, int), np.full(nodes, bins)
    for j in range(codes.shape[1]):
        cell = node * bins + codes[:, j]
        g, h = (np.bincount(cell, w, nodes * bins).reshape(nodes, bins).cumsum(1)
                for w in (grad, hess))
        left = g[:, :-1] ** 2 / (h[:, :-1] + l2)
        right = (g[:, -1:] - g[:, :-1]) ** 2 / (h[:, -1:] - h[:, :-1] + l2)
        gain = left + right - g[:, -1:] ** 2 / (h[:, -1:] + l2)
        gain[(h[:, :-1] < least) | (h[:, -1:] - h[:, :-1] < least)] = 0
        at = gain.argmax(1)
        found = gain[np.arange(nodes), at]
        better = found > best[0]
        for kept, new in zip(best, (found, j, at)):
            kept[better] = new[better] if isinstance(new, np.ndarray) else new
    return best


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 4,
        bins: int = 64, rate: float = 0.15, l2: float = 1.0,
        least: float = 2.0) -> Trees:
    """Fit trees by logistic loss. Without rows or with one class: a constant.

    Features are cut into ``bins`` quantile bins once; every split is chosen
    from sums per bin. ``least`` is the smallest curvature on either side.
    """
    y = np.asarray(y, float)
    mean = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    bias, inner = float(np.log(mean / (1 - mean))), 2 ** depth - 1
    if len(np.unique(y)) < 2:
        return Trees(bias, np.zeros((0, inner), int), np.zeros((0, inner)),
                     np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1]))
             for column in x.T]
    codes = np.stack([np.searchsorted(e, column) for e, column
                      in zip(edges, x.T)], 1)
    total, trees = np.full(len(y), bias), []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            _, split, last = _best_splits(codes, node, grad, hess, nodes, bins,
                                          l2, least)
            feature[first:first + nodes] = split
            threshold[first:first + nodes] = [
                edges[j][b] if b < len(edges[j]) else np.inf
                for j, b in zip(split, last)]
            node = 2 * node + (codes[np.arange(len(y)), split[node]] > last[node])
        leaf = rate * np.bincount(node, grad, inner + 1) \
            / (np.bincount(node, hess, inner + 1) + l2)
        total += leaf[node]
        trees.append((feature, threshold, leaf))
    return Trees(bias, *(np.stack(part) for part in zip(*trees)))
