"""Gradient-boosted trees with monotonic constraints, kept as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Trees(NamedTuple):
    """Complete binary trees of one depth; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray  # tree x inner node
    threshold: np.ndarray  # tree x inner node; larger values go right
    leaf: np.ndarray  # tree x leaf, in log odds

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row, all rows at once."""
        rows = np.arange(len(features))
        total = np.full(len(features), self.base)
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(features), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(
    features: np.ndarray,
    target: np.ndarray,
    directions: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.15,
    least: int = 20,
    shrink: float = 1.0,
) -> Trees:
    """Boost log-loss trees on rows of ``features`` with 0/1 ``target``.

    ``directions`` has -1 for a feature that may only lower the probability as
    it grows, 1 for one that may only raise it, 0 for a free one. A split that
    breaks its direction is refused, and its midpoint bounds both subtrees, so
    the constraint holds for whole trees. ``least`` is the fewest rows of a leaf.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
    binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, features.T)], 1)
    mean = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    total, inner = np.full(len(target), base), 2**depth - 1
    out = Trees(base, np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    for tree in range(trees):
        probability = 1 / (1 + np.exp(-total))
        gradient, weight = target - probability, probability * (1 - probability)
        node = np.zeros(len(target), np.int64)
        lower, upper = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            cut_bin, middle = np.full(width, BINS), np.zeros(width)
            for f, direction in enumerate(directions):
                cell = (node - first) * BINS + binned[:, f]
                g, w, n = (
                    np.bincount(cell, x, width * BINS).reshape(width, BINS).cumsum(1) for x in (gradient, weight, None)
                )
                left = np.clip(g / (w + shrink), lower[first : first + width, None], upper[first : first + width, None])
                right_g, right_w = g[:, -1:] - g, w[:, -1:] - w
                right = np.clip(
                    right_g / (right_w + shrink), lower[first : first + width, None], upper[first : first + width, None]
                )
                whole = g[:, -1:] ** 2 / (w[:, -1:] + shrink)
                gain = (
                    2 * g * left - (w + shrink) * left**2 + 2 * right_g * right - (right_w + shrink) * right**2 - whole
                )
                allowed = (n >= least) & (n[:, -1:] - n >= least) & (direction * (right - left) >= 0)
                gain = np.where(allowed, gain, 0)
                at = gain.argmax(1)
                gain = gain[np.arange(width), at]
                better = np.flatnonzero(gain > best + 1e-9)
                best[better], cut_bin[better] = gain[better], at[better]
                middle[better] = (left[better, at[better]] + right[better, at[better]]) / 2
                out.feature[tree, first + better] = f
                out.threshold[tree, first + better] = edges[f][np.minimum(at[better], len(edges[f]) - 1)]
            for i in range(width):
                parent = first + i
                low, high = lower[parent], upper[parent]
                turn = directions[out.feature[tree, parent]] if cut_bin[i] < BINS else 0
                lower[2 * parent + 1 : 2 * parent + 3] = low
                upper[2 * parent + 1 : 2 * parent + 3] = high
                if turn:
                    upper[2 * parent + (1 if turn > 0 else 2)] = middle[i]
                    lower[2 * parent + (2 if turn > 0 else 1)] = middle[i]
            chosen = out.feature[tree, node]
            node = 2 * node + 1 + (binned[np.arange(len(node)), chosen] > cut_bin[node - first])
        leaf = node - inner
        g, w = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1)
        out.leaf[tree] = rate * np.clip(g / (w + shrink), lower[inner:], upper[inner:])
        total += out.leaf[tree][leaf]
    return out
