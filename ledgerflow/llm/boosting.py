"""Gradient-boosted trees for a yes-or-no label, kept as flat numpy arrays.

All trees have the same depth, so a batch of rows walks down all of a tree's levels in a few array
steps. For chosen features the score can be forced to rise or fall only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Node arrays, one row per tree: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of the label for each row of feature values."""
        total = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - inner] if len(rows) else 0
        return total


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, direction: np.ndarray, n_trees: int = 80, depth: int = 3, rate: float = 0.2, bins: int = 64, ridge: float = 1.0
) -> Trees:
    """Fit to ``labels`` (0 or 1) by Newton steps on histograms of the features.

    ``direction`` has +1 where the score may only rise with the feature, -1 where it may only fall,
    else 0. A split against the direction isn't taken, and the values below a split stay on their
    side of its middle. With one label only the score is constant; without rows it
    leans to 1.
    """
    n, width = rows.shape
    inner = 2**depth - 1
    share = (labels.sum() + 1) / (n + 1.5)
    base = float(np.log(share / (1 - share)))
    if n == 0 or labels.min() == labels.max():
        n_trees = 0
    model = Trees(np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf), np.zeros((n_trees, inner + 1)), base)
    if not n_trees:
        return model
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    codes = [np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)]
    score = np.full(n, base)
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        low, high, value = (np.full(2 * inner + 1, x) for x in (-np.inf, np.inf, 0.0))
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best, choice = np.full(count, 1e-6), [None] * count
            for f in range(width):
                key = (node - first) * bins + codes[f]
                g, h = (np.cumsum(np.bincount(key, x, count * bins).reshape(count, bins), axis=1) for x in (slope, curve))
                lower, upper = low[first : first + count, None], high[first : first + count, None]
                left = np.clip(g / (h + ridge), lower, upper)
                right = np.clip((g[:, -1:] - g) / (h[:, -1:] - h + ridge), lower, upper)
                gain = lambda g, h, v: g * v - (h + ridge) * v * v / 2
                whole = np.clip(g[:, -1:] / (h[:, -1:] + ridge), lower, upper)
                gains = gain(g, h, left) + gain(g[:, -1:] - g, h[:, -1:] - h, right) - gain(g[:, -1:], h[:, -1:], whole)
                gains[(direction[f] * (right - left) < 0) | (h < 1) | (h[:, -1:] - h < 1)] = 0
                gains[:, len(edges[f]) :] = 0
                for i in np.flatnonzero(gains.max(axis=1) > best):
                    cut = int(gains[i].argmax())
                    best[i], choice[i] = gains[i, cut], (f, cut, left[i, cut], right[i, cut])
            for i, chosen in enumerate(choice):
                at = first + i
                a, b = 2 * at + 1, 2 * at + 2
                low[[a, b]], high[[a, b]], value[[a, b]] = low[at], high[at], value[at]
                if chosen is not None:
                    f, cut, value[a], value[b] = chosen
                    model.feature[tree, at], model.threshold[tree, at] = f, edges[f][cut]
                    if direction[f]:
                        upper_side, lower_side = (b, a) if direction[f] > 0 else (a, b)
                        high[lower_side] = low[upper_side] = (value[a] + value[b]) / 2
            node = 2 * node + 1 + (rows[np.arange(n), model.feature[tree][node]] > model.threshold[tree][node])
        model.leaf[tree] = rate * value[inner:]
        score += model.leaf[tree][node - inner]
    return model
