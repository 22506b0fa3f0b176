"""Gradient-boosted trees that classify rows of text measures, flattened into arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
# Weight that pulls leaves of few rows towards zero.
SMOOTHING = 1.0


@dataclass(frozen=True)
class TreeClassifier:
    """Trees of one depth, side by side in flat arrays.

    Tree ``t`` has its inner nodes at ``t * (leaves - 1)`` in ``measure`` and
    ``limit``, level by level, and its leaves at ``t * leaves`` in ``leaf``.  A
    row goes right at a node if its measure is above the limit.
    """

    depth: int
    base: float
    measure: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 of every row; all trees are walked at once, level by level."""
        leaves = 1 << self.depth
        trees = np.arange(len(self.leaf) // leaves)
        out = np.full(len(x), self.base)
        for start in range(0, len(x), 2048):
            part = x[start : start + 2048]
            row, place = np.arange(len(part))[:, None], np.zeros((len(part), len(trees)), dtype=np.int64)
            for level in range(self.depth):
                node = trees * (leaves - 1) + (1 << level) - 1 + place
                place = 2 * place + (part[row, self.measure[node]] > self.limit[node])
            out[start : start + 2048] += self.leaf[trees * leaves + place].sum(axis=1)
        return out

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -40, 40)))


def _limits(column: np.ndarray) -> np.ndarray:
    """At most ``BINS - 1`` values that cut a column into bins of about equal size, none of them empty."""
    cuts = np.unique(np.quantile(column, np.arange(1, BINS) / BINS, method="lower"))
    return cuts[cuts < column.max()]


def fit_classifier(x: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float) -> TreeClassifier:
    """Fit trees to 0/1 labels by logistic loss.

    Measures are cut into bins once.  Each level then sums gradients and
    curvatures per node, measure and bin, and splits every node where that
    gains most.  Without rows the classifier gives every row even odds.
    """
    rows, measures = x.shape
    leaves = 1 << depth
    measure, limit = np.zeros((trees, leaves - 1), dtype=np.int64), np.full((trees, leaves - 1), np.inf)
    leaf = np.zeros((trees, leaves))
    ones = float(np.sum(labels))
    base = float(np.log((ones + 0.5) / (rows - ones + 0.5)))
    if rows:
        limits = [_limits(column) for column in x.T]
        bins = np.stack([np.searchsorted(cuts, column) for cuts, column in zip(limits, x.T)], axis=1)
        cells, splits = bins + np.arange(measures) * BINS, np.arange(BINS) < np.array([len(c) for c in limits])[:, None]
        margin = np.full(rows, base)
        for t in range(trees):
            chance = 1 / (1 + np.exp(-margin))
            pull, bend = labels - chance, chance * (1 - chance)
            place = np.zeros(rows, dtype=np.int64)
            for level in range(depth):
                nodes, first = 1 << level, (1 << level) - 1
                at = (place[:, None] * (measures * BINS) + cells).ravel()
                g, h = (np.bincount(at, np.repeat(v, measures), nodes * measures * BINS).reshape(nodes, measures, BINS).cumsum(axis=2) for v in (pull, bend))
                g_all, h_all = g[:, :, -1:], h[:, :, -1:]
                gain = g**2 / (h + SMOOTHING) + (g_all - g) ** 2 / (h_all - h + SMOOTHING) - g_all**2 / (h_all + SMOOTHING)
                gain = np.where(splits & (h >= 1) & (h_all - h >= 1), gain, 0).reshape(nodes, -1)
                for node in np.flatnonzero(gain.max(axis=1) > 1e-12):
                    m, b = divmod(int(gain[node].argmax()), BINS)
                    measure[t, first + node], limit[t, first + node] = m, limits[m][b]
                node = first + place
                place = 2 * place + (x[np.arange(rows), measure[t, node]] > limit[t, node])
            leaf[t] = rate * np.bincount(place, pull, leaves) / (np.bincount(place, bend, leaves) + SMOOTHING)
            margin += leaf[t][place]
    return TreeClassifier(depth, base, measure.ravel(), limit.ravel(), leaf.ravel())
