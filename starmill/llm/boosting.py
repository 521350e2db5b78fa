"""Gradient-boosted trees for small whole-number features, fitted on a bounded
sample that fits one process."""

from __future__ import annotations

import numpy as np

#: Features are whole numbers from 0 to this, larger ones count as this.
HIGHEST = 15


class BoostedTrees:
    """Binary classifier: shallow trees, each fitted to what the ones before it
    got wrong (logistic loss). A tree is kept as the feature and limit of every
    inner node, by level, and the value of every leaf."""

    def __init__(self, rows: np.ndarray, wanted: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.3):
        self.depth, self.trees = depth, []
        rows, scores = np.minimum(rows, HIGHEST), np.zeros(len(rows))
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-scores))
            slope, weight = wanted - chance, chance * (1 - chance)
            splits, node = [], np.zeros(len(rows), np.int64)
            for level in range(depth):
                splits.append(self._splits(rows, node, slope, weight, 1 << level))
                node = self._down(rows, node, *splits[-1])
            total = lambda values: np.bincount(node, values, 1 << depth)
            leaves = rate * total(slope) / (total(weight) + 1)
            self.trees.append((splits, leaves))
            scores += leaves[node]

    @staticmethod
    def _splits(rows: np.ndarray, node: np.ndarray, slope: np.ndarray, weight: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
        """The feature and limit that divide each node's rows best."""
        gains = []
        for feature in rows.T:
            cell = node * (HIGHEST + 1) + feature
            below = [np.bincount(cell, v, nodes * (HIGHEST + 1)).reshape(nodes, -1).cumsum(axis=1) for v in (slope, weight)]
            gain = lambda s, w: s * s / (w + 1)
            gains.append(gain(*below) + gain(*(b[:, -1:] - b for b in below)))
        best = np.stack(gains, axis=1).reshape(nodes, -1).argmax(axis=1)
        return best // (HIGHEST + 1), best % (HIGHEST + 1)

    @staticmethod
    def _down(rows: np.ndarray, node: np.ndarray, feature: np.ndarray, limit: np.ndarray) -> np.ndarray:
        return 2 * node + (rows[np.arange(len(rows)), feature[node]] > limit[node])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of each row."""
        rows, total = np.minimum(rows, HIGHEST), np.zeros(len(rows))
        for splits, leaves in self.trees:
            node = np.zeros(len(rows), np.int64)
            for split in splits:
                node = self._down(rows, node, *split)
            total += leaves[node]
        return total
