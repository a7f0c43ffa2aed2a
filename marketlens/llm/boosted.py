"""Small gradient-boosted trees over whole-number features, fitted in memory on a bounded sample."""

from __future__ import annotations

import numpy as np

TREES = 40
DEPTH = 3
RATE = 0.3
SHRINK = 1.0


class BoostedTrees:
    """Logistic boosting; every tree is a full binary tree of ``DEPTH`` levels held as arrays."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int = TREES):
        self.levels = int(rows.max(initial=0)) + 1
        rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(rate / (1 - rate)))
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        margin = np.full(len(rows), self.base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-margin))
            tree = self._grow(rows, labels - p, p * (1 - p))
            self.trees.append(tree)
            margin += self._leaves(tree, rows)

    def _grow(self, rows: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inner = 2**DEPTH - 1
        feature, cut, value = np.zeros(inner, np.int64), np.full(inner, self.levels), np.zeros(inner + 1)
        node = np.zeros(len(rows), np.int64)
        for n in range(inner):
            at = np.flatnonzero(node == n)
            best = 0.0
            for f in range(rows.shape[1]):
                g = np.cumsum(np.bincount(rows[at, f], slope[at], self.levels))
                h = np.cumsum(np.bincount(rows[at, f], curve[at], self.levels))
                gain = g**2 / (h + SHRINK) + (g[-1] - g) ** 2 / (h[-1] - h + SHRINK) - g[-1] ** 2 / (h[-1] + SHRINK)
                if gain.max() > best + 1e-9:
                    best, feature[n], cut[n] = gain.max(), f, gain.argmax()
            node[at] = 2 * n + 1 + (rows[at, feature[n]] > cut[n])
        for leaf in range(inner + 1):
            at = node == inner + leaf
            value[leaf] = RATE * slope[at].sum() / (curve[at].sum() + SHRINK)
        return feature, cut, value

    @staticmethod
    def _leaves(tree: tuple[np.ndarray, np.ndarray, np.ndarray], rows: np.ndarray) -> np.ndarray:
        feature, cut, value = tree
        node = np.zeros(len(rows), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > cut[node])
        return value[node - len(feature)]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        rows = np.minimum(rows, self.levels - 1)
        margin = self.base + sum(self._leaves(tree, rows) for tree in self.trees)
        return 1 / (1 + np.exp(-margin))


def threshold_of_precision(scores: np.ndarray, labels: np.ndarray, least: float) -> float:
    """The lowest score from which on at least the share ``least`` of rows has label 1, or infinity."""
    order = np.argsort(-scores, kind="stable")
    precision = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
    # Rows of equal score are taken or left together.
    last = np.append(scores[order][1:] != scores[order][:-1], True) if len(order) else np.zeros(0, bool)
    good = np.flatnonzero((precision >= least) & last)
    return float(scores[order][good[-1]]) if len(good) else float("inf")
