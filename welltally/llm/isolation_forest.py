"""Isolation forest: rows that random splits soon set apart are anomalous."""

from __future__ import annotations

import numpy as np

N_TREES = 128
ROWS_PER_TREE = 256


def _usual_path(n: np.ndarray | int):
    """Mean path length of an unsuccessful search in a random tree of n rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


class IsolationForest:
    """Trees as flat arrays: a node's rows go to ``left`` or the node after it."""

    def __init__(self, rows: np.ndarray, n_trees: int = N_TREES, rows_per_tree: int = ROWS_PER_TREE, seed: int = 42):
        self.random = np.random.default_rng(seed)
        self.size = min(rows_per_tree, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(self.size, 2)))))
        self.trees = [
            self.grow(rows[self.random.choice(len(rows), self.size, replace=False)]) for _ in range(n_trees if len(rows) else 0)
        ]
        del self.random

    def grow(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        feature, cut, left, length = [0], [np.inf], [0], [0.0]
        todo = [(0, rows, 0)]
        while todo:
            node, rows, depth = todo.pop()
            low, high = rows.min(axis=0), rows.max(axis=0)
            varied = np.flatnonzero(high > low)
            if depth == self.depth or not len(varied):
                length[node] = depth + float(_usual_path(len(rows)))
                continue
            feature[node] = int(self.random.choice(varied))
            cut[node] = self.random.uniform(low[feature[node]], high[feature[node]])
            left[node] = len(left)
            above = rows[:, feature[node]] > cut[node]
            for i, part in enumerate((rows[~above], rows[above])):
                todo.append((left[node] + i, part, depth + 1))
                feature.append(0), cut.append(np.inf), left.append(len(left)), length.append(0.0)
        return np.array(feature), np.array(cut), np.array(left), np.array(length)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the shorter a row's mean path, the higher. 0 without trees."""
        if not self.trees or not len(rows):
            return np.zeros(len(rows))
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, left, length in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = left[node] + (rows[each, feature[node]] > cut[node])
            total += length[node]
        return 2 ** (-total / len(self.trees) / max(float(_usual_path(self.size)), 1e-9))
