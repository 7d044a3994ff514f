"""A small classifier: one hidden layer, trained on rows that fit one machine."""

from __future__ import annotations

import numpy as np


class SoftmaxClassifier:
    """Predicts class probabilities. ``targets`` holds a distribution per row;
    without ``hidden`` units this is logistic regression."""

    def __init__(self, rows: np.ndarray, targets: np.ndarray, hidden: int = 0, steps: int = 600, batch: int = 1024, seed: int = 42):
        random = np.random.default_rng(seed)
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-9
        sizes = [rows.shape[1], *([hidden] if hidden else []), targets.shape[1]]
        self.layers = [
            (random.normal(0, np.sqrt(2 / a), (a, b)) if b == hidden else np.zeros((a, b)), np.zeros(b))
            for a, b in zip(sizes, sizes[1:], strict=False)
        ]
        moments = [[np.zeros_like(x) for x in layer] for layer in self.layers]
        squares = [[np.zeros_like(x) for x in layer] for layer in self.layers]
        for step in range(1, steps + 1):
            at = random.integers(0, len(rows), min(batch, len(rows)))
            inputs = self.activations(rows[at])
            error = (inputs.pop() - targets[at]) / len(at)
            rate = 0.02 * (1 - step / (steps + 1))
            for i in range(len(self.layers) - 1, -1, -1):
                weights, bias = self.layers[i]
                slopes = (inputs[i].T @ error + 1e-5 * weights, error.sum(axis=0))
                error = (error @ weights.T) * (inputs[i] > 0)
                for j, (x, slope) in enumerate(zip((weights, bias), slopes, strict=True)):
                    moments[i][j] += 0.1 * (slope - moments[i][j])
                    squares[i][j] += 0.01 * (slope**2 - squares[i][j])
                    x -= rate * moments[i][j] / (1 - 0.9**step) / (np.sqrt(squares[i][j] / (1 - 0.99**step)) + 1e-8)

    def activations(self, rows: np.ndarray) -> list[np.ndarray]:
        out = [(rows - self.mean) / self.scale]
        for weights, bias in self.layers[:-1]:
            out.append(np.maximum(out[-1] @ weights + bias, 0))
        scores = out[-1] @ self.layers[-1][0] + self.layers[-1][1]
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return [*out, odds / odds.sum(axis=1, keepdims=True)]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return self.activations(rows)[-1]
