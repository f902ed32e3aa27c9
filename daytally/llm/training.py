"""Small pieces shared by the numpy models: Adam steps, softmax, held-out calibration."""

from __future__ import annotations

import numpy as np


class Adam:
    """Adam over a dictionary of arrays, updated in place."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.steps = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in grads.items():
            m, v = self.mean[k], self.square[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            up = (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-8)
            self.params[k] -= (self.rate * up).astype(np.float32)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def temperature(logits: np.ndarray, target: np.ndarray) -> float:
    """The divisor of the logits that gives held-out 0/1 targets the highest likelihood."""
    if not len(target):
        return 1.0
    choices = np.geomspace(0.2, 10, 60)

    def loss(t: float) -> float:
        p = np.clip(sigmoid(logits / t), 1e-6, 1 - 1e-6)
        return -np.mean(np.where(target == 1, np.log(p), np.log(1 - p)))

    return float(min(choices, key=loss))
