"""AdamW (Loshchilov and Hutter, 2019) on a flat parameter vector."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from modelyard.training.config import TrainConfig
from modelyard.training.scorers import LinearScorer

BETAS = (0.9, 0.999)
EPSILON = 1e-8


@dataclass(frozen=True)
class OptimizerState:
    params: np.ndarray
    mean: np.ndarray
    mean_square: np.ndarray
    n_updates: int = 0

    @classmethod
    def start(cls, params: np.ndarray) -> OptimizerState:
        return cls(params, np.zeros_like(params), np.zeros_like(params))

    def stacked(self) -> np.ndarray:
        return np.stack([self.params, self.mean, self.mean_square])

    def update(
        self, gradient: np.ndarray, lr: float, scorer: LinearScorer, config: TrainConfig
    ) -> OptimizerState:
        """Clip the gradient and take one step. Weight decay is not applied to biases."""
        if config.clip_norm is not None:
            gradient = gradient / max(1.0, np.linalg.norm(gradient) / config.clip_norm)
        step = self.n_updates + 1
        mean = BETAS[0] * self.mean + (1 - BETAS[0]) * gradient
        mean_square = BETAS[1] * self.mean_square + (1 - BETAS[1]) * gradient**2
        denominator = np.sqrt(mean_square / (1 - BETAS[1] ** step)) + EPSILON
        direction = mean / (1 - BETAS[0] ** step) / denominator
        direction += config.weight_decay * scorer.is_weight() * self.params
        params = self.params - lr * scorer.rate_factors() * direction
        return OptimizerState(params, mean, mean_square, step)
