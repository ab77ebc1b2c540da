"""The linear layer used as the building block of all stored models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Linear:
    """Computes ``weight @ x + bias`` along the last axis, in double precision."""

    weight: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, n_in: int, n_out: int, seed: int) -> Linear:
        """Initialize uniformly within +/- 1/sqrt(n_in), deterministically for a seed and shape."""
        # The raw bit stream, unlike the sampling methods, is stable across NumPy versions.
        bits = np.random.PCG64([seed, n_out]).random_raw((n_out, n_in + 1))
        matrix = ((bits >> np.uint64(11)) / 2.0**52 - 1) / np.sqrt(n_in)
        return cls(matrix[:, :-1], matrix[:, -1])

    @classmethod
    def from_params(cls, params: np.ndarray, n_out: int) -> Linear:
        """Build a layer from the flat checkpoint layout: each output's weights, then its bias."""
        matrix = np.asarray(params).reshape(n_out, -1)
        return cls(matrix[:, :-1], matrix[:, -1])

    @property
    def n_in(self) -> int:
        return self.weight.shape[1]

    @property
    def n_out(self) -> int:
        return self.weight.shape[0]

    @property
    def params(self) -> np.ndarray:
        return np.column_stack([self.weight, self.bias]).astype(np.float64).ravel()

    def __call__(self, x: np.ndarray) -> np.ndarray:
        if not len(x):
            return np.zeros((0, self.n_out))
        return np.asarray(x, dtype=np.float64) @ self.weight.T + self.bias
