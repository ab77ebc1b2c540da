"""Trainable models that compute their loss and gradient on one Arrow batch of examples.

Examples have an integer ``id`` and ``labels``. The loss is Smooth L1 with beta 1 (Girshick, 2015),
averaged over rows and targets. Parameters are stored as one flat vector, head parameters first.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelyard.functions.arrow import (
    batch_udf,
    list_lengths,
    skip_nulls,
    to_matrix,
    to_struct,
    with_struct_fields,
)
from modelyard.models.layers import Linear
from modelyard.models.text import mean_token_vectors


def smooth_l1_sum(errors: np.ndarray) -> float:
    """Return the Smooth L1 loss, averaged over targets and summed over rows."""
    abs_errors = np.abs(errors)
    return (
        np.where(abs_errors < 1, abs_errors**2 / 2, abs_errors - 0.5).sum()
        / errors.shape[1]
    )


def _layer_gradient(grad_output: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return Linear(grad_output.T @ inputs, grad_output.sum(axis=0)).params


def _weight_mask(n_in: int, n_out: int) -> np.ndarray:
    return Linear(np.ones((n_out, n_in)), np.zeros(n_out)).params


class LinearScorer:
    """A linear head on the frozen features in ``state``, initialized to predict ``start``."""

    input_column = "state"

    def __init__(self, n_features: int, n_targets: int, start: float = 0.0):
        self.n_features = n_features
        self.n_targets = n_targets
        self.start = start

    def initial_params(self) -> np.ndarray:
        weight = np.zeros((self.n_targets, self.n_features))
        return Linear(weight, np.full(self.n_targets, self.start)).params

    def is_weight(self) -> np.ndarray:
        """Return a parameter mask with 1 for each weight and 0 for each bias."""
        return _weight_mask(self.n_features, self.n_targets)

    def rate_factors(self) -> np.ndarray | float:
        return 1.0

    def layers(self, params: np.ndarray) -> dict[str, Linear]:
        return {"head": Linear.from_params(params, self.n_targets)}

    def features(self, params: np.ndarray, inputs: pa.Array) -> np.ndarray:
        return to_matrix(inputs, np.float64)

    def errors(self, params: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        features = self.features(params, batch[self.input_column])
        return self.layers(params)["head"](features) - to_matrix(batch["labels"])

    def loss_and_gradient(
        self,
        params: np.ndarray,
        batch: pa.RecordBatch,
        dropout_mask: np.ndarray | float = 1.0,
    ) -> tuple[float, np.ndarray]:
        """Sum the loss and gradient over the batch, with features scaled by ``dropout_mask``."""
        features = self.features(params, batch[self.input_column]) * dropout_mask
        errors = self.layers(params)["head"](features) - to_matrix(batch["labels"])
        return smooth_l1_sum(errors), _layer_gradient(
            errors.clip(-1, 1) / self.n_targets, features
        )

    def predict(self, examples: DataFrame, params: np.ndarray) -> DataFrame:
        """Add ``state`` and ``scores`` columns computed with ``params``."""
        head = self.layers(params)["head"]

        def score_batch(inputs: pa.Array) -> pa.Array:
            # The low-order bits of a matrix product depend on the row's position in the batch.
            # Rounding the state and summing per row gives identical results for identical inputs.
            state = self.features(params, inputs).astype(np.float32).astype(np.float64)
            scores = (state[:, None, :] * head.weight).sum(axis=2) + head.bias
            return to_struct(state=state, scores=scores)

        score_udf = batch_udf(
            skip_nulls(score_batch), "state array<double>, scores array<double>"
        )
        return with_struct_fields(examples, score_udf(self.input_column))


class EncoderScorer(LinearScorer):
    """A head trained with the encoder's ``tokens`` and ``mix`` layers, on unpadded ``tokens``.

    The encoder is pretrained, so its learning rate is ``encoder_rate`` times that of the head.
    """

    input_column = "tokens"

    def __init__(
        self,
        encoder: Mapping[str, Linear],
        n_targets: int,
        start: float,
        encoder_rate: float,
    ):
        super().__init__(encoder["mix"].n_out, n_targets, start)
        self.mix = encoder["mix"]
        self.table = encoder["tokens"].weight
        self.encoder_rate = encoder_rate
        self.n_head = n_targets * (self.n_features + 1)

    def initial_params(self) -> np.ndarray:
        return np.concatenate(
            [super().initial_params(), self.mix.params, self.table.ravel()]
        )

    def is_weight(self) -> np.ndarray:
        mix_mask = _weight_mask(self.mix.n_in, self.mix.n_out)
        return np.concatenate([super().is_weight(), mix_mask, np.ones(self.table.size)])

    def rate_factors(self) -> np.ndarray:
        n_encoder = self.mix.params.size + self.table.size
        return np.repeat([1.0, self.encoder_rate], [self.n_head, n_encoder])

    def layers(self, params: np.ndarray) -> dict[str, Linear]:
        head, mix, embeddings = np.split(
            params, [self.n_head, len(params) - self.table.size]
        )
        return {
            "tokens": Linear(embeddings.reshape(self.table.shape), np.zeros(0)),
            "mix": Linear.from_params(mix, self.n_features),
            **super().layers(head),
        }

    def features(self, params: np.ndarray, inputs: pa.Array) -> np.ndarray:
        return self._encode(self.layers(params), inputs)[1]

    def loss_and_gradient(
        self,
        params: np.ndarray,
        batch: pa.RecordBatch,
        dropout_mask: np.ndarray | float = 1.0,
    ) -> tuple[float, np.ndarray]:
        layers = self.layers(params)
        tokens = batch["tokens"]
        pooled, state = self._encode(layers, tokens)
        errors = layers["head"](state * dropout_mask) - to_matrix(batch["labels"])

        grad_scores = errors.clip(-1, 1) / self.n_targets
        grad_mix = (grad_scores @ layers["head"].weight) * dropout_mask * (1 - state**2)
        ids = np.asarray(tokens.flatten(), np.int64)
        lengths = list_lengths(tokens)
        grad_tokens = (grad_mix @ layers["mix"].weight) / lengths[:, None]
        grad_embeddings = [
            np.bincount(ids, np.repeat(g, lengths), len(self.table))
            for g in grad_tokens.T
        ]
        gradients = [
            _layer_gradient(grad_scores, state * dropout_mask),
            _layer_gradient(grad_mix, pooled),
            np.column_stack(grad_embeddings).ravel(),
        ]
        return smooth_l1_sum(errors), np.concatenate(gradients)

    @staticmethod
    def _encode(
        layers: Mapping[str, Linear], tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = np.asarray(tokens.flatten(), np.int64)
        pooled = mean_token_vectors(layers["tokens"].weight, ids, list_lengths(tokens))
        return pooled, np.tanh(layers["mix"](pooled))
