"""Product quantization (PQ) of residuals (Jégou, Douze and Schmid, 2011).

The residual of a unit vector from its list's centroid is split into equal-length *subvectors*. Each
is encoded as the index of the nearest of 256 *codewords*, so a *code* has one byte per subvector.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit, xxhash64

from modelyard.functions.arrow import unit_rows
from modelyard.operators.search.blocks import to_finite_matrix
from modelyard.operators.search.lists import VectorSet
from modelyard.operators.sums import BatchSumAggregator, sum_by
from modelyard.workspace import materialize

N_CODEWORDS = 256
TRAINING_ROWS = 1 << 16
"""Approximate sample size for training the codebooks, which are then used to encode all members."""

_TRAINING_ITERATIONS = 5


@dataclass(frozen=True)
class ProductQuantizer:
    """Product quantizer for residuals from the IVF ``centroids``.

    ``words`` holds the codebooks, with shape ``(n_subvectors, N_CODEWORDS, subvector_dim)``.
    """

    centroids: np.ndarray
    words: np.ndarray

    @classmethod
    def train(
        cls,
        members: VectorSet,
        centroids: np.ndarray,
        n_subvectors: int,
        seed: int = 42,
    ) -> ProductQuantizer:
        """Train all codebooks at once with k-means. ``members`` must have a ``list_id`` column."""
        subvector_dim = -(-centroids.shape[1] // n_subvectors)
        n_subvectors = -(-centroids.shape[1] // subvector_dim)
        quantizer = cls(
            centroids, np.zeros((n_subvectors, N_CODEWORDS, subvector_dim), np.float32)
        )
        sample = materialize(
            members.sample(TRAINING_ROWS, seed).select("id", "vector", "list_id")
        )
        init_rows = (
            sample.orderBy(xxhash64("id", lit(-seed)), "id")
            .limit(N_CODEWORDS)
            .toArrow()
        )
        quantizer = replace(
            quantizer,
            words=quantizer._residuals(init_rows)[
                :, np.arange(N_CODEWORDS) % len(init_rows)
            ],
        )
        aggregator = BatchSumAggregator(sample)
        for _ in range(_TRAINING_ITERATIONS):
            quantizer = quantizer._improved(aggregator)
        return quantizer

    def _improved(self, aggregator: BatchSumAggregator) -> ProductQuantizer:
        n_subvectors, _, subvector_dim = self.words.shape

        def sum_by_codeword(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            codeword_ids = (
                self.encode(batch).T + N_CODEWORDS * np.arange(n_subvectors)[:, None]
            )
            subvectors = self._residuals(batch).reshape(-1, subvector_dim)
            return sum_by(
                codeword_ids.ravel(),
                np.column_stack([subvectors, np.ones(len(subvectors))]),
            )

        totals = aggregator.row_totals(
            sum_by_codeword, (n_subvectors * N_CODEWORDS, subvector_dim + 1)
        )
        sums, counts = np.split(
            totals.reshape(n_subvectors, N_CODEWORDS, -1), [subvector_dim], axis=2
        )
        means = np.where(counts > 0, sums / np.maximum(counts, 1), self.words)
        return replace(self, words=means.astype(np.float32))

    def _parts(self, vectors: np.ndarray) -> np.ndarray:
        n_subvectors, _, subvector_dim = self.words.shape
        padded = np.zeros((len(vectors), n_subvectors * subvector_dim), np.float32)
        padded[:, : vectors.shape[1]] = vectors
        return np.ascontiguousarray(
            padded.reshape(-1, n_subvectors, subvector_dim).swapaxes(0, 1)
        )

    def _residuals(self, members: pa.RecordBatch | pa.Table) -> np.ndarray:
        unit_vectors = unit_rows(to_finite_matrix(members["vector"]))
        return self._parts(
            unit_vectors - self.centroids[np.asarray(members["list_id"])]
        )

    def encode(self, members: pa.RecordBatch) -> np.ndarray:
        """Return the PQ code of each row, computed from its ``vector`` and ``list_id``."""
        nearest = [
            (subvectors @ codebook.T - (codebook**2).sum(axis=1) / 2).argmax(axis=1)
            for subvectors, codebook in zip(
                self._residuals(members), self.words, strict=True
            )
        ]
        return np.column_stack(nearest).astype(np.uint8)

    def decode(self, codes: np.ndarray, list_id: int) -> np.ndarray:
        residuals = self.words[np.arange(len(self.words)), codes].reshape(
            len(codes), -1
        )
        return self.centroids[list_id] + residuals[:, : self.centroids.shape[1]]

    def products(
        self, queries: np.ndarray, codes: np.ndarray, list_id: int
    ) -> np.ndarray:
        """Return the inner product of each query with each code's reconstructed vector.

        Uses asymmetric distance computation (ADC), with one table lookup per subvector.
        """
        lookup_tables = self.words @ self._parts(queries).swapaxes(1, 2)
        totals = np.tile(
            (queries @ self.centroids[list_id]).astype(np.float32), (len(codes), 1)
        )
        for table, codeword_ids in zip(lookup_tables, codes.T, strict=True):
            totals += table[codeword_ids]
        return totals.T
