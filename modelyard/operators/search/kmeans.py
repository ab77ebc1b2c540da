"""IVF centroid training with spherical k-means (Dhillon and Modha, 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from modelyard.functions.arrow import unit_rows
from modelyard.operators.search.blocks import to_finite_matrix
from modelyard.operators.search.hierarchy import build_centroid_index
from modelyard.operators.search.lists import VectorSet
from modelyard.operators.sums import BatchSumAggregator, IndexedSums, sum_by

MAX_CENTROID_BYTES = 128 << 20
"""Limit on the total size of the centroids, since every task receives all of them."""

COARSE_TOLERANCE = 0.01
"""Convergence tolerance for a single-use index, where further training is not worth the cost."""

_MAX_TASKS_PER_CORE = 4


@dataclass(frozen=True)
class Centroids:
    """Unit-length centroid ``vectors``, with each cluster's size and summed cosine similarity."""

    vectors: np.ndarray
    sizes: np.ndarray
    cosine_sums: np.ndarray
    two_levels: bool = False

    @property
    def mean_cosine(self) -> float:
        return self.cosine_sums.sum() / max(1, self.sizes.sum())

    def without_empty(self) -> Centroids:
        """Drop the centroids of empty clusters.

        With ``two_levels`` all are kept, because the upper level is derived from the full set.
        """
        keep_mask = (self.sizes > 0) | self.two_levels
        return Centroids(
            self.vectors[keep_mask],
            self.sizes[keep_mask],
            self.cosine_sums[keep_mask],
            self.two_levels,
        )


def max_lists(width: int) -> int:
    return MAX_CENTROID_BYTES // (8 * max(1, width))


def ivf_train(base: DataFrame | VectorSet, n_lists: int, **options) -> Centroids:
    """Train ``n_lists`` centroids, capped at the row count. See ``ivf_train_all``."""
    return ivf_train_all(base, [n_lists], **options)[0]


def ivf_train_all(
    base: DataFrame | VectorSet,
    settings: Sequence[int],
    *,
    seed: int = 42,
    tolerance: float = 0.004,
    max_moved: float | None = None,
    max_passes: int = 500,
    two_levels: bool = False,
) -> list[Centroids]:
    """Train one set of centroids per list count in ``settings``, sharing passes over the base.

    Centroids have converged when one more iteration improves the mean cosine similarity by less
    than ``tolerance`` and, if ``max_moved`` is given, reassigns at most that fraction of the rows.
    The centroids from before that iteration are returned. Every pass is a full scan, and failing to
    converge within ``max_passes`` raises ``RuntimeError``. With ``two_levels``, each row is
    compared with about sqrt(n_lists) centroids; see ``hierarchy``.
    """
    base = VectorSet.of(base)
    settings = [min(n_lists, base.n_rows) for n_lists in settings]
    if base.n_rows == 0:
        return [
            Centroids(np.zeros((0, 0)), np.zeros(0, np.int64), np.zeros(0))
            for _ in settings
        ]
    if min(settings) < 1 or sum(settings) > max_lists(base.width):
        raise ValueError(
            f"list counts must be positive and add up to {max_lists(base.width)} at most"
        )

    initial_centroids = _sample_initial_centroids(base, settings, seed)
    # Each task emits a partial sum per list. Cap the tasks so both counts don't grow with the base.
    cores = base.rows.sparkSession.sparkContext.defaultParallelism
    vectors = base.rows.select("vector").coalesce(_MAX_TASKS_PER_CORE * cores)
    return _run_kmeans(
        vectors, initial_centroids, tolerance, max_moved, max_passes, two_levels
    )


def _sample_initial_centroids(
    base: VectorSet, settings: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Sample random rows, deduplicated where possible: a duplicate centroid's list stays empty."""
    sample_size = 2 * max(settings)
    sample = base.sample(2 * sample_size + 64, seed).orderBy(
        xxhash64("id", lit(seed)), "id"
    )
    vectors = unit_rows(
        to_finite_matrix(sample.limit(sample_size).select("vector").toArrow()["vector"])
    )
    distinct = list({row.astype(np.float32).tobytes(): row for row in vectors}.values())
    return [np.resize(distinct, (n_lists, base.width)) for n_lists in settings]


def _run_kmeans(
    vectors: DataFrame,
    initial_centroids: list[np.ndarray],
    tolerance: float,
    max_moved: float | None,
    max_passes: int,
    two_levels: bool,
) -> list[Centroids]:
    """Evaluate and update each setting's centroids until all of them have converged."""
    aggregator = BatchSumAggregator(vectors)
    accepted: dict[int, Centroids] = {}
    proposed = dict(enumerate(initial_centroids))
    for _ in range(max_passes):
        previous = [
            accepted[i].vectors if accepted and max_moved else None for i in proposed
        ]
        cluster_stats = _assign_and_sum(
            aggregator, list(proposed.values()), previous, two_levels
        )
        for i, (vector_sums, sizes, n_moved) in zip(
            list(proposed), cluster_stats, strict=True
        ):
            centroids = proposed.pop(i)
            evaluated = Centroids(
                centroids, sizes, (vector_sums * centroids).sum(axis=1), two_levels
            )
            gain = (
                evaluated.mean_cosine - accepted[i].mean_cosine
                if i in accepted
                else np.inf
            )
            if gain < tolerance and (
                not max_moved or n_moved <= max_moved * sizes.sum()
            ):
                continue
            accepted[i] = evaluated
            updated = np.where(
                vector_sums.any(axis=1, keepdims=True),
                unit_rows(vector_sums),
                centroids,
            )
            if not np.allclose(updated, centroids, rtol=0, atol=1e-12):
                proposed[i] = updated
        if not proposed:
            return [accepted[i] for i in range(len(initial_centroids))]
    raise RuntimeError(f"the centroids were still moving after {max_passes} passes")


def _assign_and_sum(
    aggregator: BatchSumAggregator,
    current: list[np.ndarray],
    previous: list[np.ndarray | None],
    two_levels: bool,
) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Run one assignment pass over the data.

    For each setting, return the per-list vector sums and sizes, and the number of reassigned rows.
    """
    width = current[0].shape[1]
    offsets = np.cumsum([0, *map(len, current)])
    indexes_by_setting = [
        [
            build_centroid_index(centroids, two_levels)
            for centroids in pair
            if centroids is not None
        ]
        for pair in zip(current, previous, strict=True)
    ]

    def sum_by_list(batch: pa.RecordBatch) -> IndexedSums:
        unit_vectors = unit_rows(to_finite_matrix(batch["vector"]))
        partial_sums = []
        for offset, indexes in zip(offsets, indexes_by_setting):
            list_ids = [index.closest(unit_vectors)[0] for index in indexes]
            values = np.column_stack(
                [unit_vectors, np.ones(len(unit_vectors)), list_ids[0] != list_ids[-1]]
            )
            partial_sums.append(sum_by(offset + list_ids[0], values))
        return tuple(map(np.concatenate, zip(*partial_sums)))

    totals = aggregator.row_totals(sum_by_list, (offsets[-1], width + 2))
    return [
        (sums[:, :width], sums[:, width].astype(np.int64), sums[:, width + 1].sum())
        for sums in np.split(totals, offsets[1:-1])
    ]
