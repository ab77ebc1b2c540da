"""Compute shingle sets, min-max signatures and exact set overlaps within a single task.

Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013) keeps both the minimum and
the maximum of a set under each permutation. Each matches between two sets with probability equal to
their Jaccard similarity, so a signature needs half the hashing of standard MinHash and has slightly
lower variance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.llm.text_arrays import (
    hash_ngrams,
    hash_words,
    lengths_to_offsets,
    is_run_start,
    mix64,
)

_MAX_BITS = 1 << 22
_SETS_PER_PRODUCT = 256


def compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct ``size``-word shingles as sorted 64-bit hashes.

    Only ASCII letters are lower-cased. A text with fewer than ``size`` words yields one shingle,
    and a text with no words yields none.
    """
    hashes, offsets = hash_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    padding = np.maximum(size - n_words, 0) * (n_words > 0)
    ngrams = hash_ngrams(np.insert(hashes, np.repeat(offsets[1:], padding), 0), size)
    bounds = pairwise(lengths_to_offsets(n_words + padding).tolist())
    sorted_shingles = (
        np.sort(ngrams[start : max(stop - size + 1, start)]) for start, stop in bounds
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_shingles]


def compute_signatures(
    sets: Sequence[np.ndarray], n_permutations: int, seed: int
) -> np.ndarray:
    """Return one row per non-empty set: the per-permutation minima, followed by the maxima."""
    values = (np.concatenate([np.empty(0, np.uint64), *sets]) >> np.uint64(32)).astype(
        np.uint32
    )
    starts = lengths_to_offsets(np.fromiter(map(len, sets), np.int64))[:-1]
    odd_multipliers = (
        np.random.PCG64(seed).random_raw(n_permutations).astype(np.uint32) | 1
    )
    extrema = np.empty((2, n_permutations, len(sets)), np.uint32)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(odd_multipliers):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=extrema[0, i])
        np.maximum.reduceat(permuted, starts, out=extrema[1, i])
    return extrema.reshape(2 * n_permutations, len(sets)).T


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold for near-duplicates, and LSH settings that bound false negatives."""

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 6
    max_miss: float = 1e-6
    seed: int = 42

    def __post_init__(self):
        if (
            min(self.shingle_words, self.band_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "sizes must be positive, and the percentage above 0 and up to 100"
            )

    @property
    def n_bands(self) -> int:
        """Number of LSH bands. Always even, so no band has both min and max of one permutation."""
        collision_prob = (self.min_percent / 100) ** self.band_rows
        return (
            2 * math.ceil(math.log(self.max_miss, 1 - collision_prob) / 2)
            if collision_prob < 1
            else 2
        )

    def band_keys(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of 64-bit band keys per non-empty set."""
        signatures = compute_signatures(
            sets, self.n_bands * self.band_rows // 2, self.seed
        )
        keys = mix64(np.arange(1, self.n_bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = mix64(keys + signatures[:, row :: self.band_rows])
        return keys.view(np.int64)

    def _suffices(
        self, overlap: np.ndarray | int, summed_sizes: np.ndarray | int
    ) -> np.ndarray:
        return 100 * overlap >= self.min_percent * (summed_sizes - overlap)

    def holds(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether two non-empty sets meet the Jaccard similarity threshold."""
        overlap = np.count_nonzero(a.take(np.searchsorted(a, b), mode="clip") == b)
        return bool(self._suffices(overlap, len(a) + len(b)))

    def possible_partners(
        self, sets: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index with the indices of its candidate matches among the larger sets.

        Intended for a few thousand sets. Pairs are pruned by two exact bounds: a size filter and a
        parity bitmap filter. The Hamming distance between two bitmaps is at most the size of the
        sets' symmetric difference (Sandes et al., 2020).
        """
        order = np.argsort([len(shingles) for shingles in sets], stable=True)
        sizes = np.array([len(sets[i]) for i in order])
        widths = np.minimum(2 << np.ceil(np.log2(sizes)).astype(int), _MAX_BITS)
        for group_start, group_stop in pairwise(
            [*np.flatnonzero(is_run_start(widths)), len(sets)]
        ):
            candidate_stop = np.searchsorted(
                sizes, sizes[group_stop - 1] * 100 // self.min_percent, "right"
            )
            sketches = np.array(
                [
                    _parity_sketch(sets[i], widths[group_start])
                    for i in order[group_start:candidate_stop]
                ]
            )
            for start in range(group_start, group_stop, _SETS_PER_PRODUCT):
                rows = np.arange(start, min(start + _SETS_PER_PRODUCT, group_stop))
                hamming = (
                    widths[group_start]
                    - sketches[rows - group_start] @ sketches[start - group_start :].T
                ) / 2
                summed_sizes = sizes[rows, None] + sizes[start:candidate_stop]
                is_candidate = np.triu(
                    self._suffices((summed_sizes - hamming) / 2, summed_sizes), 1
                )
                for i in np.flatnonzero(is_candidate.any(axis=1)):
                    yield order[start + i], order[start:candidate_stop][is_candidate[i]]


def _parity_sketch(shingles: np.ndarray, width: int) -> np.ndarray:
    """Return a sign vector: -1 where an odd number of shingles hash to a bit, otherwise 1."""
    counts = np.bincount(shingles.view(np.int64) & (width - 1), minlength=width)
    return 1 - 2 * (counts & 1).astype(np.float32)
