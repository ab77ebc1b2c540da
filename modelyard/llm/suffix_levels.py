"""An incremental suffix array built with the logarithmic method (Bentley and Saxe, 1980).

Level ``i`` is either empty or holds the sorted suffixes of ``2**i`` batches. A new batch is sorted,
scanned against each level, and then merged upwards like a carry in a binary counter. With ``n``
batches, a batch is scanned against at most log2(n) levels and a suffix is merged at most log2(n)
times.
"""

from __future__ import annotations

import numpy as np

from modelyard.llm.text_arrays import is_run_start


class SuffixLevels:
    """An index of the suffixes of ``text``, sorted by their first ``depth`` bytes."""

    def __init__(self, text: np.ndarray, depth: int):
        n_suffixes = max(len(text) - depth + 1, 0)
        self._heads = np.ndarray(n_suffixes, f"S{depth}", text, strides=1)
        self.levels: dict[int, np.ndarray] = {}

    def add(self, positions: np.ndarray) -> np.ndarray:
        """Index a batch of ascending positions and return those whose prefix was already seen.

        Only the first occurrence of each ``depth``-byte prefix is indexed, so duplicates never
        grow a level.
        """
        prefixes = self._heads[positions]
        order = np.argsort(prefixes, kind="stable")
        suffixes = positions[order]
        is_first = is_run_start(prefixes[order])
        duplicates = [suffixes[~is_first]]
        suffixes = suffixes[is_first]
        for level in self.levels.values():
            is_indexed = self._scan(level, suffixes)
            duplicates.append(suffixes[is_indexed])
            suffixes = suffixes[~is_indexed]

        level_index = 0
        while level_index in self.levels:
            combined = np.concatenate([self.levels.pop(level_index), suffixes])
            suffixes = combined[self._merge_order(combined)]
            level_index = level_index + 1
        self.levels[level_index] = suffixes
        return np.concatenate(duplicates)

    def _merge_order(self, sorted_runs: np.ndarray) -> np.ndarray:
        """Return the indices that merge two concatenated sorted runs.

        NumPy's stable sort detects the runs and merges them in a single pass.
        """
        return np.argsort(self._heads[sorted_runs], kind="stable")

    def _scan(self, level: np.ndarray, batch: np.ndarray) -> np.ndarray:
        """Return a mask of the suffixes in ``batch`` whose prefix is already in ``level``.

        A stable merge places each such suffix immediately after its match.
        """
        if not len(level):
            return np.zeros(len(batch), bool)
        order = self._merge_order(np.concatenate([level, batch]))
        insertion_points = np.flatnonzero(order >= len(level)) - np.arange(len(batch))
        return self._heads[level[insertion_points - 1]] == self._heads[batch]
