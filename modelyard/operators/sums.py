"""Table-wide sums of fixed-size arrays, such as gradients, centroid sums and moments."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelyard.functions.arrow import to_matrix
from modelyard.workspace import ship_package

MAX_FAN_IN = 64
MAX_COLLECT_BYTES = 256 << 20

IndexedSums = tuple[np.ndarray, np.ndarray]
"""A sparse set of matrix rows: their unique row indices and their values."""


class BatchSumAggregator:
    """Sums one array per Arrow batch over a table, and can be reused for multiple passes.

    Each task reduces its partition to one array. If there are too many partial sums to collect on
    the driver, tree aggregation combines them first, so no step's input grows with the table.
    """

    def __init__(self, df: DataFrame, max_fan_in: int = MAX_FAN_IN):
        ship_package(df.sparkSession)
        self.df = df
        self.max_fan_in = max_fan_in
        self.partitions = df.rdd.getNumPartitions()

    def total(
        self,
        batch_fn: Callable[[pa.RecordBatch], np.ndarray],
        shape: int | tuple[int, ...],
        where: str | None = None,
    ) -> np.ndarray:
        """Sum ``batch_fn``, which returns an array of ``shape``, over the rows matching ``where``."""

        def as_one_row(batch: pa.RecordBatch) -> IndexedSums:
            return np.zeros(1, np.int64), np.reshape(batch_fn(batch), (1, -1))

        aggregator = (
            BatchSumAggregator(self.df.filter(where), self.max_fan_in)
            if where
            else self
        )
        return aggregator.row_totals(as_one_row, (1, int(np.prod(shape)))).reshape(
            shape
        )

    def row_totals(
        self, batch_fn: Callable[[pa.RecordBatch], IndexedSums], shape: tuple[int, int]
    ) -> np.ndarray:
        """Like ``total``, but for sparse row updates to a matrix. Only updated rows are transferred."""
        result = np.zeros(shape)
        max_collect_partitions = min(
            self.max_fan_in, 1 + MAX_COLLECT_BYTES // max(1, result.nbytes)
        )
        sums = _sum_partitions(self.df, lambda batch: [batch_fn(batch)], shape)
        n_partitions = self.partitions
        while n_partitions > max_collect_partitions:
            n_partitions = math.ceil(n_partitions / self.max_fan_in)
            sums = _sum_partitions(
                sums.repartition(n_partitions), _iter_partial_sums, shape
            )
        for partial in sums.collect():
            indices, values = _unpack_sums(*partial)
            result[indices] += values
        return result


def sum_by(keys: np.ndarray, values: np.ndarray) -> IndexedSums:
    """Group the rows of ``values`` by ``keys`` and return the unique keys and their sums."""
    order = np.argsort(keys, stable=True)
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return unique_keys, np.add.reduceat(values[order], starts)


def count_by(df: DataFrame, key_col: str, n_keys: int) -> np.ndarray:
    """Count the rows for each value of ``key_col`` in ``range(n_keys)``, such as each list id."""
    key_counts = df.groupBy(key_col).count().toArrow()
    counts = np.zeros(n_keys, np.int64)
    counts[key_counts[key_col].to_numpy()] = key_counts["count"].to_numpy()
    return counts


def second_moments(
    df: DataFrame,
    vector_col: str,
    dim: int,
    preprocess: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Sum ``outer(x, x)`` over all rows, where x is the vector after ``preprocess``."""

    def sum_outer_products(batch: pa.RecordBatch) -> np.ndarray:
        x = preprocess(to_matrix(batch["x"], np.float64))
        return x.T @ x

    return BatchSumAggregator(df.selectExpr(f"{vector_col} AS x")).total(
        sum_outer_products, (dim, dim)
    )


def _sum_partitions(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterable[IndexedSums]],
    shape: tuple[int, int],
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in filter(len, batches):
            for indices, values in batch_fn(batch):
                total[indices] += values
        if len(nonzero_rows := np.flatnonzero(total.any(axis=1))):
            yield pa.record_batch(
                {
                    "numbers": [nonzero_rows.tobytes()],
                    "sums": [total[nonzero_rows].tobytes()],
                }
            )

    return df.mapInArrow(sum_partition, "numbers binary, sums binary")


def _unpack_sums(packed_indices: bytes, packed_sums: bytes) -> IndexedSums:
    indices = np.frombuffer(packed_indices, np.int64)
    return indices, np.frombuffer(packed_sums).reshape(len(indices), -1)


def _iter_partial_sums(batch: pa.RecordBatch) -> Iterator[IndexedSums]:
    return (
        _unpack_sums(*(value.as_buffer() for value in row))
        for row in zip(*batch.columns)
    )
