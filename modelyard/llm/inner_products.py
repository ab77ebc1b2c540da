"""Exact maximum inner product search (MIPS) over embeddings quantized to integers.

Vectors are sorted by descending norm and split into equal-sized *bands*, which are searched in
passes of geometrically increasing size. After each pass, a query is pruned if even the largest
remaining norm cannot reach its k-th best score. The other queries use that score as a threshold in
the next pass, where each query block is scored against each band in a bounded *tile*; see
``norm_scan``. A tile emits only rows that beat the threshold, so the cross product is never
shuffled, and a heavily duplicated vector just fills more bands.

Input tables have an integer ``vec_id`` and an ``embedding``; other columns are ignored. A row is
skipped if its id is null, or if its vector is null or has a non-finite component. Shorter vectors
are zero-padded, so an empty one scores 0. Duplicate ids are deterministically reduced to one
vector. Components and scores are clamped to the range of a long. If either table is empty, so is
the result.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from modelyard.functions.arrays import all_finite
from modelyard.functions.arrow import batch_udf, list_lengths, to_struct
from modelyard.functions.hashing import hash_bucket
from modelyard.llm.norm_scan import (
    INT64_INFO,
    BOUND_TOLERANCE,
    NormScanner,
    RotatedVectors,
)
from modelyard.llm.staging import get_shuffle_partitions, stage_table
from modelyard.llm.text_arrays import to_binaries, flatten_binaries
from modelyard.operators.ordering import top_k, with_row_index
from modelyard.operators.sums import BatchSumAggregator
from modelyard.sources.tables import create_small_df

log = logging.getLogger("modelyard")

MAX_WIDTH = 4096
"""Maximum dimension. Limits the second-moment matrix and the broadcast directions to 128 MB."""

BLOCK_VALUES = 1 << 22
"""Approximate maximum number of vector components in a band or a query block."""

_MIN_BAND_ROWS = 512
_PASS_GROWTH_FACTOR = 8
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def _quantize_vectors(
    vectors: DataFrame, scale: float, dim: int | None
) -> tuple[DataFrame, int]:
    """Return one ``vec_id, length, vector`` row per id, and the dimension (default: the largest).

    ``length`` is the L2 norm. ``vector`` is packed as the narrowest integer type that fits all
    components.
    """
    valid_df = vectors.selectExpr("bigint(vec_id)", "embedding").filter(
        f"vec_id IS NOT NULL AND {all_finite('embedding')}"
    )
    max_dim, max_abs_value = valid_df.selectExpr(
        "greatest(max(size(embedding)), 1)",
        "greatest(max(array_max(embedding)), -min(array_min(embedding)), 0D)",
    ).first()
    dim = dim or max_dim
    if dim > MAX_WIDTH:
        raise ValueError(f"vectors may have {MAX_WIDTH} components, not {dim}")
    dtype = next(
        (t for t in ("<i1", "<i2", "<i4") if max_abs_value * scale < np.iinfo(t).max),
        "<i8",
    )

    def quantize_batch(embeddings: pa.Array) -> pa.Array:
        matrix = np.zeros((len(embeddings), dim))
        matrix[np.arange(dim) < list_lengths(embeddings)[:, None]] = (
            embeddings.flatten()
        )
        matrix = np.floor(matrix * scale).clip(
            INT64_INFO.min, np.nextafter(INT64_INFO.max, 0)
        )
        packed = to_binaries(
            matrix.astype(dtype).ravel(), np.arange(len(matrix) + 1) * dim
        )
        return to_struct(length=np.linalg.norm(matrix, axis=1), vector=packed)

    quantized = batch_udf(quantize_batch, "length double, vector binary")(
        F.slice("embedding", 1, dim)
    )
    quantized_df = valid_df.select("vec_id", quantized.alias("point"))
    return (
        quantized_df.groupBy("vec_id")
        .agg(F.max("point").alias("p"))
        .select("vec_id", "p.*"),
        dim,
    )


def _unpack_matrix(batch: pa.RecordBatch, dim: int) -> np.ndarray:
    buffer = flatten_binaries(batch["vector"])[0]
    return buffer.view(f"<i{len(buffer) // (len(batch) * dim)}").reshape(-1, dim)


def _top_singular_vectors(df: DataFrame, dim: int, energy: float) -> np.ndarray:
    """Return the fewest right singular vectors capturing ``energy`` of the total squared norm."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        matrix = _unpack_matrix(batch, dim).astype(np.float64)
        return matrix.T @ matrix

    gram_matrix = BatchSumAggregator(df.select("vector")).total(
        compute_gram_matrix, (dim, dim)
    )
    _, eigenvalues, directions = np.linalg.svd(gram_matrix, hermitian=True)
    return directions[
        : 1 + np.searchsorted(np.cumsum(eigenvalues), energy * eigenvalues.sum())
    ].copy()


@dataclass(frozen=True)
class NormIndex:
    """Vector ``rows`` with their ``position`` by descending norm, and projection ``directions``."""

    rows: DataFrame
    n_rows: int
    directions: Broadcast[np.ndarray]
    scale: float
    width: int
    block_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        scale: float = 256,
        *,
        energy: float = 0.85,
        block_values: int = BLOCK_VALUES,
    ) -> NormIndex:
        """Index all valid rows, quantizing each component x to ``floor(scale * x)``.

        ``energy`` and ``block_values`` affect search performance only, never the results.
        """
        if not scale > 0:
            raise ValueError(f"scale must be positive, not {scale}")
        quantized_df, dim = _quantize_vectors(vectors, scale, None)
        sort_columns = ["shortness", "vector", "vec_id"]
        indexed_df = with_row_index(
            quantized_df.selectExpr("*", "-length AS shortness"), sort_columns
        ).drop(sort_columns[0])
        directions = _top_singular_vectors(indexed_df, dim, energy)
        broadcast_directions = vectors.sparkSession.sparkContext.broadcast(directions)
        return cls(
            indexed_df,
            indexed_df.count(),
            broadcast_directions,
            scale,
            dim,
            max(block_values // dim, 1),
        )

    @property
    def _band_rows(self) -> int:
        """Rows per band, reduced for small tables so that they still use all cores."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return min(self.block_rows, max(math.ceil(self.n_rows / cores), _MIN_BAND_ROWS))

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for up to ``k`` best matches per query.

        A query never matches its own id. Ranks start at 1, and ties go to the smaller id.
        """
        if k < 1:
            raise ValueError(f"k must be positive, not {k}")
        quantized_queries = stage_table(
            _quantize_vectors(queries, self.scale, self.width)[0], "queries"
        )
        top_k_df = create_small_df(
            queries.sparkSession, [], f"{_RESULT_SCHEMA}, rank int"
        )
        start = 0
        while start < self.n_rows:
            stop = min(max(start * _PASS_GROWTH_FACTOR, self._band_rows), self.n_rows)
            active_queries = self._unfinished(
                quantized_queries, top_k_df.filter(col("rank") == k), start
            )
            n_queries = active_queries.count()
            log.info(
                "%d queries go on from row %d of %d", n_queries, start, self.n_rows
            )
            if not n_queries:
                break
            candidates_df = self._search_wave(
                active_queries, n_queries, range(start, stop), k
            )
            ranked_df = top_k(
                candidates_df.union(top_k_df.drop("rank")),
                ["query_id"],
                ["score DESC", "vec_id"],
                k,
            )
            top_k_df = stage_table(ranked_df, "best_products")
            start = stop
        return top_k_df.select("query_id", "rank", "vec_id", "score")

    def _unfinished(
        self, queries: DataFrame, kth_best: DataFrame, start: int
    ) -> DataFrame:
        """Return the queries that rows from ``start`` on could improve, with their thresholds."""
        (max_norm,) = (
            self.rows.filter(col("position") == start).agg(F.max("length")).first()
        )
        thresholds_df = kth_best.selectExpr(
            "query_id AS vec_id", "score AS floor", "vec_id AS floor_id"
        )
        may_improve = col("length") * (max_norm * (1 + BOUND_TOLERANCE)) >= col("floor")
        return (
            queries.join(thresholds_df, "vec_id", "left")
            .withColumn("floor", coalesce("floor", lit(INT64_INFO.min)))
            .withColumn("floor_id", coalesce("floor_id", lit(INT64_INFO.max)))
            .filter(may_improve)
        )

    def _search_wave(
        self, queries: DataFrame, n_queries: int, row_range: range, k: int
    ) -> DataFrame:
        spark = queries.sparkSession
        directions = self.directions
        dim = self.width
        cores = spark.sparkContext.defaultParallelism
        n_bands = len(row_range[:: self._band_rows])
        n_blocks = max(math.ceil(n_queries / self.block_rows), cores // n_bands)
        n_tasks = min(n_bands * n_blocks, max(cores, get_shuffle_partitions(spark)))

        def search_tile(tile: pa.Table) -> pa.Table:
            sorted_batch = tile.sort_by("position").combine_chunks().to_batches()[0]
            n_index_rows = len(sorted_batch) - sorted_batch["position"].null_count
            index_rows = sorted_batch[:n_index_rows]
            query_rows = sorted_batch[n_index_rows:]
            if not len(query_rows):
                return pa.table(
                    dict.fromkeys(("query_id", "vec_id", "score"), query_rows["vec_id"])
                )
            band, block = (
                RotatedVectors.of(
                    np.asarray(batch["vec_id"]),
                    _unpack_matrix(batch, dim),
                    directions.value,
                )
                for batch in (index_rows, query_rows)
            )
            thresholds = np.asarray(query_rows["floor"]), np.asarray(
                query_rows["floor_id"]
            )
            matches = NormScanner(band, k).search(block, *thresholds)
            query_ids = block.ids[matches["query"]]
            return pa.table(
                {
                    "query_id": query_ids,
                    "vec_id": matches["id"],
                    "score": matches["score"],
                }
            )

        bands_df = self.rows.filter(
            col("position").between(row_range[0], row_range[-1])
        ).selectExpr(
            *("vec_id", "vector", "position"),
            f"(position - {row_range.start}) DIV {self._band_rows} AS band",
            f"explode(sequence(0L, {n_blocks - 1})) AS block",
        )
        blocks_df = queries.selectExpr(
            *("vec_id", "vector", "floor", "floor_id"),
            f"{hash_bucket(n_blocks, 'vec_id')} AS block",
            f"explode(sequence(0L, {n_bands - 1})) AS band",
        )
        return (
            bands_df.unionByName(blocks_df, allowMissingColumns=True)
            .withColumn("task", expr(f"int((band * {n_blocks} + block) % {n_tasks})"))
            .repartitionById(n_tasks, "task")
            .groupBy("task", "band", "block")
            .applyInArrow(search_tile, _RESULT_SCHEMA)
        )
