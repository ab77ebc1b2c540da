"""Shuffle-based search of inverted lists that are too large to broadcast.

Nearby lists are grouped into *shards* (the ``shelf`` column), and a query is routed once to each
shard that holds any of its lists. A shard with many members or queries is hash-partitioned by id
into a grid of *tiles*, which bounds each task's input regardless of skew. A tile emits at most
``k`` rows per query; the full set of query-member pairs is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import DoubleType

from modelyard.functions.arrow import (
    batch_udf,
    from_matrix,
    list_lengths,
    to_lists,
    to_struct,
)
from modelyard.functions.hashing import hash_bucket
from modelyard.operators.ordering import top_k
from modelyard.operators.search.blocks import (
    ROUTING_COLUMNS,
    ListSearcher,
    to_finite_matrix,
    result_schema,
)
from modelyard.operators.sums import count_by
from modelyard.workspace import materialize

_TILES_PER_CORE = 2
_MAX_TASKS_PER_CORE = 32


class ShardLayout:
    """Assigns lists to shards. A shard has at most ``tile_rows`` members, or a single list.

    A centroid may have several consecutive lists, one per ring. Each shard then holds a single
    ring level, so a query that probes only outer rings is not routed to the inner ones.
    """

    def __init__(self, centroids: np.ndarray, list_sizes: np.ndarray, tile_rows: int):
        self.tile_rows = tile_rows
        self.of_list = np.empty(len(list_sizes), np.int32)
        n_rings = len(list_sizes) // max(1, len(centroids))
        n_shards = 0
        pending = [np.arange(ring, len(list_sizes), n_rings) for ring in range(n_rings)]
        while pending:
            list_ids = pending.pop()
            if len(list_ids) > 1 and list_sizes[list_ids].sum() > tile_rows:
                pending += _bisect_lists(
                    list_ids, centroids[list_ids // n_rings], list_sizes[list_ids]
                )
            else:
                self.of_list[list_ids], n_shards = n_shards, n_shards + 1
        self.sizes = np.bincount(self.of_list, list_sizes).astype(np.int64)

    def rows_in_tiles(self, list_query_counts: np.ndarray) -> float:
        """Estimate the total input rows across all tiles, given the number of queries per list."""
        shard_query_counts = np.bincount(self.of_list, list_query_counts)
        member_parts, query_parts = np.ceil(
            np.array([self.sizes, shard_query_counts]) / self.tile_rows
        )
        return (shard_query_counts * member_parts + self.sizes * query_parts).sum()

    def visits(self, lists: pa.Array) -> pa.Array:
        """Group each query's lists by shard."""
        list_ids = np.asarray(lists.flatten())
        query_idx = np.repeat(np.arange(len(lists)), list_lengths(lists))
        keys = query_idx * len(self.sizes) + self.of_list[list_ids]
        unique_keys, n_lists = np.unique(keys, return_counts=True)
        route_query_idx, shard_ids = np.divmod(unique_keys, len(self.sizes))
        grouped = to_lists(n_lists, pa.array(list_ids[np.argsort(keys)]))
        routes = to_struct(shelf=shard_ids.astype(np.int32), lists=grouped)
        return to_lists(np.bincount(route_query_idx, minlength=len(lists)), routes)


def _bisect_lists(
    list_ids: np.ndarray, centroids: np.ndarray, sizes: np.ndarray
) -> list[np.ndarray]:
    """Split the lists into halves of similar row count along the axis between two distant centroids."""
    pivot_a = centroids[(centroids @ centroids.mean(axis=0)).argmin()]
    pivot_b = centroids[(centroids @ pivot_a).argmin()]
    order = np.argsort(centroids @ (pivot_a - pivot_b), stable=True)
    split_idx = np.searchsorted(np.cumsum(sizes[order]), sizes.sum() / 2)
    return np.split(list_ids[order], [np.clip(split_idx, 1, len(list_ids) - 1)])


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as a binary value."""
    rows = from_matrix(np.ascontiguousarray(matrix).view(np.uint8))
    buffers = [None, rows.offsets.buffers()[1], rows.values.buffers()[1]]
    return pa.Array.from_buffers(pa.binary(), len(rows), buffers)


def unpack_rows(packed: pa.ChunkedArray, dtype: np.typing.DTypeLike) -> np.ndarray:
    values = np.frombuffer(b"".join(packed.to_numpy()), dtype)
    return values.reshape(len(packed), len(values) // max(1, len(packed)))


def pack_vector_column() -> Column:
    """Serialize ``vector`` as binary, which Spark copies and compares much faster than an array."""

    def pack(vectors: pa.Array) -> pa.Array:
        return pack_rows(to_finite_matrix(vectors))

    return batch_udf(pack, "binary")("vector")


def make_vector_unpacker(df: DataFrame) -> Callable[[pa.Table], pa.Table]:
    """Return a function that reverses ``pack_vector_column`` on an Arrow table of ``df``'s rows."""
    is_double = df.schema["vector"].dataType.elementType == DoubleType()

    def unpack(table: pa.Table) -> pa.Table:
        vectors = unpack_rows(table["vector"], np.float64 if is_double else np.float32)
        return table.drop_columns("vector").append_column(
            "vector", from_matrix(vectors)
        )

    return unpack


def search_tiles(
    queries: DataFrame,
    members: DataFrame,
    layout: ShardLayout,
    k: int,
    skip_self: bool,
    make_searcher: Callable[[pa.Table], ListSearcher],
) -> DataFrame:
    """Return each query's top ``k`` members, whose binary ``vector`` is decoded by ``make_searcher``."""
    spark = queries.sparkSession
    cores = queries.sparkSession.sparkContext.defaultParallelism
    unpack_queries = make_vector_unpacker(queries)
    lists_by_shard = batch_udf(
        layout.visits, "array<struct<shelf: int, lists: array<int>>>"
    )("lists")
    queries = materialize(
        queries.withColumns({"vector": pack_vector_column(), "lists": lists_by_shard})
    )
    query_columns = [
        column for column in ("id", "vector", "floor") if column in queries.columns
    ]
    routed_queries = queries.selectExpr(*query_columns, "inline(lists)")

    grids, n_tiles = _plan_grids(
        layout, count_by(routed_queries, "shelf", len(layout.sizes)), cores
    )
    list_ids = pa.array(np.arange(len(layout.of_list), dtype=np.int32))
    grids_by_list = grids.take(layout.of_list).append_column("list_id", list_ids)

    def partition_by_tile(
        df: DataFrame, plan: pa.Table, join_key: str, side: str, other_side: str
    ) -> DataFrame:
        # Safe to broadcast: at most one row per list, so it scales with the number of centroids.
        plan_df = broadcast(
            spark.createDataFrame(plan).filter("member_parts * query_parts > 0")
        )
        replicated = df.join(plan_df, join_key).selectExpr(
            "*",
            f"{hash_bucket(f'{side}_parts', 'id')} AS {side}_part",
            f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
        )
        tile_expr = "int(first_tile + member_part * query_parts + query_part) AS tile"
        # Re-alias the columns to avoid ambiguous references when both sides come from one table.
        tiled = replicated.selectExpr(
            *(f"{c} AS {c}" for c in df.columns if c != "shelf"), tile_expr
        )
        # Use a fixed count, because AQE coalesces by byte size and a tile's cost is quadratic.
        return tiled.repartitionById(
            max(1, min(n_tiles, _MAX_TASKS_PER_CORE * cores)), "tile"
        )

    def search_tile(tile_queries: pa.Table, tile_members: pa.Table) -> pa.Table:
        searcher = make_searcher(tile_members.drop_columns("tile"))
        return searcher.match(
            unpack_queries(tile_queries.drop_columns("tile")), k, skip_self
        )

    partial_results = (
        partition_by_tile(routed_queries, grids, "shelf", "query", "member")
        .groupBy("tile")
        .cogroup(
            partition_by_tile(
                members, grids_by_list, "list_id", "member", "query"
            ).groupBy("tile")
        )
        .applyInArrow(search_tile, result_schema(queries.select("id"), members))
    )
    return merge_partial_results(queries, partial_results, k)


def _plan_grids(
    layout: ShardLayout, n_queries: np.ndarray, cores: int
) -> tuple[pa.Table, int]:
    """Return each shard's grid dimensions and first tile id, along with the total tile count."""
    member_parts = -(-layout.sizes // layout.tile_rows)
    # Put fewer queries in each tile when that is needed to use all cores.
    target_rows = (n_queries * member_parts).sum() // (_TILES_PER_CORE * cores)
    query_rows = np.clip(target_rows, 1 + layout.tile_rows // 8, layout.tile_rows)
    query_parts = -(-n_queries // query_rows)
    n_tiles = member_parts * query_parts
    grids = {
        "shelf": np.arange(len(n_tiles), dtype=np.int32),
        "first_tile": np.cumsum(n_tiles) - n_tiles,
        "member_parts": member_parts,
        "query_parts": query_parts,
    }
    return pa.table(grids), int(n_tiles.sum())


def merge_partial_results(
    queries: DataFrame, partial_results: DataFrame, k: int
) -> DataFrame:
    """Merge per-task results into each query's top ``k`` and join the query columns back on."""
    candidates = partial_results.filter("score IS NOT NULL").drop("rank")
    top_k_df = top_k(candidates, ["id"], ["score DESC", "neighbor_id"], k).select(
        *partial_results.columns
    )
    query_df = queries.drop(*ROUTING_COLUMNS)
    return query_df.join(top_k_df, "id", "left").select(
        *query_df.columns, *partial_results.columns[1:]
    )
