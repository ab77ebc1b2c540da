"""Strategies for joining queries with the inverted lists they probe."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import DoubleType

from modelyard.functions.arrow import map_batches
from modelyard.functions.hashing import hash_sample
from modelyard.operators.ordering import top_k
from modelyard.operators.search.blocks import VectorBlock, ListSearcher, result_schema
from modelyard.operators.search.sweep import (
    ListFiles,
    ProbeFilter,
    partition_queries_by_shard,
    has_large_blocks,
    search_with_broadcast_queries,
    sweep_lists,
)
from modelyard.operators.search.tiles import (
    ShardLayout,
    pack_vector_column,
    search_tiles,
    make_vector_unpacker,
)
from modelyard.operators.skew import MAX_BROADCAST_BYTES, broadcast_if_small
from modelyard.operators.sums import count_by
from modelyard.sources.folders import is_reachable
from modelyard.sources.stored import StoredTable
from modelyard.workspace import materialize, shared_folder

_MAX_TILE_REPLICATION = 1.25
"""Average row replication factor above which a sweep is preferred to tiling."""

_RESULT_ROW_BYTES = 64
"""Approximate cost, in bytes, of shuffling one partial result row and joining it to its query."""


@dataclass(frozen=True)
class SearchLimits:
    """Thresholds for choosing a search strategy. They affect performance but never results."""

    broadcast_bytes: int = MAX_BROADCAST_BYTES
    """Maximum size of a join side that can be broadcast."""

    tile_rows: int = 32_768
    """Approximate maximum number of queries, and of base rows, that a task holds at once."""

    flat_pairs: int = 20_000_000_000
    """Maximum number of comparisons for which exact search uses brute force instead of pruning."""

    list_rows: int = 1024
    """Mean size of the clusters that exact search uses to prune the base."""

    few_queries: int = 2048
    """Maximum number of queries for which a large base is scanned in place, without a shuffle."""

    make_block: Callable[[np.ndarray], VectorBlock] = VectorBlock
    """Factory for the ``VectorBlock`` that a task uses to search its base vectors."""


def _row_bytes_expr(rows: DataFrame) -> str:
    element_bytes = (
        8 if rows.schema["vector"].dataType.elementType == DoubleType() else 4
    )
    size_exprs = (
        f"8 + coalesce(octet_length(string({c})), 0)"
        for c in rows.columns
        if c != "vector"
    )
    return f"{element_bytes}L * size(vector) + {' + '.join(size_exprs)}"


def compute_list_sizes(members: DataFrame, n_lists: int) -> np.ndarray:
    """Return a ``(2, n_lists)`` array of each list's row count and estimated size in bytes."""
    row_sizes = members.selectExpr(
        "list_id", "1 AS n_rows", f"{_row_bytes_expr(members)} AS n_bytes"
    )
    list_ids, *sums = (
        row_sizes.groupBy("list_id").sum("n_rows", "n_bytes").toArrow().columns
    )
    list_stats = np.zeros((2, n_lists), np.int64)
    list_stats[:, list_ids.to_numpy()] = [column.to_numpy() for column in sums]
    return list_stats


def _count_queries_per_list(queries: DataFrame, n_lists: int) -> np.ndarray:
    """Count the queries that probe each list."""
    return count_by(queries.selectExpr("explode(lists) AS list_id"), "list_id", n_lists)


class VectorSet:
    """A DataFrame of ``id``, ``vector`` and any other columns, with cached size statistics."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @classmethod
    def of(cls, rows: DataFrame | VectorSet) -> VectorSet:
        return rows if isinstance(rows, VectorSet) else cls(rows)

    @classmethod
    def of_known_size(
        cls, rows: DataFrame, n_rows: int, width: int, n_bytes: int
    ) -> VectorSet:
        """Create a set with precomputed statistics. ``n_bytes`` may be an upper bound."""
        vector_set = cls(rows)
        vector_set._measured = Row(n_rows=n_rows, width=width, n_bytes=n_bytes)
        return vector_set

    @cached_property
    def _measured(self) -> Row:
        return self.rows.selectExpr(
            "count(*) AS n_rows",
            "coalesce(max(size(vector)), 0) AS width",
            f"coalesce(sum({_row_bytes_expr(self.rows)}), 0) AS n_bytes",
        ).collect()[0]

    @property
    def n_rows(self) -> int:
        return self._measured.n_rows

    @property
    def width(self) -> int:
        return self._measured.width

    @property
    def n_bytes(self) -> int:
        return self._measured.n_bytes

    def are_few(self, limits: SearchLimits) -> bool:
        """Return whether this set is small enough to broadcast as the query side."""
        return (
            self.n_rows <= limits.few_queries and self.n_bytes <= limits.broadcast_bytes
        )

    def sample(self, n: int, seed: int) -> DataFrame:
        """Sample about ``n`` rows by id hash, for initializing an index."""
        return self.rows.filter(hash_sample(n / max(1, self.n_rows), str(seed), "id"))


@dataclass(frozen=True)
class PrunedMembers:
    """The ``members`` left after pruning, their per-list ``sizes``, and ``surplus`` duplicates."""

    members: DataFrame
    sizes: np.ndarray
    surplus: DataFrame | None


class ListJoin:
    """Nearest-neighbour join between queries and ``members``, matching ``lists`` to ``list_id``.

    A small member set is broadcast, so the queries are not shuffled. Otherwise, a small query set
    is broadcast, and a large one is partitioned once across tasks that read the lists they need;
    see ``sweep``. With many short lists a sweep would also shuffle the members, so they can instead
    be scanned in place as long as the queries fit in a broadcast. Both sides are shuffled into the
    bounded tiles of ``search_tiles`` only when that replicates few rows, or when tasks cannot
    access the shared folder.
    """

    def __init__(
        self,
        members: DataFrame,
        centroids: np.ndarray,
        n_bytes: int,
        limits: SearchLimits,
        sizes: np.ndarray | None = None,
    ):
        self.members = members
        self.centroids = centroids
        self.limits = limits
        self.n_bytes = n_bytes
        self.fits_broadcast = n_bytes <= limits.broadcast_bytes
        self._sizes = sizes
        self._shared: Broadcast | None = None
        self._thinned: dict[int, PrunedMembers] = {}
        self._files: dict[int, ListFiles] = {}

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_self: bool = False,
        *,
        materialized: bool = False,
    ) -> DataFrame:
        """Return each query's ``k`` nearest members from the lists it probes.

        If the members are too large to broadcast, the queries are read several times, so they are
        materialized first. Pass ``materialized=True`` if they already are.
        """
        if not self.fits_broadcast:
            query_set = VectorSet(queries if materialized else materialize(queries))
            return self._search_large(query_set, k, skip_self)
        self.prepare(k)
        broadcast_searcher = self._shared

        def search_batch(batch: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
            return broadcast_searcher.value.match(
                pa.table(batch), k, skip_self
            ).to_batches()

        return map_batches(queries, search_batch, result_schema(queries, self.members))

    def _search_large(self, queries: VectorSet, k: int, skip_self: bool) -> DataFrame:
        pruned = self.without_surplus_copies(k + skip_self)
        members, sizes = pruned.members, pruned.sizes
        tile_rows = self.limits.tile_rows
        make_block = self.limits.make_block
        has_few_lists = has_large_blocks(sizes, tile_rows)
        if (
            queries.are_few(self.limits)
            if has_few_lists
            else self._scan_moves_less(queries, k)
        ):
            return search_with_broadcast_queries(
                queries.rows, members, k, skip_self, tile_rows, make_block
            )
        layout = ShardLayout(self.centroids, sizes, tile_rows)
        unpack = make_vector_unpacker(members)
        if self._may_sweep(sizes):
            max_tiled_rows = _MAX_TILE_REPLICATION * (sizes.sum() + queries.n_rows)
            if (
                has_few_lists
                or layout.rows_in_tiles(
                    _count_queries_per_list(queries.rows, len(sizes))
                )
                > max_tiled_rows
            ):
                return self.sweep(queries.rows, queries.n_rows, k, skip_self)
        packed = members.withColumn("vector", pack_vector_column())
        return search_tiles(
            queries.rows,
            packed,
            layout,
            k,
            skip_self,
            lambda tile: ListSearcher(unpack(tile), make_block),
        )

    def _may_sweep(self, sizes: np.ndarray) -> bool:
        spark = self.members.sparkSession
        return sizes.sum() > self.limits.tile_rows and is_reachable(
            shared_folder(spark)
        )

    def _scan_moves_less(self, queries: VectorSet, k: int) -> bool:
        """Return whether the queries fit a broadcast and shuffling results is the cheaper plan.

        This compares the estimated size of all tasks' partial results with that of the members.
        """
        if queries.n_bytes >= self.limits.broadcast_bytes:
            return False
        n_result_rows = self.members.rdd.getNumPartitions() * queries.n_rows * k
        return n_result_rows * _RESULT_ROW_BYTES < self.n_bytes

    def sweep(
        self,
        queries: DataFrame,
        n_queries: int,
        k: int,
        skip_self: bool,
        probe_filter: ProbeFilter | None = None,
    ) -> DataFrame:
        """Partition the queries so that nearby ones are colocated, then run ``sweep_lists``."""
        files = self.list_files(k + skip_self)
        partitioned = partition_queries_by_shard(queries, n_queries, files)
        return sweep_lists(
            partitioned, files, k, skip_self, self.limits.make_block, probe_filter
        )

    def list_files(self, k: int) -> ListFiles:
        """Return the list files for top-``k`` searches, writing them on the first call."""
        if k not in self._files:
            pruned = self.without_surplus_copies(k)
            tile_rows = self.limits.tile_rows
            sizes_by_centroid = pruned.sizes.reshape(len(self.centroids), -1)
            layout = ShardLayout(
                self.centroids, sizes_by_centroid.sum(axis=1), tile_rows
            )
            shard_by_list = np.repeat(layout.of_list, sizes_by_centroid.shape[1])
            self._files[k] = ListFiles(
                pruned.members, pruned.sizes, shard_by_list, tile_rows
            )
        return self._files[k]

    def prepare(self, k: int) -> None:
        """Eagerly broadcast or prune the members so that all top-``k`` searches reuse the work."""
        if not self.fits_broadcast:
            self.without_surplus_copies(k)
        elif self._shared is None:
            sc = self.members.sparkSession.sparkContext
            searcher = ListSearcher(self.members.toArrow(), self.limits.make_block)
            self._shared = sc.broadcast(searcher)

    def store(self, k: int, n_queries: int) -> None:
        """Run ``prepare``, then persist a large member set in the format ``n_queries`` need."""
        self.prepare(k)
        if self.fits_broadcast:
            return
        pruned = self.without_surplus_copies(k)
        limits = self.limits
        has_few_lists = has_large_blocks(pruned.sizes, limits.tile_rows)
        if (
            n_queries > limits.few_queries
            and has_few_lists
            and self._may_sweep(pruned.sizes)
        ):
            self.list_files(k)
        else:
            self._thinned[k] = replace(pruned, members=materialize(pruned.members))

    def without_surplus_copies(self, k: int) -> PrunedMembers:
        """Prune duplicate vectors that cannot be in any query's top ``k``, and update list sizes.

        Identical vectors tie, so only those with the ``k`` lowest ids can ever be returned.
        Dropping the rest removes the skew that duplicates cause. Vector hashes are counted first,
        so only heavily duplicated vectors are shuffled or need their ``list_id`` computed.
        """
        if k not in self._thinned:
            if self._sizes is None:
                self._sizes = count_by(self.members, "list_id", len(self.centroids))
            members = self.members
            sizes = self._sizes.copy()
            n_lists = len(self._sizes)
            surplus = None
            if (sizes > self.limits.tile_rows).any():
                hashed = members.withColumn("_hash", xxhash64("vector"))
                counts = hashed.groupBy("_hash").count()
                hot_hashes = counts.filter(
                    col("count") > max(k, self.limits.tile_rows // 64)
                )
                hot_hashes = materialize(hot_hashes.select("_hash"))
                if not hot_hashes.isEmpty():
                    hot_hashes = broadcast_if_small(hot_hashes)
                    duplicates, others = (
                        hashed.join(hot_hashes, "_hash", how)
                        for how in ("semi", "anti")
                    )
                    packed = duplicates.withColumn("bytes", pack_vector_column())
                    retained = top_k(packed, ["_hash", "list_id", "bytes"], ["id"], k)
                    retained = materialize(retained.select(*duplicates.columns))
                    surplus = duplicates.exceptAll(retained).select(*members.columns)
                    members = others.unionByName(retained).select(*members.columns)
                    sizes -= count_by(duplicates, "list_id", n_lists)
                    sizes += count_by(retained, "list_id", n_lists)
            self._thinned[k] = PrunedMembers(members, sizes, surplus)
        return self._thinned[k]


@dataclass(frozen=True)
class StoredLists:
    """Counterpart of ``ListJoin`` for a table clustered by list. Only probed lists are read."""

    table: StoredTable
    centroids: np.ndarray
    sizes: np.ndarray
    list_bytes: np.ndarray
    limits: SearchLimits

    @property
    def members(self) -> DataFrame:
        return self.table.read()

    def join_for(self, queries: DataFrame) -> ListJoin:
        is_probed = _count_queries_per_list(queries, len(self.sizes)) > 0
        members = self.table.read_clusters(np.flatnonzero(is_probed).tolist())
        n_bytes = self.list_bytes[is_probed].sum()
        return ListJoin(
            members, self.centroids, n_bytes, self.limits, self.sizes * is_probed
        )

    def search(self, queries: DataFrame, k: int, skip_self: bool = False) -> DataFrame:
        queries = materialize(queries)
        return self.join_for(queries).search(queries, k, skip_self, materialized=True)
