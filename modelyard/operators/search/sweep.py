"""Streaming search of large inverted lists, which shuffles each row at most once.

Each task keeps a running top ``k`` for a bounded group of queries and scans members in blocks.
Large query sets are partitioned by proximity, and each task reads the lists its queries probe from
the shared folder. Small query sets are broadcast to the members' existing partitions instead.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema

from modelyard.functions.arrow import (
    batch_udf,
    list_lengths,
    map_batches,
    positions_within_groups,
    unit_rows,
)
from modelyard.functions.hashing import hash_bucket
from modelyard.operators.search.blocks import (
    VectorBlock,
    to_finite_matrix,
    drop_routing_columns,
    build_top_k_results,
    result_schema,
)
from modelyard.operators.search.tiles import merge_partial_results
from modelyard.sources.folders import locate
from modelyard.workspace import ship_package, new_work_folder

ProbeFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Maps normalized queries and their score thresholds to a mask of the lists each must probe."""

BOUNDS_PER_BATCH = 1 << 20

_MIN_BLOCK_ROWS = 256
_MAX_BLOCK_ROWS = 2048
_MIN_BLOCK_PAIRS = 256
_PAIRS_PER_STEP = 4096
_MAX_PROBE_MASK_BITS = 1 << 29
_TASKS_PER_CORE = 2
_EMPTY_INDICES = np.empty(0, np.int64)


class RunningTopK:
    """Tracks each query's top ``k`` so far. ``floors`` holds the minimum scores to qualify."""

    def __init__(
        self,
        queries: pa.Table,
        member_schema: pa.Schema,
        k: int,
        skip_self: bool,
        make_block: Callable[[np.ndarray], VectorBlock],
    ):
        self.queries = queries.combine_chunks()
        self.k = k
        self.skip_self = skip_self
        self.make_block = make_block
        self.vectors = to_finite_matrix(self.queries["vector"])
        chunks = np.array_split(self.vectors, 1 + len(queries) // _MAX_BLOCK_ROWS)
        self._rough_units = np.concatenate(
            [unit_rows(chunk).astype(np.float32) for chunk in chunks]
        )
        has_thresholds = "floor" in queries.column_names
        self.floors = (
            np.array(queries["floor"])
            if has_thresholds
            else np.full(len(queries), -1.0)
        )
        self._scores = np.repeat(self.floors[:, None], k, axis=1)
        self._no_members = drop_routing_columns(member_schema.empty_table())
        self._found: list[tuple[np.ndarray, np.ndarray, pa.Table]] = []
        self._n_found = 0

    def named_lists(self) -> dict[int, np.ndarray]:
        """Map each list id to the indices of the queries that have it in their ``lists``."""
        lists = self.queries["lists"]
        probed_ids = np.asarray(pc.list_flatten(lists))
        order = np.argsort(probed_ids, stable=True)
        query_idx = np.repeat(np.arange(len(lists)), list_lengths(lists))[order]
        list_ids, starts = np.unique(probed_ids[order], return_index=True)
        return dict(zip(list_ids.tolist(), np.split(query_idx, starts[1:])))

    def meet(self, members: pa.Table, query_idx: np.ndarray) -> None:
        """Update the top ``k`` of the given queries from one block of members sorted by id."""
        block = self.make_block(to_finite_matrix(members["vector"]))
        if (self.floors[query_idx] > -1).any():
            query_idx = query_idx[
                block.may_reach(self._rough_units[query_idx], self.floors[query_idx])
            ]
        if not len(query_idx):
            return
        member_idx, scores = block.nearest(
            unit_rows(self.vectors[query_idx]), self.k + self.skip_self
        )
        pair_query_idx = np.repeat(query_idx, member_idx.shape[1])
        if self.skip_self:
            is_self = pc.equal(
                self.queries["id"].take(pair_query_idx),
                members["id"].take(member_idx.ravel()),
            )
            scores[np.asarray(is_self, bool).reshape(member_idx.shape)] = -np.inf
        top_scores = np.sort(np.hstack([self._scores[query_idx], scores]), axis=1)[
            :, -self.k :
        ]
        self._scores[query_idx], self.floors[query_idx] = top_scores, top_scores[:, 0]

        candidate_idx = np.flatnonzero(scores >= top_scores[:, :1])
        neighbors = drop_routing_columns(members).take(
            member_idx.ravel()[candidate_idx]
        )
        self._keep(
            pair_query_idx[candidate_idx], scores.ravel()[candidate_idx], neighbors
        )

    def meet_lists(
        self, members: pa.Table, queries_by_list: dict[int, np.ndarray]
    ) -> None:
        """Score unsorted members of any lists against the queries that probe each list.

        Lists with too few query-member pairs to justify their own block are scored together.
        """
        members = members.combine_chunks()
        list_ids, list_idx, sizes = np.unique(
            members["list_id"], return_inverse=True, return_counts=True
        )
        query_groups = [
            queries_by_list.get(list_id, _EMPTY_INDICES)
            for list_id in list_ids.tolist()
        ]
        n_queries = np.array([len(group) for group in query_groups])
        use_blocks = (sizes * n_queries >= _MIN_BLOCK_PAIRS)[list_idx]
        for list_id, block in _iter_list_blocks(members.filter(use_blocks)):
            self.meet(block, queries_by_list[list_id])

        n_pairs = np.where(use_blocks, 0, n_queries[list_idx])
        offsets = (np.cumsum(n_queries) - n_queries)[list_idx]
        flat_query_idx = np.concatenate(query_groups)
        _, starts = np.unique(np.cumsum(n_pairs) // _PAIRS_PER_STEP, return_index=True)
        for start, end in zip(starts, [*starts[1:], len(members)]):
            member_idx = np.repeat(np.arange(end - start), n_pairs[start:end])
            if len(member_idx):
                query_idx = flat_query_idx[
                    offsets[start + member_idx]
                    + positions_within_groups(n_pairs[start:end])
                ]
                self._meet_pairs(
                    members.slice(start, end - start), query_idx, member_idx
                )

    def _meet_pairs(
        self, members: pa.Table, query_idx: np.ndarray, member_idx: np.ndarray
    ) -> None:
        block = self.make_block(to_finite_matrix(members["vector"]))
        scores = block.cosines(unit_rows(self.vectors[query_idx]), member_idx)
        mask = scores >= self.floors[query_idx]
        if self.skip_self:
            is_not_self = pc.not_equal(
                self.queries["id"].take(query_idx), members["id"].take(member_idx)
            )
            mask &= np.asarray(is_not_self, bool)
        self._keep(
            query_idx[mask],
            scores[mask],
            drop_routing_columns(members).take(member_idx[mask]),
        )

    def _keep(
        self, query_idx: np.ndarray, scores: np.ndarray, neighbors: pa.Table
    ) -> None:
        self._found.append((query_idx, scores, neighbors))
        self._n_found += len(query_idx)
        if self._n_found > 4 * self._scores.size:
            self._found = [self._best()]
            self._n_found = len(self._found[0][0])

    def _best(self) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        if not self._found:
            return _EMPTY_INDICES, np.empty(0), self._no_members
        query_chunks, score_chunks, tables = zip(*self._found)
        query_idx = np.concatenate(query_chunks)
        scores = np.concatenate(score_chunks)
        candidate_idx = np.flatnonzero(scores >= self.floors[query_idx])
        query_idx = query_idx[candidate_idx]
        scores = scores[candidate_idx]
        members = pa.concat_tables(tables).take(candidate_idx)
        order = np.lexsort((np.asarray(pc.rank(members["id"])), -scores, query_idx))
        top_idx = order[positions_within_groups(np.bincount(query_idx)) < self.k]
        return query_idx[top_idx], scores[top_idx], members.take(top_idx)

    def answers(self) -> pa.Table:
        """Return the top ``k`` results, with the same columns and rows as ``ListSearcher.match``."""
        query_idx, scores, members = self._best()
        positions = np.arange(len(query_idx))
        return build_top_k_results(
            self.queries, members, positions, query_idx, positions, scores, self.k
        )


def _rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``n_rows`` rows. The last table may be smaller."""
    buffer, remaining = [], n_rows
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffer, batch.slice(0, remaining)])
            batch = batch.slice(remaining)
            buffer = []
            remaining = n_rows
        buffer = [*buffer, batch]
        remaining = remaining - len(batch)
    if remaining < n_rows:
        yield pa.Table.from_batches(buffer)


def _iter_list_blocks(members: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(list_id, block)`` pairs, each a size-limited slice of one list sorted by id."""
    sorted_members = members.sort_by(
        [("list_id", "ascending"), ("id", "ascending")]
    ).combine_chunks()
    list_ids, starts = np.unique(sorted_members["list_id"], return_index=True)
    for list_id, start, end in zip(
        list_ids.tolist(), starts, [*starts[1:], len(sorted_members)]
    ):
        for offset in range(start, end, _MAX_BLOCK_ROWS):
            yield list_id, sorted_members.slice(
                offset, min(_MAX_BLOCK_ROWS, end - offset)
            )


def search_with_broadcast_queries(
    queries: DataFrame,
    members: DataFrame,
    k: int,
    skip_self: bool,
    tile_rows: int,
    make_block: Callable[[np.ndarray], VectorBlock],
) -> DataFrame:
    """Broadcast a small query set, search each member partition in place, and merge the results."""
    ship_package(queries.sparkSession)
    probes = queries.select(
        [c for c in ("id", "vector", "lists", "floor") if c in queries.columns]
    )
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        probes.toArrow().combine_chunks()
    )
    member_schema = to_arrow_schema(members.schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = RunningTopK(
            broadcast_queries.value, member_schema, k, skip_self, make_block
        )
        queries_by_list = top_k.named_lists()
        for chunk in _rebatch(batches, tile_rows):
            top_k.meet_lists(chunk, queries_by_list)
        yield from top_k.answers().to_batches()

    partial_results = members.mapInArrow(scan_partition, result_schema(probes, members))
    return merge_partial_results(queries, partial_results, k)


def has_large_blocks(sizes: np.ndarray, tile_rows: int) -> bool:
    """Return whether there are few enough lists for any ``tile_rows`` members to form large blocks."""
    return np.count_nonzero(sizes) <= max(1, tile_rows // _MIN_BLOCK_ROWS)


class ListFiles:
    """Members written once to Arrow files in the shared folder, one single-list block per batch."""

    def __init__(
        self,
        members: DataFrame,
        sizes: np.ndarray,
        shard_by_list: np.ndarray,
        tile_rows: int,
    ):
        ship_package(members.sparkSession)
        self.shelf_of = shard_by_list
        self.tile_rows = tile_rows
        self.schema = members.schema
        self.folder = folder = new_work_folder(members.sparkSession, "lists")

        def write_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, path = locate(folder)
            filesystem.create_dir(path)
            for chunk in _rebatch(batches, tile_rows):
                # File names are unique per task attempt, and only one attempt's files are reported.
                name, (list_ids, blocks) = uuid.uuid4().hex, zip(
                    *_iter_list_blocks(chunk)
                )
                with (
                    filesystem.open_output_stream(f"{path}/{name}") as file,
                    pa.ipc.new_file(file, chunk.schema) as writer,
                ):
                    for block in blocks:
                        writer.write_batch(*block.to_batches())
                lengths = [len(block) for block in blocks]
                yield pa.record_batch(
                    {"name": [name], "lists": [list_ids], "lengths": [lengths]}
                )

        if not has_large_blocks(sizes, tile_rows):
            members = _partition_by_shard(members, sizes, shard_by_list, tile_rows)
        manifest_schema = "name string, lists array<bigint>, lengths array<bigint>"
        names, list_ids, lengths = (
            members.mapInArrow(write_lists, manifest_schema).toArrow().columns
        )
        self._names = names.to_pylist()
        self._ends = np.cumsum(list_lengths(list_ids))
        self._lists, self._lengths = (
            np.asarray(pc.list_flatten(c)) for c in (list_ids, lengths)
        )

    def read(self, list_mask: np.ndarray) -> Iterator[tuple[int, pa.Table]]:
        """Yield ``(list_id, block)`` pairs for the lists selected by ``list_mask``."""
        return self._read_blocks(list_mask[self._lists])

    def _read_blocks(self, block_mask: np.ndarray) -> Iterator[tuple[int, pa.Table]]:
        filesystem, path = locate(self.folder)
        for name, start, end in zip(self._names, [0, *self._ends], self._ends):
            if batch_indices := np.flatnonzero(block_mask[start:end]).tolist():
                with filesystem.open_input_file(f"{path}/{name}") as file:
                    reader, list_ids = pa.ipc.open_file(file), self._lists[start:end]
                    for i in batch_indices:
                        yield int(list_ids[i]), pa.Table.from_batches(
                            [reader.get_batch(i)]
                        )

    def as_queries(self, spark: SparkSession) -> DataFrame:
        """Read all members into balanced partitions, already grouped by list, for ``sweep_lists``."""
        n_rows = int(self._lengths.sum())
        n_tasks = _count_sweep_tasks(spark, n_rows, self)
        partition_by_block = (
            (np.cumsum(self._lengths) - self._lengths) * n_tasks // n_rows
        )

        def read_partition(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for _, block in self._read_blocks(np.isin(partition_by_block, batch["id"])):
                yield from block.to_batches()

        return map_batches(
            spark.range(n_tasks, numPartitions=n_tasks), read_partition, self.schema
        )


def _partition_by_shard(
    members: DataFrame, sizes: np.ndarray, shard_by_list: np.ndarray, tile_rows: int
) -> DataFrame:
    """Order the lists by shard and split them into partitions of about ``tile_rows`` rows."""
    n_rows = int(sizes.sum())
    order = np.argsort(shard_by_list, stable=True)
    n_tasks = math.ceil(n_rows / tile_rows)
    sizes = sizes[order]
    plan = {
        "list_id": order,
        "_start": np.cumsum(sizes) - sizes,
        "_size": np.maximum(sizes, 1),
    }
    # Safe to broadcast: the plan has one row per list, so it scales with the number of centroids.
    plan_df = broadcast(members.sparkSession.createDataFrame(pa.table(plan)))
    partition_id = expr(
        f"int((_start + {hash_bucket('_size', 'id')}) * {n_tasks} DIV {n_rows})"
    )
    assigned = members.join(plan_df, "list_id", "left").select(
        *members.columns, partition_id.alias("_task")
    )
    return (
        assigned.repartitionById(n_tasks, "_task")
        .drop("_task")
        .sortWithinPartitions("list_id")
    )


def _max_queries_per_group(files: ListFiles) -> int:
    return min(files.tile_rows, 1 + _MAX_PROBE_MASK_BITS // len(files.shelf_of))


def _count_sweep_tasks(spark: SparkSession, n_queries: int, files: ListFiles) -> int:
    # Use a fixed count, because AQE coalesces partitions by byte size rather than compute cost.
    # Partitions are only roughly balanced, so target 80% of a full group.
    cores = spark.sparkContext.defaultParallelism
    group_rows = _max_queries_per_group(files)
    n_waves = max(_TASKS_PER_CORE, math.ceil(1.25 * n_queries / (group_rows * cores)))
    return min(n_waves * cores, 1 + 64 * n_queries // group_rows)


def partition_queries_by_shard(
    queries: DataFrame, n_queries: int, files: ListFiles
) -> DataFrame:
    """Range-partition queries by the shard of their first list. This reads the queries twice."""
    shard_by_list = files.shelf_of
    n_tasks = _count_sweep_tasks(queries.sparkSession, n_queries, files)

    def get_shard_ids(list_ids: pa.Array) -> pa.Array:
        return pa.array(shard_by_list[np.asarray(list_ids)], pa.int32())

    first_list = expr("coalesce(get(lists, 0), 0)")
    keyed = queries.withColumns(
        {"_shelf": batch_udf(get_shard_ids, "int")(first_list), "_home": first_list}
    )
    return keyed.repartitionByRange(n_tasks, "_shelf", "_home", "id").drop(
        "_shelf", "_home"
    )


def sweep_lists(
    queries: DataFrame,
    files: ListFiles,
    k: int,
    skip_self: bool,
    make_block: Callable[[np.ndarray], VectorBlock],
    probe_filter: ProbeFilter | None = None,
) -> DataFrame:
    """Return each query's top ``k`` from its ``lists`` and any that ``probe_filter`` then selects.

    Queries are not shuffled. The more similar a partition's queries are, the fewer lists it reads.
    """
    n_lists = len(files.shelf_of)
    group_rows = _max_queries_per_group(files)
    member_schema = to_arrow_schema(files.schema)

    def sweep_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _rebatch(batches, group_rows):
            top_k = RunningTopK(group, member_schema, k, skip_self, make_block)
            queries_by_list = top_k.named_lists()
            for list_id, block in files.read(
                np.isin(np.arange(n_lists), list(queries_by_list))
            ):
                top_k.meet(block, queries_by_list[list_id])
            if probe_filter is not None:
                bitmask = _build_pending_probe_mask(
                    top_k, probe_filter, n_lists, queries_by_list
                )
                for list_id, block in files.read(bitmask.any(axis=1)):
                    top_k.meet(
                        block,
                        np.flatnonzero(np.unpackbits(bitmask[list_id]).view(bool)),
                    )
            yield from top_k.answers().to_batches(files.tile_rows)

    empty_members = queries.sparkSession.createDataFrame([], files.schema)
    return queries.mapInArrow(sweep_partition, result_schema(queries, empty_members))


def _build_pending_probe_mask(
    top_k: RunningTopK,
    probe_filter: ProbeFilter,
    n_lists: int,
    already_probed: dict[int, np.ndarray],
) -> np.ndarray:
    """Return a packed bitmask for each list, marking the queries that still need to probe it."""
    bitmask = np.empty((n_lists, math.ceil(len(top_k.floors) / 8)), np.uint8)
    chunk_size = 8 * max(1, BOUNDS_PER_BATCH // (8 * n_lists))
    for start in range(0, len(top_k.floors), chunk_size):
        chunk = slice(start, start + chunk_size)
        probe_mask = probe_filter(unit_rows(top_k.vectors[chunk]), top_k.floors[chunk])
        bitmask[:, chunk.start // 8 : chunk.stop // 8] = np.packbits(
            probe_mask, axis=0
        ).T
    for list_id, query_idx in already_probed.items():
        np.bitwise_and.at(
            bitmask[list_id], query_idx // 8, ~(128 >> query_idx % 8).astype(np.uint8)
        )
    return bitmask
