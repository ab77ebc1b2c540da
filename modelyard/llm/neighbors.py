"""Approximate nearest neighbours by Euclidean distance, with a forest of random-projection trees.

The ``forest`` is fitted on a bounded sample and broadcast, and every row is assigned to one leaf in
each tree. Adjacent leaves are grouped into partitions, identified by the ``shelf`` column. A query
selects leaves from a priority queue shared by all trees and is shuffled to their partitions, where
its candidates are reranked by exact distance. A skewed partition with too many rows or queries,
such as one holding a very common vector, is split into blocks.

Input tables have an integer ``vec_id`` and an ``embedding``; other columns are ignored. A row is
dropped if its id is null, or if its vector is null, empty, all zeros, has a non-finite component,
or does not have the most common dimension. The number of dimension mismatches is logged.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, count, expr, lit, xxhash64

from modelyard.functions.arrow import batch_udf, from_matrix, map_batches, to_matrix
from modelyard.llm.forest import RandomProjectionForest
from modelyard.llm.reranking import LeafGroup, Points, nearest
from modelyard.llm.staging import stage_table
from modelyard.operators.ordering import top_k
from modelyard.operators.skew import deal_out

log = logging.getLogger("modelyard")

SAMPLE_VALUES = 1 << 21
"""Total number of vector components in the sample used to fit the trees (16 MB)."""

MAX_TREES = 32
"""Each tree has at most one node per four sampled vectors, so the forest stays under 70 MB."""

RECALL_QUERIES = 256
BLOCK_ROWS = 1 << 14

_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.selectExpr("bigint(vec_id)", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _sample_points(df: DataFrame, size: int, seed: int) -> Points:
    """Collect a deterministic sample of up to ``size`` rows, ordered by a seeded hash of the id."""
    ordered = df.orderBy(xxhash64(lit(seed), "vec_id"), "embedding")
    return Points(ordered.limit(size).toArrow())


def _resolve_pair_ids(
    queries: Points, candidates: Points, pairs: np.ndarray
) -> dict[str, np.ndarray]:
    query_ids = queries.ids[pairs["query"]]
    vec_ids = candidates.ids[pairs["row"]]
    return {"query_id": query_ids, "vec_id": vec_ids, "score": pairs["score"]}


@dataclass(frozen=True)
class ForestIndex:
    """An index made of the broadcast ``forest`` and the ``rows`` with their assigned ``leaves``.

    ``leaf_sizes`` counts the sampled rows in each leaf, so it is a lower bound on the true size.
    """

    forest: Broadcast[RandomProjectionForest]
    leaf_sizes: np.ndarray
    rows: DataFrame
    width: int
    shelf_leaves: int
    block_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_trees: int = 8,
        leaf_rows: int = 64,
        seed: int = 42,
        *,
        sample_values: int = SAMPLE_VALUES,
        block_rows: int = BLOCK_ROWS,
    ) -> ForestIndex:
        """Index all valid rows. Leaves exceed ``leaf_rows`` when the sample size limits depth."""
        if not 1 <= n_trees <= MAX_TREES or not 1 <= sample_values <= SAMPLE_VALUES:
            raise ValueError(
                f"need 1 to {MAX_TREES} trees and 1 to {SAMPLE_VALUES} sampled values"
            )
        valid_df = _filter_valid_vectors(vectors)
        width_counts = valid_df.groupBy(F.size("embedding").alias("width")).count()
        mode_expr = "min(struct(-count, width)).width"
        stats = width_counts.selectExpr(mode_expr, "max(count)", "sum(count)").first()
        width, n_rows, n_valid = stats if stats[0] else (1, 0, 0)
        if n_rows < n_valid:
            log.warning(
                "%d vectors are not %d wide, and are left out", n_valid - n_rows, width
            )
        valid_df = valid_df.filter(F.size("embedding") == width)

        # Downsample first to keep task output within a small multiple of the sample size.
        sample_size = max(sample_values // width, 1)
        downsampled = valid_df.filter(
            xxhash64("vec_id") % max(n_rows // (2 * sample_size), 1) == 0
        )
        sample = _sample_points(
            downsampled.dropDuplicates(), sample_size, seed
        ).vectors.reshape(-1, width)
        n_leaves = max(min(2 * n_rows // leaf_rows, len(sample) // 4), 1)
        depth = n_leaves.bit_length() - 1
        local_forest = RandomProjectionForest.fit(sample, n_trees, depth, seed)
        forest = vectors.sparkSession.sparkContext.broadcast(local_forest)

        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            return from_matrix(forest.value.leaves(to_matrix(embeddings, np.float64)))

        leaves = batch_udf(assign_leaves, "array<int>")("embedding")
        return cls(
            forest,
            np.bincount(
                local_forest.leaves(sample).ravel(), minlength=n_trees << depth
            ),
            stage_table(valid_df.withColumn("leaves", leaves), "forest"),
            width,
            1 << max(((block_rows << depth) // max(n_rows, 1)).bit_length() - 1, 0),
            block_rows,
        )

    def _queries(self, queries: DataFrame) -> DataFrame:
        valid_df = _filter_valid_vectors(queries).filter(
            F.size("embedding") == self.width
        )
        return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    def leaves_for_recall(
        self, queries: DataFrame, k: int, recall: float, n_queries: int = RECALL_QUERIES
    ) -> int:
        """Estimate how many leaves a query must probe to reach the target ``recall``.

        The ground truth is a brute-force search of all rows for a sample of ``n_queries`` queries.
        """
        forest = self.forest
        sample = _sample_points(self._queries(queries), n_queries, 0)
        vectors_by_id = dict(zip(sample.ids.tolist(), sample.vectors, strict=True))

        def brute_force_search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            candidates = Points(batch)
            pairs = nearest(
                sample,
                candidates,
                [(np.arange(len(vectors_by_id)), slice(0, len(batch)))],
                k,
            )
            leaves = batch["leaves"].take(pairs["row"])
            yield pa.record_batch(
                {**_resolve_pair_ids(sample, candidates, pairs), "leaves": leaves}
            )

        def count_visits(neighbors: pa.Table) -> pa.Table:
            remaining, visits = [
                set(leaves) for leaves in neighbors["leaves"].to_pylist()
            ], []
            query = vectors_by_id[neighbors["query_id"][0].as_py()]
            for step, leaf in enumerate(forest.value.visit(query), 1):
                visits += [step for leaves in remaining if leaf in leaves]
                if not (
                    remaining := [leaves for leaves in remaining if leaf not in leaves]
                ):
                    break
            return pa.table({"visits": visits})

        batch_top_k = map_batches(
            self.rows, brute_force_search, f"{_RESULT_SCHEMA}, leaves array<int>"
        )
        ground_truth = top_k(batch_top_k, ["query_id"], ["score", "vec_id"], k).groupBy(
            "query_id"
        )
        visits = np.sort(
            ground_truth.applyInArrow(count_visits, "visits long").toArrow()["visits"]
        )
        if not len(visits):
            return 1
        n_leaves = int(visits[math.ceil(recall * len(visits)) - 1])
        log.info(
            "%d leaves give a recall of %.3f", n_leaves, np.mean(visits <= n_leaves)
        )
        return n_leaves

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        n_leaves: int | None = None,
    ) -> DataFrame:
        """Return each query's ``k`` approximate neighbours as ``query_id, rank, vec_id, score``.

        A query probes ``n_leaves`` leaves (by default, the number estimated to reach ``recall``)
        and continues until ``k`` candidates are guaranteed or all leaves are probed. Rows with the
        query's own id are excluded, and ties are broken by the smaller id. A duplicate id in the
        index is returned once, with its nearest vector; a duplicate query id is searched once, with
        its smallest vector. The result is empty if there are no queries or no candidates.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("need a positive k, and a recall above 0 and up to 1")
        n_leaves = n_leaves or self.leaves_for_recall(queries, k, recall)
        probes = self._probes(self._queries(queries), k, n_leaves)
        candidates = self.rows.selectExpr(
            "vec_id", "embedding", "explode(leaves) AS leaf"
        )
        candidates = candidates.withColumn(
            "shelf", expr(f"int(leaf div {self.shelf_leaves})")
        )

        def rerank(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return _rerank(query_block, candidate_block, k)

        query_blocks, candidate_blocks = self._in_blocks(probes, candidates)
        matches = query_blocks.cogroup(candidate_blocks).applyInArrow(
            rerank, _RESULT_SCHEMA
        )
        # A row found by several trees has the same score each time, and so the same dense rank.
        rank_expr = (
            "dense_rank() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
        )
        ranked = matches.selectExpr("query_id", rank_expr, "vec_id", "score")
        return ranked.filter(f"rank <= {k}").distinct()

    def _probes(self, queries: DataFrame, k: int, n_leaves: int) -> DataFrame:
        """Return one row per query and partition (``shelf``), with the ``leaves`` to probe."""
        forest = self.forest
        leaf_sizes = self.leaf_sizes
        leaves_per_partition = self.shelf_leaves

        def route_query(query: np.ndarray) -> list[dict]:
            leaves = []
            n_needed = (k + 1) * len(forest.value.cuts)
            for leaf in forest.value.visit(query):
                leaves.append(leaf)
                n_needed -= leaf_sizes[leaf]
                if len(leaves) >= n_leaves and n_needed <= 0:
                    break
            by_partition = groupby(
                sorted(leaves), lambda leaf: leaf // leaves_per_partition
            )
            return [
                {"shelf": partition, "leaves": list(group)}
                for partition, group in by_partition
            ]

        def route_queries(embeddings: pa.Array) -> pa.Array:
            probe_type = pa.struct(
                {"shelf": pa.int32(), "leaves": pa.list_(pa.int32())}
            )
            return pa.array(
                map(route_query, to_matrix(embeddings, np.float64)),
                pa.list_(probe_type),
            )

        route_udf = batch_udf(
            route_queries, "array<struct<shelf: int, leaves: array<int>>>"
        )
        routed = stage_table(
            deal_out(queries).withColumn("probes", route_udf("embedding")), "probes"
        )
        return routed.selectExpr("vec_id AS query_id", "embedding", "inline(probes)")

    def _in_blocks(self, probes: DataFrame, candidates: DataFrame) -> tuple:
        """Salt and group both sides so that each partition's blocks are cogrouped in all pairs."""

        def count_blocks(df: DataFrame, alias: str) -> DataFrame:
            return df.groupBy("shelf").agg(
                ceil(count("*") / self.block_rows).alias(alias)
            )

        # Safe to broadcast: there are no more partitions than leaves in the bounded forest.
        block_counts = count_blocks(probes, "n_asking").join(
            count_blocks(candidates, "n_stored"), "shelf"
        )
        block_counts = broadcast(stage_table(block_counts, "shelves"))
        salted_queries = probes.join(block_counts, "shelf").selectExpr(
            *("shelf", "query_id", "embedding", "leaves"),
            "pmod(xxhash64(query_id), n_asking) AS asking_block",
            "explode(sequence(0, n_stored - 1)) AS stored_block",
        )
        salted_candidates = candidates.join(block_counts, "shelf").selectExpr(
            *("shelf", "vec_id", "embedding", "leaf"),
            "explode(sequence(0, n_asking - 1)) AS asking_block",
            "pmod(xxhash64(vec_id), n_stored) AS stored_block",
        )
        group_keys = ("shelf", "asking_block", "stored_block")
        return salted_queries.groupBy(*group_keys), salted_candidates.groupBy(
            *group_keys
        )


def _iter_leaf_groups(
    probed_leaves: pa.ListArray, row_leaves: np.ndarray
) -> Iterator[LeafGroup]:
    """Yield the query indices and row slice for each leaf. Rows must be sorted by leaf."""
    order = np.argsort(probed_leaves.flatten())
    leaves = np.asarray(probed_leaves.flatten())[order]
    query_indices = np.asarray(probed_leaves.value_parent_indices())[order]
    for leaf in np.intersect1d(leaves, row_leaves):
        query_slice, row_slice = (
            slice(*arr.searchsorted([leaf, leaf + 1])) for arr in (leaves, row_leaves)
        )
        yield query_indices[query_slice], row_slice


def _rerank(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest candidates among the leaves that it probes."""
    candidate_block = candidate_block.sort_by("leaf")
    queries = Points(query_block, "query_id")
    candidates = Points(candidate_block)
    leaf_groups = _iter_leaf_groups(
        query_block["leaves"].combine_chunks(), np.asarray(candidate_block["leaf"])
    )
    return pa.table(
        _resolve_pair_ids(
            queries, candidates, nearest(queries, candidates, leaf_groups, k)
        )
    )
