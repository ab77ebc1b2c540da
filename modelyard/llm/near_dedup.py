"""Cluster near-duplicates using LSH on min-max signatures and exact Jaccard verification.

1. Documents with identical shingle sets are collapsed into one *node*, however many there are.
2. Nodes with the same band key share a *bucket*, whose *leader* is the smallest node id. Buckets
   with the same leader form a *candidate group*. Each node is verified against the leader it shares
   the most bands with, so a large cluster of near-duplicates costs one comparison per member.
3. A group is *unresolved* while its members span multiple components. In large unresolved groups,
   members that share too few shingles with other components to match any of them are pruned.
4. Each remaining node is assigned to one *block* of bounded size, however many groups it is in.
   Pages generated from one template can span many blocks. As long as it keeps merging many
   components, nodes are randomly reassigned to blocks and compared only within each block, which
   shuffles each text once per round.
5. Finally, blocks that share an unresolved group are paired into *tiles*, so each pair is compared
   in one tile. Blocks entirely within their group's largest component are not paired together.

Bucket sizes are not capped, so any two near-duplicates that share a band end up in one component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from modelyard.functions.arrow import batch_udf, map_batches, to_lists
from modelyard.llm import documents
from modelyard.llm.components import find_connected_components
from modelyard.llm.documents import KEY_COLUMNS
from modelyard.llm.minmax import SimilarityConfig, compute_shingle_sets
from modelyard.llm.staging import (
    broadcast_if_small,
    get_shuffle_partitions,
    stage_table,
)
from modelyard.llm.text_arrays import byte_lengths, in_slices, slice_by_weight
from modelyard.operators.skew import lookup
from modelyard.workspace import materialize

BLOCK_SHINGLES = 1 << 19
"""Target number of shingles per block. A tile is two blocks. Each node counts as at least 256."""

_SHINGLES_PER_NODE = 256

_LARGE_COMPONENT_DIVISOR = 8
"""A candidate group or component is large if it exceeds the block size divided by this value."""


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, shingle set ``digest``, band keys and unique ``row_no``."""

    def sketch_texts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in slice_by_weight(byte_lengths(batch["text"])):
            sets = compute_shingle_sets(batch["text"][chunk], similarity.shingle_words)
            sizes = np.fromiter(map(len, sets), np.int64)
            band_keys = similarity.band_keys(
                [shingles for shingles in sets if len(shingles)]
            )
            yield pa.record_batch(
                {
                    **{column: batch[column][chunk] for column in KEY_COLUMNS},
                    "n_shingles": sizes,
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "bands": to_lists(
                        (sizes > 0) * similarity.n_bands, pa.array(band_keys.ravel())
                    ),
                }
            )

    schema = "doc long, variant int, n_shingles long, digest binary, bands array<long>"
    sketches = map_batches(documents.select_keyed_texts(docs), sketch_texts, schema)
    return stage_table(
        sketches.withColumn("row_no", monotonically_increasing_id()), "sketches"
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return the ``count`` of shared buckets for each ``node`` and bucket ``leader``."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    bucket_bounds = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    node_leaders = lookup(
        members, bucket_bounds.filter("leader < last").drop("last"), ["bucket"]
    )
    return stage_table(node_leaders.groupBy("node", "leader").count(), "circles")


def _fetch_candidate_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Fetch the text of each node that shares a bucket. Other texts are dropped at the scan."""
    candidate_nodes = members.select("node").distinct()
    candidate_keys = materialize(
        nodes.select("node", *KEY_COLUMNS, "n_shingles").join(candidate_nodes, "node")
    )
    texts = documents.select_keyed_texts(docs).join(
        broadcast_if_small(candidate_keys), list(KEY_COLUMNS)
    )
    return stage_table(
        texts.select("node", "n_shingles", "text").dropDuplicates(["node"]), "texts"
    )


def _verify_leader_pairs(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in slice_by_weight(
            byte_lengths(batch["text"]) + byte_lengths(batch["leader_text"])
        ):
            text_arrays = (batch[column][chunk] for column in ("text", "leader_text"))
            sets = (
                compute_shingle_sets(text_array, similarity.shingle_words)
                for text_array in text_arrays
            )
            yield batch[chunk].select(["node", "leader"]).filter(
                list(map(similarity.holds, *sets))
            )

    node_texts = texts.select("node", "text")
    best_leader = expr("min(struct(-count, leader)).leader AS leader")
    pairs = (
        members.filter("node != leader")
        .groupBy("node")
        .agg(best_leader)
        .join(node_texts, "node")
    )
    pairs = lookup(pairs, node_texts.toDF("leader", "leader_text"), ["leader"])
    return materialize(map_batches(pairs, verify_pairs, "node long, leader long"))


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    groups = members.groupBy("leader").agg(expr("min(root) < max(root) AS is_open"))
    return materialize(
        lookup(members, groups.filter("is_open").select("leader"), ["leader"])
    )


def _prune_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Drop members of large groups that share too few shingles with other components in them.

    This avoids pairwise comparisons among the many documents that only share boilerplate.
    """
    group_sizes = members.groupBy("leader").agg(F.sum("weight").alias("load"))
    large_groups = materialize(
        group_sizes.filter(col("load") > block_shingles).select("leader")
    )
    if large_groups.isEmpty():
        return members

    @in_slices
    def list_shingles(column: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(column, similarity.shingle_words)
        return pa.array(
            [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
        )

    large_group_members = lookup(members, large_groups, ["leader"])
    sets = large_group_members.select("node", "root").distinct().join(texts, "node")
    sets = sets.withColumn("text", batch_udf(list_shingles, "array<long>")("text"))
    node_shingles = materialize(sets).selectExpr(
        "node", "root", "n_shingles", "explode(text) AS shingle"
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        expr("min(root) < max(root) AS bridges")
    )
    candidates = (
        lookup(node_shingles, shingle_flags.filter("bridges"), ["shingle"])
        .groupBy("node", "n_shingles")
        .count()
        .filter(f"100 * count >= {similarity.min_percent} * n_shingles")
    )
    small_group_members = lookup(members, large_groups, ["leader"], "left_anti")
    return _filter_unresolved_groups(
        small_group_members.unionByName(
            large_group_members.join(candidates, "node", "left_semi")
        )
    )


def _assign_blocks(
    members: DataFrame, block_shingles: int, draw: int | None
) -> DataFrame:
    """Assign each ``node, root`` a ``block`` by hash partitioning nodes with the same largest group.

    ``draw`` salts the hash, so each value gives a different partitioning. If it is None, large
    components get dedicated blocks.
    """

    def with_total_weight(df: DataFrame, key: str) -> DataFrame:
        return lookup(df, df.groupBy(key).agg(F.sum("weight").alias("load")), [key])

    largest_group = expr("max(struct(load, leader)).leader AS home")
    assignments = materialize(
        with_total_weight(members, "leader")
        .groupBy("node", "root", "weight")
        .agg(largest_group)
    )
    if draw is None:
        blocking_key = expr(
            f"if(load > {block_shingles // _LARGE_COMPONENT_DIVISOR}, ~root, home)"
        )
        assignments = (
            with_total_weight(assignments, "root")
            .withColumn("home", blocking_key)
            .drop("load")
        )
    block_index = f"pmod(xxhash64(node, {draw or 0}), ceil(load / {block_shingles}))"
    return with_total_weight(assignments, "home").selectExpr(
        "node", "root", f"xxhash64(home, {block_index}) AS block"
    )


def _assign_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign each ``node, root`` one ``tile`` for every block that may contain a match for it."""
    component_sizes = members.groupBy("leader", "root").agg(
        F.sum("weight").alias("load")
    )
    largest_components = component_sizes.groupBy("leader").agg(
        expr("max(struct(load, root)).root AS core")
    )
    block_members = lookup(
        members.join(blocks.drop("root"), "node"), largest_components, ["leader"]
    )
    block_members = materialize(
        block_members.withColumn("in_core", expr("root = core"))
    )
    candidate_blocks = (
        block_members.groupBy("leader", col("block").alias("other"))
        .agg(expr("if(bool_and(in_core), array(false), array(false, true)) AS guests"))
        .selectExpr("leader", "other", "explode(guests) AS in_core")
    )
    tile_expr = "xxhash64(least(block, other), greatest(block, other)) AS tile"
    return (
        lookup(block_members, candidate_blocks, ["leader", "in_core"])
        .selectExpr("node", "root", tile_expr)
        .distinct()
    )


def _find_edges_in_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def merge_components(tile: pa.Table) -> pa.Table:
        sets = compute_shingle_sets(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        roots = np.asarray(tile["root"])
        merged = roots.copy()
        for i, candidates in similarity.possible_partners(sets):
            for j in candidates[merged[candidates] != merged[i]]:
                if merged[i] != merged[j] and similarity.holds(sets[i], sets[j]):
                    merged[merged == max(merged[i], merged[j])] = min(
                        merged[i], merged[j]
                    )
        edges = pa.table({"node": roots, "root": merged}).filter(merged < roots)
        return edges.group_by(edges.column_names).aggregate([])

    tile_texts = lookup(tiles, texts.select("node", "text"), ["node"])
    # Fix the partition count: AQE coalesces by byte size, but a tile's cost is quadratic.
    partitioned = tile_texts.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    )
    return materialize(
        partitioned.groupBy("tile").applyInArrow(
            merge_components, "node long, root long"
        )
    )


def _max_unmerged_shingles(members: DataFrame) -> int:
    """Return the maximum number of shingles that any group has outside its largest component."""
    component_sizes = members.groupBy("leader", "root").agg(
        F.sum("weight").alias("load")
    )
    unmerged_sizes = component_sizes.groupBy("leader").agg(
        expr("sum(load) - max(load) AS load")
    )
    return unmerged_sizes.agg(F.max("load")).first()[0] or 0


def _cluster_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    members = _build_candidate_groups(nodes)
    texts = _fetch_candidate_texts(docs, nodes, members)
    roots = find_connected_components(_verify_leader_pairs(members, texts, similarity))

    def merge_tile_edges(tiles: DataFrame) -> DataFrame:
        new_edges = _find_edges_in_tiles(tiles, texts, similarity)
        return (
            roots
            if new_edges.isEmpty()
            else find_connected_components(roots.unionByName(new_edges))
        )

    weights = texts.selectExpr(
        "node", f"greatest(n_shingles, {_SHINGLES_PER_NODE}) AS weight"
    )
    unresolved = _filter_unresolved_groups(
        _with_root(members.drop("count").join(weights, "node"), roots)
    )
    unresolved = _prune_candidates(
        unresolved, texts, similarity, block_shingles // _LARGE_COMPONENT_DIVISOR
    )
    unmerged_history = [math.inf]
    while (
        2 * block_shingles
        < (n_unmerged := _max_unmerged_shingles(unresolved))
        < 0.75 * unmerged_history[-1]
    ):
        unmerged_history.append(n_unmerged)
        blocks = _assign_blocks(unresolved, block_shingles, draw=len(unmerged_history))
        roots = merge_tile_edges(blocks.withColumnRenamed("block", "tile"))
        unresolved = _filter_unresolved_groups(
            _with_root(unresolved.drop("root"), roots)
        )
    if not n_unmerged:
        return roots
    return merge_tile_edges(
        _assign_tiles(unresolved, _assign_blocks(unresolved, block_shingles, draw=None))
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    once: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``.

    Two documents are connected if their shingle sets meet the ``similarity`` threshold. ``kept`` is
    true only for the first document in each connected component. ``block_shingles`` affects only
    how the work is partitioned.

    Texts with no words, including null and empty texts, match nothing and are always kept.
    Duplicate rows of a document all get the same result; with ``once``, only one is returned.
    See ``documents`` for the handling of null and shared ids, extra columns and empty tables.
    """
    sketches = _compute_sketches(docs, similarity).filter("n_shingles > 0")
    distinct_sets = sketches.groupBy("digest").agg(
        F.min("row_no").alias("node"), F.min(struct(*KEY_COLUMNS)).alias("first")
    )
    distinct_sets = materialize(distinct_sets)
    nodes = sketches.withColumnRenamed("row_no", "node").join(
        distinct_sets, "node", "left_semi"
    )

    clustered = _with_root(
        distinct_sets, _cluster_nodes(docs, nodes, similarity, block_shingles)
    )
    representatives = clustered.groupBy("root").agg(F.min("first").alias("first"))
    digest_lookup = lookup(
        clustered.select("digest", "root"), representatives, ["root"]
    )
    results = lookup(
        sketches.select(*KEY_COLUMNS, "n_shingles", "digest"), digest_lookup, ["digest"]
    )
    results = results.selectExpr(
        *KEY_COLUMNS, "n_shingles", "first", "first = struct(doc, variant) is_first"
    )

    joined, result_col = documents.join_document_results(
        docs, results.dropDuplicates(list(KEY_COLUMNS)), once=once
    )
    doc_id = col("doc_id").cast("long")
    representative_id = documents.doc_id_from_key(joined[result_col]["first"])
    output_cols = {
        "n_shingles": coalesce(joined[result_col]["n_shingles"], lit(0)),
        "component_id": when(joined[result_col].isNull(), doc_id).otherwise(
            representative_id
        ),
        "kept": coalesce(joined[result_col]["is_first"], lit(True)),
    }
    return joined.withColumns(output_cols).drop(result_col)
