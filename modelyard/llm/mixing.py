"""Mix data sources according to target weights, using only built-in Spark functions.

Each source's documents are concatenated in random order into a *stream*, which is split into
blocks. The source's target is converted to an exact quota of *draws*. Quotas are distributed by a
binary tree over the output shards: each node splits its draws between its two children with one
multivariate hypergeometric sample (Sanders et al., "Efficient Parallel Random Sampling", 2018).
Each leaf therefore gets its own range of each source's draws. A per-epoch permutation of all the
source's blocks maps those draws to disjoint blocks, which the leaf shuffles locally. No step sorts
or collects an entire source, and only the final step processes the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from modelyard.llm import documents
from modelyard.llm.documents import KEY_COLUMNS
from modelyard.llm.draws import multivariate_hypergeometric, permute_index
from modelyard.llm.staging import stage_table
from modelyard.operators.skew import deal_out
from modelyard.workspace import materialize

MAX_SOURCES = 1 << 16
"""Maximum number of sources, which bounds the broadcast table. Exceeding it raises an error."""

Weights = Mapping[str | None, float] | Sequence[float]
"""Weights by source name (0 if unlisted), or a sequence cycled over the sorted sources."""

_LEVELS_PER_STAGE = 6
_WORDS_PER_PARTITION = 1 << 22


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    ``sources`` holds each source's ``weight``, ``source_size``, ``target`` and block ``quota``.
    ``sizes`` holds each document's ``size``. Each row of ``pieces`` maps ``n_words`` of a document,
    starting at ``first_word``, to word offset ``block_offset`` in the block at ``position`` in
    ``shard``.
    """

    docs: DataFrame
    sources: DataFrame
    sizes: DataFrame
    pieces: DataFrame
    n_shards: int
    n_words: int

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source size and target, words ``taken`` and ``places``."""
        group_cols = [*KEY_COLUMNS, "source", "size"]
        placement = struct("shard", "position", "block_offset", "first_word", "n_words")
        sampled = self.pieces.select(*group_cols, "n_words", placement.alias("place"))
        zero_counts = self.sizes.select(*group_cols, lit(0).alias("n_words"))
        grouped = sampled.unionByName(zero_counts, allowMissingColumns=True).groupBy(
            *group_cols
        )
        placements = sort_array(collect_list("place")).alias("places")
        usage_df = _with_source(
            grouped.agg(F.sum("n_words").alias("taken"), placements), self.sources
        )
        doc_id = documents.doc_id_from_key(struct(*KEY_COLUMNS)).alias("doc_id")
        return usage_df.select(
            doc_id, "size", "source_size", "target", "taken", "source", "places"
        )

    def whole_documents(self) -> DataFrame:
        """Return the sampled input rows in mixture order, sorted within and across partitions.

        Each document is placed at the position of its middle word. A source therefore meets its
        target in expectation, and more closely the more documents it has.
        """
        midpoint_pieces = self.pieces.filter(
            "size div 2 BETWEEN first_word AND first_word + n_words - 1"
        )
        placement = struct("shard", "position", "block_offset", "source")
        placements = midpoint_pieces.groupBy(*KEY_COLUMNS).agg(
            collect_list(placement).alias("places")
        )
        joined, result_col = documents.join_document_results(
            self.docs, placements, once=True
        )
        joined = joined.withColumn(result_col, explode(joined[result_col]["places"]))
        joined = joined.withColumn("source", joined[result_col]["source"])
        parallelism = self.docs.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(
            self.n_shards, max(parallelism, self.n_words // _WORDS_PER_PARTITION)
        )
        partition_id = floor(
            joined[result_col]["shard"] * n_partitions / self.n_shards
        ).cast("int")
        return (
            joined.repartitionById(n_partitions, partition_id)
            .sortWithinPartitions(result_col)
            .drop(result_col)
        )


def mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    *,
    block_words: int = 1 << 10,
    shard_blocks: int = 1 << 6,
    seed: int = 42,
) -> Mixture:
    """Plan a mixture of ``budget`` times the corpus word count, weighted by ``source``.

    Each source is capped at ``max_epochs`` times its word count, and any excess is redistributed to
    the other sources in proportion to ``weights``. Each source meets its target to the nearest
    word. Shards hold at most ``shard_blocks`` blocks and differ in size by at most one block. The
    plan is deterministic for the same rows and ``seed``.

    Null is treated as a separate source and sorted last. Texts with no words are never sampled, and
    very long texts span multiple blocks. Duplicate rows count as one document. See ``documents``
    for the handling of null ids, extra columns and empty tables.
    """
    if min(block_words, shard_blocks) < 1 or min(budget, max_epochs) < 0:
        raise ValueError(
            "sizes must be positive, and the budget and the epochs not negative"
        )
    word_count = documents.count_words(documents.text()).alias("size")
    sizes = stage_table(
        docs.select(*documents.key_columns(), "source", word_count).distinct(), "sizes"
    )
    sources = _allocate_budget(sizes, weights, budget, max_epochs).selectExpr(
        "*",
        f"(source_size + {block_words - 1}) div {block_words} AS n_blocks",
        f"""stream_words div greatest(source_size, 1) * n_blocks
            + (stream_words % greatest(source_size, 1) + {block_words - 1}) div {block_words}
            AS quota""",
    )
    sources = materialize(sources)
    n_sources, n_docs, n_blocks = sources.selectExpr(
        "count(*)", "coalesce(sum(n_docs), 0)", "coalesce(sum(quota), 0)"
    ).first()
    if n_sources > MAX_SOURCES:
        raise ValueError(
            f"{n_sources} sources are more than {MAX_SOURCES}; group them first"
        )

    n_shards = max(-(-n_blocks // shard_blocks), 1)
    shard_quotas = split_quotas(sources, n_blocks, n_shards, seed)
    pieces = (
        _split_into_blocks(
            _assign_stream_offsets(sizes, sources, n_docs, seed), block_words
        )
        .join(
            _sample_blocks(shard_quotas, sources, block_words, seed),
            ["source_no", "block"],
        )
        .filter("block_offset < n_allowed")
        .withColumn("n_words", expr("least(n_words, n_allowed - block_offset)"))
    )
    return Mixture(
        docs, sources, sizes, pieces.drop("n_allowed"), n_shards, n_blocks * block_words
    )


def _with_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    source_lookup = broadcast(sources.withColumnRenamed("source", "name"))
    return df.join(source_lookup, expr("source <=> name")).drop("name")


def _source_weight(weights: Weights) -> Column:
    values = [
        float(w)
        for w in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError("weights must be finite and not negative")
    if not isinstance(weights, Mapping):
        return get(lit(values), col("source_no") % len(values))
    names = array(*(array(lit(name).cast("string")) for name in weights))
    weight_index = array_position(names, array(col("source").cast("string")))
    return get(lit([0.0, *values]), weight_index.cast("int"))


def _allocate_budget(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target by water-filling: weight times a common level, up to its cap.

    With sources ordered by when they reach their cap, assuming that any prefix is saturated gives a
    lower bound on the level. The correct prefix gives the highest bound.
    """
    saturation_window = (
        "ORDER BY try_divide(most, weight) NULLS LAST, source_no ROWS BETWEEN"
    )
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_docs"))
        .withColumn(
            "source_no", expr("row_number() OVER (ORDER BY source NULLS LAST) - 1")
        )
        .withColumns(
            {
                "weight": _source_weight(weights),
                "most": col("source_size") * float(max_epochs),
            }
        )
        .selectExpr(
            "*",
            f"{float(budget)}D * sum(source_size) OVER () AS wanted",
            f"sum(most) OVER ({saturation_window} UNBOUNDED PRECEDING AND CURRENT ROW) - most AS filled",
            f"sum(weight) OVER ({saturation_window} CURRENT ROW AND UNBOUNDED FOLLOWING) AS open_weight",
        )
        .withColumn(
            "level", expr("max(try_divide(wanted - filled, open_weight)) OVER ()")
        )
        .withColumn("target", expr("least(most, weight * coalesce(level, 0))"))
        .selectExpr(
            *("source", "source_no", "n_docs", "source_size", "weight", "target"),
            "least(floor(target + 0.5), floor(most)) AS stream_words",
        )
    )


def _assign_stream_offsets(
    sizes: DataFrame, sources: DataFrame, n_docs: int, seed: int
) -> DataFrame:
    """Add each non-empty document's word ``offset`` within its source's stream.

    The hash range is split into about sqrt(n) buckets, so neither window below has more than about
    sqrt(n) rows per partition, regardless of source skew.
    """
    bucket_bits = n_docs.bit_length() // 2 + 1
    bucketed = _with_source(sizes.filter("size > 0"), sources).selectExpr(
        *(*KEY_COLUMNS, "source", "source_no", "size"),
        f"xxhash64({seed}L, doc, variant) AS draw",
        f"shiftright(draw, {64 - bucket_bits}) AS stretch",
    )
    bucket_sizes = bucketed.groupBy("source_no", "stretch").agg(
        F.sum("size").alias("n")
    )
    bucket_offset = (
        "sum(n) OVER (PARTITION BY source_no ORDER BY stretch) - n AS words_before"
    )
    bucket_window = Window.partitionBy("source_no", "stretch").orderBy(
        "draw", *KEY_COLUMNS
    )
    return bucketed.join(
        bucket_sizes.selectExpr("source_no", "stretch", bucket_offset),
        ["source_no", "stretch"],
    ).withColumn(
        "offset", col("words_before") + F.sum("size").over(bucket_window) - col("size")
    )


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Split documents at the block boundaries of their stream, returning one row per piece."""
    block_ids = (
        f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
    )
    return (
        doc_offsets.selectExpr("*", f"explode({block_ids}) AS block")
        .withColumn("first", expr(f"greatest(offset, block * {block_words})"))
        .selectExpr(
            *(*KEY_COLUMNS, "source", "size", "source_no", "block"),
            f"first % {block_words} AS block_offset",
            "first - offset AS first_word",
            f"least(offset + size, (block + 1) * {block_words}) - first AS n_words",
        )
    )


def split_quotas(
    sources: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Return ``first_draw`` and ``n_draws`` for each ``shard`` and ``source_no``.

    Each tree node covers the shards in [``low``, ``high``) and one range of draws per source. Nodes
    are split independently of each other.
    """
    quotas = sort_array(collect_list(struct("source_no", "quota")))["quota"]
    nodes = sources.agg(quotas.alias("counts")).selectExpr(
        "0L AS low",
        f"{n_shards}L AS high",
        "counts",
        "transform(counts, n -> 0L) AS firsts",
    )
    base_size, remainder = divmod(n_blocks, n_shards)
    left_capacity = expr(
        f"(middle - low) * {base_size} + least(middle, {remainder}) - least(low, {remainder})"
    )
    node_seed = xxhash64(lit(seed), "low", "high")
    left_counts = multivariate_hypergeometric(col("counts"), left_capacity, node_seed)
    children_expr = """inline(array(
        named_struct('low', low, 'high', middle, 'counts', dealt, 'firsts', firsts),
        named_struct('low', middle, 'high', high,
            'counts', zip_with(counts, dealt, (n, taken) -> n - taken),
            'firsts', zip_with(firsts, dealt, (first, taken) -> first + taken))))"""
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            parallelism = sources.sparkSession.sparkContext.defaultParallelism
            nodes = materialize(nodes).repartition(min(1 << level, parallelism))
        nodes = nodes.withColumn("middle", expr("(low + high) div 2")).withColumn(
            "dealt", left_counts
        )
        nodes = nodes.selectExpr(children_expr).filter("low < high")
    return nodes.selectExpr(
        "low AS shard", "posexplode(arrays_zip(firsts, counts)) AS (source_no, draws)"
    ).selectExpr(
        "shard", "source_no", "draws.firsts AS first_draw", "draws.counts AS n_draws"
    )


def _sample_blocks(
    shard_quotas: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Map each draw to a ``block`` of its source and a ``position`` in its shard.

    A stream's partial final block is always drawn last in an epoch, so the word count preceding any
    draw is known. ``n_allowed`` is the remaining target, used to truncate the source's final draw.
    """
    n_full_blocks = expr(f"source_size div {block_words}")
    index_in_epoch = col("turn")
    permuted_block = permute_index(
        index_in_epoch, n_full_blocks, xxhash64(lit(seed), "source_no", "epoch")
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "shard", "source_no", "draw"), "source_no", "draw"
    )
    return (
        deal_out(shard_quotas.filter("n_draws > 0"), "shard")
        .join(broadcast(sources), "source_no")
        .withColumn(
            "draw", expr("explode(sequence(first_draw, first_draw + n_draws - 1))")
        )
        .selectExpr("*", "draw div n_blocks AS epoch", "draw % n_blocks AS turn")
        .select(
            *("shard", "source_no", "epoch"),
            when(index_in_epoch < n_full_blocks, permuted_block)
            .otherwise(index_in_epoch)
            .alias("block"),
            (row_number().over(shuffle_window) - 1).alias("position"),
            expr(
                f"stream_words - epoch * source_size - turn * {block_words} AS n_allowed"
            ),
        )
    )
