"""Vector column operators: normalization, projection, pooling, averaging and distances."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from modelyard.functions.arrays import MIN_NORM, is_finite_vector
from modelyard.functions.arrow import (
    batch_udf,
    from_matrix,
    list_lengths,
    map_batches,
    positions_within_groups,
    skip_nulls,
    to_matrix,
    to_struct,
    unit_rows,
    with_struct_fields,
)
from modelyard.functions.hashing import hash_bucket
from modelyard.models.layers import Linear
from modelyard.operators.skew import deal_out

PROJECTION_WIDTHS = (128, 64, 32, 16, 8)
_SLICE_SIZE = 16
_PAIRS_PER_BATCH = 4096


def l2_normalize(
    df: DataFrame,
    column: str,
    name: str = "unit",
    norm: str = "norm",
    min_norm: float = MIN_NORM,
) -> DataFrame:
    """Add each vector's L2 norm, and the vector divided by ``max(norm, min_norm)``."""

    def normalize(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, np.float64)
        norms = np.linalg.norm(matrix, axis=1)
        normalized = matrix / np.maximum(norms, min_norm)[:, None]
        return to_struct(**{norm: norms, name: normalized.astype(np.float32)})

    # Spark interprets array lambdas element by element, which is slower than a NumPy UDF.
    normalize_udf = batch_udf(
        skip_nulls(normalize), f"struct<{norm}: double, {name}: array<float>>"
    )
    return with_struct_fields(df, normalize_udf(expr(column)))


def linear_project(
    df: DataFrame, column: str, layers: Sequence[Linear], name: str
) -> DataFrame:
    """Add the vectors projected through ``layers``, with a tanh activation between layers.

    The result is null for vectors that are null, non-finite or of the wrong width.
    """

    def project(vectors: pa.Array) -> pa.Array:
        x = layers[0](to_matrix(vectors))
        for layer in layers[1:]:
            x = layer(np.tanh(x))
        return from_matrix(x.astype(np.float32))

    valid = expr(f"IF({is_finite_vector(column, layers[0].n_in)}, {column}, NULL)")
    return df.withColumn(name, batch_udf(skip_nulls(project), "array<float>")(valid))


def projection_name(width: int) -> str:
    return f"proj{width}"


def project_batch(
    x: np.ndarray, widths: Sequence[int], seed: int
) -> dict[str, np.ndarray]:
    """Project a batch through an untrained linear layer per width and L2-normalize the results."""
    layers = {
        projection_name(w): Linear.untrained(max(1, x.shape[1]), w, seed)
        for w in widths
    }
    return {
        name: unit_rows(layer(x)).astype(np.float32) for name, layer in layers.items()
    }


def random_project(
    df: DataFrame,
    column: str,
    widths: Sequence[int] = PROJECTION_WIDTHS,
    seed: int = 42,
) -> DataFrame:
    """Add an L2-normalized ``proj<width>`` column for each width, in one pass with no shuffle.

    The projections depend only on the seed and the widths, so separately projected tables share a
    vector space and can be searched against each other.
    """

    def project(vectors: pa.Array) -> pa.Array:
        return to_struct(**project_batch(to_matrix(vectors), widths, seed))

    fields = ", ".join(f"{projection_name(width)}: array<float>" for width in widths)
    projected = batch_udf(skip_nulls(project), f"struct<{fields}>")(expr(column))
    return with_struct_fields(df, projected)


def pool_first_token(
    df: DataFrame, column: str, width: int, layers: Sequence[Linear] = ()
) -> DataFrame:
    """Add ``first_token``, the first ``width`` values of a text's flattened hidden states.

    If ``layers`` are given, also add ``embedding``, the result of ``linear_project`` on that token.
    """
    pooled = df.withColumn("first_token", expr(f"slice({column}, 1, {width})"))
    return (
        linear_project(pooled, "first_token", layers, "embedding") if layers else pooled
    )


def average_vectors(
    df: DataFrame, by: Sequence[str], column: str, width: int, weight: str = "1"
) -> DataFrame:
    """Return each group's ``n_rows``, ``total_weight`` and element-wise weighted ``mean``.

    Each element uses a built-in sum, which Spark partially aggregates before the shuffle. Wide
    vectors are summed in slices to keep each aggregation narrow enough for code generation.
    """
    weighted_df = df.selectExpr(
        *by, f"{column} AS _vector", f"double({weight}) AS _weight"
    )

    def average_slice(
        input_df: DataFrame, keys: Sequence[str], start: str, n: int
    ) -> DataFrame:
        sums = (f"sum(_weight * get(_vector, {start} + {i}))" for i in range(n))
        mean = ", ".join(f"try_divide({total}, sum(_weight))" for total in sums)
        aggs = [
            "count(*) AS n_rows",
            "sum(_weight) AS total_weight",
            f"array({mean}) AS mean",
        ]
        return input_df.groupBy(*keys).agg(*map(expr, aggs))

    if width <= _SLICE_SIZE:
        return average_slice(weighted_df, by, "0", width)
    slices = weighted_df.selectExpr(
        "*", f"explode(sequence(0, {width - 1}, {_SLICE_SIZE})) AS _start"
    )
    concatenated = "flatten(sort_array(collect_list(struct(_start, mean))).mean)"
    return (
        average_slice(slices, [*by, "_start"], "_start", _SLICE_SIZE)
        .groupBy(*by)
        .agg(
            expr("max(n_rows) AS n_rows"),
            expr("max(total_weight) AS total_weight"),
            expr(f"slice({concatenated}, 1, {width}) AS mean"),
        )
    )


def average_unit_vectors(
    df: DataFrame, by: Sequence[str], column: str, width: int
) -> DataFrame:
    """Return each group's ``n_rows`` and the ``mean`` of its L2-normalized, non-zero vectors."""

    def compute_norms(vectors: pa.Array) -> pa.Array:
        return pa.array(np.linalg.norm(to_matrix(vectors, np.float64), axis=1))

    with_norms = df.withColumn(
        "_length", batch_udf(compute_norms, "double")(expr(column))
    )
    means = average_vectors(with_norms, by, column, width, weight="1 / _length")
    rescaled = "transform(mean, x -> x * total_weight / n_rows) AS mean"
    return means.selectExpr(*by, "n_rows", rescaled)


def pairwise_distances(
    df: DataFrame,
    key: str,
    vector: str,
    group_size: str,
    by: Sequence[str] = (),
    p: float = 2,
    block_rows: int = 256,
) -> DataFrame:
    """Return each group's distance matrix as ``left, right, distance`` rows, diagonal included.

    The output is inherently quadratic, but the pairs are never shuffled. A group of ``group_size``
    rows is hashed into blocks of about ``block_rows``, and a task processes one tile (a pair of
    blocks) at a time, so a large group is distributed across many tasks.
    """
    n_blocks = f"int(ceil({group_size} / {block_rows}))"
    tile_key = [*by, "low", "high"]
    replicated = df.selectExpr(
        *by,
        f"{key} AS key",
        f"{vector} AS vector",
        f"int({hash_bucket(n_blocks, key)}) AS block",
        f"explode(sequence(0, {n_blocks} - 1)) AS partner",
    ).selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    )
    items = expr("collect_list(struct(key, block, vector)) AS items")
    tiles = deal_out(replicated, *tile_key).groupBy(*tile_key).agg(items)

    def compute_distances(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = list_lengths(batch["items"])
        keys, blocks, vectors = batch["items"].flatten().flatten()
        blocks = np.asarray(blocks)
        vectors = to_matrix(vectors, np.float64)
        is_diagonal = np.asarray(batch["low"]) == np.asarray(batch["high"])
        for tile_ids, left, right in _index_pairs(sizes):
            mask = is_diagonal[tile_ids] | (blocks[left] != blocks[right])
            tile_ids, left, right = tile_ids[mask], left[mask], right[mask]
            distance = np.linalg.norm(vectors[left] - vectors[right], ord=p, axis=1)
            pairs = {
                "left": keys.take(left),
                "right": keys.take(right),
                "distance": distance,
            }
            yield pa.record_batch(
                {column: batch[column].take(tile_ids) for column in by} | pairs
            )

    schema_df = df.selectExpr(
        *by, f"{key} AS left", f"{key} AS right", "double(NULL) AS distance"
    )
    return map_batches(tiles, compute_distances, schema_df.schema.toNullable())


def _index_pairs(
    sizes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of (tile, left item, right item) indices for concatenated tiles."""
    tile_ids = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.cumsum(sizes) - sizes
    batch_no = np.cumsum(sizes[tile_ids]) // _PAIRS_PER_BATCH
    for items in np.split(
        np.arange(len(tile_ids)), np.flatnonzero(np.diff(batch_no)) + 1
    ):
        pair_counts = sizes[tile_ids[items]]
        left = np.repeat(items, pair_counts)
        yield tile_ids[left], left, starts[tile_ids[left]] + positions_within_groups(
            pair_counts
        )
