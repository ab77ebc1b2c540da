"""Prepare training data from raw tables: examples, splits, shuffling and batching."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from modelyard.functions.arrow import batch_udf
from modelyard.functions.hashing import hash_order
from modelyard.operators.ordering import with_row_index
from modelyard.operators.skew import MAX_BROADCAST_BYTES
from modelyard.workspace import materialize

_HASH_DIGITS = 32
_DIGITS_PER_PASS = 4


@dataclass(frozen=True)
class Split:
    """A train/test split whose ``is_test`` column flags rows matching the predicate ``rule``."""

    rows: DataFrame
    n_test: int
    n_train: int
    rule: str

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("is_test").drop("is_test")

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("NOT is_test").drop("is_test")


def train_test_split(
    df: DataFrame, key: Sequence[str], test_size: float = 0.2, seed: int = 42
) -> Split:
    """Hold out exactly the first ``ceil(test_size * n)`` rows, ordered by a seeded hash of ``key``.

    The key must be unique. Each row's hash is compared with a cutoff, so the rows are neither
    shuffled nor sorted.
    """
    if not 0 <= test_size <= 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    # Use exact arithmetic: floating-point error can push the product just above an integer.
    test_fraction = Fraction(str(test_size))
    return _split_at_rank(
        df, hash_order(seed, *key), lambda n: math.ceil(test_fraction * n)
    )


def take_first(df: DataFrame, key: Sequence[str], n: int, seed: int = 42) -> DataFrame:
    """Return the first ``n`` rows in ``train_test_split`` order, e.g. to apply a query budget."""
    return _split_at_rank(df, hash_order(seed, *key), lambda total: min(n, total)).test


def _split_at_rank(df: DataFrame, draw: str, rank_fn: Callable[[int], int]) -> Split:
    """Split off the first ``rank_fn(total)`` rows, ordered by the hash expression ``draw``.

    The cutoff is found from histograms of progressively longer hash prefixes. Each histogram has
    at most 65,536 buckets, so three passes are enough for a trillion rows.
    """

    def compute_histogram(
        parent_prefix: str, n_rows: float
    ) -> tuple[list[str], np.ndarray]:
        use_full_hash = n_rows <= 16**_DIGITS_PER_PASS
        digits = (
            _HASH_DIGITS if use_full_hash else len(parent_prefix) + _DIGITS_PER_PASS
        )
        prefix = expr(f"left({draw}, {digits}) AS prefix")
        rows = (
            df.filter(f"startswith({draw}, '{parent_prefix}')") if parent_prefix else df
        )
        histogram = rows.groupBy(prefix).count().toArrow().sort_by("prefix")
        return histogram["prefix"].to_pylist(), histogram["count"].to_numpy()

    prefixes, counts = compute_histogram("", math.inf)
    total = int(counts.sum())
    target_rank, offset = rank_fn(total), 0
    if target_rank == 0:
        return Split(df.selectExpr("*", "false AS is_test"), 0, total, "false")
    while True:
        cumulative_counts = offset + np.cumsum(counts)
        bucket = np.searchsorted(cumulative_counts, target_rank)
        cutoff = prefixes[bucket]
        n_test = int(cumulative_counts[bucket])
        if n_test == target_rank or len(cutoff) == _HASH_DIGITS:
            rule = f"left({draw}, {len(cutoff)}) <= '{cutoff}'"
            return Split(
                df.selectExpr("*", f"{rule} AS is_test"), n_test, total - n_test, rule
            )
        offset = n_test - counts[bucket]
        prefixes, counts = compute_histogram(cutoff, counts[bucket])


def epoch_shuffle(
    df: DataFrame, key: Sequence[str], epochs: Sequence[int], seed: int = 42
) -> DataFrame:
    """Repeat each row once per ``epoch``, adding its ``position`` in that epoch's permutation."""
    exploded = df.withColumn("epoch", explode(lit(list(epochs))))
    exploded = exploded.withColumn("_draw", expr(hash_order(seed, "epoch", *key)))
    # All epochs have the same size, so the position is the global row index modulo that size.
    indexed = with_row_index(exploded, ["epoch", "_draw", *key], size="_rows")
    position = expr(f"position % (_rows DIV {len(epochs)})")
    return indexed.withColumn("position", position).drop("_draw", "_rows")


def assign_batches(
    df: DataFrame, batch_size: int, accum_steps: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Assign rows to batches by ``position``, and batches to optimizer steps.

    Adds ``batch_no``, ``step_no`` and ``batch_rows``. A partial final batch or step is kept.
    """
    batched = df.selectExpr(
        "*",
        f"position DIV {batch_size} AS batch_no",
        f"position DIV {batch_size * accum_steps} AS step_no",
    )
    batch_key = ", ".join([*by, "batch_no"])
    return batched.selectExpr(
        "*", f"int(count(*) OVER (PARTITION BY {batch_key})) AS batch_rows"
    )


def assign_batches_by_key(df: DataFrame, key: str, batch_size: int) -> DataFrame:
    """Add ``batch_no`` in ascending order of a unique integer ``key``, sorting only the keys.

    If the batch boundaries are small enough to broadcast, the full rows are not shuffled.
    """
    positions = with_row_index(materialize(df.select(key)), [key])
    boundaries = positions.filter(f"position % {batch_size} = 0").select(key)
    if 8 * boundaries.count() > MAX_BROADCAST_BYTES:
        return df.join(
            positions.selectExpr(key, f"position DIV {batch_size} AS batch_no"), key
        )
    boundaries_bc = df.sparkSession.sparkContext.broadcast(
        np.sort(boundaries.toArrow()[key])
    )

    def find_batch(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries_bc.value, keys, "right") - 1)

    return df.withColumn("batch_no", batch_udf(find_batch, "bigint")(key))


def collate(
    df: DataFrame, batch_key: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per batch, collecting each of ``columns`` into a list sorted by ``order``."""
    agg_expr = f"sort_array(collect_list(struct({order} AS _order, {', '.join(columns)}))) AS _rows"
    batches = df.groupBy(*batch_key).agg(expr(agg_expr))
    return batches.selectExpr(
        *batch_key,
        "size(_rows) AS n_rows",
        *(f"_rows.{column} AS {column}" for column in columns),
    )


def unbatch(
    df: DataFrame,
    batch_key: Sequence[str],
    n_items: str,
    widths: Mapping[str, int | None],
) -> DataFrame:
    """Explode each batch into one row per ``item_no``; the inverse of ``collate``.

    ``widths`` maps each flat list column to the number of consecutive values per item. A width of
    None means a single value, returned as a scalar.
    """
    items = df.selectExpr(
        "*", f"posexplode(array_repeat(0, {n_items})) AS (item_no, _)"
    )
    value_exprs = [
        (
            f"get({column}, item_no) AS {column}"
            if width is None
            else f"slice({column}, item_no * {width} + 1, {width}) AS {column}"
        )
        for column, width in widths.items()
    ]
    return items.selectExpr(*batch_key, "item_no", *value_exprs)


def concat_splits(splits: Mapping[str, DataFrame], order: Sequence[str]) -> DataFrame:
    """Union all splits, keeping duplicates, and add ``split_name`` and a consecutive ``row_id``."""
    tagged = [
        df.withColumns({"split_name": lit(name), "_split_no": lit(split_no)})
        for split_no, (name, df) in enumerate(splits.items())
    ]
    merged = reduce(DataFrame.unionByName, tagged)
    return with_row_index(merged, ["_split_no", *order], name="row_id").drop(
        "_split_no"
    )


def to_examples(df: DataFrame, key: str, text: str, labels: Sequence[str]) -> DataFrame:
    """Select ``id``, ``text`` and ``labels``, a float32 array of the label columns in order."""
    labels_expr = f"CAST(array({', '.join(labels)}) AS array<float>) AS labels"
    return df.selectExpr(f"{key} AS id", f"{text} AS text", labels_expr)


def score_error_expr(
    score: str, low: float = 1.0, high: float = 5.0, step: float = 0.5
) -> str:
    """Return a SQL expression for a score's validation error, or null if the score is valid."""
    return f"""CASE
        WHEN {score} IS NULL OR isnan({score}) THEN 'missing'
        WHEN {score} NOT BETWEEN {low!r}D AND {high!r}D THEN 'out_of_range'
        WHEN ({score} - {low!r}D) % {step!r}D != 0 THEN 'off_grid'
    END"""


def check_scores(
    df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    low: float = 1.0,
    high: float = 5.0,
    step: float = 0.5,
) -> DataFrame:
    """Return a ``measure, score, problem`` row for each score that is not on the grading scale."""
    scores = df.unpivot(list(key), list(columns), "measure", "score")
    validated = scores.selectExpr(
        "*", f"{score_error_expr('score', low, high, step)} AS problem"
    )
    return validated.filter("problem IS NOT NULL")
