"""Streaming vector indexing and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from modelyard.functions.arrays import vector_validation_error
from modelyard.operators.search import ExactSearch, index_members, nn_classify
from modelyard.operators.skew import deal_out, is_scan_balanced, repartition_small_scan
from modelyard.sources.index_store import IndexStore
from modelyard.sources.stored import StoredTable
from modelyard.streaming.sinks import compact_if_needed, for_each_batch
from modelyard.workspace import materialize

_PREDICTION_SCHEMA = (
    "id {0}, neighbor_id {0}, score double, predicted string, is_correct boolean"
)


def append_to_index(
    vectors_df: DataFrame,
    dim: int,
    index: IndexStore,
    quarantine_table: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append streaming ``id, vector`` rows to the index without updating its centroids."""
    centroids = index.centroids()
    error_expr = vector_validation_error("vector", dim, allow_zero=False)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        checked_df = repartition_small_scan(
            batch_df.selectExpr("id", "vector", f"{error_expr} AS problem")
        )
        quarantine_table.append(checked_df.filter("problem IS NOT NULL"), label)
        index.append(
            materialize(index_members(checked_df.filter("problem IS NULL"), centroids)),
            label,
        )
        compact_if_needed(index.members())

    return for_each_batch(vectors_df, write_batch, checkpoint, interval)


def classify_stream(
    vectors_df: DataFrame,
    dim: int,
    base_df: DataFrame,
    predictions_table: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Classify each streaming ``id, vector, target`` row by its nearest neighbor in ``base_df``.

    The base vectors are prepared once. For a large base, each micro-batch reads only the inverted
    lists that could contain a match.
    """
    searcher = ExactSearch(base_df, many_searches=True)
    predictions_table.declare(
        _PREDICTION_SCHEMA.format(base_df.schema["id"].dataType.simpleString())
    )
    valid_df = vectors_df.filter(
        f"{vector_validation_error('vector', dim, allow_zero=False)} IS NULL"
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        queries_df = (
            batch_df if is_scan_balanced(batch_df) else deal_out(batch_df, "id")
        )
        predictions_df = nn_classify(searcher.search(queries_df), "target")
        columns = ("id", "neighbor_id", "score", "predicted", "is_correct")
        predictions_table.append(predictions_df.select(*columns), label)

    return for_each_batch(valid_df, write_batch, checkpoint, interval)
