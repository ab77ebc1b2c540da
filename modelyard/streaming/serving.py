"""Streaming deduplication, scoring and aggregation of serving requests."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import StreamingQuery

from modelyard.functions.arrow import map_batches
from modelyard.sources.stored import KeyedTable
from modelyard.streaming.seen_ids import filter_unseen_requests
from modelyard.streaming.sinks import start, upsert_stream


def deduplicate_requests(requests_df: DataFrame, sparse_ids: bool = False) -> DataFrame:
    """Deduplicate by ``request_id``. There is no watermark, so the state covers every id seen.

    By default, ids are assumed to be sequential and are run-length encoded by ``seen_ids``. Random
    ids form no runs, so ``sparse_ids`` stores one state entry per id, which is faster for them.
    """
    # The state store has no map-side combine, so all duplicates of a hot key would go to one task.
    prededuped_df = map_batches(requests_df, _deduplicate_batch, requests_df.schema)
    return (
        prededuped_df.dropDuplicates(["request_id"])
        if sparse_ids
        else filter_unseen_requests(prededuped_df)
    )


def _deduplicate_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    return [batch.take(np.unique(batch["request_id"], return_index=True)[1])]


def score_stream(
    requests_df: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    output_path: str,
    checkpoint: str,
    interval: str | None = None,
    sparse_ids: bool = False,
) -> StreamingQuery:
    """Append one response per request to the Parquet table at ``output_path``.

    ``score_fn`` can be any row-wise transformation, such as the one used for batch scoring.
    """
    responses_df = score_fn(deduplicate_requests(requests_df, sparse_ids))
    return start(
        responses_df,
        lambda w: w.format("parquet").options(path=output_path),
        checkpoint,
        interval,
    )


def count_requests(
    requests_df: DataFrame,
    hourly_table: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
    sparse_ids: bool = False,
) -> StreamingQuery:
    """Upsert ``n_requests`` and ``n_texts`` per ``endpoint`` and ``hour_start``."""
    request_sizes_df = requests_df.filter("endpoint IS NOT NULL").selectExpr(
        "request_id",
        "endpoint",
        "received_at",
        "coalesce(array_size(texts), 0) AS n_texts",
    )
    counts_df = (
        deduplicate_requests(request_sizes_df, sparse_ids)
        .groupBy("endpoint", window("received_at", "1 hour"))
        .agg(count("*").alias("n_requests"), F.sum("n_texts").alias("n_texts"))
        .selectExpr("endpoint", "window.start AS hour_start", "n_requests", "n_texts")
    )
    return upsert_stream(counts_df, hourly_table, checkpoint, interval)
