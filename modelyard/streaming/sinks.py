"""Helpers for starting streaming queries and writing each micro-batch exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from modelyard.session import ROCKSDB_STATE_CONFIG
from modelyard.sources.stored import KeyedTable, StoredTable

MAX_LIVE_COMMITS = 32

_start_lock = threading.Lock()


def start(
    stream_df: DataFrame,
    configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query with the RocksDB state store, regardless of the session config.

    A query copies the config at startup, so the session's original values are restored afterwards.
    """
    conf = stream_df.sparkSession.conf
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        configure_sink(stream_df.writeStream)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with _start_lock:
        original_conf = {name: conf.get(name, None) for name in ROCKSDB_STATE_CONFIG}
        try:
            for name, value in ROCKSDB_STATE_CONFIG.items():
                conf.set(name, value)
            return writer.start()
        finally:
            for name, value in original_conf.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch(batch_df, label)`` for each micro-batch.

    The label is an idempotency key: a batch replayed after a restart has the same label, so a
    stateless query can skip it. It includes the query id because batch ids restart from 0 with a
    new checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"batch{batch_id}_{query_id[:8]}")

    return start(
        stream_df,
        lambda w: w.outputMode(mode).foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def compact_if_needed(table: StoredTable) -> None:
    """Compact the table once its commit count has doubled and over ``MAX_LIVE_COMMITS`` are live.

    This keeps write amplification logarithmic, however long the stream runs.
    """
    live_commits = table.live()
    if (
        len(live_commits) > MAX_LIVE_COMMITS
        and len(live_commits) > live_commits[0].number
    ):
        table.compact()


def upsert_batch(table: KeyedTable, rows: DataFrame, label: str = "") -> None:
    table.upsert(rows, label)
    compact_if_needed(table)


def upsert_stream(
    aggregated_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by upserting only the changed groups."""

    def write_batch(updates_df: DataFrame, _label: str) -> None:
        # A replayed batch must run again to rebuild its state. The upsert is idempotent.
        upsert_batch(table, updates_df)

    table.declare(aggregated_df.schema)
    return for_each_batch(
        aggregated_df, write_batch, checkpoint, interval, mode="update"
    )
