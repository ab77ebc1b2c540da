"""Store a corpus as one stream of token ids, in grammar-compressed shards with random access.

Each commit of a token folder contains two Parquet tables. ``shards`` has one row per run of whole
documents: their ids, their token counts, and their tokens in the binary format of ``grammar``.
Shards are grouped into partitions, each written by one task for one range of document ids.
``parts`` records each partition's start offset in the stream. Readers use the latest completed
commit, so an interrupted write is safe to retry.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, crc32, octet_length

from modelyard.functions.arrow import map_batches
from modelyard.llm import documents
from modelyard.llm.encoders import Encoder, load_encoder
from modelyard.llm.grammar import Grammar, compress
from modelyard.llm.piece_cache import TEXT_BYTES_PER_CALL, TOKEN_ID, unpack_ids
from modelyard.llm.text_arrays import (
    byte_lengths,
    lengths_to_offsets,
    slice_by_weight,
    to_binaries,
)
from modelyard.sources.files import Files
from modelyard.sources.stored import SUCCESS_MARKER, CommitFolder
from modelyard.workspace import ship_package

SHARD_TOKENS = 1 << 18
PART_TEXT_BYTES = 64 << 20
MAX_PARTS = 1 << 20
"""Caps the size of the broadcast ``parts`` table. Past this limit, partitions grow instead."""

_SHARDS_SCHEMA = """part long, start_in_part long, n_tokens long,
    doc_ids array<long>, doc_tokens array<long>, grammar binary"""
_PARTS_SCHEMA = "part long, part_start long"


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int | None, bytes]]:
    end_bytes = np.array([end_id], TOKEN_ID).tobytes()
    for batch in batches:
        for chunk in slice_by_weight(byte_lengths(batch["text"]), TEXT_BYTES_PER_CALL):
            packed = encoder.encode(batch["text"][chunk]).to_pylist()
            yield from zip(
                batch["doc_id"][chunk].to_pylist(), (ids + end_bytes for ids in packed)
            )


def _group_into_shards(
    docs: Iterable[tuple[int | None, bytes]], shard_tokens: int
) -> Iterator[list]:
    shard, n_bytes = [], 0
    for doc_id, ids in docs:
        shard.append((doc_id, ids))
        n_bytes += len(ids)
        if n_bytes >= shard_tokens * TOKEN_ID.itemsize:
            yield shard
            shard, n_bytes = [], 0
    if shard:
        yield shard


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id`` and write the tokens to ``path`` in ``doc_id`` order.

    A shard is flushed once it reaches ``shard_tokens`` tokens, so a very long text can fill a whole
    shard. A null or empty text produces only ``end_id``. Rows are not deduplicated: ties on
    ``doc_id`` are ordered by text checksum, and null ids sort last. Other columns are ignored. An
    empty DataFrame produces a folder that reads back as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    encoder = spark.sparkContext.broadcast(
        load_encoder(spark, tokenizer_file, match_special=True)
    )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for shard in _group_into_shards(
            _tokenize_batches(batches, encoder.value, end_id), shard_tokens
        ):
            doc_ids, packed = zip(*shard, strict=True)
            ids = np.frombuffer(b"".join(packed), TOKEN_ID)
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "start_in_part": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "doc_tokens": [[len(doc) // TOKEN_ID.itemsize for doc in packed]],
                    "grammar": [compress(ids).to_bytes()],
                }
            )
            offset += len(ids)

    texts = documents.sanitize_texts(docs)
    n_bytes = docs.select(F.sum(octet_length(documents.text()))).first()[0] or 0
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_bytes // shard_tokens + 1
    )
    n_parts = min(max(math.ceil(n_bytes / PART_TEXT_BYTES), parallelism), MAX_PARTS)
    sort_keys = asc_nulls_last("doc_id"), crc32("text")
    sorted_df = texts.repartitionByRange(n_parts, *sort_keys).sortWithinPartitions(
        *sort_keys, "text"
    )
    # Rows are large, so the Parquet writer must check its buffer size after every row.
    write_options = {
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.min": 1,
    }

    def write_tables(folder: str) -> None:
        shards = sorted_df.mapInArrow(compress_partition, _SHARDS_SCHEMA)
        shards.write.options(**write_options).parquet(
            f"{folder}/shards", compression="none"
        )
        shards_by_part = (
            spark.read.schema(_SHARDS_SCHEMA)
            .parquet(f"{folder}/shards")
            .groupBy("part")
        )
        shards_by_part.agg(F.sum("n_tokens").alias("n")).selectExpr(
            "part", "sum(n) OVER (ORDER BY part) - n AS part_start"
        ).write.parquet(f"{folder}/parts")
        Files(spark).create(f"{folder}/{SUCCESS_MARKER}", b"")

    CommitFolder(spark, path).commit(write_tables, is_full=True)


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    path = CommitFolder(spark, folder).newest().path
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")
    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .join(broadcast(parts), "part")
    )
    return shards.withColumn("start", col("part_start") + col("start_in_part"))


def read_tokens(spark: SparkSession, path: str, *, packed: bool = False) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids``.

    If ``packed`` is true, ``ids`` is one binary value of little-endian unsigned 32-bit integers.
    """

    def decompress_shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start, doc_ids, doc_tokens, grammar in zip(*batch.columns, strict=True):
            offsets = lengths_to_offsets(np.asarray(doc_tokens.values))
            ids = to_binaries(Grammar.from_bytes(grammar.as_buffer()).expand(), offsets)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": doc_tokens.values,
                    "ids": ids if packed else unpack_ids(ids),
                }
            )

    shards = _read_shards(spark, path).select(
        "start", "doc_ids", "doc_tokens", "grammar"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(shards, decompress_shards, schema)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the tokens in ``[start, stop)``, as one ``start, ids`` row per overlapping shard."""

    def decompress_range(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for shard_start, grammar in zip(
            batch["start"].to_pylist(), batch["grammar"], strict=True
        ):
            slice_start = max(start, shard_start)
            ids = Grammar.from_bytes(grammar.as_buffer()).expand(
                slice_start - shard_start, stop - shard_start
            )
            yield pa.record_batch(
                {"start": [slice_start], "ids": pa.array([ids], pa.list_(pa.int32()))}
            )

    shards = _read_shards(spark, path).filter(
        f"start < {stop} AND start + n_tokens > {start}"
    )
    schema = "start long, ids array<int>"
    return map_batches(shards.select("start", "grammar"), decompress_range, schema)
