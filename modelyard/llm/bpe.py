"""Byte-level BPE encoding and decoding using a rank file.

``pretokenize`` splits a whole batch into pieces with vectorized scans. Each distinct piece is
merged once and cached. Encoding and decoding are both map-only, so they need no shuffle and failed
tasks are safe to retry.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8

from modelyard.functions.arrow import batch_udf, map_batches, to_lists, to_struct
from modelyard.llm import documents
from modelyard.llm.piece_cache import (
    TEXT_BYTES_PER_CALL,
    TOKEN_ID,
    PieceCache,
    pack_ids,
    unpack_ids,
)
from modelyard.llm.text_arrays import (
    byte_lengths,
    in_slices,
    slice_by_weight,
    to_binaries,
    flatten_binaries,
)
from modelyard.sources.files import Files

MAX_RANK_FILE_BYTES = 64 << 20


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one piece by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Tokens are indexed by start offset. An end of -1 marks one merged into its left neighbour.
    ends = [*range(1, size + 1), -1]
    prev_starts = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, -1, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end > 0]


class Vocabulary:
    """BPE vocabulary parsed from a rank file with one base64 token and its rank per line."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(lambda piece: merge_pairs(piece, self.ranks))

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token bytes for ``ids`` and each token's start offset."""
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        return flatten_binaries(tokens)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._cache.encode(texts)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        ids, row_offsets = flatten_binaries(packed_ids, TOKEN_ID)
        content, offsets = self._spell(ids)
        return to_binaries(content, offsets[row_offsets])

    def token_offsets(self, packed_ids: pa.Array) -> pa.Array:
        """Return the starting byte offset of each token within its text."""
        ids, row_offsets = flatten_binaries(packed_ids, TOKEN_ID)
        offsets = self._spell(ids)[1]
        counts = np.diff(row_offsets)
        relative_offsets = offsets[:-1] - np.repeat(offsets[row_offsets[:-1]], counts)
        return to_lists(counts, pa.array(relative_offsets, pa.int32()))


def _broadcast_vocabulary(spark: SparkSession, rank_file: str) -> Broadcast[Vocabulary]:
    """Load and broadcast the vocabulary.

    Each worker deserializes a broadcast once, so the piece cache is reused across tasks.
    """
    content = Files(spark).read(rank_file, MAX_RANK_FILE_BYTES)
    return spark.sparkContext.broadcast(Vocabulary(content))


def encode(
    docs: DataFrame, rank_file: str, *, packed: bool = False, with_offsets: bool = True
) -> DataFrame:
    """Tokenize each text, adding ``ids``, ``n_tokens`` and the tokens' starting byte ``offsets``.

    No special tokens are added or recognized. ``packed`` returns the ids as one binary value of
    little-endian unsigned 32-bit integers. Rows are encoded independently, including duplicates. A
    null or empty text has no ids, and invalid UTF-8 is encoded as U+FFFD. See ``documents`` for how
    other columns and empty tables are handled.
    """
    vocabulary = _broadcast_vocabulary(docs.sparkSession, rank_file)

    def encode_texts(texts: pa.Array) -> pa.Array:
        ids = vocabulary.value.encode(texts)
        return to_struct(
            ids=ids if packed else unpack_ids(ids),
            n_tokens=byte_lengths(ids) // TOKEN_ID.itemsize,
            **(
                {"offsets": vocabulary.value.token_offsets(ids)} if with_offsets else {}
            ),
        )

    schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    schema += ", offsets array<int>" if with_offsets else ""
    encode_udf = batch_udf(in_slices(encode_texts, TEXT_BYTES_PER_CALL), schema)
    return documents.with_result_columns(
        docs, encode_udf(make_valid_utf8(documents.text()))
    )


def decode(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode each row's ``ids``, either packed or an array, into a binary ``decoded`` column.

    Null ``ids`` decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    vocabulary = _broadcast_vocabulary(df.sparkSession, rank_file)

    def decode_ids(ids: pa.Array) -> pa.Array:
        packed_ids = pack_ids(ids) if pa.types.is_list(ids.type) else ids.fill_null(b"")
        return in_slices(vocabulary.value.decode)(packed_ids)

    return df.withColumn("decoded", batch_udf(decode_ids, "binary")("ids"))


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode each text into ``doc_id``, ``n_tokens``, packed ``ids`` and ``decoded``.

    One Python worker runs both steps and streams out each slice, which uses far less memory than
    chaining ``encode`` and ``decode``.
    """
    vocabulary = _broadcast_vocabulary(docs.sparkSession, rank_file)

    def encode_and_decode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in slice_by_weight(
            byte_lengths(batch["text"]), TEXT_BYTES_PER_CALL
        ):
            ids = vocabulary.value.encode(batch["text"][row_slice])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_tokens": byte_lengths(ids) // TOKEN_ID.itemsize,
                    "ids": ids,
                    "decoded": vocabulary.value.decode(ids),
                }
            )

    schema = "doc_id long, n_tokens long, ids binary, decoded binary"
    return map_batches(documents.sanitize_texts(docs), encode_and_decode, schema)
