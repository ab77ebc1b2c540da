"""Streaming hashing and content-defined chunking for files of any size.

A chunk boundary is placed where the hash of the preceding 32 bytes reaches a threshold
(Muthitacharoen, Chen and Mazières, 2001). An insertion therefore changes only nearby chunks,
whereas fixed-size chunking would shift every subsequent chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from modelyard.functions.arrow import map_batches
from modelyard.sources.chunk_store import chunk_hash
from modelyard.sources.folders import open_file
from modelyard.sources.ranges import partition_ranges

WINDOW_BYTES = 32
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PREFILTER_FACTOR = 64
"""About one in this many offsets passes the prefilter on the last 8 bytes and is fully hashed."""

_POSITIONS_PER_PASS = 1 << 15
_ROWS_PER_BATCH = 4096
_CHUNK_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "chunk_hash": pa.string(),
        "object_hash": pa.string(),
    }
)


def _exceeds_hash_threshold(hashes: np.ndarray, divisor: int) -> np.ndarray:
    return hashes >= np.uint64(2**64 - 2**64 // divisor)


@dataclass(frozen=True)
class ChunkingConfig:
    """Content-defined chunking with a target chunk size of ``size`` bytes.

    Chunks range from ``size // 2`` to ``4 * size`` bytes; the last chunk may be smaller.
    """

    size: int = 1 << 20

    def __post_init__(self) -> None:
        if self.size < 2 * PREFILTER_FACTOR:
            raise ValueError(
                f"chunks must have {2 * PREFILTER_FACTOR} bytes or more, not {self.size}"
            )

    def split(self, file: BinaryIO) -> Iterator[memoryview]:
        """Yield the chunks of a stream, buffering only a few at a time."""
        max_size = 4 * self.size
        buffer = memoryview(b"")
        has_more = True
        while has_more or buffer:
            if has_more and len(buffer) < max_size:
                data = file.read(2 * max_size)
                buffer = memoryview(b"".join([buffer, data]) if buffer else data)
                has_more = bool(data)
            else:
                end = self._first_end(buffer[:max_size])
                yield buffer[:end]
                buffer = buffer[end:]

    def _first_end(self, content: memoryview) -> int:
        min_size = self.size // 2
        for start in range(min_size, len(content), _POSITIONS_PER_PASS):
            block = content[start - WINDOW_BYTES : start + _POSITIONS_PER_PASS]
            words = np.ndarray(len(block) - 7, "<u8", block, strides=(1,))
            candidates = np.flatnonzero(
                _exceeds_hash_threshold(
                    words[WINDOW_BYTES - 8 :] * HASH_MULTIPLIER, PREFILTER_FACTOR
                )
            )
            hashes = np.zeros(len(candidates), np.uint64)
            for offset in range(0, WINDOW_BYTES, 8):
                hashes = (
                    hashes ^ hashes >> np.uint64(32) ^ words[candidates + offset]
                ) * HASH_MULTIPLIER
            if len(
                boundaries := candidates[
                    _exceeds_hash_threshold(hashes, min_size // PREFILTER_FACTOR)
                ]
            ):
                return start + int(boundaries[0])
        return len(content)


def _scan_file(location: str, chunking: ChunkingConfig) -> Iterator[tuple]:
    if (file := open_file(location)) is None:
        return
    with file:
        file_md5, (start, length, digest) = hashlib.md5(), (0, 0, chunk_hash(b""))
        for chunk in chunking.split(file):
            if length:
                yield start, length, digest, None
            file_md5.update(chunk)
            start, length, digest = start + length, len(chunk), chunk_hash(chunk)
    yield start, length, digest, file_md5.hexdigest()


def scan_files(
    listing: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Chunk each file in a ``location, size_bytes`` listing into ``start, length, chunk_hash``.

    Returns one row per chunk; a file's last row also carries its MD5 as ``object_hash``. An empty
    file yields one empty chunk and a missing file yields no rows. MD5 cannot be combined from
    partial digests, so each file is processed by a single task.
    """

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        files = enumerate(batch["location"].to_pylist())
        chunks = (
            (i, *chunk)
            for i, location in files
            for chunk in _scan_file(location, chunking)
        )
        for rows in batched(chunks, _ROWS_PER_BATCH):
            file_indices, *chunk_columns = map(list, zip(*rows))
            columns = [*batch.take(file_indices).columns, *chunk_columns]
            yield pa.record_batch(
                columns, schema=pa.schema([*batch.schema, *_CHUNK_SCHEMA])
            )

    file_ranges = listing.withColumnRenamed("size_bytes", "length").withColumn(
        "start", lit(0)
    )
    partitioned = partition_ranges(file_ranges).drop("start", "length")
    return map_batches(
        partitioned,
        scan,
        StructType([*partitioned.schema, *from_arrow_schema(_CHUNK_SCHEMA)]),
    )
