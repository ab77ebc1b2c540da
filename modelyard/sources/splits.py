"""Read a large CSV or JSON file in parallel across tasks.

A separator ends a record only outside quotes and at the right nesting depth, which a task cannot
determine from its own byte range. The first pass therefore summarizes each *split*: whether it
toggles the quote state, and how it changes the depth if it starts outside or inside quotes. A
prefix scan over the summaries gives the parser state at every split boundary. In the second pass,
each task reads from the first separator in its split to the first separator after the split.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from modelyard.functions.arrow import batch_udf, map_batches, with_struct_fields
from modelyard.sources.folders import locate
from modelyard.sources.ranges import TASK_BYTES, RangeReader

MAX_SPLIT_BYTES = 4 << 20
MIN_SPLIT_BYTES = 128 << 10
MAX_PIECE_BYTES = 1 << 30

_QUOTE = ord('"')
_LOOK_BYTES = 1 << 14
_COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zstd?)$"


@dataclass(frozen=True)
class RecordSyntax:
    """Record boundary rules: a record ends at an unquoted ``separator`` at nesting ``depth``."""

    separator: bytes
    depth: int = 0
    opening: bytes = b""
    closing: bytes = b""
    has_backslash_escapes: bool = False

    def steps(self, content: np.ndarray) -> np.ndarray:
        """Return each byte's depth delta: 1 for an opening bracket, -1 for a closing one, else 0."""
        lookup = np.zeros(256, np.int8)
        lookup[list(self.opening)], lookup[list(self.closing)] = 1, -1
        return lookup[content]


@dataclass(frozen=True)
class _FileScanner:
    """Scans a single file for record boundaries within a task."""

    reader: RangeReader
    location: str
    syntax: RecordSyntax

    def read(self, start: int, stop: int) -> bytes:
        return self.reader.read(self.location, start, stop - start)[1]

    def _is_escaped(self, position: int) -> bool:
        for stop in range(position, 0, -_LOOK_BYTES):
            start = max(stop - _LOOK_BYTES, 0)
            if stripped := self.read(start, stop).rstrip(b"\\"):
                return (position - start - len(stripped)) % 2 == 1
        return position % 2 == 1

    def _without_escapes(self, start: int, stop: int) -> np.ndarray:
        content = self.read(start, stop)
        if self.syntax.has_backslash_escapes:
            content = b"_" + content[1:] if self._is_escaped(start) else content
            content = content.replace(b"\\\\", b"__").replace(b'\\"', b"__")
        return np.frombuffer(content, np.uint8)

    def summarize(self, start: int, stop: int) -> tuple[int, int, int]:
        """Return the quote parity and the depth deltas when starting outside and inside quotes."""
        content = self._without_escapes(start, stop)
        parity = np.logical_xor.accumulate(content == _QUOTE)
        deltas = self.syntax.steps(content)
        delta_if_quoted = int((deltas * parity).sum())
        return int(parity[-1]), int(deltas.sum()) - delta_if_quoted, delta_if_quoted

    def next_separator(
        self, start: int, stop: int, is_quoted: bool, depth: int
    ) -> int | None:
        """Return the offset of the range's first record separator, given the state at ``start``."""
        for offset in range(start, stop, _LOOK_BYTES):
            content = self._without_escapes(offset, min(offset + _LOOK_BYTES, stop))
            quoted = np.logical_xor.accumulate(content == _QUOTE) ^ is_quoted
            depths = depth + np.cumsum(self.syntax.steps(content) * ~quoted)
            is_end = (
                (content == ord(self.syntax.separator))
                & ~quoted
                & (depths == self.syntax.depth)
            )
            if is_end.any():
                return offset + int(is_end.argmax())
            is_quoted, depth = quoted[-1], depths[-1]
        return None


class SplittableFiles:
    """The files under ``path`` that are large enough to split and support range reads.

    The default split size is small enough to use all cores. Compressed files, and files on storage
    that only Spark's built-in readers can access, are excluded; see ``is_other``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split_bytes: int | None = None,
        **options: str,
    ):
        files_df = spark.read.load(path, "binaryFile", **options).selectExpr(
            "path AS location", "_metadata.file_path", "_metadata.file_size"
        )
        stats_df = files_df.selectExpr(
            "sum(file_size)", "max(file_size)", "any_value(location)"
        )
        self.n_bytes, max_size, location = stats_df.first()
        bytes_per_core = (self.n_bytes or 0) // spark.sparkContext.defaultParallelism
        self.split_bytes = split_bytes or min(
            max(bytes_per_core, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES
        )
        self.exist = (
            location is not None
            and max_size > self.split_bytes
            and _is_reachable(location)
        )
        self._files = files_df.filter(self._is_large(""))

    def _is_large(self, prefix: str) -> Column:
        is_uncompressed = ~col(f"{prefix}file_path").rlike(_COMPRESSED)
        return (
            lit(self.exist)
            & is_uncompressed
            & (col(f"{prefix}file_size") > self.split_bytes)
        )

    def is_other(self) -> Column:
        """Return a predicate that restricts a Spark file scan to the files not split here."""
        return ~self._is_large("_metadata.")

    def pieces(self, syntax: RecordSyntax) -> DataFrame:
        """Split each file at record boundaries into ``file_path, start, is_last, text`` rows.

        Separators between pieces are dropped. ``start`` orders a file's pieces and is 0 for the
        first. ``text`` is null if no separator is found within ``MAX_PIECE_BYTES``.
        """

        def read_pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            with closing(RangeReader()) as reader:
                for split in batch.to_pylist():
                    yield from _read_split(
                        _FileScanner(reader, split["location"], syntax), split
                    )

        schema = "file_path string, start bigint, is_last boolean, text binary"
        pieces = map_batches(
            self._dealt(self._with_states(syntax)), read_pieces, schema
        )
        return pieces.withColumn("text", col("text").cast("string"))

    def _dealt(self, splits: DataFrame) -> DataFrame:
        n_cores = splits.sparkSession.sparkContext.defaultParallelism
        return splits.repartition(max(n_cores, self.n_bytes // TASK_BYTES))

    def _with_states(self, syntax: RecordSyntax) -> DataFrame:
        summary_type = pa.struct(
            dict.fromkeys(["flips", "from_outside", "from_inside"], pa.int64())
        )

        def summarize(
            locations: pa.Array, starts: pa.Array, stops: pa.Array
        ) -> pa.Array:
            splits = zip(*(column.to_pylist() for column in (locations, starts, stops)))
            with closing(RangeReader()) as reader:
                summaries = [
                    _FileScanner(reader, file, syntax).summarize(*bounds)
                    for file, *bounds in splits
                ]
            return pa.array(summaries, summary_type)

        splits = self._files.selectExpr(
            "*", f"explode(sequence(0L, file_size - 1, {self.split_bytes})) AS start"
        ).selectExpr("*", f"least(start + {self.split_bytes}, file_size) AS stop")
        summarize_udf = batch_udf(
            summarize, "flips bigint, from_outside bigint, from_inside bigint"
        )
        running_window = "OVER (PARTITION BY location ORDER BY start)"
        return (
            with_struct_fields(
                self._dealt(splits), summarize_udf("location", "start", "stop")
            )
            .selectExpr(
                "*", f"(sum(flips) {running_window} - flips) % 2 = 1 AS is_quoted"
            )
            .selectExpr("*", "IF(is_quoted, from_inside, from_outside) AS change")
            .selectExpr("*", f"sum(change) {running_window} - change AS depth")
        )


def _is_reachable(location: str) -> bool:
    try:
        locate(location)
    except (OSError, pa.ArrowException):
        return False
    return True


def _read_split(scanner: _FileScanner, split: dict) -> Iterator[pa.RecordBatch]:
    start = split["start"]
    stop = split["stop"]
    size = split["file_size"]
    start_state = split["is_quoted"], split["depth"]
    start_sep = scanner.next_separator(start, stop, *start_state) if start else -1
    if start_sep is not None:
        stop_state = (
            split["is_quoted"] != bool(split["flips"]),
            split["depth"] + split["change"],
        )
        end_sep = scanner.next_separator(
            stop, min(size, start_sep + MAX_PIECE_BYTES), *stop_state
        )
        end = size if end_sep is None else end_sep
        text = (
            scanner.read(start_sep + 1, end)
            if end - start_sep <= MAX_PIECE_BYTES
            else None
        )
        metadata = {
            "file_path": [split["file_path"]],
            "start": [start],
            "is_last": [end_sep is None],
        }
        yield pa.record_batch(metadata | {"text": pa.array([text], pa.binary())})
