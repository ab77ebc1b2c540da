"""Utilities for computing and removing text spans, measured in bytes or words."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_set,
    lit,
    size,
    struct,
    when,
)

from modelyard.functions.arrow import batch_udf, to_lists, to_struct
from modelyard.llm import documents
from modelyard.llm.documents import KEY_COLUMNS
from modelyard.llm.text_arrays import hash_words, mix64, flatten_binaries

SPAN_COLUMNS = [*KEY_COLUMNS, "start", "stop"]
SPAN_SCHEMA = "doc long, variant int, start int, stop int"
SPAN_ARRAY_TYPE = "array<struct<start: int, stop: int>>"

_BYTE_HASHES = mix64(mix64(np.arange(1, 257, dtype=np.uint64)))
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class TextUnit:
    """Defines how text is tokenized into units, such as bytes or words.

    ``hashes`` returns a hash per unit in a text column, and the offset of each text's first unit.
    ``locate`` converts unit positions, including the end-of-text position, to byte offsets.
    """

    hashes: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    locate: Callable[[bytes, np.ndarray], np.ndarray]


def _hash_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = flatten_binaries(texts)
    return _BYTE_HASHES.take(content), offsets


def _locate_words(text: bytes, positions: np.ndarray) -> np.ndarray:
    is_word_start = _IS_WORD_BYTE.take(np.frombuffer(text, np.uint8))
    is_word_start[1:] &= ~is_word_start[:-1]
    return np.append(np.flatnonzero(is_word_start), len(text))[positions]


BYTES = TextUnit(_hash_bytes, bytes, bytes, lambda text, positions: positions)
WORDS = TextUnit(hash_words, bytes.split, b" ".join, _locate_words)


def covered_spans(
    window_starts: np.ndarray, window: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted windows into maximal spans, over concatenated texts delimited by ``offsets``.

    Returns each span's text index, and its start and stop relative to that text.
    """
    rows = np.searchsorted(offsets, window_starts, "right") - 1
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (np.diff(window_starts) > window) | (np.diff(rows) > 0)
    first_idx = np.flatnonzero(is_boundary[:-1])
    last_idx = np.flatnonzero(is_boundary[1:])
    text_offsets = offsets[rows[first_idx]]
    return (
        rows[first_idx],
        window_starts[first_idx] - text_offsets,
        window_starts[last_idx] + window - text_offsets,
    )


def to_document_spans(
    segments: pa.Table, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Table:
    """Convert spans relative to the given ``rows`` of ``segments`` to document-relative spans."""
    matched = segments.select(SPAN_COLUMNS).take(rows)
    base_offsets = np.asarray(matched["start"])
    return pa.table(
        [
            *matched.select(KEY_COLUMNS).columns,
            base_offsets + starts,
            base_offsets + stops,
        ],
        matched.schema,
    )


def join_spans(docs: DataFrame, spans: DataFrame) -> tuple[DataFrame, str]:
    """Add an array column of each document's spans. Returns the DataFrame and the column name."""
    spans_by_doc = spans.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    joined, spans_col = documents.join_document_results(docs, spans_by_doc)
    return joined.withColumn(spans_col, joined[spans_col]["spans"]), spans_col


def _merge_spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans into sorted, disjoint ``(start, stop)`` rows."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_boundary = np.concatenate([[True], starts[1:] > stops[:-1], [True]])
    return np.stack([starts[is_boundary[:-1]], stops[is_boundary[1:]]], axis=1)


def remove_spans(spans: Column, unit: TextUnit) -> Column:
    """Remove spans from ``text``, returning a struct of ``kept`` bytes, merged ``spans`` and ``n_removed``.

    Only texts with at least one span are sent from the JVM to the Python worker.
    """

    def remove_batch_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        kept_texts = [None] * len(texts)
        span_counts = np.zeros(len(texts), np.int64)
        merged = []
        for row in np.flatnonzero(texts.is_valid()):
            text, bounds = texts[row].as_py(), _merge_spans(
                *map(np.asarray, span_lists[row].values.flatten())
            )
            byte_offsets = [0, *unit.locate(text, bounds.ravel()).tolist(), len(text)]
            kept_texts[row] = b"".join(
                text[a:b]
                for a, b in zip(byte_offsets[::2], byte_offsets[1::2], strict=True)
            )
            span_counts[row] = len(bounds)
            merged.append(bounds)
        starts, stops = np.concatenate([np.empty((0, 2), np.int32), *merged]).T
        merged_lists = to_lists(span_counts, to_struct(start=starts, stop=stops))
        return to_struct(kept=pa.array(kept_texts, pa.binary()), spans=merged_lists)

    content = documents.text().cast("binary")
    remove_spans_udf = batch_udf(
        remove_batch_spans, f"kept binary, spans {SPAN_ARRAY_TYPE}"
    )
    result = remove_spans_udf(when(size(spans) > 0, content), spans)
    n_removed = aggregate(
        result["spans"], lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return struct(
        coalesce(result["kept"], content).alias("kept"),
        result["spans"].alias("spans"),
        n_removed.cast("long").alias("n_removed"),
    )
