"""Helpers for processing Arrow text columns as flat NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from modelyard.functions.arrow import list_lengths

SLICE_BYTES = 1 << 20
"""Approximate size of each processed slice of text, which bounds the size of intermediate arrays."""

_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.binary_length(texts).fill_null(0), np.int64)


def slice_by_weight(weights: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total weight, excluding the last row, is at most ``limit``."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def in_slices(
    function: Callable[..., pa.Array], limit: int = SLICE_BYTES
) -> Callable[..., pa.Array]:
    """Wrap ``function`` to process its columns in slices of about ``limit`` bytes of the first column."""

    @wraps(function)
    def wrapper(*columns: pa.Array) -> pa.Array:
        slices = list(slice_by_weight(byte_lengths(columns[0]), limit)) or [slice(0, 0)]
        return pa.concat_arrays(
            [function(*(c[row_slice] for c in columns)) for row_slice in slices]
        )

    return wrapper


def flatten_binaries(
    values: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, ...]:
    """Return a flat zero-copy view of non-null string or binary values, and the offset of each."""
    offsets = lengths_to_offsets(byte_lengths(values))
    if not offsets[-1]:
        return np.empty(0, dtype), offsets
    is_large = values.type in (pa.large_string(), pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    data_start = np.frombuffer(
        offsets_buffer, np.int64 if is_large else np.int32, values.offset + 1
    )[-1]
    flat = np.frombuffer(data_buffer, np.uint8, offsets[-1], data_start).view(dtype)
    return flat, offsets // flat.itemsize


def to_binaries(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``flat`` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(flat)]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace into a flat binary array of words and each text's word offset."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
    words = tokens.flatten().cast(pa.binary())
    is_word = byte_lengths(words) > 0
    return (
        words.filter(is_word),
        lengths_to_offsets(is_word)[lengths_to_offsets(list_lengths(tokens))],
    )


def hash_values(binaries: pa.Array) -> np.ndarray:
    hashes = map(xxhash.xxh3_64_intdigest, binaries.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(binaries))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``split_words``, but return a 64-bit hash in place of each word."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return hash_values(encoded.dictionary).take(np.asarray(encoded.indices)), offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that spreads the input bits across the output."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_MULTIPLIER)
    values ^= values >> np.uint64(29)
    return values


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a rolling hash of every ``ngram_size`` consecutive hashes in about log2(ngram_size) passes."""
    if len(hashes) < ngram_size:
        return hashes[:0]
    ngrams, length = hashes, 1
    for bit in f"{ngram_size:b}"[1:]:
        doubled = ngrams[:-length] * np.uint64(pow(_MULTIPLIER, length, 1 << 64))
        doubled += ngrams[length:]
        ngrams, length = doubled, 2 * length
        if bit == "1":
            ngrams = ngrams[:-1] * np.uint64(_MULTIPLIER) + hashes[length:]
            length = length + 1
    return mix64(ngrams)
