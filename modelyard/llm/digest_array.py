"""A read-only, memory-mapped lookup table from byte strings to small integers.

The file layout is little-endian: the 64-bit entry count; the sorted 64-bit xxhash digests; the
64-bit key offsets, including the end offset; one value byte per entry; the concatenated keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.llm.text_arrays import flatten_binaries

NOT_FOUND = 0
"""Sentinel returned for missing keys. Stored values range from 1 to 255."""


def pack(digests: np.ndarray, keys: pa.Array, values: np.ndarray) -> bytes:
    """Serialize entries to the file layout. Keys must be unique, but digests may collide."""
    order = np.argsort(digests, kind="stable")
    key_bytes, offsets = flatten_binaries(keys.take(order))
    sections = (
        np.array([len(order)], "<u8"),
        digests[order].astype("<u8"),
        offsets.astype("<i8"),
        values[order].astype(np.uint8),
        key_bytes,
    )
    return b"".join(section.tobytes() for section in sections)


class DigestArray:
    """Memory-maps a packed file. It uses no heap, and workers on one host share its pages."""

    def __init__(self, path: str):
        mapped = np.memmap(path, np.uint8, "r")
        n_entries = int(mapped[:8].view("<u8")[0])
        digests, offsets, self._values, key_bytes = np.split(
            mapped[8:], np.cumsum([8 * n_entries, 8 * (n_entries + 1), n_entries])
        )
        self._digests = digests.view("<u8")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(key_bytes)]
        self._keys = pa.Array.from_buffers(pa.large_binary(), n_entries, buffers)

    def lookup(self, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
        """Return the value for each key, comparing full keys to resolve digest collisions."""
        values = np.full(len(digests), NOT_FOUND, np.uint8)
        pending = np.arange(len(digests))
        slots = np.searchsorted(self._digests, digests)
        while len(pending):
            stored_digests = self._digests.take(slots, mode="clip")
            digest_matches = (slots < len(self._digests)) & (
                stored_digests == digests[pending]
            )
            pending = pending[digest_matches]
            slots = slots[digest_matches]
            key_matches = np.asarray(
                pc.equal(self._keys.take(slots), keys.take(pending))
            )
            values[pending[key_matches]] = self._values[slots[key_matches]]
            pending = pending[~key_matches]
            slots = slots[~key_matches] + 1
        return values
