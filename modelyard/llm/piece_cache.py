"""A token id cache that avoids re-encoding repeated pieces of pre-tokenized text."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.functions.arrow import list_lengths
from modelyard.llm.pretokenize import split_pieces
from modelyard.llm.text_arrays import (
    hash_values,
    lengths_to_offsets,
    to_binaries,
    flatten_binaries,
)

TOKEN_ID = np.dtype("<u4")
"""Token ids are *packed* as little-endian unsigned 32-bit integers in one binary value."""

MAX_CACHE_BYTES = 24 << 20

TEXT_BYTES_PER_CALL = 2 << 20
"""Target batch size in bytes of text, to amortize the cache copy made on each call."""

_SLOTS = 1 << 22


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


class PieceCache:
    """Encodes texts, calling ``encode_piece`` only for pieces that miss the cache.

    Entries are stored in two Arrow arrays, and a hash table maps each piece to its entry index.
    Hits are verified against the stored piece, so a hash collision only causes a miss. The cache
    is cleared when full.
    """

    def __init__(self, encode_piece: Callable[[bytes], list[int]]):
        self._encode_piece = encode_piece
        self._clear()

    def _clear(self) -> None:
        self._pieces = self._packed = pa.array([b""])
        self._entry_at = np.zeros(_SLOTS, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        pieces, first_piece_indices = split_pieces(texts)
        dict_array = pieces.dictionary_encode()
        ids, offsets = flatten_binaries(
            self._look_up(dict_array.dictionary).take(dict_array.indices), TOKEN_ID
        )
        return to_binaries(ids, offsets[first_piece_indices])

    def _look_up(self, unique_pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._packed.nbytes > MAX_CACHE_BYTES:
            self._clear()
        slots = hash_values(unique_pieces).view(np.int64) & (_SLOTS - 1)
        entries = self._entry_at.take(slots)
        misses = np.flatnonzero(pc.not_equal(self._pieces.take(entries), unique_pieces))

        new_pieces = unique_pieces.take(misses)
        ids = []
        offsets = [0]
        for piece in new_pieces.to_numpy(zero_copy_only=False):
            ids += self._encode_piece(piece)
            offsets.append(len(ids))
        self._entry_at[slots[misses]] = entries[misses] = len(self._pieces) + np.arange(
            len(new_pieces)
        )
        packed = to_binaries(np.array(ids, TOKEN_ID), np.array(offsets))
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._packed = pa.concat_arrays([self._packed, packed])
        return self._packed.take(entries)


def pack_ids(lists: pa.Array) -> pa.Array:
    """Pack lists of token ids. A null list becomes empty, and a null id becomes the uint32 max."""
    ids = np.asarray(lists.flatten().fill_null(-1)).astype(TOKEN_ID)
    return to_binaries(ids, lengths_to_offsets(list_lengths(lists)))


def unpack_ids(packed: pa.Array) -> pa.Array:
    """Unpack token ids into lists of integers."""
    ids, offsets = flatten_binaries(packed, TOKEN_ID)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.astype(np.int32))
