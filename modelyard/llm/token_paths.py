"""Align two tokenizations of the same bytes, for a batch of texts within one task.

The token boundaries of both tokenizers split a text into spans. Each span falls within one A token
and one B token, and is called a *link*. The ``path`` has one byte per link, flagging which of the
two tokens end there. A *group* ends where both do. The ids and path fully describe the alignment.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.llm.encoders import Encoder
from modelyard.llm.piece_cache import TOKEN_ID
from modelyard.llm.text_arrays import lengths_to_offsets, to_binaries, flatten_binaries

A_ENDS, B_ENDS = 1, 2
BOTH_END = A_ENDS | B_ENDS

ID_BITS = 32
"""A token pair is packed into one integer as ``id_a << ID_BITS | id_b``."""

# Separator after an id in a serialized alignment: within a side, after A, after B, and at the end.
_SEPARATORS = (",", "|", ";", "")


def _spell(encoder: Encoder, packed: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each text's decoded bytes and each token's end offset in the concatenated bytes."""
    ids, token_offsets = flatten_binaries(packed, TOKEN_ID)
    content, byte_offsets = flatten_binaries(encoder.token_bytes.take(ids))
    return to_binaries(content, byte_offsets[token_offsets]), byte_offsets[1:]


def compute_alignment_paths(
    texts: pa.Array, encoder_a: Encoder, encoder_b: Encoder
) -> dict[str, pa.Array | np.ndarray]:
    """Tokenize each space-prefixed text with both encoders and return the ids, path and counts.

    A text that does not round-trip exactly through both encoders gets no tokens.
    """
    prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
    encodings = [
        encoder.encode(texts if encoder.adds_space else prefixed)
        for encoder in (encoder_a, encoder_b)
    ]
    (bytes_a, ends_a), (bytes_b, ends_b) = map(
        _spell, (encoder_a, encoder_b), encodings
    )
    is_lossless = pc.and_(
        pc.equal(bytes_a, prefixed.cast(pa.binary())), pc.equal(bytes_a, bytes_b)
    )
    if is_lossless.false_count:
        encodings = [pc.if_else(is_lossless, packed, b"") for packed in encodings]
        (bytes_a, ends_a), (_, ends_b) = map(_spell, (encoder_a, encoder_b), encodings)

    text_offsets = flatten_binaries(bytes_a)[1]
    end_flags = np.zeros(text_offsets[-1] + 1, np.uint8)
    end_flags[ends_a] = A_ENDS
    end_flags[ends_b] |= B_ENDS
    link_ends = np.flatnonzero(end_flags)
    path = end_flags[link_ends]
    link_offsets = np.searchsorted(link_ends, text_offsets, "right")
    n_a, n_b = (np.diff(flatten_binaries(packed, TOKEN_ID)[1]) for packed in encodings)
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": n_a + n_b - np.diff(link_offsets),
        "n_links": np.diff(link_offsets),
        "ids_a": encodings[0],
        "ids_b": encodings[1],
        "path": to_binaries(path, link_offsets),
    }


class AlignmentPaths:
    """The ``ids_a``, ``ids_b`` and ``path`` columns of a batch, as flat arrays with offsets."""

    def __init__(self, rows: pa.RecordBatch):
        self.ids_a, self.first_a = flatten_binaries(rows["ids_a"], TOKEN_ID)
        self.ids_b, self.first_b = flatten_binaries(rows["ids_b"], TOKEN_ID)
        self.path, self.first_link = flatten_binaries(rows["path"])

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct packed token pairs and each link's index into them."""
        id_a = self.ids_a.take(lengths_to_offsets(self.path != B_ENDS)[:-1]).astype(
            np.int64
        )
        id_b = self.ids_b.take(lengths_to_offsets(self.path != A_ENDS)[:-1])
        encoded_pairs = pa.array(id_a << ID_BITS | id_b).dictionary_encode()
        return np.asarray(encoded_pairs.dictionary), np.asarray(encoded_pairs.indices)

    def totals(self, link_values: np.ndarray) -> np.ndarray:
        """Sum ``link_values`` over the links of each text."""
        return np.diff(lengths_to_offsets(link_values)[self.first_link])

    def groups(self) -> pa.Array:
        """Serialize each text's groups as decimal ids, in the form ``a1,a2|b1;a3|b2,b3``."""
        is_group_end = self.path == BOTH_END
        is_last_a = is_group_end[self.path != B_ENDS]
        is_last_b = is_group_end[self.path != A_ENDS]
        sizes = [
            np.diff(np.flatnonzero(is_last), prepend=-1)
            for is_last in (is_last_a, is_last_b)
        ]
        is_a = np.repeat(
            np.tile([True, False], len(sizes[0])), np.column_stack(sizes).ravel()
        )

        codes = np.empty(len(is_a), np.uint32)
        code_offsets = self.first_a + self.first_b
        codes[is_a] = self.ids_a * len(_SEPARATORS) + is_last_a
        codes[~is_a] = self.ids_b * len(_SEPARATORS) + is_last_b * np.uint8(2)
        codes[np.unique(code_offsets)[1:] - 1] += 1
        id_strings = _build_id_strings(int(codes.max(initial=0)).bit_length()).take(
            codes
        )
        content, byte_offsets = flatten_binaries(id_strings)
        return to_binaries(content, byte_offsets[code_offsets]).view(pa.string())


@lru_cache(maxsize=2)
def _build_id_strings(code_bits: int) -> pa.Array:
    """Build a lookup table of every decimal id combined with every separator."""
    codes = (divmod(code, len(_SEPARATORS)) for code in range(1 << code_bits))
    return pa.array(
        [f"{token_id}{_SEPARATORS[sep_index]}" for token_id, sep_index in codes]
    )
