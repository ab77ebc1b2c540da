"""Re-Pair compression and binary serialization for one shard of token ids.

The grammar is built by repeatedly replacing frequent symbol pairs with new symbols (Larsson and
Moffat, "Off-line dictionary-based compression", 2000). Symbols below ``n_terminals`` are token ids,
and symbol ``n_terminals + i`` expands to the two symbols of rule ``i``.

The format is little-endian: the magic bytes ``RPG1``; three 32-bit counts (terminals, rules and
symbols); the 32-bit expansion length of each rule; the two symbols of each rule; the sequence.
Symbols are stored in 16 bits if they all fit, and in 32 bits otherwise.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from modelyard.llm.piece_cache import TOKEN_ID
from modelyard.llm.text_arrays import lengths_to_offsets, is_run_start

MIN_PAIR_COUNT = 5
"""A rule is the size of four 16-bit symbols, so replacing a rarer pair would save no space."""

_MAGIC = b"RPG1"
_HEADER = struct.Struct("<4sIII")


@dataclass(frozen=True)
class Grammar:
    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, expanding only symbols that overlap it."""
        symbol_lengths = np.concatenate(
            [np.ones(self.n_terminals, np.int32), self.lengths]
        )
        offsets = lengths_to_offsets(symbol_lengths.take(self.sequence))
        start, stop, _ = slice(start, stop).indices(offsets[-1])
        if start >= stop:
            return np.empty(0, TOKEN_ID)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        ids = np.empty(offsets[last] - offsets[first], TOKEN_ID)
        while len(symbols):
            ids[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.n_terminals)
            left, right = self.rules.take(
                symbols[nonterminal_indices] - np.intp(self.n_terminals), axis=0
            ).T
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [
                    positions[nonterminal_indices],
                    positions[nonterminal_indices] + symbol_lengths.take(left),
                ]
            )
        return ids[start - offsets[first] : stop - offsets[first]]

    def to_bytes(self) -> bytes:
        dtype = _symbol_dtype(self.n_terminals + len(self.rules))
        header = _HEADER.pack(
            _MAGIC, self.n_terminals, len(self.rules), len(self.sequence)
        )
        parts = (
            self.lengths.astype("<i4"),
            self.rules.astype(dtype),
            self.sequence.astype(dtype),
        )
        return b"".join([header, *(part.tobytes() for part in parts)])

    @classmethod
    def from_bytes(cls, content: bytes) -> Grammar:
        magic, n_terminals, n_rules, n_symbols = _HEADER.unpack_from(content)
        if magic != _MAGIC:
            raise ValueError("not a shard of token ids")
        lengths = np.frombuffer(content, "<i4", n_rules, _HEADER.size)
        dtype = _symbol_dtype(n_terminals + n_rules)
        offset = _HEADER.size + lengths.nbytes
        symbols = np.frombuffer(content, dtype, 2 * n_rules + n_symbols, offset)
        rules, sequence = np.split(symbols, [2 * n_rules])
        return cls(n_terminals, rules.reshape(-1, 2), lengths, sequence)


def _symbol_dtype(n_symbols: int) -> str:
    return "<u2" if n_symbols <= 1 << 16 else "<u4"


def compress(ids: np.ndarray, min_count: int = MIN_PAIR_COUNT) -> Grammar:
    """Replace pairs with rules until no pair occurs at least ``min_count`` times.

    Each pass replaces all frequent pairs at once, preferring the more frequent of two that overlap.
    Merging either symbol of a rare pair cannot make it frequent, so its position is not rescanned.
    """
    n_terminals = int(ids.max(initial=0)) + 1
    sequence = ids.astype(np.int64)
    symbol_lengths = np.ones(n_terminals, np.int32)
    next_position = np.arange(1, len(ids) + 1)
    keep_mask = np.ones(len(ids), bool)
    positions = np.arange(len(ids) - 1)
    rules = [np.empty((0, 2), np.int64)]
    while len(positions):
        codes = sequence.take(positions) * len(symbol_lengths) + sequence.take(
            next_position.take(positions)
        )
        pairs, ranks = _rank_codes(codes, min_count)
        frequent_indices = np.flatnonzero(ranks > 0)
        positions = positions.take(frequent_indices)
        ranks = ranks.take(frequent_indices)
        overlaps_next = np.append(
            next_position.take(positions[:-1]) == positions[1:], False
        )[: len(positions)]
        selected_indices = np.flatnonzero(
            _outranks_overlapping_pairs(ranks, overlaps_next)
        )
        merge_positions = positions.take(selected_indices)
        pair_indices = ranks.take(selected_indices) - 1

        is_used = np.bincount(pair_indices, minlength=len(pairs)) > 0
        sequence[merge_positions] = len(symbol_lengths) + lengths_to_offsets(
            is_used
        ).take(pair_indices)
        rules.append(np.stack(np.divmod(pairs[is_used], len(symbol_lengths)), axis=1))
        symbol_lengths = np.append(
            symbol_lengths, symbol_lengths[rules[-1]].sum(axis=1, dtype=np.int32)
        )

        removed_positions = next_position.take(merge_positions)
        keep_mask[removed_positions], next_position[merge_positions] = (
            False,
            next_position.take(removed_positions),
        )
        is_candidate = keep_mask.take(positions)
        is_candidate[selected_indices] = overlaps_next.take(selected_indices)
        positions = positions.compress(is_candidate)
    return Grammar(
        n_terminals,
        np.concatenate(rules),
        symbol_lengths[n_terminals:],
        sequence[keep_mask],
    )


def _rank_codes(codes: np.ndarray, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent codes by ascending count, and each input's 1-based rank (0 if rare)."""
    index_bits = len(codes).bit_length()
    if int(codes.max()).bit_length() + index_bits < 64:
        # Packing the index into the low bits and sorting is several times faster than an argsort.
        packed = np.sort(codes << index_bits | np.arange(len(codes)))
        codes = packed >> index_bits
        order = packed & ((1 << index_bits) - 1)
    else:
        order = np.argsort(codes)
        codes = codes[order]
    run_starts = np.flatnonzero(is_run_start(codes))
    counts = np.diff(run_starts, append=len(codes))
    frequent_runs = np.flatnonzero(counts >= min_count)
    frequent_runs = frequent_runs[np.argsort(counts[frequent_runs], kind="stable")]
    run_ranks = np.zeros(len(run_starts), np.int32)
    ranks = np.empty(len(codes), np.int32)
    run_ranks[frequent_runs] = np.arange(1, len(frequent_runs) + 1)
    ranks[order] = np.repeat(run_ranks, counts)
    return codes[run_starts[frequent_runs]], ranks


def _outranks_overlapping_pairs(
    ranks: np.ndarray, overlaps_next: np.ndarray
) -> np.ndarray:
    """Flag pairs that outrank their overlapping neighbors, or every other pair in a run of ties."""
    priority = 2 * ranks
    priority[::2] += 1
    is_disjoint = ~overlaps_next[:-1]
    next_is_higher = priority[1:] > priority[:-1]
    is_selected = np.ones(len(ranks), bool)
    is_selected[1:] &= is_disjoint | next_is_higher
    is_selected[:-1] &= is_disjoint | ~next_is_higher
    return is_selected
