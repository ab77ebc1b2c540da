"""Word-level suffix automaton for a shard of passages (Blumer et al., 1985)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.functions.arrow import positions_within_groups
from modelyard.llm.text_arrays import lengths_to_offsets

_WINDOWS_PER_LANE = 64


def _build_suffix_automaton(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Return each state's transitions, suffix link and max length, and each prefix's state."""
    transitions = [{}]
    links = [-1]
    depths = [0]
    prefix_states = []
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        links.append(0)
        depths.append(depths[state] + 1)
        prefix_states.append(last)
        while (
            state >= 0
            and (target := transitions[state].setdefault(symbol, last)) == last
        ):
            state = links[state]
        if state < 0:
            continue
        if depths[target] == depths[state] + 1:
            links[last] = target
            continue
        transitions.append(transitions[target].copy())
        links.append(links[target])
        depths.append(depths[state] + 1)
        links[target] = links[last] = clone = last + 1
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = links[state]
    return transitions, links, depths, prefix_states


@dataclass(frozen=True)
class RepeatAutomaton:
    """Accepts exactly the word sequences that occur at least twice in its passages.

    This is a suffix automaton stored in flat arrays, with states that have a single end position
    pruned. ``edges`` holds ``state * len(vocabulary) + symbol`` in ascending order.
    """

    vocabulary: pa.Array
    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    depths: np.ndarray

    @classmethod
    def build(
        cls, words: pa.Array, offsets: np.ndarray, is_duplicate: np.ndarray
    ) -> RepeatAutomaton:
        """Build from passages concatenated at ``offsets``. ``is_duplicate`` ones count twice."""
        encoded = words.dictionary_encode()
        separators = -1 - np.arange(len(is_duplicate))
        symbols = np.insert(np.asarray(encoded.indices), offsets[1:], separators)
        transitions, links, depths, prefix_states = _build_suffix_automaton(
            symbols.tolist()
        )

        # A suffix link's target has all the end positions of its source, plus at least one more.
        links = np.maximum(links, 0)
        is_repeated = np.zeros(len(transitions), bool)
        in_duplicate = np.repeat(is_duplicate, np.diff(offsets) + 1) & (symbols >= 0)
        is_repeated[links] = is_repeated[
            np.array(prefix_states, np.intp)[in_duplicate]
        ] = True
        new_state_ids = lengths_to_offsets(is_repeated).astype(np.int32)

        transitions = [
            transitions[state] for state in np.flatnonzero(is_repeated).tolist()
        ]
        sources = np.repeat(np.arange(len(transitions)), list(map(len, transitions)))
        labels = np.fromiter(chain.from_iterable(transitions), np.int64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int64
        )
        edge_mask = is_repeated[targets]
        edges = (sources * len(encoded.dictionary) + labels)[edge_mask]
        targets = targets[edge_mask]
        order = np.argsort(edges)
        return cls(
            encoded.dictionary,
            np.append(edges[order], np.iinfo(np.int64).max),
            new_state_ids[np.append(targets[order], 0)],
            new_state_ids[links[is_repeated]],
            np.array(depths, np.int32)[is_repeated],
        )

    def long_matches(
        self, words: pa.Array, offsets: np.ndarray, min_length: int
    ) -> np.ndarray:
        """Flag each word of the concatenated texts that ends a match of at least ``min_length``.

        The *matching statistic* of a word is the length of the longest accepted sequence that ends
        with it. It grows by one per transition, and falls back along suffix links on a mismatch.
        The texts are split into short lanes that advance in lockstep, so each step is vectorized.
        """
        symbols = np.asarray(pc.index_in(words, self.vocabulary).fill_null(-1))
        positions, lane_ends = _split_into_lanes(symbols >= 0, offsets, min_length)
        states = np.zeros_like(positions)
        match_lengths = np.zeros_like(positions)
        is_match_end = np.zeros(len(symbols), bool)
        while len(positions):
            edge_keys = states * np.int64(len(self.vocabulary)) + symbols[positions]
            edge_idx = np.searchsorted(self.edges, edge_keys)
            has_edge = self.edges[edge_idx] == edge_keys
            at_root = states == 0
            fallback_states = self.links[states]
            states = np.where(has_edge, self.targets[edge_idx], fallback_states)
            match_lengths = np.where(
                has_edge, match_lengths + 1, self.depths[fallback_states]
            )
            is_match_end[positions[has_edge & (match_lengths >= min_length)]] = True
            positions += has_edge | at_root
            active = np.flatnonzero(
                lane_ends - positions >= np.maximum(min_length - match_lengths, 1)
            )
            positions = positions[active]
            lane_ends = lane_ends[active]
            states = states[active]
            match_lengths = match_lengths[active]
        return is_match_end


def _split_into_lanes(
    in_vocab: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return short overlapping ranges covering every window of in-vocabulary words in each text."""
    oov_positions = np.flatnonzero(~in_vocab)
    bounds = np.sort(np.concatenate([offsets, oov_positions, oov_positions + 1]))
    starts_in_vocab = np.append(in_vocab, False)[bounds[:-1]]
    n_windows = np.maximum(np.diff(bounds) - window_size + 1, 0) * starts_in_vocab
    n_lanes = -(-n_windows // _WINDOWS_PER_LANE)
    starts = (
        np.repeat(bounds[:-1], n_lanes)
        + positions_within_groups(n_lanes) * _WINDOWS_PER_LANE
    )
    return starts, np.minimum(
        starts + _WINDOWS_PER_LANE + window_size - 1, np.repeat(bounds[1:], n_lanes)
    )
