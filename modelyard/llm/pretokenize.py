r"""Vectorized pre-tokenization for byte-level BPE, without a regex engine.

Text is split into pieces that BPE encodes independently. These are the matches of the usual regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point has a character class, and each class defines a transition function of a small
finite automaton. Function composition is associative, so a parallel prefix scan computes the state
after every code point of a batch in a few array passes. Whether a piece starts at a code point is
then determined by its state and those of its two neighbours.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelyard.llm.text_arrays import to_binaries, flatten_binaries

# STMD are the letters that complete 's, 't, 'm and 'd; RV, E and L occur in 're, 've and 'll.
Kind = IntEnum(
    "Kind", "OTHER BLANK SPACE NUMBER LETTER APOSTROPHE STMD RV E L", start=0
)

# QUOTE is an apostrophe that starts a piece. SHORT_FORM and LONG_FORM complete a contraction of
# two and three characters. EDGE is the sentinel state before and after each text.
State = IntEnum(
    "State",
    "EDGE BLANK SPACE NUMBER SYMBOL WORD QUOTE QUOTE_RV QUOTE_L SHORT_FORM LONG_FORM",
    start=0,
)

_KIND_BY_PROPERTY = {
    pc.utf8_is_alpha: Kind.LETTER,
    pc.utf8_is_numeric: Kind.NUMBER,
    pc.utf8_is_space: Kind.SPACE,
}
_KIND_BY_CHARACTER = {
    " ": Kind.BLANK,
    "\x1c\x1d\x1e\x1f": Kind.OTHER,
    "'": Kind.APOSTROPHE,
    "stmd": Kind.STMD,
    "rv": Kind.RV,
    "e": Kind.E,
    "l": Kind.L,
}
_CONTRACTIONS = {
    (State.QUOTE, Kind.STMD): State.SHORT_FORM,
    (State.QUOTE, Kind.RV): State.QUOTE_RV,
    (State.QUOTE, Kind.L): State.QUOTE_L,
    (State.QUOTE_RV, Kind.E): State.LONG_FORM,
    (State.QUOTE_L, Kind.L): State.LONG_FORM,
}
_WHITESPACE_STATES = (State.BLANK, State.SPACE)


def _next_state(state: State, kind: Kind) -> State:
    if kind in (Kind.BLANK, Kind.SPACE, Kind.NUMBER):
        return State[kind.name]
    if kind == Kind.APOSTROPHE and state not in (
        State.BLANK,
        State.SYMBOL,
        State.QUOTE,
    ):
        return State.QUOTE
    if kind in (Kind.APOSTROPHE, Kind.OTHER):
        return State.SYMBOL
    return _CONTRACTIONS.get((state, kind), State.WORD)


def _is_piece_start(prev_state: State, state: State, next_state: State) -> bool:
    if state in _WHITESPACE_STATES:
        return prev_state not in _WHITESPACE_STATES or next_state not in (
            *_WHITESPACE_STATES,
            State.EDGE,
        )
    if prev_state == State.BLANK or state in (State.SHORT_FORM, State.LONG_FORM):
        return False
    if state in (State.QUOTE_RV, State.QUOTE_L):
        return next_state != State.LONG_FORM
    same_piece_predecessors = {
        State.NUMBER: (State.NUMBER,),
        State.SYMBOL: (State.SYMBOL, State.QUOTE),
        State.WORD: (State.WORD, State.QUOTE_RV, State.QUOTE_L),
    }
    return prev_state not in same_piece_predecessors.get(state, ())


class _TransitionTables(NamedTuple):
    """Automaton lookup tables. Constant transitions come first, with their state as their id."""

    function_of: np.ndarray
    composed: np.ndarray
    starts_piece: np.ndarray


def _is_char_start(utf8: np.ndarray) -> np.ndarray:
    return (utf8 & 0xC0) != 0x80


def _classify_code_points() -> np.ndarray:
    """Classify every code point using Arrow, since Python's Unicode tables lag the tokenizers'."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    utf8 = np.frombuffer(str(code_points, "utf-32-le", "replace").encode(), np.uint8)
    offsets = np.flatnonzero(np.append(_is_char_start(utf8), True))
    alphabet = to_binaries(utf8, offsets).cast(pa.string())
    kinds = np.zeros(len(code_points), np.uint8)
    for has_property, kind in _KIND_BY_PROPERTY.items():
        kinds[np.asarray(has_property(alphabet))] = kind
    for characters, kind in _KIND_BY_CHARACTER.items():
        kinds[[ord(character) for character in characters]] = kind
    return kinds


@cache
def _build_transition_tables() -> _TransitionTables:
    steps = [tuple(_next_state(state, kind) for state in State) for kind in Kind]
    transitions = list(
        dict.fromkeys([(state,) * len(State) for state in State] + steps)
    )
    for transition in transitions:
        successors = dict.fromkeys(
            tuple(step[state] for state in transition) for step in steps
        )
        transitions.extend(
            [successor for successor in successors if successor not in transitions]
        )
    transition_ids = {transition: i for i, transition in enumerate(transitions)}
    composed = [
        [transition_ids[tuple(g[state] for state in f)] for g in transitions]
        for f in transitions
    ]
    return _TransitionTables(
        np.array([transition_ids[step] for step in steps], np.uint8)[
            _classify_code_points()
        ],
        np.array(composed, np.uint8),
        np.array([_is_piece_start(*states) for states in product(State, repeat=3)]),
    )


def _scan(transitions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """Compose transitions with an in-place prefix scan, skipping those that are now constant."""
    pending = np.flatnonzero(transitions >= len(State))
    stride = 1
    while len(pending):
        transitions[pending] = composed[
            transitions[pending - stride], transitions[pending]
        ]
        pending = pending[transitions[pending] >= len(State)]
        stride = 2 * stride
    return transitions


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split valid UTF-8 texts, returning pieces as byte slices and each text's offset into them."""
    tables = _build_transition_tables()
    utf8, text_offsets = flatten_binaries(texts)
    code_points = np.frombuffer(str(utf8, "utf-8").encode("utf-32-le"), "<u4")
    is_lead_byte = _is_char_start(utf8)
    boundaries = np.unique(
        text_offsets - np.searchsorted(np.flatnonzero(~is_lead_byte), text_offsets)
    )
    first_indices = boundaries[:-1]
    last_indices = boundaries[1:] - 1

    transitions = tables.function_of.take(code_points)
    transitions[first_indices] = tables.composed[State.EDGE, transitions[first_indices]]
    states = _scan(transitions, tables.composed).astype(np.uint16)
    prev_states = np.roll(states, 1)
    next_states = np.roll(states, -1)
    prev_states[first_indices] = next_states[last_indices] = State.EDGE

    is_start = np.append(is_lead_byte, True)
    contexts = (prev_states * len(State) + states) * len(State) + next_states
    is_start[:-1][is_lead_byte] = tables.starts_piece.take(contexts)
    piece_offsets = np.flatnonzero(is_start)
    return to_binaries(utf8, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )
