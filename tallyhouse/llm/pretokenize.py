r"""Split texts into the pre-tokens that byte-level BPE merges independently, without a regular expression.

The pre-tokens are the matches of the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to a character class, and each class defines a transition function of a small automaton.
Function composition is associative, so a prefix scan computes the state at all code points at once
(Ladner and Fischer, "Parallel Prefix Computation", 1980). Boundaries are then derived from adjacent states.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import ragged

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_SURROGATES = slice(0xD800, 0xE000)

# Letters that can follow an apostrophe in a contraction get their own character classes.
_Class = IntEnum(
    "_Class", "SYMBOL NUMBER SPACE BLANK APOSTROPHE LETTER STMD RV E L", start=0
)
# QUOTE is an apostrophe that may start a contraction; QUOTE_RV and QUOTE_L have consumed one more letter.
# CLOSED follows a complete contraction and is also the initial state.
_State = IntEnum(
    "_State",
    "CLOSED LETTERS NUMBERS SYMBOLS SPACE BLANK QUOTE QUOTE_RV QUOTE_L",
    start=0,
)

_WHITESPACE_STATES = (_State.SPACE, _State.BLANK)
_PENDING_STATES = (_State.QUOTE_RV, _State.QUOTE_L)
_CONTRACTION_TRANSITIONS = {
    (_State.QUOTE, _Class.STMD): _State.CLOSED,
    (_State.QUOTE, _Class.RV): _State.QUOTE_RV,
    (_State.QUOTE, _Class.L): _State.QUOTE_L,
    (_State.QUOTE_RV, _Class.E): _State.CLOSED,
    (_State.QUOTE_L, _Class.L): _State.CLOSED,
}
_RUN_STATES = {
    _Class.SYMBOL: _State.SYMBOLS,
    _Class.NUMBER: _State.NUMBERS,
    _Class.SPACE: _State.SPACE,
    _Class.BLANK: _State.BLANK,
}


def split_texts(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts losslessly, returning per-text offsets and a flat binary array of all pre-tokens."""
    text_offsets, data = ragged.get_buffers(texts)
    is_lead_byte = (data & 0xC0) != 0x80
    boundary_mask = np.zeros(len(data) + 1, bool)
    boundary_mask[text_offsets] = True
    text_starts = np.flatnonzero(boundary_mask[:-1][is_lead_byte])
    boundary_mask[:-1][is_lead_byte] = _slice_start_mask(
        _scan_states(
            _build_char_class_table().take(ragged.decode_code_points(data)), text_starts
        ),
        text_starts,
    )
    boundaries = np.flatnonzero(boundary_mask)
    return np.searchsorted(boundaries, text_offsets), ragged.to_binary_array(
        boundaries, data
    )


def _scan_states(char_classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the state after each code point, resetting the automaton at each of ``text_starts``.

    Each iteration doubles the span that a composed transition function covers. A constant function does not
    depend on earlier input, so the scan stops as soon as all functions are constant.
    """
    function_table, class_to_function, composition_table = _build_transition_tables()
    prefixes = class_to_function.take(char_classes)
    prefixes[text_starts] = function_table[prefixes[text_starts], _State.CLOSED]
    stride = 1
    while prefixes.max(initial=0) >= len(_State):
        prefixes[stride:] = composition_table.take(
            prefixes[:-stride] * np.uint16(len(composition_table)) + prefixes[stride:]
        )
        stride *= 2
    return prefixes


def _slice_start_mask(states: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    prev_states = np.roll(states, 1)
    next_states = np.roll(states, -1)
    next_states[text_starts - 1] = _State.BLANK
    state_count = np.uint16(len(_State))
    is_start = _build_boundary_table().take(
        (prev_states * state_count + states) * state_count + next_states
    )
    is_start[text_starts] = True
    return is_start


def _next_state(state: _State, char_class: _Class) -> _State:
    if char_class == _Class.APOSTROPHE:
        return (
            _State.SYMBOLS
            if state in (_State.SPACE, _State.SYMBOLS, _State.QUOTE)
            else _State.QUOTE
        )
    return _CONTRACTION_TRANSITIONS.get(
        (state, char_class), _RUN_STATES.get(char_class, _State.LETTERS)
    )


def _is_boundary(prev_state: _State, state: _State, next_state: _State) -> bool:
    """Return whether a pre-token starts at a code point, given its state and the adjacent states."""
    if state in _WHITESPACE_STATES:
        return (
            prev_state not in _WHITESPACE_STATES or next_state not in _WHITESPACE_STATES
        )
    if prev_state == _State.SPACE or state == _State.CLOSED:
        return False
    if state in _PENDING_STATES:
        return next_state != _State.CLOSED
    if state == _State.LETTERS:
        return prev_state != _State.LETTERS and prev_state not in _PENDING_STATES
    return prev_state != state and (prev_state, state) != (_State.QUOTE, _State.SYMBOLS)


@cache
def _build_boundary_table() -> np.ndarray:
    return np.array([_is_boundary(*states) for states in product(_State, repeat=3)])


@cache
def _build_transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign an id to every transition function a text can produce; a constant function's id is its output state.

    Returns each function's output states, each character class's function id, and the composition table.
    """
    transitions = [
        tuple(_next_state(state, char_class) for state in _State)
        for char_class in _Class
    ]
    functions = list(
        dict.fromkeys([*((state,) * len(_State) for state in _State), *transitions])
    )

    def register_composition(first: tuple, second: tuple) -> int:
        composed = tuple(second[state] for state in first)
        if composed not in functions:
            functions.append(composed)
        return functions.index(composed)

    for function in functions:
        for transition in transitions:
            register_composition(function, transition)
    composition_table = [
        [register_composition(first, second) for second in functions]
        for first in functions
    ]
    return tuple(
        np.array(table, np.uint8)
        for table in (
            functions,
            [*map(functions.index, transitions)],
            composition_table,
        )
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = ragged.to_binary_array(
        np.flatnonzero(np.append((data & 0xC0) != 0x80, True)), data
    ).view(pa.large_utf8())
    char_classes = np.full(len(code_points), _Class.SYMBOL, np.uint8)
    char_classes[np.asarray(pc.utf8_is_numeric(characters))] = _Class.NUMBER
    char_classes[np.asarray(pc.utf8_is_alpha(characters))] = _Class.LETTER
    char_classes[_WHITE_SPACE] = _Class.BLANK
    char_classes[[ord(" "), ord("'")]] = _Class.SPACE, _Class.APOSTROPHE
    for char_class in (_Class.STMD, _Class.RV, _Class.E, _Class.L):
        char_classes[list(char_class.name.lower().encode())] = char_class
    return char_classes
