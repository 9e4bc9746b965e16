r"""Pre-tokenize text for byte-level BPE using vectorized array operations instead of a regex.

The resulting pieces (pre-tokens), which BPE encodes independently, are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's limited lookahead. Each class maps to a
transition function of a small finite automaton. Function composition is associative, so a parallel prefix scan
computes the state at every position. The state and class together determine whether a piece starts there.
"""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The last whitespace character before non-whitespace and an apostrophe starting a contraction get their own classes.
LETTER, NUMBER, SIGN, APOSTROPHE_1, APOSTROPHE_2, BLANK, LAST_SPACE, LAST_BLANK = (
    _CLASSES
) = range(8)
DONE, AFTER_SPACE, IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_BLANKS, ONE_MORE, TWO_MORE = (
    _STATES
) = range(8)

# Code points with the Unicode White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# English contraction suffixes, without the apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_RUN_STATES = {
    LETTER: IN_LETTERS,
    NUMBER: IN_NUMBERS,
    SIGN: IN_SIGNS,
    APOSTROPHE_1: IN_SIGNS,
    APOSTROPHE_2: IN_SIGNS,
}


class _Transitions(NamedTuple):
    """Lookup tables for all transition functions a text can produce. Function `s < 8` always returns state `s`."""

    of_class: np.ndarray
    composed: np.ndarray  # [f, g] is the id of the function that applies f, then g.
    starts_piece: np.ndarray  # Indexed by [state, character class].


def piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each piece in concatenated UTF-8 texts, followed by the end offset."""
    if not len(data):
        return np.zeros(1, np.int64)
    byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True

    classes = _classify(code_points, is_text_start)
    prev_states = _states_before(classes, is_text_start[:-1])
    return np.append(
        byte_offsets[_look_up(_transitions().starts_piece, prev_states, classes)],
        len(data),
    )


def _classify(code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    classes = _class_table()[code_points]
    is_whitespace = classes == BLANK
    whitespace_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    classes[whitespace_ends] = np.where(
        code_points[whitespace_ends] == ord(" "), LAST_SPACE, LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = APOSTROPHE_1 if len(suffix) == 1 else APOSTROPHE_2
    return classes


def _states_before(classes: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Compute the state before each code point with a prefix scan that stops once all composed functions are constant."""
    class_transitions, composition_table, _ = _transitions()
    prefixes = class_transitions[classes]
    prefixes[is_text_start] = composition_table[DONE, prefixes[is_text_start]]
    stride = 1
    while prefixes.max() >= len(_STATES):
        prefixes[stride:] = _look_up(
            composition_table, prefixes[:-stride], prefixes[stride:]
        )
        stride *= 2
    prev_states = np.roll(prefixes, 1)
    prev_states[is_text_start] = DONE
    return prev_states


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.ravel()[rows * np.uint16(table.shape[1]) + columns]


def _step(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state and whether the code point starts a new piece."""
    if char_class == BLANK:
        return IN_BLANKS, state != IN_BLANKS
    if char_class in (LAST_SPACE, LAST_BLANK):
        return AFTER_SPACE if char_class == LAST_SPACE else DONE, True
    if char_class == LETTER and state in (ONE_MORE, TWO_MORE):
        return ONE_MORE if state == TWO_MORE else DONE, False
    if state in (AFTER_SPACE, _RUN_STATES[char_class]):
        return _RUN_STATES[char_class], False
    return {APOSTROPHE_1: ONE_MORE, APOSTROPHE_2: TWO_MORE}.get(
        char_class, _RUN_STATES[char_class]
    ), True


@cache
def _transitions() -> _Transitions:
    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    generators = [
        tuple(_step(state, char_class)[0] for state in _STATES)
        for char_class in _CLASSES
    ]
    functions = list(
        dict.fromkeys([(state,) * len(_STATES) for state in _STATES] + generators)
    )
    for function in functions:
        functions.extend(
            sorted(
                {compose(function, generator) for generator in generators}.difference(
                    functions
                )
            )
        )
    function_ids = {function: idx for idx, function in enumerate(functions)}
    return _Transitions(
        np.array([function_ids[generator] for generator in generators], np.uint8),
        np.array(
            [
                [function_ids[compose(first, second)] for second in functions]
                for first in functions
            ],
            np.uint8,
        ),
        np.array(
            [
                [_step(state, char_class)[1] for char_class in _CLASSES]
                for state in _STATES
            ]
        ),
    )


@cache
def _class_table() -> np.ndarray:
    """Map each code point to its character class. Uses Arrow's Unicode tables because Python's are a version behind."""
    table = np.full(0x110000, SIGN, np.uint8)
    for code_points in (
        np.arange(0xD800),
        np.arange(0xE000, 0x40000),
    ):  # Higher planes contain no letters or numbers.
        characters = pa.array(map(chr, code_points.tolist()), pa.string())
        table[
            code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
        ] = NUMBER
        table[
            code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]
        ] = LETTER
    table[_WHITE_SPACE] = BLANK
    return table
