r"""Pre-tokenize text with the standard byte-level BPE pattern, using array operations instead of a regex engine.

The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.

Each code point is assigned a character class that encodes the limited lookahead the pattern needs. Each class
defines a transition function of a finite-state machine. Function composition is associative, so a parallel prefix
scan computes the state at every position at once. The state and class together determine where a piece starts.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortcast.llm.arrays import RaggedArray, strings_to_bytes, strings_to_code_points

# The code points with Unicode's White_Space property.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
]
WHITE_SPACE += [0x3000]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. Whitespace followed by non-whitespace is LEADING_SPACE if it is U+0020, otherwise LAST_BLANK.
# An apostrophe that starts a one- or two-letter contraction is QUOTE_1 or QUOTE_2.
CLASSES = LETTER, NUMBER, OTHER, BLANK, LEADING_SPACE, LAST_BLANK, QUOTE_1, QUOTE_2 = (
    range(8)
)
# States. NEEDS_1 and NEEDS_2 track the number of letters remaining in a contraction.
STATES = (
    IN_LETTERS,
    IN_NUMBERS,
    IN_OTHERS,
    IN_BLANKS,
    AFTER_SPACE,
    BETWEEN,
    NEEDS_1,
    NEEDS_2,
) = range(8)
# Next state when a character starts a new piece.
START_STATES = {
    LETTER: IN_LETTERS,
    NUMBER: IN_NUMBERS,
    OTHER: IN_OTHERS,
    BLANK: IN_BLANKS,
    LEADING_SPACE: AFTER_SPACE,
    LAST_BLANK: BETWEEN,
    QUOTE_1: NEEDS_1,
    QUOTE_2: NEEDS_2,
}
# Next state when a character continues the current piece. Any unlisted class and state pair starts a new piece.
CONTINUATION_STATES = {
    LETTER: {
        IN_LETTERS: IN_LETTERS,
        AFTER_SPACE: IN_LETTERS,
        NEEDS_1: BETWEEN,
        NEEDS_2: NEEDS_1,
    },
    NUMBER: {IN_NUMBERS: IN_NUMBERS, AFTER_SPACE: IN_NUMBERS},
    OTHER: {IN_OTHERS: IN_OTHERS, AFTER_SPACE: IN_OTHERS},
    BLANK: {IN_BLANKS: IN_BLANKS},
    LEADING_SPACE: {},
    LAST_BLANK: {},
    QUOTE_1: {IN_OTHERS: IN_OTHERS, AFTER_SPACE: IN_OTHERS},
    QUOTE_2: {IN_OTHERS: IN_OTHERS, AFTER_SPACE: IN_OTHERS},
}


class Pretokenizer:
    """Split text using precomputed lookup tables for character classes and composed state transitions."""

    def __init__(self):
        self.class_of = _unicode_classes()
        self.opens = np.array(
            [
                [state not in CONTINUATION_STATES[char_class] for char_class in CLASSES]
                for state in STATES
            ]
        )

        # Transitions are identified by index. Constant ones come first, so their index equals their output state.
        class_transitions = [
            tuple(
                CONTINUATION_STATES[char_class].get(state, START_STATES[char_class])
                for state in STATES
            )
            for char_class in CLASSES
        ]
        transitions = list(
            dict.fromkeys(
                [*((state,) * len(STATES) for state in STATES), *class_transitions]
            )
        )
        for transition in transitions:
            transitions.extend(
                sorted(
                    {
                        _compose_transitions(transition, step)
                        for step in class_transitions
                    }.difference(transitions)
                )
            )
        self.function_of = np.array(
            [transitions.index(step) for step in class_transitions], np.uint8
        )
        self.composed = np.array(
            [
                [transitions.index(_compose_transitions(f, g)) for g in transitions]
                for f in transitions
            ],
            np.uint8,
        )

    def split(self, strings: pa.Array) -> RaggedArray:
        """Split the bytes of all texts into consecutive pieces. No piece crosses a text boundary."""
        data = strings_to_bytes(strings).values
        code_points = strings_to_code_points(strings)
        classes = self._classify(code_points)
        prev_states = np.roll(self._scan(classes, code_points.heads), 1)
        prev_states[code_points.heads] = BETWEEN
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        return RaggedArray(
            data,
            np.append(
                char_offsets[_lookup_2d(self.opens, prev_states, classes)], len(data)
            ),
        )

    def _classify(self, code_points: RaggedArray) -> np.ndarray:
        classes = self.class_of[code_points.values]
        is_blank = classes == BLANK
        is_last_blank = is_blank & ~np.roll(is_blank, -1)
        is_last_blank[code_points.tails] = False
        last_blanks = np.flatnonzero(is_last_blank)
        classes[last_blanks] = np.where(
            code_points.values[last_blanks] == 0x20, LEADING_SPACE, LAST_BLANK
        )

        apostrophes = np.flatnonzero(code_points.values == ord("'"))
        remaining_chars = (
            code_points.offsets[code_points.rows_at(apostrophes) + 1] - apostrophes
        )
        for suffix in CONTRACTIONS:
            matches = apostrophes[remaining_chars > len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points.values[matches + offset] == ord(letter)]
            classes[matches] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
        return classes

    def _scan(self, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the state after each character. Each iteration doubles the span a position's transition covers."""
        transitions = self.function_of[classes]
        transitions[text_starts] = self.composed[BETWEEN, transitions[text_starts]]
        stride = 1
        while transitions.max(initial=0) >= len(STATES):
            transitions[stride:] = _lookup_2d(
                self.composed, transitions[:-stride], transitions[stride:]
            )
            stride *= 2
        return transitions


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _lookup_2d(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return ``table[rows, columns]`` using a flat uint16 index, which is faster than 2D indexing."""
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)


def _unicode_classes() -> np.ndarray:
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = RaggedArray(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    ).as_strings()
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    classes[
        code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]
    ] = LETTER
    classes[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = NUMBER
    classes[WHITE_SPACE] = BLANK
    return classes
