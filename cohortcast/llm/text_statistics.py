"""Language-agnostic text statistics, used as features for rule learning."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.llm.arrays import (
    apply_to_slices,
    strings_to_bytes,
    run_start_mask,
    strings_to_code_points,
    find_words,
    make_struct_array,
)
from cohortcast.llm.frames import ASCII_WHITESPACE

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "pause",
    "exclamation",
    "symbol",
    "blank",
)
# Sentence and clause separators, and exclamation and question marks, in their Latin and East Asian forms.
PAUSES = ".,;:。，、；："
EXCLAMATIONS = "!?¡¿！？"
SENTENCE_ENDS = list(".!?\"'”。！？")
SHORT_WORD_CHARS = 3
STATISTICS = (
    *(f"{char_class}_share" for char_class in CHARACTER_CLASSES),
    "n_words",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "words_per_line",
    "distinct_line_share",
    "ended_line_share",
)


def text_statistics(text: Column) -> Column:
    """Return a struct of ``STATISTICS`` computed over a full, non-null text. Shares and means of zero items are 0.

    The first fields are character class shares; ``lower`` includes caseless letters. ``top_word_share`` is the share
    of the most frequent word, and the ``distinct`` shares decrease as words, word bigrams or lines are repeated.
    Blank lines are ignored, and a line is ``ended`` if its last character is in ``SENTENCE_ENDS``.
    """
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return apply_to_slices(F.make_valid_utf8(text), schema, lambda: _compute_statistics)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    stats = _character_shares(texts) | _word_statistics(texts)
    stats |= _line_statistics(texts, stats["n_words"])
    return make_struct_array(
        **{name: stats[name].astype(np.float64) for name in STATISTICS}
    )


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "upper" if category in ("Lu", "Lt") else "lower"
    if category[0] == "N":
        return "digit"
    if character in PAUSES + EXCLAMATIONS:
        return "pause" if character in PAUSES else "exclamation"
    return "blank" if character.isspace() else "symbol"


def _character_shares(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points = strings_to_code_points(texts)
    n_classes = len(CHARACTER_CLASSES)
    class_lookup = np.bincount(code_points.values)
    observed = np.flatnonzero(class_lookup)
    class_lookup[observed] = [
        CHARACTER_CLASSES.index(_classify_character(chr(code_point)))
        for code_point in observed
    ]
    flat_indices = (
        np.repeat(np.arange(len(texts)) * n_classes, code_points.lengths)
        + class_lookup[code_points.values]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return {
        f"{char_class}_share": _safe_ratio(counts[:, i], code_points.lengths)
        for i, char_class in enumerate(CHARACTER_CLASSES)
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    text_bytes = strings_to_bytes(texts)
    n_texts = len(texts)
    word_bytes, starts = find_words(text_bytes)
    n_words = np.diff(np.searchsorted(starts, text_bytes.offsets))
    words = word_bytes.as_strings()
    rows = np.repeat(np.arange(n_texts), n_words)
    lengths = pc.utf8_length(words).to_numpy()
    codes = _dictionary_codes(words)

    word_rows, word_counts = _value_counts_per_row(rows, codes)
    is_bigram = rows[1:] == rows[:-1]
    bigram_rows, _ = _value_counts_per_row(
        rows[1:][is_bigram],
        _dictionary_codes(pa.array((codes[:-1] << 32 | codes[1:])[is_bigram])),
    )
    return {
        "n_words": n_words,
        "mean_word_length": _safe_ratio(np.bincount(rows, lengths, n_texts), n_words),
        "longest_word": _max_per_row(rows, lengths, n_texts),
        "short_word_share": _safe_ratio(
            np.bincount(rows, lengths <= SHORT_WORD_CHARS, n_texts), n_words
        ),
        "distinct_word_share": _safe_ratio(
            np.bincount(word_rows, minlength=n_texts), n_words
        ),
        "top_word_share": _safe_ratio(
            _max_per_row(word_rows, word_counts, n_texts), n_words
        ),
        "distinct_pair_share": _safe_ratio(
            np.bincount(bigram_rows, minlength=n_texts), n_words - 1
        ),
    }


def _line_statistics(texts: pa.Array, n_words: np.ndarray) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    n_texts = len(texts)
    trimmed = pc.ascii_trim(pc.list_flatten(line_lists), ASCII_WHITESPACE)
    is_non_blank = pc.not_equal(trimmed, "")
    lines = trimmed.filter(is_non_blank)
    rows = (
        pc.list_parent_indices(line_lists)
        .filter(is_non_blank)
        .to_numpy()
        .astype(np.int64)
    )
    ends_sentence = pc.is_in(
        pc.utf8_slice_codeunits(lines, -1), pa.array(SENTENCE_ENDS, lines.type)
    )
    n_lines = np.bincount(rows, minlength=n_texts)
    return {
        "words_per_line": _safe_ratio(n_words, n_lines),
        "distinct_line_share": _safe_ratio(
            np.bincount(
                _value_counts_per_row(rows, _dictionary_codes(lines))[0],
                minlength=n_texts,
            ),
            n_lines,
        ),
        "ended_line_share": _safe_ratio(
            np.bincount(rows, ends_sentence.to_numpy(zero_copy_only=False), n_texts),
            n_lines,
        ),
    }


def _dictionary_codes(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _value_counts_per_row(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and occurrence count of each distinct (row, code) pair."""
    keys = np.sort(rows << 32 | codes)
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts] >> 32, np.diff(run_starts, append=len(keys))


def _max_per_row(rows: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    max_values = np.zeros(n_rows, values.dtype)
    np.maximum.at(max_values, rows, values)
    return max_values


def _safe_ratio(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.maximum(denominators, 1)
