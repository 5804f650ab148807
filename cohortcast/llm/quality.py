"""Heuristic quality filters based on the fraction of a text covered by repeated n-grams and duplicate lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.arrays import (
    GOLDEN_RATIO,
    RaggedArray,
    apply_to_slices,
    strings_to_bytes,
    find_words,
    lengths_to_offsets,
    make_struct_array,
    mix64,
)
from cohortcast.llm.frames import expand_struct, apply_text_operator, text_or_empty

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maximum character fractions for web text by n-gram length, from Rae et al. (2021, table A1).
TOP_NGRAM_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
DUPLICATE_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class QualityRules:
    """Inclusive thresholds for the quality filters. N-gram lengths must be at least 2."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_duplicate_line_share: float = 0.20
    max_top_ngram_share: Mapping[int, float] = field(
        default_factory=TOP_NGRAM_LIMITS.copy
    )
    max_duplicate_ngram_share: Mapping[int, float] = field(
        default_factory=DUPLICATE_NGRAM_LIMITS.copy
    )
    # A menu such as "home | news | contact" scores just under 0.5, so this rejects texts that are over half menus.
    max_symbols_per_word: float = 0.25

    def share_limits(self) -> dict[str, float]:
        """Return the threshold for each coverage column."""
        return {
            "dup_line_share": self.max_duplicate_line_share,
            **{
                f"top_{n}gram_share": limit
                for n, limit in self.max_top_ngram_share.items()
            },
            **{
                f"dup_{n}gram_share": limit
                for n, limit in self.max_duplicate_ngram_share.items()
            },
        }


def judge_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute repetition metrics for each text and flag whether it passes the rules. Requires no shuffle.

    Adds the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words in five-word windows that occur more than once). Shares are fractions
    of ``word_chars``: ``dup_line_share`` covers the duplicate lines, ``dup_Ngram_share`` all occurrences of repeated
    n-grams, and ``top_Ngram_share`` the repeated n-gram with the highest coverage. No character is counted twice.

    ``base_failed`` flags too few words or too many repeated words, ``reason`` names the first failed rule, and
    ``kept`` is true if all rules pass. A null or empty text has all-zero metrics and fails for too few words. Rows
    are evaluated independently, so ids, duplicate rows and other columns have no effect. Existing columns with the
    same name as an output column are overwritten.
    """
    limits = rules.share_limits()
    schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            *(f"{name} double" for name in limits),
        ]
    )
    with_metrics = expand_struct(
        documents,
        apply_to_slices(
            text_or_empty(), schema, lambda: partial(_compute_quality_metrics, rules)
        ),
    )

    n_words = F.col("n_words")
    violations: dict[str, Column] = {
        "too_few_words": n_words < rules.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        **{name: F.col(name) > limit for name, limit in limits.items()},
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
    }
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in violations.items())
    )
    base_failed = violations["too_few_words"] | violations["repeated_words"]
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": reason.isNull(), "reason": reason}
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, unchanged."""
    return apply_text_operator(
        documents, [], lambda df: judge_quality(df, rules).filter("kept")
    )


class _SliceWords:
    """The words in a slice of texts, indexed consecutively across the whole slice."""

    def __init__(self, texts: RaggedArray):
        word_bytes, self.starts = find_words(texts)
        strings = word_bytes.as_strings()
        self.n_texts = texts.n_rows
        self.text_offsets = np.searchsorted(self.starts, texts.offsets)
        self.text = np.repeat(np.arange(self.n_texts), np.diff(self.text_offsets))
        self.chars_before = lengths_to_offsets(pc.utf8_length(strings).to_numpy())
        # Include the text index in the hash so that n-grams from different texts never match.
        self.hashes = mix64(
            mix64((self.text << 32 | _dictionary_codes(strings)).view(np.uint64))
        )

    def total(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum the ``weights`` of the given word positions per text, or count the positions if there are no weights."""
        return np.bincount(self.text[positions], weights, self.n_texts).astype(np.int64)

    def chars(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.chars_before[ends] - self.chars_before[starts]


def _compute_quality_metrics(rules: QualityRules, strings: pa.Array) -> pa.StructArray:
    texts = strings_to_bytes(strings)
    words = _SliceWords(texts)
    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(SYMBOLS))[texts.values]
    )
    line_starts, line_ends = _duplicate_lines(texts, words)
    counts = {
        "n_words": np.diff(words.text_offsets),
        "word_chars": np.diff(words.chars_before[words.text_offsets]),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, texts.offsets)),
        "n_dup_lines": words.total(line_starts),
    }
    covered_chars = {
        "dup_line_share": words.total(line_starts, words.chars(line_starts, line_ends))
    }

    max_n = max(
        [REPEAT_WINDOW, *rules.max_top_ngram_share, *rules.max_duplicate_ngram_share]
    )
    for n, starts, ngram_ids in _repeated_ngrams(words, max_n):
        ends = _non_overlapping_ends(starts, n)
        covered_chars[f"dup_{n}gram_share"] = words.total(
            starts, words.chars(starts, ends)
        )
        if n == REPEAT_WINDOW:
            counts["n_repeat_words"] = words.total(starts, ends - starts)
        if n in rules.max_top_ngram_share:
            covered_chars[f"top_{n}gram_share"] = _top_ngram_coverage(
                words, n, starts, ngram_ids
            )
    shares = {
        name: covered_chars[name] / np.maximum(counts["word_chars"], 1)
        for name in rules.share_limits()
    }
    return make_struct_array(**counts, **shares)


def _dictionary_codes(values: pa.Array) -> np.ndarray:
    """Dictionary-encode ``values`` and return their integer codes."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _repeated_ngrams(
    words: _SliceWords, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``n`` with the start positions and ids of the repeated n-grams, for each ``n`` from 2 to ``max_n``.

    A rolling hash is extended by one word per iteration. An n-gram can repeat only if its first n - 1 words do, so
    most positions are pruned after the first iteration.
    """
    starts = np.arange(len(words.hashes))
    rolling_hashes = words.hashes
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= words.text_offsets[words.text[starts] + 1]
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * GOLDEN_RATIO + words.hashes[starts + n - 1]
        )
        ngram_ids = _dictionary_codes(pa.array(rolling_hashes))
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        rolling_hashes = rolling_hashes[is_repeated]
        yield n, starts, ngram_ids[is_repeated]


def _non_overlapping_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return n-gram end positions, each clipped to the start of the next. ``starts`` must be in ascending order."""
    ends = starts + n
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends


def _top_ngram_coverage(
    words: _SliceWords, n: int, starts: np.ndarray, ngram_ids: np.ndarray
) -> np.ndarray:
    """For each text, return the maximum number of characters covered by the occurrences of one repeated n-gram."""
    sorted_keys = np.sort(ngram_ids << 32 | starts)
    ngram_ids = sorted_keys >> 32
    starts = sorted_keys & 0xFFFFFFFF
    chars_per_ngram = np.bincount(
        ngram_ids,
        words.chars(starts, _non_overlapping_ends(sorted_keys, n) & 0xFFFFFFFF),
    )
    max_coverage = np.zeros(words.n_texts)
    np.maximum.at(max_coverage, words.text[starts], chars_per_ngram[ngram_ids])
    return max_coverage


def _duplicate_lines(
    texts: RaggedArray, words: _SliceWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word range of each non-blank line that duplicates an earlier line in the same text."""
    lines = pc.split_pattern(texts.as_strings(), "\n").flatten()
    byte_starts = np.sort(
        np.concatenate([texts.offsets, np.flatnonzero(texts.values == 0x0A) + 1])
    )
    bounds = np.searchsorted(words.starts, byte_starts)
    nonblank_lines = np.flatnonzero(np.diff(bounds))
    _, first_occurrences = np.unique(
        words.text[bounds[nonblank_lines]] << 32
        | _dictionary_codes(lines)[nonblank_lines],
        return_index=True,
    )
    duplicates = np.delete(nonblank_lines, first_occurrences)
    return bounds[duplicates], bounds[duplicates + 1]
