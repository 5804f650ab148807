"""Compute the exact token count of every prefix of a text using dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding their
concatenation returns the same two tokens. Among the tokens that end at a position, exactly one is therefore compatible
with the last token of the preceding prefix, and the count at that position is that prefix's count plus one. A single
pass encodes all prefixes, so token budget queries become lookups.
"""

import sys
from collections.abc import Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.arrays import (
    RaggedArray,
    apply_to_slices,
    strings_to_bytes,
    strings_to_code_points,
    lists_to_ragged,
    make_struct_array,
)
from cohortcast.llm.frames import expand_struct, text_or_empty
from cohortcast.llm.pair_merging import RankedTokenMerger, PieceCache

SPACE_MARK = "▁"
# Sentinel id for the position before a word, or for a character encoded with byte fallback.
NO_TOKEN = 0
# A vectorized step is only worthwhile while many words are active. The remaining words are processed one at a time.
MIN_VECTORIZED_WORDS = 64
COMPATIBILITY_CACHE_SLOTS = 2_097_143


class PieceVocabulary:
    """The pieces of a SentencePiece BPE model, renumbered from 1, with ``SPACE_MARK`` replaced by a space."""

    def __init__(self, scores: Mapping[str, float]):
        if any(
            " " in piece.lstrip(" ") or not scores.keys() >= set(piece)
            for piece in scores
        ):
            raise ValueError(
                "Pieces must not span words, and each of their characters must be a piece"
            )
        ids = {piece: token for token, piece in enumerate(scores, 1)}
        self.rules = RankedTokenMerger(
            ids,
            np.unique(
                [0.0, *(-score for score in scores.values())], return_inverse=True
            )[1],
        )
        self.spellings = pa.array(
            [[], *([ids[char] for char in piece] for piece in ids)],
            pa.list_(pa.int32()),
        )
        self.lengths = lists_to_ragged(self.spellings).lengths

        self.characters = {
            ord(piece): token for piece, token in ids.items() if len(piece) == 1
        }
        suffixes = (
            (
                ids[piece[start:]]
                for start in range(1, len(piece))
                if piece[start:] in ids
            )
            for piece in ids
        )
        self.longest_suffix = np.array(
            [NO_TOKEN, *(next(suffix_ids, NO_TOKEN) for suffix_ids in suffixes)]
        )

        # Build a trie. Nodes that form a complete token use its token id; all other nodes get higher ids.
        prefixes = dict.fromkeys(
            piece[:end] for piece in ids for end in range(2, len(piece) + 1)
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(ids | prefixes, 1)}
        self.edges = pd.Index(
            [node_ids[prefix[:-1]] << 32 | ids[prefix[-1]] for prefix in prefixes],
            dtype=np.int64,
        )
        self.edge_ends = np.array([node_ids[prefix] for prefix in prefixes], np.int64)

    @classmethod
    def from_file(cls, path: str) -> "PieceVocabulary":
        """Load a BPE model that uses byte fallback and applies no normalisation other than adding a leading space.

        The file only needs to exist on the driver.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        all_ids = range(model.get_piece_size())
        probe = " ﬁ  A\t"
        if model.normalize(probe).replace(SPACE_MARK, " ") != f" {probe}" or not any(
            map(model.is_byte, all_ids)
        ):
            raise ValueError(
                f"{path} normalises texts or lacks byte fallback, which prefix counts do not support"
            )
        regular_ids = [
            i
            for i in all_ids
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        return cls(
            {
                model.id_to_piece(i).replace(SPACE_MARK, " "): model.get_score(i)
                for i in regular_ids
            }
        )

    def longest_ending(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest token ending at each position. ``symbols`` must be terminated by ``NO_TOKEN``."""
        longest = symbols.copy()
        ends = np.flatnonzero(symbols)
        nodes = symbols[ends]
        while len(ends):
            edges = self.edges.get_indexer(nodes << 32 | symbols[ends + 1])
            ends = ends[edges >= 0] + 1
            nodes = self.edge_ends[edges[edges >= 0]]
            is_token = nodes < len(self.lengths)
            longest[ends[is_token]] = nodes[is_token]
        return longest


def count_tokens(documents: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add ``n_tokens`` and ``prefix_tokens``, where element ``i`` is the token count of the first ``i`` code points.

    Each prefix is counted as if encoded on its own, without BOS or EOS tokens; strings such as ``<s>`` are treated as
    ordinary text. A null or empty text yields ``[0]``, and invalid UTF-8 is read as U+FFFD. Rows are counted
    independently, so ids, duplicate rows and other columns have no effect. Existing columns with an output column's
    name are overwritten.
    """
    prefixed_text = F.concat(
        F.lit(" "),
        F.replace(F.make_valid_utf8(text_or_empty()), F.lit(SPACE_MARK), F.lit(" ")),
    )
    token_counts = apply_to_slices(
        prefixed_text,
        "n_tokens long, prefix_tokens array<int>",
        lambda: partial(
            _count_prefixes, PieceCache(_WordTokenCounter(vocabulary).increments)
        ),
    )
    return expand_struct(documents, token_counts)


def longest_prefix_within(budget: int | Column) -> Column:
    """Return the length in code points of the longest prefix within ``budget`` tokens, for ``count_tokens`` output.

    Counts can decrease as a word is completed, so the result may lie beyond the first prefix that exceeds the budget.
    """
    counts = F.col("prefix_tokens")
    valid_lengths = F.transform(
        counts, lambda count, length: F.when(count <= budget, length).otherwise(0)
    )
    return F.when(F.col("n_tokens") <= budget, F.size(counts) - 1).otherwise(
        F.array_max(valid_lengths)
    )


def truncate_to_budget(counts_df: DataFrame, budget: int | Column) -> DataFrame:
    """Truncate texts in ``count_tokens`` output to ``budget`` tokens and update their counts without re-encoding."""
    counts = F.col("prefix_tokens")
    truncated = counts_df.withColumn(
        "prefix_tokens", F.slice(counts, 1, longest_prefix_within(budget) + 1)
    )
    return truncated.withColumns(
        {
            "text": F.left("text", F.size(counts) - 1),
            "n_tokens": F.element_at(counts, -1).cast("long"),
        }
    )


def _count_prefixes(cache: PieceCache, strings: pa.Array) -> pa.StructArray:
    """Count each prefix's tokens by summing per-character increments within words, since tokens never span words."""
    texts = strings_to_bytes(strings)
    is_space = texts.values == 0x20
    is_word_start = is_space & ~np.roll(is_space, 1)
    is_word_start[texts.heads] = True
    words = RaggedArray(
        texts.values, np.append(np.flatnonzero(is_word_start), len(is_word_start))
    )

    increments = lists_to_ragged(cache.results_for(words.as_strings()))
    text_offsets = increments.offsets[np.searchsorted(words.offsets, texts.offsets)]
    counts = RaggedArray(np.cumsum(increments.values, dtype=np.int32), text_offsets)
    counts.values[:] -= np.repeat(
        counts.values[counts.heads] - increments.values[counts.heads], counts.lengths
    )
    # The leading space's position represents the empty prefix, which has no tokens.
    counts.values[counts.heads] = 0
    return make_struct_array(
        n_tokens=counts.values[counts.tails].astype(np.int64),
        prefix_tokens=counts.as_lists(),
    )


class _WordTokenCounter:
    """Evaluates the prefix count recurrence per word, caching token pair compatibility in a fixed-size table."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.symbol_of = np.zeros(sys.maxunicode + 1, np.int64)
        self.symbol_of[list(vocabulary.characters)] = list(
            vocabulary.characters.values()
        )
        self.judged_pairs = np.full(COMPATIBILITY_CACHE_SLOTS, -1)
        self.verdicts = np.zeros(COMPATIBILITY_CACHE_SLOTS, bool)

    def increments(self, words: pa.Array) -> pa.ListArray:
        """Return the change in each word's token count as each of its characters is appended."""
        code_points = strings_to_code_points(words)
        symbols = np.insert(
            self.symbol_of[code_points.values], code_points.offsets, NO_TOKEN
        )
        positions = np.arange(len(code_points.values)) + np.repeat(
            np.arange(code_points.n_rows) + 1, code_points.lengths
        )
        counts = self._prefix_counts(symbols)
        increments = counts[positions] - counts[positions - 1]
        is_unknown = symbols[positions] == NO_TOKEN
        increments[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points.values[is_unknown], side="right"
        )
        return RaggedArray(increments, code_points.offsets).as_lists()

    def _prefix_counts(self, symbols: np.ndarray) -> np.ndarray:
        """Count the tokens since the last ``NO_TOKEN`` at each position. All words advance one character per step."""
        lengths = self.vocabulary.lengths
        longest_suffix = self.vocabulary.longest_suffix
        last_tokens = self.vocabulary.longest_ending(symbols)
        counts = np.zeros(len(symbols), np.int32)

        cursors = (
            np.flatnonzero((symbols[:-1] == NO_TOKEN) & (symbols[1:] != NO_TOKEN)) + 1
        )
        while len(cursors) >= MIN_VECTORIZED_WORDS:
            pending = cursors
            while len(pending):
                tokens = last_tokens[pending]
                pending = pending[
                    ~self._compatible(last_tokens[pending - lengths[tokens]], tokens)
                ]
                last_tokens[pending] = longest_suffix[last_tokens[pending]]
            counts[cursors] = counts[cursors - lengths[last_tokens[cursors]]] + 1
            cursors = cursors[symbols[cursors + 1] != NO_TOKEN] + 1

        for cursor in cursors.tolist():
            while (token := last_tokens.item(cursor)) != NO_TOKEN:
                while not self._compatible_pair(
                    last_tokens.item(cursor - lengths.item(token)), token
                ):
                    token = longest_suffix.item(token)
                last_tokens[cursor], counts[cursor] = (
                    token,
                    counts.item(cursor - lengths.item(token)) + 1,
                )
                cursor += 1
        return counts

    def _compatible(
        self, left_tokens: np.ndarray, right_tokens: np.ndarray
    ) -> np.ndarray:
        pairs = left_tokens << 32 | right_tokens
        slots = pairs % COMPATIBILITY_CACHE_SLOTS
        is_compatible = self.verdicts[slots]
        cache_misses = np.flatnonzero(self.judged_pairs[slots] != pairs)
        if len(cache_misses):
            unique_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            pair_tokens = np.column_stack(
                [unique_pairs >> 32, unique_pairs & 0xFFFFFFFF]
            )
            symbols = lists_to_ragged(
                self.vocabulary.spellings.take(pair_tokens.ravel())
            )
            encoded = self.vocabulary.rules.merge(
                RaggedArray(symbols.values, symbols.offsets[::2])
            )
            is_compatible[cache_misses] = (
                encoded.values[encoded.tails] == pair_tokens[:, 1]
            )[inverse]
            self.judged_pairs[slots[cache_misses]] = pairs[cache_misses]
            inserted = cache_misses[
                self.judged_pairs[slots[cache_misses]] == pairs[cache_misses]
            ]
            self.verdicts[slots[inserted]] = is_compatible[inserted]
        return is_compatible

    def _compatible_pair(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        slot = pair % COMPATIBILITY_CACHE_SLOTS
        if self.judged_pairs.item(slot) != pair:
            left_symbols = self.vocabulary.spellings[left].as_py()
            right_symbols = self.vocabulary.spellings[right].as_py()
            self.judged_pairs[slot] = pair
            self.verdicts[slot] = (
                self.vocabulary.rules.merge_one(left_symbols + right_symbols)[
                    len(left_symbols)
                ]
                == right
            )
        return self.verdicts.item(slot)
