"""Vectorized byte-pair encoding (BPE) merges, with a result cache for frequent pieces."""

import heapq
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from cohortcast.llm.arrays import RaggedArray, lengths_to_offsets

GAP = -1
NO_RANK = 2**31 - 1
# A vectorized step only pays off while many pieces are still active. The rest are merged one piece at a time.
MIN_VECTORIZED_PIECES = 32
MAX_VECTORIZED_STEPS = 64
PIECE_CACHE_SIZE = 1 << 17


class RankedTokenMerger:
    """Repeatedly merge the adjacent pair that forms the lowest-ranked token, leftmost first, until none is left."""

    def __init__(
        self, ids: Mapping[bytes, int] | Mapping[str, int], ranks: Sequence[int]
    ):
        """``ids`` maps token strings or bytes to token ids, and ``ranks`` is indexed by token id."""
        rules = [
            (
                ids[token[:split_at]] << 32 | ids[token[split_at:]],
                token_id,
                ranks[token_id],
            )
            for token, token_id in ids.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ids and token[split_at:] in ids
        ]
        self._index(rules)

    def _index(self, rules: Sequence[tuple[int, int, int]]) -> None:
        """Build the lookup index from (packed pair, merged token id, rank) rules."""
        # Looking up an unknown pair returns -1, which selects the trailing sentinel rule that never merges.
        pairs, self.products, self.ranks = np.array(
            [*rules, (0, GAP, NO_RANK)], np.int64
        ).T.copy()
        self.pairs = pd.Index(pairs[:-1])

    def merge(self, pieces: RaggedArray) -> RaggedArray:
        """Merge each piece's base symbols into tokens. Each vectorized step merges one pair per piece."""
        sentinel = len(pieces.values)
        tokens = np.append(pieces.values, GAP).astype(np.int64)
        next_pos = np.arange(1, sentinel + 2)
        prev_pos = np.arange(-1, sentinel)
        next_pos[pieces.tails] = next_pos[sentinel] = prev_pos[pieces.heads] = sentinel
        merged_ids = np.empty_like(tokens)
        priorities = np.empty_like(tokens)

        def update_candidates(lefts: np.ndarray) -> None:
            rule_indices = self.pairs.get_indexer(
                tokens[lefts] << 32 | tokens[next_pos[lefts]]
            )
            merged_ids[lefts], priorities[lefts] = (
                self.products[rule_indices],
                self.ranks[rule_indices] << 32 | lefts,
            )

        update_candidates(np.arange(sentinel + 1))
        spans = np.column_stack([pieces.heads, pieces.tails + 1])
        for _ in range(MAX_VECTORIZED_STEPS):
            if len(spans) < MIN_VECTORIZED_PIECES:
                break
            best = np.minimum.reduceat(priorities, spans.ravel())[::2]
            can_merge = best >> 32 != NO_RANK
            spans, lefts = spans[can_merge], best[can_merge] & 0xFFFFFFFF
            rights = next_pos[lefts]
            tokens[lefts], tokens[rights], priorities[rights] = (
                merged_ids[lefts],
                GAP,
                NO_RANK << 32,
            )
            next_pos[lefts] = next_pos[rights]
            prev_pos[next_pos[lefts]] = lefts
            update_candidates(np.concatenate([lefts, prev_pos[lefts]]))
        for start, end in spans.tolist():
            positions = start + np.flatnonzero(tokens[start:end] != GAP)
            tokens[positions] = self.merge_one(tokens[positions].tolist())

        is_token = tokens != GAP
        return RaggedArray(
            tokens[is_token].astype(np.int32),
            lengths_to_offsets(is_token)[pieces.offsets],
        )

    def merge_one(self, symbols: Sequence[int]) -> list[int]:
        """Merge one piece in O(n log n). Each token keeps its first symbol's position, and ``GAP`` fills the rest."""
        tokens = [GAP, *symbols, GAP]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(left: int) -> None:
            pair = tokens[left] << 32 | tokens[next_pos[left]]
            if pair in self.pairs:
                rule_index = self.pairs.get_loc(pair)
                heapq.heappush(
                    heap,
                    (
                        self.ranks.item(rule_index),
                        left,
                        pair,
                        self.products.item(rule_index),
                    ),
                )

        for left in range(1, len(symbols)):
            push_candidate(left)
        while heap:
            _, left, pair, merged_id = heapq.heappop(heap)
            right = next_pos[left]
            if tokens[left] << 32 | tokens[right] == pair:
                tokens[left], tokens[right] = merged_id, GAP
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return tokens[1:-1]


class PairListMerger(RankedTokenMerger):
    """BPE merger for models that define an explicit list of merge pairs, in ascending order of rank."""

    def __init__(self, ids: Mapping[str, int], merges: Sequence[Sequence[str]]):
        self._index(
            [
                (ids[left] << 32 | ids[right], ids[left + right], rank)
                for rank, (left, right) in enumerate(merges)
            ]
        )


class PieceCache:
    """Cache the results of ``compute`` for a task's most frequent pieces (LFU eviction)."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        capacity: int = PIECE_CACHE_SIZE,
        result_type: pa.DataType = pa.list_(pa.int32()),
    ):
        self.compute, self.capacity = compute, capacity
        self.pieces = pa.array([], pa.large_string())
        self.results = pa.array([], result_type)
        self.uses = np.zeros(0, np.int64)

    def results_for(self, pieces: pa.LargeStringArray) -> pa.Array:
        n_cached = len(self.pieces)
        # Dictionary encoding lists values in order of first appearance, so cached pieces keep their indices.
        encoded = pa.concat_arrays([self.pieces, pieces]).dictionary_encode()
        requested_indices = encoded.indices[n_cached:]
        results = pa.concat_arrays(
            [self.results, self.compute(encoded.dictionary[n_cached:])]
        )

        use_counts = np.bincount(requested_indices.to_numpy(), minlength=len(results))
        use_counts[:n_cached] += self.uses
        top_indices = np.argsort(-use_counts, kind="stable")[: self.capacity]
        self.pieces, self.results, self.uses = (
            encoded.dictionary.take(top_indices),
            results.take(top_indices),
            use_counts[top_indices],
        )
        return results.take(requested_indices)
