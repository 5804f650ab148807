"""Route all occurrences of a byte string to the same partition key, so a corpus can be indexed in small shards.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer, the minimum hash of its
``anchor_length``-byte substrings, so equal windows have equal anchors. A window whose anchor occurs in no other
document cannot be duplicated there and is dropped. Every other window is routed to its anchor's *home*: the piece
of the earliest document that contains the anchor. Adjacent windows of a copied passage share a home, so they are
shuffled as one passage rather than individually.

Anchor collisions only cause false positives, which the index filters out. There are no false negatives.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.anchor_claims import ClaimRoutingNetwork, AnchorClaims
from cohortcast.llm.arrays import (
    RaggedArray,
    strings_to_bytes,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from cohortcast.llm.frames import DOCUMENT_KEY
from cohortcast.runtime import get_shuffle_partitions

# A passage is a slice of a document: ``content`` holds its bytes, beginning at byte offset ``start``.
PASSAGE_SCHEMA = "ordinal long, digest long, start int, content binary"
PIECE_BYTES = 4096
BLOCK_BYTES = 4 << 20
# Hashing is fastest in batches whose working arrays fit in the CPU cache.
HASH_BATCH_SIZE = 1 << 15


def route_passages(
    passages: DataFrame,
    n_bytes: int,
    window: int,
    anchor_length: int,
    seed: int,
    ids_repeat: bool,
) -> DataFrame:
    """Return the parts of ``passages`` that may be duplicated in another document, with their ``home``.

    ``is_home`` flags the parts located in the home piece itself. Text is hash-partitioned into blocks of bounded
    size. Each block sends one claim per distinct anchor and receives the homes of the shared anchors.

    With ``ids_repeat``, piece numbers are offset by the text's digest, so that texts with the same id do not all
    map to one home. This increases the size of the claims.
    """
    spark = passages.sparkSession
    # Longer anchors change more often between adjacent windows, so each block holds less text.
    block_bytes = BLOCK_BYTES * min(1.0, (window - anchor_length + 2) / 28)
    n_blocks = max(
        math.ceil(n_bytes / block_bytes),
        min(get_shuffle_partitions(spark), math.ceil(n_bytes / PIECE_BYTES)),
    )
    network = ClaimRoutingNetwork.for_blocks(n_blocks)
    router = _PassageRouter(
        window, anchor_length, seed, ids_repeat, n_buckets=network.n_nodes
    )

    block_id = F.pmod(F.xxhash64(*DOCUMENT_KEY, "start"), n_blocks).cast("int")
    blocks = network.by_node(passages.withColumn("node", block_id))
    return blocks.cogroup(network.settle(blocks, router.claim)).applyInArrow(
        lambda block, responses: router.cut(
            block, AnchorClaims.from_messages(responses)
        ),
        f"{PASSAGE_SCHEMA}, home long, is_home boolean",
    )


def slice_passages(
    table: pa.Table, contents: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Build new passages from byte ranges of a passage table's concatenated ``contents``."""
    rows = contents.rows_at(starts)
    slices = RaggedArray(
        contents.values[concat_ranges(starts, ends - starts)],
        lengths_to_offsets(ends - starts),
    )
    document_offsets = table["start"].to_numpy()[rows] + starts - contents.offsets[rows]
    passages = (
        table.select(DOCUMENT_KEY)
        .take(rows)
        .append_column("start", pa.array(document_offsets, pa.int32()))
    )
    return passages.append_column("content", slices.as_strings().cast(pa.binary()))


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor, ordered by document and position."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    ordinals: np.ndarray
    pieces: np.ndarray


@dataclass(frozen=True)
class _PassageRouter:
    window: int
    anchor_length: int
    seed: int
    ids_repeat: bool
    n_buckets: int

    def claim(self, block: pa.Table) -> AnchorClaims:
        """Return one anchor claim per run in the block, in document order."""
        runs = self._runs(*_sort_passages(block))
        return AnchorClaims(
            runs.anchors,
            runs.ordinals,
            runs.pieces,
            shared=np.zeros(len(runs.anchors), bool),
        )

    def cut(self, block: pa.Table, resolved_claims: AnchorClaims) -> pa.Table:
        """Extract windows with a shared anchor, merging adjacent ones with the same home and piece into passages."""
        block, contents = _sort_passages(block)
        runs = self._runs(block, contents)
        claim_indices = resolved_claims.find(runs.anchors)
        runs, claim_indices = (
            _AnchorRuns(*(column[claim_indices >= 0] for column in runs)),
            claim_indices[claim_indices >= 0],
        )
        home_ordinals = resolved_claims.ordinals[claim_indices]
        home_pieces = resolved_claims.pieces[claim_indices]

        is_start = run_start_mask(
            contents.rows_at(runs.starts), runs.pieces, home_ordinals, home_pieces
        )
        is_start[1:] |= runs.starts[1:] != runs.ends[:-1]
        passages = slice_passages(
            block,
            contents,
            runs.starts[is_start],
            runs.ends[np.roll(is_start, -1)] + self.window - 1,
        )
        homes = mix64(home_ordinals.view(np.uint64)).view(np.int64) + home_pieces
        is_home = (runs.ordinals == home_ordinals) & (runs.pieces == home_pieces)
        return passages.append_column("home", pa.array(homes[is_start])).append_column(
            "is_home", pa.array(is_home[is_start])
        )

    def _runs(self, block: pa.Table, contents: RaggedArray) -> _AnchorRuns:
        n_windows = np.maximum(contents.lengths - self.window + 1, 0)
        is_boundary = np.zeros(len(contents.values) + 1, bool)
        is_boundary[contents.offsets] = is_boundary[
            contents.offsets[:-1] + n_windows
        ] = is_boundary[::PIECE_BYTES] = True
        anchors = np.zeros(len(is_boundary), np.uint64)
        for batch_start in range(
            0, len(contents.values) - self.window + 1, HASH_BATCH_SIZE
        ):
            batch_anchors = self._anchors(
                contents.values[
                    batch_start : batch_start + HASH_BATCH_SIZE + self.window - 1
                ]
            )
            anchors[batch_start : batch_start + len(batch_anchors)] = batch_anchors

        bounds = np.flatnonzero(is_boundary | run_start_mask(anchors))
        rows = contents.rows_at(bounds[:-1])
        offsets_in_row = bounds[:-1] - contents.offsets[rows]
        has_full_window = offsets_in_row < n_windows[rows]
        starts = bounds[:-1][has_full_window]
        rows = rows[has_full_window]
        pieces = (
            block["start"].to_numpy()[rows] + offsets_in_row[has_full_window]
        ) // PIECE_BYTES
        if self.ids_repeat:
            pieces += block["digest"].to_numpy()[rows]
        return _AnchorRuns(
            starts,
            bounds[1:][has_full_window],
            (anchors[starts] % np.uint64(self.n_buckets << 32)).view(np.int64),
            block["ordinal"].to_numpy()[rows],
            pieces.astype(np.int32),
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute window anchors: hash substrings eight bytes at a time, then take the sliding minimum by doubling."""
        n_substrings = len(data) - self.anchor_length + 1
        uint64_words = np.ndarray(
            len(data), "<u8", np.append(data, np.zeros(7, np.uint8)), strides=1
        ).copy()
        hashes = np.full(n_substrings, self.seed, np.uint64)
        for offset in range(0, self.anchor_length, 8):
            byte_mask = np.uint64(256 ** min(8, self.anchor_length - offset) - 1)
            hashes = mix64(
                hashes ^ (uint64_words[offset : offset + n_substrings] & byte_mask)
            )
        min_hashes = mix64(hashes)
        n_covered = 1
        hashes_per_window = self.window - self.anchor_length + 1
        while n_covered < hashes_per_window:
            step = min(n_covered, hashes_per_window - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        return min_hashes


def _sort_passages(block: pa.Table) -> tuple[pa.Table, RaggedArray]:
    sorted_block = block.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
    )
    return sorted_block, strings_to_bytes(sorted_block["content"].combine_chunks())
