"""Near-duplicate detection using SimHash fingerprints and an anchor-point similarity join.

The anchors are the 64-bit words whose upper 63 bits form a codeword of the Hamming code of that length. The code is
perfect, so every fingerprint is at most one bit flip from its *home* anchor: the covering radius is 1. If two
fingerprints are ``d`` bits apart, each is within ``1 + d`` bits of the other's home, so anchors can be the join key
(Afrati et al., "Fuzzy joins using MapReduce", 2012).

Only distinct fingerprints are joined. An anchor is home to at most 64 and, for ``d = 2``, within range of at most
43,745, so no corpus can create a hot key. Fingerprints that provably have no neighbor are filtered out first.
"""

from functools import partial, reduce
from itertools import chain, combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.sql import quoted
from cohortcast.llm.arrays import (
    apply_to_slices,
    strings_to_bytes,
    find_words,
    lengths_to_offsets,
    concat_ranges,
)
from cohortcast.llm.components import connected_components
from cohortcast.llm.frames import (
    FINGERPRINT_BITS,
    DOCUMENT_KEY,
    bit_mask,
    document_key,
    join_lookup,
    restore_columns,
    stash_columns,
    store,
    stored,
    text_or_empty,
)
from cohortcast.llm.span_hashes import hash_spans
from cohortcast.operators.joins import attach_columns, salted_join
from cohortcast.runtime import create_local_df, compute_task_count

COVERING_RADIUS = 1
SHINGLE_SEED = 42
# Eight one-byte counters are packed into a 64-bit integer, so each can count 255 hashes before it overflows.
LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
MAX_BYTE_COUNT = 255
# A fingerprint has about 33, 680 and 10,600 anchors in range at distances 1, 2 and 3, and 130,000 at 4.
MAX_DISTANCE = 3
COPIES_PER_TASK = 1_200_000
# At distance 2 this gives ten blocking keys of about 38 bits, so collisions are rare among a billion fingerprints.
KEY_BLOCKS = 3
KEYS_PER_TASK = 100_000
# Each document key is 16 bytes.
MAX_BROADCAST_KEYS = 1_000_000


@stored
def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``is_first`` and the document key for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, and ``is_first`` flags that document, with ties broken by text hash.
    Null texts and texts without words have fingerprint 0 and are linked as usual. ``component_id`` is null only if
    every id in the component is null. Duplicate rows get identical results, and empty input returns no rows.

    Line deduplication can strip a near duplicate until it no longer matches anything. Pass the corpus from before
    that step as ``originals`` to restore the links. Its texts are linked as usual but produce no output rows, and
    each document is linked to the original with the same id if that original contains all of its lines. If several
    originals share an id, one is chosen by hash.
    """

    def build_fingerprints(df: DataFrame, *extra_cols: Column) -> DataFrame:
        fingerprint = shingle_fingerprint(text_or_empty(), shingle_words).alias(
            "fingerprint"
        )
        return store(
            df.select("doc_id", *document_key(), fingerprint, *extra_cols),
            "fingerprints",
        )

    if originals is None:
        fingerprints = build_fingerprints(documents)
        edges = find_near_duplicate_pairs(fingerprints, max_distance)
    else:
        line_hashes = F.transform(
            F.split(text_or_empty(), "\n"), lambda line: F.xxhash64(line)
        ).alias("lines")
        fingerprints = build_fingerprints(documents, line_hashes)
        original_fingerprints = build_fingerprints(originals, line_hashes)
        edges = find_near_duplicate_pairs(
            fingerprints.union(original_fingerprints), max_distance
        ).union(_links_to_originals(fingerprints, original_fingerprints))
    roots = connected_components(edges)

    with_roots = join_lookup(
        fingerprints.drop("lines"), roots.toDF("fingerprint", "root"), ["fingerprint"]
    )
    members = store(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "members"
    )
    member_key = F.struct(*DOCUMENT_KEY, "doc_id")
    groups = members.groupBy("root").agg(
        F.min(member_key).alias("first"), F.count("*").alias("n_members")
    )
    first_members = store(
        groups.filter("n_members > 1").select("root", "first"), "first-members"
    )
    first_key = F.coalesce("first", member_key)
    return join_lookup(members, first_members, ["root"]).select(
        "doc_id",
        "fingerprint",
        first_key["doc_id"].alias("component_id"),
        (first_key == member_key).alias("is_first"),
        *DOCUMENT_KEY,
    )


def _links_to_originals(
    fingerprints: DataFrame, original_fingerprints: DataFrame
) -> DataFrame:
    originals_by_id = original_fingerprints.groupBy("ordinal").agg(
        F.min_by(F.struct("fingerprint", "lines"), "digest").alias("original")
    )
    is_trimmed_copy = "fingerprint != original.fingerprint AND size(array_except(lines, original.lines)) = 0"
    trimmed_copies = salted_join(
        fingerprints, originals_by_id, ["ordinal"], "inner"
    ).filter(is_trimmed_copy)
    return trimmed_copies.selectExpr(
        "fingerprint AS left", "original.fingerprint AS right"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, with all its columns, even if rows are duplicated.

    The texts are joined only against the keys of documents that have rows to drop. They are not shuffled unless
    there are too many of those keys to broadcast.
    """
    groups = group_near_duplicates(documents, shingle_words, max_distance, originals)
    duplicate_keys = store(
        groups.groupBy(*DOCUMENT_KEY, "is_first")
        .count()
        .filter("NOT is_first OR count > 1"),
        "surplus",
    )
    tiebreaker = F.struct(
        *(quoted(name) for name in documents.columns if name != "text")
    ).cast("string")
    keyed_rows = stash_columns(documents, *document_key(), tiebreaker.alias("details"))
    deduplicated = attach_columns(
        keyed_rows,
        duplicate_keys.select(*DOCUMENT_KEY),
        DOCUMENT_KEY,
        "left_anti",
        MAX_BROADCAST_KEYS,
    )

    duplicated_first_keys = duplicate_keys.filter("is_first").select(*DOCUMENT_KEY)
    if not duplicated_first_keys.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy(*DOCUMENT_KEY).orderBy("details")
        )
        ranked_rows = join_lookup(
            keyed_rows, duplicated_first_keys, DOCUMENT_KEY, "left_semi"
        ).withColumn("copy", row_number)
        deduplicated = deduplicated.unionByName(
            ranked_rows.filter("copy = 1").drop("copy")
        )
    return restore_columns(deduplicated, documents, [])


def shingle_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bitwise majority of the XXH64 hashes of its word shingles, with A-Z lowercased.

    Every occurrence of a shingle counts. A text with fewer than ``shingle_words`` words is a single shingle.
    """
    return apply_to_slices(
        text, "long", lambda: partial(_compute_fingerprints, shingle_words)
    )


def _compute_fingerprints(shingle_words: int, strings: pa.Array) -> pa.Array:
    texts = strings_to_bytes(pc.ascii_lower(strings))
    words, word_starts = find_words(texts)
    joined_words = np.insert(words.values, words.offsets[1:], 0x20).tobytes()
    joined_offsets = words.offsets + np.arange(words.n_rows + 1)

    first_words = np.searchsorted(word_starts, texts.offsets)
    nonempty_rows = np.flatnonzero(np.diff(first_words))
    n_words = np.diff(first_words)[nonempty_rows]
    shingle_sizes = np.minimum(n_words, shingle_words)
    n_shingles = n_words - shingle_sizes + 1
    shingle_starts = concat_ranges(first_words[nonempty_rows], n_shingles)
    starts = joined_offsets[shingle_starts]
    ends = joined_offsets[shingle_starts + np.repeat(shingle_sizes, n_shingles)] - 1

    fingerprints = np.zeros(texts.n_rows, np.int64)
    fingerprints[nonempty_rows] = _majority_bits(
        hash_spans(joined_words, starts, ends - starts, SHINGLE_SEED), n_shingles
    )
    return pa.array(fingerprints)


def _majority_bits(hashes: np.ndarray, n_hashes: np.ndarray) -> np.ndarray:
    """For each run of ``n_hashes`` hashes, return the bits set in more than half of them. Runs must be non-empty."""
    run_starts = lengths_to_offsets(n_hashes)[:-1]
    chunk_starts = np.union1d(run_starts, np.arange(0, len(hashes), MAX_BYTE_COUNT))
    counters = [
        np.add.reduceat(hashes >> bit & LOW_BIT_OF_EACH_BYTE, chunk_starts)
        for bit in range(8)
    ]
    chunk_counts = np.stack(
        [packed.astype("<u8").view(np.uint8) for packed in counters], axis=1
    ).reshape(-1, FINGERPRINT_BITS)
    bit_counts = np.add.reduceat(
        chunk_counts, np.searchsorted(chunk_starts, run_starts), dtype=np.int64
    )
    return np.packbits(2 * bit_counts > n_hashes[:, None], bitorder="little").view(
        "<i8"
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return unique (``left``, ``right``) pairs of distinct ``fingerprint`` values within ``max_distance`` bits.

    Each fingerprint is replicated to all anchors within the covering radius plus ``max_distance`` and compared with
    the fingerprints that have that anchor as their home. A pair would match at both homes, so replicas for anchors
    greater than the fingerprint's own home are dropped before the shuffle.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Anchor points serve distances from 0 to {MAX_DISTANCE}; block tables serve larger ones"
        )
    spark = fingerprints.sparkSession
    masks_by_syndrome = _anchor_flip_masks(COVERING_RADIUS + max_distance)
    distinct_fingerprints = store(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    candidates = store(
        _drop_isolated(distinct_fingerprints, max_distance), "linkable-fingerprints"
    )
    # The replicas far outnumber the candidates, so they determine the task count. This also bounds the build side
    # that each task holds in memory, which a hash join cannot spill.
    replication_factor = sum(
        len(flip_masks) for _, flip_masks in masks_by_syndrome
    ) // (2 * FINGERPRINT_BITS)
    n_tasks = compute_task_count(
        spark, candidates.count() * max(replication_factor, 1), COPIES_PER_TASK
    )
    repartitioned = candidates.repartition(n_tasks, F.xxhash64("fingerprint"))
    with_home = repartitioned.withColumn(
        "syndrome", _syndrome(F.col("fingerprint"))
    ).withColumn(
        "home",
        F.expr("IF(syndrome = 0, fingerprint, fingerprint ^ shiftleft(1L, syndrome))"),
    )
    flip_masks = create_local_df(
        spark, masks_by_syndrome, "syndrome int, steps array<long>"
    )
    replicas = with_home.join(F.broadcast(flip_masks), "syndrome").select(
        "fingerprint", "home", F.explode("steps").alias("step")
    )
    probe_side = replicas.filter("(fingerprint ^ step) <= home").selectExpr(
        "fingerprint AS left", "step"
    )
    probe_side = probe_side.repartition(n_tasks, F.expr("left ^ step"))
    build_side = (
        with_home.selectExpr("fingerprint AS right", "home")
        .repartition(n_tasks, "home")
        .hint("shuffle_hash")
    )

    matches = probe_side.join(
        build_side,
        F.expr(f"(left ^ step) = home AND bit_count(left ^ right) <= {max_distance}"),
    )
    same_home = F.expr("bit_count(step) <= 1 AND step != 1")
    return matches.filter(~same_home | (F.col("left") < F.col("right"))).select(
        "left", "right"
    )


def _drop_isolated(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Drop fingerprints that cannot have a neighbor within ``max_distance`` bits. Some false positives remain.

    With the bits split into ``max_distance + KEY_BLOCKS`` blocks, two neighbors agree on at least ``KEY_BLOCKS``
    blocks. Each combination of that many blocks is a blocking key, so a fingerprint that shares no key has no
    neighbor. Fingerprints with the same key are only counted, never paired, and the number of bits outside the key
    bounds their count.
    """
    n_blocks = max_distance + KEY_BLOCKS
    blocks = [
        range(first_bit, FINGERPRINT_BITS, n_blocks) for first_bit in range(n_blocks)
    ]
    masks = [
        F.lit(bit_mask(chain(*key_blocks))).cast("long")
        for key_blocks in combinations(blocks, KEY_BLOCKS)
    ]
    n_tasks = compute_task_count(
        distinct_fingerprints.sparkSession,
        distinct_fingerprints.count() * len(masks),
        KEYS_PER_TASK,
    )
    repartitioned = distinct_fingerprints.repartition(
        n_tasks, F.xxhash64("fingerprint")
    )
    blocking_key = F.expr("fingerprint & mask")
    keyed = repartitioned.withColumn("mask", F.explode(F.array(*masks))).repartition(
        n_tasks, blocking_key
    )
    with_counts = keyed.withColumn(
        "n_holders", F.count("*").over(Window.partitionBy(blocking_key))
    )
    # Materialize before distinct() so that no task holds both the sorted keys and the deduplication hash table.
    return store(
        with_counts.filter("n_holders > 1").select("fingerprint"), "key-sharers"
    ).distinct()


def _syndrome(word: Column) -> Column:
    """Return the XOR of the positions of a word's set bits: 0 for an anchor, otherwise the bit to flip."""
    parity_masks = (
        bit_mask(
            position for position in range(FINGERPRINT_BITS) if position >> bit & 1
        )
        for bit in range(6)
    )
    return reduce(
        add,
        (
            F.bit_count(word.bitwiseAND(mask)) % 2 * 2**bit
            for bit, mask in enumerate(parity_masks)
        ),
    )


def _anchor_flip_masks(radius: int) -> list[tuple[int, list[int]]]:
    """For each of the 64 syndromes, list the XOR masks of at most ``radius`` bits that map its words to anchors."""
    masks: list[list[int]] = [[] for _ in range(FINGERPRINT_BITS)]
    for n_flips in range(radius + 1):
        for positions in combinations(range(FINGERPRINT_BITS), n_flips):
            masks[reduce(xor, positions, 0)].append(bit_mask(positions))
    return list(enumerate(masks))
