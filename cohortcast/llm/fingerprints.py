"""Weighted SimHash document fingerprints and near-duplicate search within a Hamming radius.

The search follows Manku, Jain and Das Sarma (2007). A fingerprint is split into ``radius + 3`` blocks, so any two
within the radius match in at least three blocks. There is one hash table per combination of three blocks, which are
permuted to the front to form the key; only fingerprints with equal keys are compared.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import named_exprs
from cohortcast.llm.frames import (
    FINGERPRINT_BITS,
    DOCUMENT_KEY,
    bind_once,
    document_key,
    join_lookup,
    store,
    stored,
    text_or_empty,
    words,
)
from cohortcast.operators.joins import sort_merge_join

KEY_BLOCKS = 3
# Longer words are rarer and more informative, up to about this many characters.
FULL_WEIGHT_LENGTH = 12
SLICE_FINGERPRINTS = 256


def fingerprint_documents(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id``, the document key, the ``keep`` columns and a 64-bit ``fingerprint`` for each input row.

    Terms are lowercased words, weighted by ``length * (1 + ln(count))``. Each term adds its weight to the bits set in
    its hash and subtracts it from the others. A fingerprint bit is 1 where the sum is positive.
    Weights are integers and depend only on the text, so equal texts have equal fingerprints in any corpus.

    A text that is null or has no words gets fingerprint 0. Null ids and duplicate rows are preserved, empty input
    returns no rows, and other columns are ignored. Weights are summed map-side, so one row per document is shuffled.
    """
    terms = F.posexplode_outer(_weighted_terms(text_or_empty())).alias("number", "term")
    group_cols = ["doc_id", *DOCUMENT_KEY, *keep]
    exploded = documents.select("doc_id", *document_key(), *keep, "text").select(
        *group_cols, terms
    )
    term_weights = exploded.select(
        *group_cols,
        "number",
        *named_exprs(hash="nvl(term.hash, 0)", weight="nvl(term.weight, 0)"),
    )
    # Shifting into the sign bit and sign-extending maps an unset bit to -1 and a set bit to 1, without branching.
    bit_sums = [
        f"sum((shiftright(shiftleft(~hash, {FINGERPRINT_BITS - 1 - bit}), {FINGERPRINT_BITS - 1}) | 1) * weight)"
        for bit in range(FINGERPRINT_BITS)
    ]
    fingerprint_sql = " | ".join(
        f"IF({bit_sum} > 0, shiftleft(1L, {bit}), 0L)"
        for bit, bit_sum in enumerate(bit_sums)
    )
    aggregated = term_weights.groupBy(*group_cols).agg(
        F.expr(fingerprint_sql).alias("fingerprint"),
        F.expr("count_if(coalesce(number, 0) = 0)").alias("n_rows"),
    )
    return aggregated.withColumn("copy", F.expr("explode(sequence(1, n_rows))")).drop(
        "n_rows", "copy"
    )


def _weighted_terms(text: Column) -> Column:
    """Return the hash and weight of each distinct term. Words are sorted so term counts are run lengths."""

    def compute_weights(terms: Column) -> Column:
        run_ends = F.transform(
            terms, lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i + 1)), i)
        )

        def runs_to_structs(end_indices: Column) -> Column:
            def build_term_struct(end: Column, run_index: Column) -> Column:
                count = end - F.coalesce(F.get(end_indices, run_index - 1), F.lit(-1))
                length = F.least(F.length(terms[end]), F.lit(FULL_WEIGHT_LENGTH))
                weight = F.when(count == 1, length).otherwise(
                    F.floor(length * (1 + F.ln(count)))
                )
                return F.struct(
                    F.xxhash64(terms[end]).alias("hash"), weight.alias("weight")
                )

            return F.transform(end_indices, build_term_struct)

        return bind_once(F.array_compact(run_ends), runs_to_structs)

    return bind_once(F.sort_array(words(F.lower(text))), compute_weights)


def distance(first: Column, second: Column) -> Column:
    return F.bit_count(first.bitwiseXOR(second))


def likeness(first: Column, second: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints. Unrelated texts score about 0.5."""
    return 1 - distance(first, second) / FINGERPRINT_BITS


def fingerprint_to_hex(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


def near_fingerprints(
    fingerprints: DataFrame, radius: int = 3, key_blocks: int = KEY_BLOCKS
) -> DataFrame:
    """Return the unique pairs ``left`` < ``right`` of ``fingerprint`` values within Hamming distance ``radius``.

    To handle skew, a hot key is split into slices, and each pair of slices is compared in a separate task.
    The key space should exceed the number of fingerprints. At radius 3, ``key_blocks=3`` gives 20 tables with 32-bit
    keys, and ``key_blocks=5`` gives 56 tables with 40-bit keys.
    """
    distinct_fingerprints = fingerprints.select("fingerprint").dropna().distinct()
    keys = _table_keys(F.col("fingerprint"), radius, key_blocks)
    entries = store(
        distinct_fingerprints.select(
            "fingerprint", F.posexplode(keys).alias("table", "key")
        ),
        "block-tables",
    )
    slice_counts = entries.groupBy("table", "key").agg(
        F.ceil(F.count("*") / SLICE_FINGERPRINTS).alias("n_slices")
    )
    hot_keys = store(slice_counts.filter("n_slices > 1"), "crowded-keys")
    sized_entries = join_lookup(entries, hot_keys, ["table", "key"]).fillna(
        {"n_slices": 1}
    )

    slice_id = F.pmod(F.xxhash64("fingerprint"), F.col("n_slices"))
    join_keys = ["table", "key", "low_slice", "high_slice"]
    higher_slices = F.sequence(slice_id, F.col("n_slices") - 1)
    lower_slices = F.sequence(F.lit(0), slice_id)
    low_df = sized_entries.select(
        "table", "key", slice_id, F.explode(higher_slices), "fingerprint"
    ).toDF(*join_keys, "low")
    high_df = sized_entries.select(
        "table", "key", F.explode(lower_slices), slice_id, "fingerprint"
    ).toDF(*join_keys, "high")

    low, high = F.col("low"), F.col("high")
    first_matching_table = (
        F.array_position(
            _table_keys(low.bitwiseXOR(high), radius, key_blocks), F.lit(0).cast("long")
        )
        - 1
    )
    is_canonical_order = (F.col("low_slice") < F.col("high_slice")) | (low < high)
    is_unique_match = (
        is_canonical_order
        & (distance(low, high) <= radius)
        & (F.col("table") == first_matching_table)
    )
    pairs = sort_merge_join(low_df, high_df, join_keys).filter(is_unique_match)
    return pairs.select(
        F.least(low, high).alias("left"), F.greatest(low, high).alias("right")
    )


def _table_keys(fingerprint: Column, radius: int, key_blocks: int) -> Column:
    """Return an array with one key per hash table: the leading blocks of the permuted fingerprint."""
    n_blocks = radius + key_blocks
    if not 2 <= key_blocks <= n_blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"A key needs two blocks or more, and the radius must be from 0 to {FINGERPRINT_BITS - key_blocks}"
        )
    block_offsets = [
        FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)
    ]

    def append_block(key: Column, block: int) -> Column:
        width = block_offsets[block + 1] - block_offsets[block]
        bits = F.shiftrightunsigned(fingerprint, block_offsets[block]).bitwiseAND(
            2**width - 1
        )
        return F.shiftleft(key, width).bitwiseOR(bits)

    block_combinations = combinations(range(n_blocks), key_blocks)
    return F.array(
        *(
            reduce(append_block, blocks, F.lit(0).cast("long"))
            for blocks in block_combinations
        )
    )


def count_neighbours(
    prints: DataFrame, radius: int = 3, key_blocks: int = KEY_BLOCKS
) -> DataFrame:
    """Add neighbour statistics to a materialized DataFrame of ``doc_id`` and ``fingerprint``: ``n_near``, the number
    of other rows within ``radius`` bits, and ``first_near_id``, the smallest id among those rows and the row itself.

    Duplicate rows count as neighbours. A null fingerprint has no neighbours, and ``first_near_id`` is null only if all
    of the ids are null. Empty input returns no rows, and existing columns with the output names are overwritten.
    """
    neighbour_stats = _neighbourhoods(prints, radius, key_blocks)
    joined = join_lookup(
        prints.drop("n_near", "first_near_id"), neighbour_stats, ["fingerprint"]
    )
    return joined.fillna({"n_near": 0}).withColumn(
        "first_near_id", F.coalesce("first_near_id", "doc_id")
    )


@stored
def _neighbourhoods(prints: DataFrame, radius: int, key_blocks: int) -> DataFrame:
    """Compute ``n_near`` and ``first_near_id`` for each fingerprint whose rows have at least one neighbour."""
    fingerprint_stats = prints.groupBy("fingerprint").agg(
        F.count("*").alias("n_rows"), F.min("doc_id").alias("first_id")
    )
    fingerprint_stats = store(fingerprint_stats, "fingerprint-holders")
    pairs = near_fingerprints(fingerprint_stats, radius, key_blocks)
    edges = pairs.selectExpr(
        "stack(2, left, right, right, left) AS (centre, fingerprint)"
    )
    neighbours = join_lookup(
        store(edges, "near-fingerprints"), fingerprint_stats, ["fingerprint"], "inner"
    )
    neighbours_with_self = neighbours.unionByName(
        fingerprint_stats.withColumn("centre", F.col("fingerprint"))
    )
    totals = neighbours_with_self.groupBy(F.col("centre").alias("fingerprint")).agg(
        (F.sum("n_rows") - 1).alias("n_near"), F.min("first_id").alias("first_near_id")
    )
    return totals.filter("n_near > 0")
