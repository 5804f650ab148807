"""Exact substring deduplication: remove long byte strings seen in an earlier document, using sharded suffix arrays."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.arrays import strings_to_bytes, run_start_mask
from cohortcast.llm.burrows_wheeler import min_owner_per_window
from cohortcast.llm.frames import (
    DOCUMENT_KEY,
    bind_once,
    document_key,
    join_by_document,
    join_lookup,
    restore_columns,
    stash_columns,
    store,
    stored,
    text_or_empty,
)
from cohortcast.llm.passage_routing import (
    PASSAGE_SCHEMA,
    slice_passages,
    route_passages,
)
from cohortcast.runtime import get_shuffle_partitions, union_all

SHARD_BYTES = 1 << 17
PARTS_PER_BATCH = 1024
ORIGINAL, REPEATED, UNDECIDED = range(3)


def remove_repeated_substrings(
    documents: DataFrame, min_length: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every UTF-8 substring of ``min_length`` bytes that also occurs in a document with a smaller ``doc_id``.

    Adds ``removed_spans``, the maximal removed byte ranges [``start``, ``end``), and ``kept_bytes``, the remaining
    bytes concatenated. A span boundary can fall inside a character, so ``kept_bytes`` is binary. Substrings are matched
    against the original input and never span documents. ``shard_bytes`` only affects performance.

    Nothing is removed from null, empty or short texts. Rows with the same id, including duplicate rows, are not
    deduplicated against each other, and null ids sort last. Empty input returns no rows, and existing columns with an
    output column's name are overwritten.
    """
    content = text_or_empty().cast("binary").alias("content")
    full_texts = documents.select(*document_key(), F.lit(0).alias("start"), content)
    spans = _repeated_spans(full_texts, min_length, shard_bytes)

    joined = join_by_document(stash_columns(documents, *document_key()), spans)
    with_spans = joined.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array())
    )
    result = restore_columns(with_spans, documents, ["removed_spans"])
    return result.withColumn(
        "kept_bytes",
        bind_once(content, lambda data: _remove_spans(data, F.col("removed_spans"))),
    )


@stored
def _repeated_spans(passages: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return each document's ``removed_spans``, covering exactly the windows that occur in an earlier document.

    A ``home`` group larger than a shard is split into parts, and its home passage is replicated to every part, which
    resolves all copies of that passage. Other windows may have their duplicate in a different part, so they are
    rerouted with full windows as anchors. A window's home then contains that exact window, barring hash collisions.
    """
    has_duplicate_ids = (
        not passages.groupBy("ordinal").count().filter("count > 1").isEmpty()
    )
    if has_duplicate_ids:
        passages = store(passages.distinct(), "distinct-texts")
    repeated_dfs = [passages.limit(0)]
    for attempt in count():
        n_bytes = passages.agg(F.sum(F.length("content"))).first()[0]
        if not n_bytes:
            return _merge_spans(union_all(repeated_dfs))
        anchor_length = window if attempt else math.ceil(window / 2)
        routed = route_passages(
            passages,
            n_bytes,
            window,
            anchor_length,
            seed=attempt,
            ids_repeat=has_duplicate_ids,
        )
        shards = _assign_shards(store(routed, "routed-passages"), shard_bytes).groupBy(
            "shard"
        )
        classified = shards.applyInArrow(
            lambda shard: _find_shard_repeats(shard, window),
            f"{PASSAGE_SCHEMA}, repeated boolean",
        )
        classified = store(classified, "judged-passages")
        repeated_dfs.append(classified.filter("repeated").drop("repeated"))
        passages = classified.filter("NOT repeated").drop("repeated")


def _assign_shards(routed: DataFrame, shard_bytes: int) -> DataFrame:
    """Add ``shard`` and ``is_split``. Small ``home`` groups share a shard; large ones are salted across several."""
    home_sizes = store(
        routed.groupBy("home").agg(F.sum(F.length("content")).alias("n_bytes")),
        "home-sizes",
    )
    n_shards = (home_sizes.agg(F.sum("n_bytes")).first()[0] or 0) // shard_bytes + 1
    split_homes = home_sizes.select(
        "home", F.ceil(F.col("n_bytes") / shard_bytes).alias("n_parts")
    ).filter("n_parts > 1")

    with_n_parts = join_lookup(routed, split_homes, ["home"]).fillna({"n_parts": 1})
    is_split = F.col("n_parts") > 1
    salt = F.pmod(F.xxhash64(*DOCUMENT_KEY, "start"), "n_parts")
    salted = with_n_parts.filter(~(F.col("is_home") & is_split)).withColumn(
        "part", salt
    )
    assigned = salted.unionByName(
        _replicate_to_parts(with_n_parts.filter(F.col("is_home") & is_split))
    )
    shard = F.pmod(F.xxhash64("home", "part"), n_shards).alias("shard")
    return assigned.select(
        *DOCUMENT_KEY, "start", "content", "is_home", is_split.alias("is_split"), shard
    )


def _replicate_to_parts(passages: DataFrame) -> DataFrame:
    """Replicate each row once per ``part``, repartitioning by batch first so no single task creates all the copies."""
    batches = passages.withColumn(
        "first_part", F.expr(f"explode(sequence(0, n_parts - 1, {PARTS_PER_BATCH}))")
    )
    repartitioned = batches.repartition(
        get_shuffle_partitions(passages.sparkSession), "home", "first_part"
    )
    parts_expr = f"explode(sequence(first_part, least(first_part + {PARTS_PER_BATCH}, n_parts) - 1))"
    return repartitioned.withColumn("part", F.expr(parts_expr)).drop("first_part")


def _find_shard_repeats(shard: pa.Table, window: int) -> pa.Table:
    """Index a shard and return its runs of repeated windows and of undecided windows."""
    contents = strings_to_bytes(shard["content"].combine_chunks())
    row_indices = np.repeat(np.arange(contents.n_rows), contents.lengths)
    is_window_start = (
        np.arange(len(row_indices)) + window <= contents.offsets[row_indices + 1]
    )
    owners = np.where(
        is_window_start,
        shard["ordinal"].to_numpy()[row_indices],
        np.iinfo(np.int64).max,
    )

    may_match_elsewhere = shard["is_split"].to_numpy() & ~shard["is_home"].to_numpy()
    statuses = np.where(may_match_elsewhere, UNDECIDED, ORIGINAL)[row_indices]
    statuses[min_owner_per_window(contents.values, owners, window) < owners] = REPEATED
    statuses[~is_window_start] = ORIGINAL

    run_bounds = np.append(
        np.flatnonzero(run_start_mask(statuses, row_indices)), len(row_indices)
    )
    output_mask = statuses[run_bounds[:-1]] != ORIGINAL
    starts = run_bounds[:-1][output_mask]
    ends = run_bounds[1:][output_mask] + window - 1
    return slice_passages(shard, contents, starts, ends).append_column(
        "repeated", pa.array(statuses[starts] == REPEATED)
    )


def _merge_spans(passages: DataFrame) -> DataFrame:
    """Merge the overlapping or adjacent byte ranges of each document's passages."""
    spans = passages.select(
        *DOCUMENT_KEY, "start", (F.col("start") + F.length("content")).alias("end")
    )
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", (F.col("start") > F.coalesce(prev_max_end, F.lit(-1))).cast("int")
    )
    with_span_ids = flagged.withColumn("span", F.sum("opens").over(window_spec))
    merged = with_span_ids.groupBy(*DOCUMENT_KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return merged.groupBy(*DOCUMENT_KEY).agg(sorted_spans.alias("removed_spans"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans. Joining them as strings takes linear time and preserves every byte."""

    def get_gap_before(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, index)["start"], F.length(data))
        return F.substring(data, start + 1, end - start).cast("string")

    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(spans)), get_gap_before), ""
    ).cast("binary")
