"""Aggregate the token links from ``token_alignment`` over a corpus to build a mapping between the two vocabularies."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import named_exprs
from cohortcast.llm.arrays import (
    RaggedArray,
    lists_to_ragged,
    lengths_to_offsets,
    make_struct_array,
    iter_slices,
)
from cohortcast.llm.frames import (
    join_lookup,
    restore_columns,
    stash_columns,
    store,
    stored,
)
from cohortcast.llm.token_alignment import HALF_BITS

# Each broadcast pair takes 17 bytes.
MAX_BROADCAST_PAIRS = 1 << 21
LINK_STAT_COLUMNS = ("n_links", "n_best", "count_sum")
LINK_STATS_SCHEMA = "n_links long, n_best long, count_sum long, rare_pairs array<long>, rare_links array<int>"


@stored
def count_linked_pairs(aligned: DataFrame) -> DataFrame:
    """Return one row per linked id pair: ``id_pair``, ``a_id``, ``b_id`` and ``n_documents``, the number of rows that
    link it, including duplicate rows. ``is_best`` flags the highest count for each ``a_id``, including ties.

    Counts are pre-aggregated in each task before the shuffle, so a pair present in every document is not a hot key.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair_lists in (
            batch["id_pairs"][row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["id_pairs"])
        ):
            pairs = pa.table({"id_pair": pc.list_flatten(pair_lists)})
            yield from pairs.group_by("id_pair", use_threads=False).aggregate(
                [([], "count_all")]
            ).to_batches()

    partial_counts = aligned.select("id_pairs").mapInArrow(
        pre_aggregate, "id_pair long, count_all long"
    )
    merged = partial_counts.groupBy("id_pair").agg(
        F.sum("count_all").alias("n_documents")
    )
    id_columns = named_exprs(
        a_id=f"int(shiftright(id_pair, {HALF_BITS}))",
        b_id=f"int(id_pair % {1 << HALF_BITS})",
    )
    counts = store(merged.select("id_pair", *id_columns, "n_documents"), "pair-counts")
    max_counts = counts.groupBy("a_id").agg(F.max("n_documents").alias("highest"))
    return join_lookup(counts, max_counts, ["a_id"]).select(
        *counts.columns, *named_exprs(is_best="n_documents = highest")
    )


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Score each document's links by corpus frequency, using the materialised ``counts`` from ``count_linked_pairs``.

    Adds ``n_links``, ``n_best`` (the number of links whose pair has ``is_best`` set) and ``count_sum`` (the sum of
    ``n_documents`` over the links). All are 0 for a document without links, and a pair missing from ``counts`` only
    contributes to ``n_links``. Duplicate rows get the same result, and empty input returns no rows. Existing columns
    with the same name as an output column are overwritten.

    At most ``max_broadcast_pairs`` pairs are broadcast: all of them if they fit, otherwise those with more than
    ``1 / max_broadcast_pairs`` of the total count. Only the links of the remaining, rare pairs are shuffled.
    """
    n_pairs, total_count = counts.agg(F.count("*"), F.sum("n_documents")).first()
    rare_threshold = (
        total_count // max_broadcast_pairs if n_pairs > max_broadcast_pairs else 0
    )
    is_rare = F.col("n_documents") <= rare_threshold
    scored = stash_columns(
        aligned, F.inline(F.array(_score_by_broadcast(counts.filter(~is_rare))))
    )
    return restore_columns(
        _add_rare_links(scored, counts.filter(is_rare)) if rare_threshold else scored,
        aligned,
        LINK_STAT_COLUMNS,
    )


def _score_by_broadcast(frequent_pairs: DataFrame) -> Column:
    table = (
        frequent_pairs.select("id_pair", "n_documents", "is_best")
        .toArrow()
        .sort_by("id_pair")
    )
    # Append a sentinel greater than every real pair so the binary search always returns a valid index.
    columns_and_sentinels = zip(
        table.columns, (np.iinfo(np.int64).max, 0, False), strict=True
    )
    broadcast_lookup = frequent_pairs.sparkSession.sparkContext.broadcast(
        [
            np.append(column.to_numpy(), sentinel)
            for column, sentinel in columns_and_sentinels
        ]
    )

    def score_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for pairs, links in batches:
            for row_slice in iter_slices(pairs):
                yield _score_batch(
                    lists_to_ragged(pairs[row_slice]),
                    lists_to_ragged(links[row_slice]).values,
                    *broadcast_lookup.value,
                )

    return F.arrow_udf(score_batches, LINK_STATS_SCHEMA)("id_pairs", "pair_links")


def _score_batch(
    pairs: RaggedArray,
    links: np.ndarray,
    frequent_pairs: np.ndarray,
    counts: np.ndarray,
    is_best: np.ndarray,
) -> pa.Array:
    encoded = pa.array(pairs.values).dictionary_encode()
    indices = np.searchsorted(frequent_pairs, encoded.dictionary.to_numpy())[
        encoded.indices.to_numpy()
    ]
    is_rare = frequent_pairs[indices] != pairs.values
    frequent_links = np.where(is_rare, 0, links)
    rare_offsets = lengths_to_offsets(is_rare)[pairs.offsets]

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[pairs.offsets])

    return make_struct_array(
        n_links=sum_per_document(links),
        n_best=sum_per_document(frequent_links * is_best[indices]),
        count_sum=sum_per_document(frequent_links * counts[indices]),
        rare_pairs=RaggedArray(pairs.values[is_rare], rare_offsets).as_lists(),
        rare_links=RaggedArray(links[is_rare], rare_offsets).as_lists(),
    )


def _add_rare_links(rated: DataFrame, rare: DataFrame) -> DataFrame:
    """Add the rare links' scores, using a hash of those links as the join key since equal links have equal sums."""
    rated = store(
        rated.withColumn("rest", F.expr("md5(string(struct(rare_pairs, rare_links)))")),
        "partly-rated",
    )
    joined = join_lookup(rated, _sum_rare_links(rated, rare), ["rest"])
    return joined.withColumns(
        {
            name: F.expr(f"{name} + nvl(rare_{name}, 0)")
            for name in ("n_best", "count_sum")
        }
    )


@stored
def _sum_rare_links(rated: DataFrame, rare: DataFrame) -> DataFrame:
    links = rated.selectExpr(
        "rest", "inline(arrays_zip(rare_pairs, rare_links)) AS (id_pair, n)"
    ).distinct()
    sums = named_exprs(
        rare_n_best="sum(IF(is_best, n, 0))", rare_count_sum="sum(n * n_documents)"
    )
    return (
        join_lookup(store(links, "rare-links"), rare, ["id_pair"], "inner")
        .groupBy("rest")
        .agg(*sums)
    )
