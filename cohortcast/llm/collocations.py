"""Mine collocations: frequent phrases whose parts rarely occur separately."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import named_exprs
from cohortcast.llm.frames import join_lookup, store, stored
from cohortcast.llm.frequent_phrases import DEFAULT_SHARDS, frequent_phrases
from cohortcast.operators.joins import sort_merge_join, salted_join

PHRASE_KEY = ["lang", "phrase"]
MAX_SCORE = 1_000_000
# Number of partial top-N lists merged per group at each level of the tree aggregation.
FAN_IN = 16


@stored
def mine_collocations(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    contained_percent: int = 80,
    n_shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Return one row per ``lang`` and ``phrase`` of 2 to ``max_words`` words occurring at least ``min_count`` times.

    Splitting a phrase after ``cut`` words gives two parts, with frequencies ``left_count`` and ``right_count``.
    ``score`` is their Dice coefficient, ``2 * count / (left_count + right_count)``, in millionths and rounded down.
    The lowest-scoring split is used, with ties going to the first. ``lang_words`` is the language's total word count.

    A phrase is dropped as subsumed if a single longer frequent phrase containing it has at least
    ``contained_percent`` percent of its count. Phrases come from ``frequent_phrases``: a null language becomes
    ``und``, null text is treated as empty, texts are never truncated, duplicate rows are each counted, and other
    columns are ignored. Empty input produces no rows.
    """
    counts_df = store(
        frequent_phrases(documents, min_count, max_words, n_shards), "frequent-phrases"
    )
    candidates_df = store(
        _drop_subsumed_phrases(counts_df.filter("n_words > 1"), contained_percent),
        "free-phrases",
    )
    totals_df = counts_df.filter("n_words = 0").selectExpr(
        "lang", "count AS lang_words"
    )
    return join_lookup(
        _join_weakest_split(candidates_df, counts_df), totals_df, ["lang"], "inner"
    )


def _drop_subsumed_phrases(phrases_df: DataFrame, contained_percent: int) -> DataFrame:
    """Drop phrases subsumed by a longer phrase. Checking one-word extensions is sufficient: any longer extension
    contains a one-word extension that is at least as frequent.
    """
    subphrases_expr = "array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words))"
    subphrases_df = phrases_df.filter("n_words > 2").selectExpr(
        "lang", f"explode({subphrases_expr}) AS phrase", "count"
    )
    longer_counts_df = subphrases_df.groupBy(*PHRASE_KEY).agg(
        F.max("count").alias("longer_count")
    )
    not_subsumed = f"100BD * nvl(longer_count, 0) < {contained_percent}BD * count"
    return (
        sort_merge_join(phrases_df, longer_counts_df, PHRASE_KEY, "left")
        .filter(not_subsumed)
        .drop("longer_count")
    )


def _join_weakest_split(phrases_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Attach the lowest-scoring split to each phrase.

    Every part of a frequent phrase is also frequent, so ``counts_df`` contains them all. The join is salted because
    common words appear in many phrases and skew the join key.
    """
    splits_df = phrases_df.selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
    parts_expr = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - n_words))"
    parts_df = splits_df.selectExpr(
        *PHRASE_KEY, "count", "cut", f"posexplode({parts_expr}) AS (side, part)"
    )
    joined_df = salted_join(
        parts_df,
        counts_df.selectExpr("lang", "phrase AS part", "count AS n"),
        ["lang", "part"],
        "inner",
    )
    # After sorting, the part counts alternate left, right, from the first split to the last.
    grouped_df = joined_df.groupBy(*PHRASE_KEY, "count").agg(
        *named_exprs(n="sort_array(collect_list(struct(cut, side, n))).n")
    )
    left_count = "n[2 * cut - 2]"
    right_count = "n[2 * cut - 1]"
    score_expr = f"({2 * MAX_SCORE}BD * count) DIV (0BD + {left_count} + {right_count})"
    split_expr = f"struct({score_expr} AS score, cut AS cut, {left_count} AS left_count, {right_count} AS right_count)"
    min_split_expr = f"array_min(transform(sequence(1, int(size(n) / 2)), cut -> {split_expr})) AS weakest"
    return grouped_df.selectExpr(*PHRASE_KEY, "count", min_split_expr).select(
        *PHRASE_KEY, "count", "weakest.*"
    )


def top_collocations(collocations_df: DataFrame, n_top: int) -> DataFrame:
    """Return the top ``n_top`` rows per language of materialized ``mine_collocations`` output, with a 1-based ``rank``.

    Rows are ordered by score descending, count descending, then the phrase's UTF-8 bytes. A tree aggregation with
    about ``FAN_IN * n_top`` rows per group avoids ranking an entire language in one task.
    """
    detail_columns = [name for name in collocations_df.columns if name != "lang"]
    entry = F.struct(
        -F.col("score"),
        -F.col("count"),
        "phrase",
        F.struct(*detail_columns).alias("details"),
    )
    top_n_agg = F.slice(F.sort_array(F.collect_list("entry")), 1, n_top).alias(
        "leaders"
    )

    entries_df = collocations_df.select(
        "lang", F.xxhash64("phrase").alias("heat"), entry.alias("entry")
    )
    n_rows, n_buckets = collocations_df.count(), 1
    while n_buckets * FAN_IN * n_top < n_rows:
        n_buckets *= FAN_IN
    while n_buckets > 1:
        buckets_df = entries_df.groupBy(
            "lang", F.pmod("heat", n_buckets).alias("heat")
        ).agg(top_n_agg)
        entries_df = buckets_df.select(
            "lang", "heat", F.explode("leaders").alias("entry")
        )
        n_buckets = n_buckets // FAN_IN
    ranked_df = (
        entries_df.groupBy("lang")
        .agg(top_n_agg)
        .select("lang", F.posexplode("leaders").alias("place", "entry"))
    )
    return ranked_df.select(
        "lang", (F.col("place") + 1).cast("long").alias("rank"), "entry.details.*"
    )
