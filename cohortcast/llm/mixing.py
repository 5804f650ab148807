"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size blocks of words.

Blocks (the ``seats``) are allocated by highest quotient to sources, then to each source's shard groups (``district``),
then to each group's shards. A partial block corrects any difference between the whole blocks and a source's target.
Each shard's documents form a ring in seeded order. The ring is split into blocks, and the shard samples its quota of
consecutive blocks from a seeded starting block, making multiple passes if the source is upsampled.

Sampling consecutive blocks splits at most two documents per shard, and these boundary documents define the whole
selection: any other document is selected according to whether its sampling hash (``draw``) lies between theirs. Texts
are therefore joined to one row per shard and never sorted. The number of distinct documents per shard and of shards
per group is bounded, so a skewed source is spread over many tasks. No task processes all sources either, so sources
can be as fine-grained as web domains.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.sql import literal, named_exprs
from cohortcast.llm.frames import (
    ASCII_WHITESPACE,
    WORD_PATTERN,
    document_key,
    join_lookup,
    restore_columns,
    apply_text_operator,
    stash_columns,
    store,
    stored,
    text_or_empty,
)
from cohortcast.llm.ranking import with_rank, with_group_aggregates
from cohortcast.operators.joins import sort_merge_join

DISTRICT_SHARDS = 4096
# Sum weights as decimals so the result does not depend on row order.
WEIGHT_TYPE = "decimal(38, 18)"
SHARD_KEY = ["source_key", "shard"]
SHARD_GROUP_KEY = ["source_key", "district"]
PLAN_COLUMNS = [
    "size",
    "source_size",
    "target",
    "shard",
    "quota",
    "taken",
    "first_word",
]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mixture of ``share`` times the corpus word count, using each source at most ``max_epochs`` times.

    By default each source meets its word target exactly, which splits up to two documents per shard. With
    ``whole_documents`` nothing is split: those two are rounded down or up to minimise the change in the shard's word
    count, which is at most half the longer document. Both guarantees hold for any corpus size.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    block_words: int = 1024
    shard_documents: int = 2048
    whole_documents: bool = False


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    ranked = with_rank(
        documents.select("source").distinct(), [], F.col("source").asc_nulls_last()
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("rank") - 1) % len(cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mixture(documents: DataFrame, weights: DataFrame, **settings) -> DataFrame:
    """Compute how many words to sample from each document. ``settings`` are passed to ``MixSettings``.

    Words are allocated to sources in proportion to ``weight``, to 18 decimal places; sources without a positive weight
    get none. Any allocation above a source's epoch cap is redistributed. Replaces ``text`` with ``size`` (word count),
    ``source_size``, ``target``, ``shard``, ``quota`` (the shard's block count), ``taken`` (words sampled from the
    document, including repeats) and ``first_word`` (their 0-based start offset). Sampling wraps around from a
    document's last word to its first. The result depends on the rows and the seed, but not on row order or
    partitioning. Texts are read once.

    A null source is treated as a separate source. A null or wordless text has size 0 and is not sampled. Rows with the
    same id and text all count and are sampled identically, so splitting them can miss the target by half a word each.
    Ties between quotients are broken by a hash of the source. Empty input returns no rows. Existing columns with the
    same name as an output column are overwritten.
    """
    rules = MixSettings(**settings)
    metadata = documents.drop("text")
    sized = store(
        stash_columns(
            documents, *_sampling_columns(rules), _word_count(), only=metadata.columns
        ),
        "sizes",
    )
    return restore_columns(
        _with_words_taken(sized, _select(sized, weights, rules), F.col("size")),
        metadata,
        PLAN_COLUMNS,
    )


def mix_documents(documents: DataFrame, weights: DataFrame, **settings) -> DataFrame:
    """Build the mixture planned by ``plan_mixture``, with the input schema and one row per sampled copy of a document.

    Full copies are unchanged. A partial copy contains only the words covered by the selected blocks. If those are a
    document's tail and head, each becomes a separate row so that non-adjacent words are never concatenated.
    Texts are shuffled only if there are too many shards to broadcast.
    """
    rules = MixSettings(**settings)
    size = F.col("size")
    first_word = F.col("first_word")
    n_words = F.col("n_words")
    remainder = F.col("taken") % size

    def make_span(offset: Column, length: Column) -> Column:
        return F.struct(offset.cast("long").alias("n_before"), length.alias("n_words"))

    full_spans = F.array_repeat(
        make_span(F.lit(0), size), F.expr("int(taken DIV size)")
    )
    partial_spans = F.array(
        make_span(first_word, F.least(remainder, size - first_word)),
        make_span(F.lit(0), first_word + remainder - size),
    )
    spans = F.concat(
        full_spans, F.filter(partial_spans, lambda span: span["n_words"] > 0)
    )
    words_with_whitespace = F.regexp_extract_all(
        "text", F.lit(rf"\G[{ASCII_WHITESPACE}]*+{WORD_PATTERN}"), 0
    )
    span_text = F.array_join(
        F.slice(words_with_whitespace, F.col("n_before") + 1, n_words), ""
    )
    trimmed = F.when(
        F.col("n_before") > 0, F.ltrim(span_text, F.lit(ASCII_WHITESPACE))
    ).otherwise(span_text)
    text = F.when(n_words < size, trimmed).otherwise(F.col("text"))
    # Documents that are not on a selection boundary are only sampled whole, so they can be treated as one word long.
    effective_size = F.coalesce(
        F.col("edge.size"), text_or_empty().rlike(WORD_PATTERN).cast("long")
    )

    def sample_documents(df: DataFrame) -> DataFrame:
        sized = store(df.select(*_sampling_columns(rules), _word_count()), "sizes")
        planned = _with_words_taken(
            df.select("*", *_sampling_columns(rules)),
            _select(sized, weights, rules),
            effective_size,
        )
        return (
            planned.filter("taken > 0")
            .select("*", F.inline(spans))
            .withColumn("text", text)
        )

    return apply_text_operator(documents, ["doc_id", "source"], sample_documents)


def apportion(df: DataFrame, group_cols: Sequence[str], id_col: str) -> DataFrame:
    """Add ``quota``, each row's share of its group's ``seats``, by highest quotient ``votes`` / 1, 3, 5 and so on.

    Sainte-Laguë rounds each row's share of an adjusted total that is within half a seat per row of ``seats``.
    Seats below that range are guaranteed, so only about three quotients per row are ranked, regardless of ``seats``.
    If ``group_cols`` is empty, all rows form a single group, which can then be arbitrarily large.
    """
    fraction = F.coalesce(F.try_divide("votes", "all_votes"), F.lit(0))
    margin = F.col("n_parties") / 2
    with_bounds = with_group_aggregates(
        df, group_cols, all_votes=F.sum("votes"), n_parties=F.count("*")
    ).withColumns(
        {
            "certain": F.greatest(
                F.floor(fraction * (F.col("seats") - margin)), F.lit(0)
            ),
            "possible": F.ceil(fraction * (F.col("seats") + margin)),
        }
    )
    with_totals = with_group_aggregates(
        with_bounds, group_cols, n_certain=F.sum("certain")
    )

    candidates = with_totals.withColumn(
        "held", F.explode(F.sequence("certain", "possible"))
    )
    quotient = F.col("votes") / (2 * F.col("held") + 1)
    ranked = with_rank(candidates, group_cols, quotient.desc(), id_col, "held")
    extra_seats = F.expr("count_if(rank <= seats - n_certain AND votes > 0)")
    return ranked.groupBy(*df.columns).agg(
        (F.min("certain") + extra_seats).alias("quota")
    )


def _source_key() -> Column:
    """Return a short, non-null key for any ``source`` value."""
    return F.md5(
        F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    ).alias("source_key")


def _sampling_columns(rules: MixSettings) -> list[Column]:
    """Return the source key and ``draw``, the seeded hash that determines a document's shard and ring position."""
    return [_source_key(), F.xxhash64(F.lit(rules.seed), *document_key()).alias("draw")]


def _word_count() -> Column:
    return (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )


def _with_shard(df: DataFrame, shard_counts: DataFrame) -> DataFrame:
    return join_lookup(df, shard_counts, ["source_key"]).withColumn(
        "shard", F.pmod("draw", "n_shards")
    )


@stored
def _select(sized: DataFrame, weights: DataFrame, rules: MixSettings) -> DataFrame:
    """Return one row per shard with its source's statistics, its quota and the boundary documents of its selection."""
    shard_counts = sized.groupBy("source_key").agg(
        F.ceil(F.count("*") / rules.shard_documents).alias("n_shards")
    )
    sharded = _with_shard(
        sized.select("source_key", "draw", "size"), store(shard_counts, "source-shards")
    )
    shards = store(
        sharded.groupBy(*SHARD_KEY, "n_shards").agg(F.sum("size").alias("shard_size")),
        "shard-sizes",
    )
    quotas = store(
        _compute_shard_quotas(
            _compute_source_targets(shards, weights, rules.share, rules.max_epochs),
            shards,
            rules,
        ),
        "shard-quotas",
    )
    selections = _find_selection_bounds(sharded, quotas, rules)
    return _round_to_whole_copies(selections) if rules.whole_documents else selections


def _compute_source_targets(
    shards: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with ``source_size``, ``target`` and ``mix_words``, the sum of all targets."""
    sizes = shards.groupBy("source_key").agg(F.sum("shard_size").alias("source_size"))
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum(F.col("weight").cast(WEIGHT_TYPE)).alias("weight")
    )
    weight_and_cap = named_exprs(
        weight="IF(weight > 0, weight, NULL)",
        cap=f"IF(weight > 0, {max_epochs} * source_size, 0)",
    )
    sources = store(
        sort_merge_join(sizes, source_weights, "source_key", "left").select(
            *sizes.columns, *weight_and_cap
        ),
        "sources",
    )

    totals = sources.agg(F.sum("source_size"), F.sum("cap"), F.sum("weight")).first()
    n_words, total_cap, total_weight = (total or 0 for total in totals)
    words_per_weight = _words_per_weight(sources, share * n_words, total_weight)
    target = f"least(double(cap), coalesce(double(weight), 0D) * {literal(words_per_weight)})"
    return sources.select(
        *sizes.columns,
        *named_exprs(
            target=target, mix_words=literal(float(min(share * n_words, total_cap)))
        ),
    )


def _words_per_weight(
    sources: DataFrame, n_words: float, uncapped_weight: Decimal
) -> float:
    """Return the words per unit of weight for uncapped sources, after the others have been allocated their ``cap``.

    Each iteration caps every source that would exceed its cap at the current rate. This is Newton's method: an
    iteration at least halves the excess or the uncapped weight, so few are needed regardless of the number of sources.
    """
    rate, capped_words = 0.0, 0
    while uncapped_weight:
        rate = (n_words - capped_words) / float(uncapped_weight)
        is_uncapped = f"cap > double(weight) * {literal(rate)}"
        totals = sources.selectExpr(
            f"sum(IF({is_uncapped}, 0, cap))", f"sum(IF({is_uncapped}, weight, 0))"
        )
        capped_words, remaining_weight = totals.first()
        if remaining_weight >= uncapped_weight:
            break
        uncapped_weight = remaining_weight
    return rate


def _compute_shard_quotas(
    sources: DataFrame, shards: DataFrame, rules: MixSettings
) -> DataFrame:
    """Return one row per shard with its source's statistics, its block ``quota`` and the ``n_words`` it contributes."""
    n_blocks = F.round(F.col("mix_words") / rules.block_words)
    weighted_sources = sources.withColumns(
        {"votes": F.col("target"), "seats": n_blocks}
    ).drop("mix_words")
    source_quotas = apportion(weighted_sources, [], "source_key").withColumn(
        "n_words", F.round("target").cast("long")
    )
    weighted_shards = shards.withColumns(
        {
            "district": F.expr(f"shard DIV {DISTRICT_SHARDS}"),
            "votes": F.col("shard_size"),
        }
    )
    shard_groups = weighted_shards.groupBy(*SHARD_GROUP_KEY).agg(
        F.sum("votes").alias("votes")
    )
    group_quotas = _distribute_quotas(
        source_quotas, shard_groups, ["source_key"], "district", rules
    )
    return _distribute_quotas(
        group_quotas, weighted_shards, SHARD_GROUP_KEY, "shard", rules
    ).drop("district", "votes", "seats")


def _distribute_quotas(
    parents: DataFrame,
    children: DataFrame,
    group_cols: list[str],
    id_col: str,
    rules: MixSettings,
) -> DataFrame:
    """Apportion each parent's block ``quota`` and ``n_words`` among its children.

    The difference between the whole blocks and the parent's word count is a partial block. It is added to or subtracted
    from the child furthest from its proportional share, and spills over to the next only if that child lacks capacity.
    """
    budgets = parents.drop("votes", "seats").withColumnsRenamed(
        {"quota": "seats", "n_words": "house_words"}
    )
    allocated = apportion(
        sort_merge_join(children, budgets, group_cols), group_cols, id_col
    )
    group_window = Window.partitionBy(*group_cols)
    cap = rules.max_epochs * F.col("votes")
    allocated_words = F.least(F.col("quota") * rules.block_words, cap)
    fair_share = F.try_divide("votes", F.sum("votes").over(group_window)) * F.col(
        "house_words"
    )
    with_residual = allocated.withColumns(
        {
            "missing": F.col("house_words") - F.sum(allocated_words).over(group_window),
            "fair": fair_share,
        }
    )

    sign = F.when(F.col("missing") > 0, 1).otherwise(-1)
    capacity = F.when(sign > 0, cap - allocated_words).otherwise(allocated_words)
    cumulative_window = group_window.orderBy(
        sign * (allocated_words - F.col("fair")), id_col
    ).rowsBetween(Window.unboundedPreceding, 0)
    remaining = F.greatest(
        F.abs("missing") - F.sum(capacity).over(cumulative_window) + capacity, F.lit(0)
    )
    adjusted = with_residual.withColumn(
        "n_words", allocated_words + sign * F.least(remaining, capacity)
    )
    return adjusted.drop("house_words", "missing", "fair")


def _find_selection_bounds(
    sharded: DataFrame, quotas: DataFrame, rules: MixSettings
) -> DataFrame:
    """Add each shard's number of full passes (``laps``) and the range of its ring that is sampled one extra time.

    The range starts in the ``opening`` document and ends in ``closing``; ``wraps`` flags whether it wraps around.
    Duplicate rows of a document are merged into one ring entry, with their total word count in ``words``.
    """
    ring_size = F.col("shard_size")
    doc_start = F.col("start")
    words = F.col("words")
    full_passes = F.expr("n_words DIV greatest(shard_size, 1)")
    remainder = F.expr("n_words % greatest(shard_size, 1)")
    n_blocks = F.greatest(F.ceil(ring_size / rules.block_words), F.lit(1))
    range_start = (
        F.pmod(F.xxhash64(F.lit(rules.seed), *SHARD_KEY), n_blocks) * rules.block_words
    )

    def count_overlap(offset: Column) -> Column:
        return F.greatest(
            F.least(offset + words, range_start + remainder)
            - F.greatest(offset, range_start),
            F.lit(0),
        )

    def find_document_at(position: Column, word_offset: Column) -> Column:
        sampled_words = (
            full_passes * words
            + count_overlap(doc_start)
            + count_overlap(doc_start + ring_size)
        )
        boundary = F.struct(
            "draw",
            "size",
            "words",
            sampled_words.alias("taken"),
            word_offset.alias("n_before"),
        )
        return F.max(
            F.when(position.between(doc_start, doc_start + words - 1), boundary)
        )

    deduplicated = sharded.groupBy(*SHARD_KEY, "draw").agg(
        *named_exprs(size="max(size)", words="sum(size)")
    )
    ring_window = (
        Window.partitionBy(*SHARD_KEY)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # A skewed source is split into many shards, so this join needs no salting and shares its shuffle with the window.
    with_offsets = sort_merge_join(deduplicated, quotas, SHARD_KEY).withColumn(
        "start", F.sum(words).over(ring_window) - words
    )
    bounds = with_offsets.groupBy(*quotas.columns).agg(
        find_document_at(range_start, range_start - doc_start).alias("opening"),
        find_document_at(
            F.try_mod(range_start + remainder, ring_size), F.lit(0).cast("long")
        ).alias("closing"),
    )
    return bounds.withColumns(
        {"laps": full_passes, "wraps": range_start + remainder >= ring_size}
    ).drop("n_words", "shard_size")


def _round_to_whole_copies(selections: DataFrame) -> DataFrame:
    """Round each shard's one or two boundary documents to whole copies, minimising the change in its word count."""

    def rounding_delta(boundary: str, round_up: bool) -> Column:
        return F.expr(
            f"pmod(-{boundary}.taken, {boundary}.words)"
            if round_up
            else f"-pmod({boundary}.taken, {boundary}.words)"
        )

    def build_candidate(opening_up: bool, closing_up: bool) -> Column:
        opening_delta = rounding_delta("opening", opening_up)
        closing_delta = F.when(
            F.expr("opening.draw != closing.draw"),
            rounding_delta("closing", closing_up),
        ).otherwise(0)
        return F.struct(
            F.abs(opening_delta + closing_delta).alias("error"),
            opening_delta.alias("opening"),
            closing_delta.alias("closing"),
        )

    best = F.least(
        *(
            build_candidate(*directions)
            for directions in product((False, True), repeat=2)
        )
    )
    return selections.withColumns(
        {
            boundary: F.col(boundary).withField(
                "taken", F.col(boundary)["taken"] + best[boundary]
            )
            for boundary in ("opening", "closing")
        }
    )


def _with_words_taken(df: DataFrame, selections: DataFrame, size: Column) -> DataFrame:
    """Join each row to its shard's selection, add ``size``, and derive ``taken`` and ``first_word`` from ``draw``."""
    sharded = _with_shard(df, selections.select("source_key", "n_shards").distinct())
    boundary = (
        "CASE draw WHEN opening.draw THEN opening WHEN closing.draw THEN closing END"
    )
    joined = join_lookup(sharded, selections.drop("n_shards"), SHARD_KEY).withColumn(
        "edge", F.expr(boundary)
    )
    in_range = "IF(wraps, draw > opening.draw OR draw < closing.draw, draw > opening.draw AND draw < closing.draw)"
    n_rows = "(edge.words DIV edge.size)"
    return joined.withColumn("size", size).select(
        "*",
        *named_exprs(
            taken=f"coalesce(bigint(round(edge.taken / {n_rows})), size * (laps + int({in_range})), 0)",
            first_word=f"coalesce(edge.n_before DIV {n_rows}, 0)",
        ),
    )
