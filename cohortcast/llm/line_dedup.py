"""Deduplicate lines and runs of lines across a corpus by winnowing over line hashes, keeping the first occurrence.

In each window of ``min_lines`` consecutive lines, the minimum line hash is the fingerprint. Identical windows select
the same line, so repeated runs of that length always share a fingerprint (Schleimer, Wilkerson and Aiken, 2003).
Each fingerprint is joined only to its first occurrence, not to all others, and the match is extended in both directions
using the neighbouring line hashes. The matches within a long run overlap, so together they cover the whole run.

A single repeated line is not a run and may be coincidental, so it is removed only if it is long or frequent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import named_exprs
from cohortcast.llm.frames import (
    ASCII_WHITESPACE,
    DOCUMENT_KEY,
    WORD_PATTERN,
    bind_once,
    document_key,
    join_by_document,
    join_lookup,
    restore_columns,
    apply_text_operator,
    stash_columns,
    store,
    stored,
    text_or_empty,
)

POSITION_KEY = [*DOCUMENT_KEY, "place"]
# Short lines with fewer letters, such as "}" or "else:", are syntax rather than boilerplate, however frequent they are.
MIN_BOILERPLATE_LETTERS = 6


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 2,
    long_line_chars: int | None = 30,
    frequent_documents: int | None = 10,
) -> DataFrame:
    """Remove from ``text`` every run of at least ``min_lines`` lines that also starts at an earlier position.

    Earlier means in a smaller ``doc_id`` or higher up in the same text, based on the input. Outside such runs, a
    duplicate line is removed only if it has at least ``long_line_chars`` characters, or has at least
    ``MIN_BOILERPLATE_LETTERS`` letters and occurs in at least ``frequent_documents`` documents. Pass None to disable
    either rule. Lines are trimmed before comparison. Blank lines are kept, and neither count towards nor break a run.

    Adds ``n_lines``, ``removed_lines`` (0-based line numbers) and ``n_removed_lines``, split into ``n_run_lines``
    inside runs and ``n_single_lines`` outside them. Texts with no removed lines, including nulls, are unchanged. Rows
    with the same id and text are one document and get the same result; other ties are broken by a hash of the text,
    and null ids sort last. Empty input returns no rows. Existing columns with the same name as an output column are
    overwritten.
    """
    if min_lines < 1:
        raise ValueError("A run needs at least one line")
    deletions = _repeated_places(
        documents, min_lines, long_line_chars, frequent_documents
    )
    joined = join_by_document(
        stash_columns(documents, *document_key()), deletions
    ).fillna({"n_run_lines": 0})
    return _delete_lines(
        restore_columns(joined, documents, ["removed_lines", "n_run_lines"])
    )


def drop_repeated_lines(
    documents: DataFrame, min_words: int = 1, **settings
) -> DataFrame:
    """Apply ``remove_repeated_lines``, keeping the input schema and dropping texts it shortens below ``min_words``."""
    has_min_words = F.col("text").rlike(
        f"^(?:[{ASCII_WHITESPACE}]*+{WORD_PATTERN}+){{{min_words}}}"
    )
    should_keep = (F.col("n_removed_lines") == 0) | has_min_words
    return apply_text_operator(
        documents,
        ["doc_id"],
        lambda df: remove_repeated_lines(df, **settings).filter(should_keep),
    )


@stored
def _repeated_places(
    documents: DataFrame,
    min_lines: int,
    long_line_chars: int | None,
    frequent_documents: int | None,
) -> DataFrame:
    """Return, per affected document, the indices of the non-blank lines to remove and how many of them are in runs."""
    line_features = _describe_lines(text_or_empty(), min_lines, long_line_chars)
    lines = store(
        documents.select(*document_key(), F.inline(line_features)), "line-hashes"
    )
    run_positions = _repeated_run_positions(
        _window_minima(lines), min_lines
    ).withColumn("run_place", F.col("place"))
    positions = run_positions.unionByName(
        _repeated_single_line_positions(lines, frequent_documents),
        allowMissingColumns=True,
    )
    return positions.groupBy(*DOCUMENT_KEY).agg(
        *named_exprs(
            removed_lines="sort_array(collect_set(place))",
            n_run_lines="bigint(size(collect_set(run_place)))",
        )
    )


def _window_minima(lines: DataFrame) -> DataFrame:
    return lines.filter("size(windows) > 0").select(
        *POSITION_KEY, "fingerprint", "context", "windows"
    )


def _repeated_run_positions(minima: DataFrame, width: int) -> DataFrame:
    """Return the position of every line in a repeated run. The result may contain duplicates."""
    matches = _extend_matches_from_earliest(minima, width)
    second_pass_matches = _extend_matches_from_earliest(
        _unmatched_windows(matches, width), width
    )
    runs = matches.unionByName(second_pass_matches).filter(
        f"n_above + 1 + n_below >= {width}"
    )
    return runs.selectExpr(
        *DOCUMENT_KEY, "explode(sequence(place - n_above, place + n_below)) AS place"
    )


def _repeated_single_line_positions(
    lines: DataFrame, frequent_documents: int | None
) -> DataFrame:
    """Return the positions of long or frequent lines, excluding the first occurrence of each."""

    def get_first_occurrences(occurrences: DataFrame, min_count: int) -> DataFrame:
        counts = occurrences.groupBy("fingerprint").agg(
            F.min(F.struct(*POSITION_KEY)), F.count("*")
        )
        return (
            counts.toDF("fingerprint", "first", "n")
            .filter(F.col("n") >= min_count)
            .drop("n")
        )

    repeated = get_first_occurrences(lines.filter("is_long"), 2)
    if frequent_documents:
        short_lines = lines.filter("is_worded AND NOT is_long")
        first_per_document = short_lines.groupBy("fingerprint", *DOCUMENT_KEY).agg(
            F.min("place").alias("place")
        )
        repeated = repeated.unionByName(
            get_first_occurrences(first_per_document, frequent_documents)
        )
    matches = join_lookup(
        lines.select(*POSITION_KEY, "fingerprint"),
        store(repeated, "single-lines"),
        ["fingerprint"],
        "inner",
    )
    return matches.filter(F.struct(*POSITION_KEY) > F.col("first")).select(
        *POSITION_KEY
    )


def _describe_lines(text: Column, width: int, long_line_chars: int | None) -> Column:
    """Return one struct per non-blank line. ``place`` is its index among those lines, ``context`` holds its hash and
    those of the ``width - 1`` lines on either side (0 when out of bounds), and ``windows`` holds the start offsets in
    ``context`` of the windows in which it has the minimum hash.
    """
    min_letters_pattern = rf"^(?:\P{{L}}*+\p{{L}}){{{MIN_BOILERPLATE_LETTERS}}}"

    def build_line_structs(lines: Column, hashes: Column) -> Column:
        def describe_line(line_hash: Column, index: Column) -> Column:
            context_hashes = {
                offset: F.get(hashes, index + offset)
                for offset in range(1 - width, width)
            }
            windows = []
            for start in range(width):
                # Ties go to the last hash. Comparisons are null for a window that extends beyond the text.
                is_minimum = F.lit(True)
                for offset in range(start + 1 - width, start + 1):
                    is_minimum &= (
                        line_hash < context_hashes[offset]
                        if offset > 0
                        else line_hash <= context_hashes[offset]
                    )
                windows.append(F.when(is_minimum, start))
            return F.struct(
                index.alias("place"),
                line_hash.alias("fingerprint"),
                F.array(
                    *(
                        F.coalesce(context_hash, F.lit(0))
                        for context_hash in context_hashes.values()
                    )
                ).alias("context"),
                F.array_compact(F.array(*windows)).alias("windows"),
                F.coalesce(
                    F.length(lines[index]) >= F.lit(long_line_chars), F.lit(False)
                ).alias("is_long"),
                lines[index].rlike(min_letters_pattern).alias("is_worded"),
            )

        return F.transform(hashes, describe_line)

    def hash_and_describe(lines: Column) -> Column:
        return bind_once(
            F.transform(lines, lambda line: F.xxhash64(line)),
            lambda hashes: build_line_structs(lines, hashes),
        )

    return bind_once(
        F.array_remove(F.transform(F.split(text, "\n"), _trim_line), ""),
        hash_and_describe,
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(ASCII_WHITESPACE))


def _extend_matches_from_earliest(occurrences: DataFrame, width: int) -> DataFrame:
    """Return each fingerprint's later occurrences, with the number of lines above and below that match its first."""
    first_occurrences = occurrences.groupBy("fingerprint").agg(
        F.min(F.struct(F.struct(*POSITION_KEY).alias("position"), "context")).alias(
            "first"
        ),
        F.count("*").alias("n"),
    )
    repeated = store(first_occurrences.filter("n > 1").drop("n"), "shared-fingerprints")
    duplicates = join_lookup(occurrences, repeated, ["fingerprint"], "inner").filter(
        F.struct(*POSITION_KEY) > F.col("first.position")
    )

    def count_matching_lines(direction: int) -> Column:
        n_matching = F.lit(width - 1)
        for distance in range(width - 1, 0, -1):
            index = width - 1 + direction * distance
            line_hash = F.col("context")[index]
            first_hash = F.col("first.context")[index]
            n_matching = F.when(
                (line_hash != first_hash) | (line_hash == 0), distance - 1
            ).otherwise(n_matching)
        return n_matching

    matches = duplicates.withColumns(
        {"n_above": count_matching_lines(-1), "n_below": count_matching_lines(1)}
    )
    return store(matches.drop("first"), "line-matches")


def _unmatched_windows(matches: DataFrame, width: int) -> DataFrame:
    """Return the windows not covered by their match, rekeyed with the hash of the whole window as the fingerprint.

    Two later occurrences of a common line may share a run even if its first occurrence has a different context.
    """
    start = F.col("start")
    is_uncovered = (width - 1 - start > F.col("n_above")) | (start > F.col("n_below"))
    windows = matches.withColumn("start", F.explode("windows")).filter(is_uncovered)
    rekeyed = windows.withColumn(
        "fingerprint", F.xxhash64(F.slice("context", start + 1, width))
    )
    return rekeyed.drop("start", "n_above", "n_below")


def _delete_lines(documents: DataFrame) -> DataFrame:
    """Convert ``removed_lines`` from indices among the non-blank lines to line numbers, and delete those lines."""
    lines = F.split(text_or_empty(), "\n")
    removed = F.col("removed_lines")
    non_blank_numbers = F.array_compact(
        F.transform(lines, lambda line, number: F.when(_trim_line(line) != "", number))
    )
    removed_numbers = bind_once(
        non_blank_numbers,
        lambda numbers: F.transform(removed, lambda index: numbers[index]),
    )
    with_line_numbers = documents.withColumn(
        "removed_lines", F.when(removed.isNull(), F.array()).otherwise(removed_numbers)
    )

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), removed
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: all_lines[number]), "\n"
        )

    return with_line_numbers.withColumns(
        {
            "text": F.when(
                F.size(removed) > 0, bind_once(lines, join_remaining_lines)
            ).otherwise(F.col("text")),
            "n_lines": F.when(text_or_empty() == "", 0)
            .otherwise(F.size(lines))
            .cast("long"),
            "n_removed_lines": F.size(removed).cast("long"),
            "n_single_lines": F.size(removed) - F.col("n_run_lines"),
        }
    )
