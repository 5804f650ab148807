"""Corpus jobs that run the operators with production settings on the ``documents``, ``pages`` and ``labels`` tables."""

import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm.arrays import (
    RaggedArray,
    strings_to_bytes,
    lists_to_ragged,
    make_struct_array,
)
from cohortcast.llm.byte_bpe import ByteVocabulary, encode_text
from cohortcast.llm.collocations import mine_collocations, top_collocations
from cohortcast.llm.fingerprints import (
    fingerprint_to_hex,
    count_neighbours,
    fingerprint_documents,
)
from cohortcast.llm.frames import (
    expand_struct,
    read_documents,
    store,
    stored,
    text_or_empty,
)
from cohortcast.llm.licenses import scan_licenses
from cohortcast.llm.line_dedup import remove_repeated_lines
from cohortcast.llm.link_counts import (
    LINK_STAT_COLUMNS,
    count_linked_pairs,
    score_links,
)
from cohortcast.llm.mixing import cyclic_weights, plan_mixture
from cohortcast.llm.near_duplicates import group_near_duplicates
from cohortcast.llm.quality import COUNT_COLUMNS, QualityRules, judge_quality
from cohortcast.llm.quality_classifier import fit_quality_model, score_quality
from cohortcast.llm.rule_ensemble import RuleEnsemble
from cohortcast.llm.segment_tokenizers import (
    ByteLevelTokenizer,
    PieceTokenizer,
    Tokenizer,
)
from cohortcast.llm.substring_dedup import remove_repeated_substrings
from cohortcast.llm.token_alignment import (
    align_text,
    align_tokens,
    format_alignment_groups,
)
from cohortcast.llm.token_counts import (
    PieceVocabulary,
    count_tokens,
    longest_prefix_within,
)
from cohortcast.llm.url_filter import UrlRule, filter_urls
from cohortcast.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
HAMMING_RADIUS = 3
MIN_REPEAT_BYTES = 50
CONTEXT_TOKENS = 4096
GOOD_SCORE_THRESHOLD = 0.7
TOP_COLLOCATIONS = 2000
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def byte_vocabulary(tokenizer_dir: str | None = None) -> ByteVocabulary:
    return ByteVocabulary.from_file(
        _tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )


def piece_vocabulary(tokenizer_dir: str | None = None) -> PieceVocabulary:
    return PieceVocabulary.from_file(
        _tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    )


def tokenizer_pair(tokenizer_dir: str | None = None) -> tuple[Tokenizer, Tokenizer]:
    return (
        ByteLevelTokenizer.from_file(
            _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json")
        ),
        PieceTokenizer.from_file(_tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")),
    )


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the supporting sentences."""
    licenses_df = scan_licenses(read_documents(spark, sf_dir))
    joined_cols = [
        F.array_join(name, " ").alias(name)
        for name in ("licenses", "license_sentences")
    ]
    return licenses_df.select("doc_id", "license", "license_category", *joined_cols)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shingle fingerprint and the smallest ID in its connected component of near-duplicates."""
    groups_df = group_near_duplicates(
        read_documents(spark, sf_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.select(
        "doc_id",
        fingerprint_to_hex(F.col("fingerprint")).alias("fingerprint"),
        "component_id",
    )


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    quality_df = judge_quality(read_documents(spark, sf_dir))
    return quality_df.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "reason",
        *QualityRules().share_limits()
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow/block decision for each page's URL, with the rule or score that determined it."""
    decisions_df = filter_urls(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return decisions_df.drop("url")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mixture, with source weights cycling through 1, 2, 3."""
    documents = read_documents(spark, sf_dir)
    mixture_df = plan_mixture(documents, cyclic_weights(documents))
    return mixture_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard", "quota"
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token IDs and of the decoded bytes."""
    documents = read_documents(spark, sf_dir).select("doc_id", "text")
    verified_df = encode_and_verify(documents, byte_vocabulary(tokenizer_dir))
    return verified_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def encode_and_verify(documents: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Replace ``text`` with ``token_ids``, the token count, and SHA-256 digests of the IDs and the decoded bytes.

    The verification UDF is chained directly onto the encoder UDF, so Spark runs both in one Python worker.
    """

    def verify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in (batch.field("token_ids") for batch in batches):
            ids = lists_to_ragged(token_ids)
            yield make_struct_array(
                token_ids=token_ids,
                n_tokens=ids.lengths,
                ids_sha256=_sha256_digests(
                    RaggedArray(ids.values.astype("<u4"), ids.offsets)
                ),
                decoded_sha256=_sha256_digests(
                    strings_to_bytes(vocabulary.decode(token_ids))
                ),
            )

    verify_udf = F.arrow_udf(
        verify,
        "token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    return expand_struct(
        documents, verify_udf(encode_text(text_or_empty(), vocabulary))
    ).drop("text")


def _sha256_digests(rows: RaggedArray) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(rows.values[start:end]).hexdigest()
            for start, end in pairwise(rows.offsets)
        ]
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate multi-line runs, long lines and frequent lines across the corpus, keeping the first occurrence."""
    deduped_df = remove_repeated_lines(read_documents(spark, sf_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_removed_lines", "n_run_lines", "n_single_lines", "text"
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's term fingerprint, plus the neighbour count and first ID within the Hamming radius."""
    fingerprints_df = store(
        fingerprint_documents(read_documents(spark, sf_dir)), "fingerprints"
    )
    neighbours_df = count_neighbours(fingerprints_df, HAMMING_RADIUS)
    return neighbours_df.select(
        "doc_id",
        fingerprint_to_hex(F.col("fingerprint")).alias("fingerprint"),
        "n_near",
        "first_near_id",
    )


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and return removal counts and a digest of what remains."""
    deduped_df = remove_repeated_substrings(
        read_table(spark, sf_dir, "documents"), MIN_REPEAT_BYTES
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and the number of characters that fit in the context window."""
    counts_df = count_tokens(
        read_documents(spark, sf_dir), piece_vocabulary(tokenizer_dir)
    )
    return counts_df.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_within(CONTEXT_TOKENS)
        .cast("long")
        .alias("n_chars_within_limit"),
    )


def token_alignment(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    return summarize_alignment(
        read_documents(spark, sf_dir), *tokenizer_pair(tokenizer_dir)
    )


@stored
def summarize_alignment(documents: DataFrame, a: Tokenizer, b: Tokenizer) -> DataFrame:
    """Return token and group counts, link statistics, and a SHA-256 digest of the alignment groups for each row.

    A text with no tokens gets zeros and an empty digest. The summary UDF is chained directly onto the alignment UDF,
    so only each document's distinct ID pairs leave the Python worker and are materialized for the corpus-wide counts.
    """

    def summarize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            n_a, n_b, n_groups = (
                lists_to_ragged(batch.field(name)).lengths
                for name in ("a_ids", "b_ids", "a_group_ends")
            )
            digests = pc.if_else(
                n_groups > 0,
                _sha256_digests(strings_to_bytes(format_alignment_groups(batch))),
                "",
            )
            link_fields = {
                name: batch.field(name) for name in ("id_pairs", "pair_links")
            }
            yield make_struct_array(
                n_a=n_a,
                n_b=n_b,
                n_groups=n_groups,
                groups_sha256=digests,
                **link_fields
            )

    schema = "n_a long, n_b long, n_groups long, groups_sha256 string, id_pairs array<long>, pair_links array<int>"
    summary_col = F.arrow_udf(summarize, schema)(align_text(text_or_empty(), a, b))
    aligned_df = store(
        documents.select("doc_id", F.inline(F.array(summary_col))), "alignments"
    )
    scored_df = score_links(aligned_df, count_linked_pairs(aligned_df))
    return scored_df.select(
        "doc_id", "n_a", "n_b", "n_groups", *LINK_STAT_COLUMNS, "groups_sha256"
    )


def token_mapping(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each pair of overlapping byte-level and SentencePiece token IDs with its document frequency."""
    aligned_df = align_tokens(
        read_documents(spark, sf_dir), *tokenizer_pair(tokenizer_dir)
    )
    return count_linked_pairs(aligned_df).drop("id_pair")


def _is_held_out() -> Column:
    """Flag a 25% holdout set by hashing ``doc_id``. Its labels are excluded from training and used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _train_quality_model(spark: SparkSession, sf_dir: str) -> RuleEnsemble:
    return fit_quality_model(
        read_documents(spark, sf_dir),
        read_table(spark, sf_dir, "labels").filter(~_is_held_out()),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled good, using rules trained on 75% of the labels."""
    scored_df = score_quality(
        read_documents(spark, sf_dir), _train_quality_model(spark, sf_dir)
    )
    prediction_col = (
        (F.col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", prediction_col, "objection"
    )


def learned_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quality model's rules and weights, which can be saved and reused to score other corpora."""
    return _train_quality_model(spark, sf_dir).to_table(spark)


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts at the lowest-scoring split,
    and ``n`` is the language's total word count.
    """
    top_df = top_collocations(
        mine_collocations(read_documents(spark, sf_dir)), TOP_COLLOCATIONS
    )
    count_exprs = (
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
    )
    return top_df.selectExpr("lang", "rank", "phrase", *count_exprs, "score")
