"""Contract tests for all operators and stages: nulls, duplicates, long texts, column name collisions, empty input."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortcast.llm import queries
from cohortcast.llm.byte_bpe import encode_documents
from cohortcast.llm.fingerprints import count_neighbours, fingerprint_documents
from cohortcast.llm.licenses import scan_licenses
from cohortcast.llm.line_dedup import remove_repeated_lines
from cohortcast.llm.link_counts import count_linked_pairs, score_links
from cohortcast.llm.mixing import cyclic_weights, plan_mixture
from cohortcast.llm.near_duplicates import group_near_duplicates
from cohortcast.llm.quality import judge_quality
from cohortcast.llm.quality_classifier import fit_quality_model, score_quality
from cohortcast.llm.substring_dedup import remove_repeated_substrings
from cohortcast.llm.token_alignment import align_tokens
from cohortcast.llm.token_counts import count_tokens
from cohortcast.llm.url_filter import filter_urls
from cohortcast.runtime import materialize, create_local_df
from tests.llm.samples import EDGE_CASE_TEXTS, random_text

QUALITY_EXPR = "int(length(text) > 20) AS quality"


def rate_aligned_links(aligned_df):
    return score_links(
        aligned_df, count_linked_pairs(aligned_df), max_broadcast_pairs=100
    )


OPERATORS = {
    "licences": scan_licenses,
    "near duplicates": group_near_duplicates,
    "quality": judge_quality,
    "urls": partial(filter_urls, rules=queries.URL_RULES),
    "mixing": lambda df: plan_mixture(df, cyclic_weights(df)),
    "byte pairs": lambda df: encode_documents(df, queries.byte_vocabulary()),
    "lines": remove_repeated_lines,
    "fingerprints": lambda df: count_neighbours(fingerprint_documents(df)),
    "substrings": remove_repeated_substrings,
    "token counts": lambda df: count_tokens(df, queries.piece_vocabulary()),
    "alignment": lambda df: rate_aligned_links(
        materialize(align_tokens(df, *queries.tokenizer_pair()), "aligned")
    ),
    "classifier": lambda df: score_quality(
        df, fit_quality_model(df, df.selectExpr("doc_id", QUALITY_EXPR))
    ),
}
INTERNAL_COLUMN_NAMES = (
    "ordinal",
    "Digest",
    "input_0",
    "other_1",
    "_salt",
    "start",
    "source_key",
    "copy",
    "a.b",
    "c`d e",
)
OUTPUT_COLUMN_NAMES = (
    "license",
    "fingerprint",
    "KEPT",
    "n_words",
    "host",
    "size",
    "n_lines",
    "removed_spans",
    "n_tokens",
)
OUTPUT_COLUMN_NAMES += ("a_ids", "n_links", "Score")


@pytest.fixture(scope="module")
def awkward(spark):
    rng = random.Random(1)
    duplicate_text = "\n".join(random_text(rng, 12) for _ in range(5))
    long_text = "\n".join(random_text(rng, 8) for _ in range(25_000))
    rows = [
        (doc_id, text, "en", "web", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(50, duplicate_text, None, "web", None)] * 2 + [
        (50, random_text(rng, 30), "de", None, 1),
        (None,) * 5,
        (None,) * 5,
    ]
    rows += [
        (None, random_text(rng, 40), "fr", "books", 2),
        (-(2**63), long_text, "en", "books", 3),
    ]
    df = create_local_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    url = F.concat(
        F.lit("http://example.net/"), "lang", F.lit("/"), F.left("text", F.lit(100_000))
    )
    extra_columns = [
        F.lit("extra").alias(name)
        for name in (*INTERNAL_COLUMN_NAMES, *OUTPUT_COLUMN_NAMES)
    ]
    return materialize(
        df.select("*", url.alias("url"), F.expr("map(1, 2) AS tags"), *extra_columns),
        "awkward",
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row_and_handles_empty_input(awkward, name):
    result_df = OPERATORS[name](awkward)
    table = result_df.toArrow()
    assert Counter(table["doc_id"].to_pylist()) == Counter(
        row.doc_id for row in awkward.select("doc_id").collect()
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    if "lang" in result_df.columns:
        assert all(
            set(table[column].to_pylist()) == {"extra"}
            for column in INTERNAL_COLUMN_NAMES
        )

    empty_df = OPERATORS[name](awkward.filter("doc_id = 999"))
    assert empty_df.dtypes == result_df.dtypes
    assert empty_df.isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_input_columns(spark, awkward, name, stage):
    result_df = materialize(stage(spark, awkward, ""), name)
    table = result_df.toArrow()
    is_last = name == corpus_pipeline.STAGES[-1][0]
    assert is_last or result_df.dtypes == awkward.dtypes
    assert all(
        set(table[column].to_pylist()) == {"extra"}
        for column in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES * (not is_last)
    )
    assert {None, 50, -(2**63)} <= set(table["doc_id"].to_pylist())

    empty_df = materialize(stage(spark, awkward.filter("doc_id = 999"), ""), name)
    assert empty_df.dtypes == result_df.dtypes
    assert empty_df.isEmpty()
