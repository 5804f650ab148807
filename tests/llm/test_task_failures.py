"""Check that corpus operators return the same results when tasks fail partway through and are retried."""

import random

import pytest

from cohortcast.llm.collocations import mine_collocations
from cohortcast.llm.line_dedup import remove_repeated_lines
from cohortcast.llm.mixing import cyclic_weights, mix_documents
from cohortcast.llm.near_duplicates import drop_near_duplicates
from cohortcast.llm.quality_classifier import fit_quality_model, score_quality
from cohortcast.llm.queries import summarize_alignment, tokenizer_pair
from cohortcast.llm.substring_dedup import remove_repeated_substrings
from tests.llm.samples import make_documents_df, random_text
from tests.support import inject_task_failures, rows_of

DISTINCT_LINES_QUALITY_EXPR = (
    r"int(size(array_distinct(split(text, '\n'))) > 2) AS quality"
)


@pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_lines,
        remove_repeated_substrings,
        drop_near_duplicates,
        lambda df: mix_documents(df, cyclic_weights(df)),
        lambda df: summarize_alignment(df, *tokenizer_pair()),
        lambda df: score_quality(
            df,
            fit_quality_model(df, df.selectExpr("doc_id", DISTINCT_LINES_QUALITY_EXPR)),
        ),
        mine_collocations,
    ],
    ids=[
        "lines",
        "substrings",
        "near duplicates",
        "mixing",
        "alignment",
        "classifier",
        "collocations",
    ],
)
def test_operator_output_is_unchanged_by_task_retries(spark, operator):
    rng = random.Random(1)
    lines = [random_text(rng, 10) for _ in range(4)]
    documents_df = make_documents_df(
        spark, ["\n".join(rng.choices(lines, k=4)) for _ in range(200)]
    )
    documents_df = documents_df.selectExpr(
        "*", "string(doc_id % 3) AS source", "string(doc_id % 2) AS lang"
    )
    assert (
        rows_of(operator(inject_task_failures(documents_df)))
        == rows_of(operator(documents_df))
        != []
    )
