import os
import random

import pytest
import sentencepiece

from cohortcast.llm.token_counts import (
    PieceVocabulary,
    count_tokens,
    truncate_to_budget,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents_df,
    random_text,
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def count_prefix_tokens(tokenizer, text: str | None) -> list[int]:
    return [
        len(tokenizer.encode((text or "")[:end])) for end in range(len(text or "") + 1)
    ]


@pytest.mark.parametrize("n_texts", [0, 150], ids=["word by word", "words in step"])
def test_prefix_token_counts_match_sentencepiece(
    spark, piece_vocabulary, library, n_texts
):
    rng = random.Random(1)
    pieces = [library.id_to_piece(rng.randrange(32_000)) for _ in range(2000)] + [
        " ",
        "   ",
        "\n",
        "\U000e0041",
    ] * 90
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(pieces, k=25)) for _ in range(n_texts)),
    ]
    counts_df = count_tokens(make_documents_df(spark, texts), piece_vocabulary)
    assert collect_column_by_id(counts_df, "prefix_tokens") == [
        count_prefix_tokens(library, text) for text in texts
    ]


def test_token_counts_match_sentencepiece_on_long_unbroken_texts(
    spark, piece_vocabulary, library
):
    rng = random.Random(2)
    texts = [
        "a" * 100_001,
        " " * 50_003,
        "".join(rng.choices("etaoin", k=30_000)),
        random_text(rng, 200_000),
    ]
    counts_df = count_tokens(make_documents_df(spark, texts), piece_vocabulary)
    assert collect_column_by_id(counts_df, "n_tokens") == [
        len(library.encode(text)) for text in texts
    ]


@pytest.mark.parametrize("budget", [0, 1, 7])
def test_truncation_keeps_longest_prefix_within_budget(
    spark, piece_vocabulary, library, budget
):
    texts = [*EDGE_CASE_TEXTS, "unfortunately counts fall when a word is completed"]
    assert count_prefix_tokens(library, texts[-1]) != sorted(
        count_prefix_tokens(library, texts[-1])
    )
    truncated_df = truncate_to_budget(
        count_tokens(make_documents_df(spark, texts), piece_vocabulary), budget
    )
    for text, row in zip(texts, truncated_df.orderBy("doc_id").collect(), strict=True):
        counts = count_prefix_tokens(library, text)
        prefix_length = max(end for end, count in enumerate(counts) if count <= budget)
        assert row.text == (text and text[:prefix_length])
        assert (row.n_tokens, row.prefix_tokens) == (
            counts[prefix_length],
            counts[: prefix_length + 1],
        )


def test_rejects_pieces_that_span_word_boundaries():
    with pytest.raises(ValueError, match="span words"):
        PieceVocabulary({"a": 0.0, " ": 0.0, "a ": -1.0})
