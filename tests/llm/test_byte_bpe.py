import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from cohortcast.llm import pretokenizer
from cohortcast.llm.byte_bpe import (
    ByteVocabulary,
    decode_documents,
    decode_range,
    encode_documents,
)
from cohortcast.llm.pair_merging import PieceCache
from cohortcast.runtime import create_local_df
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, random_text

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
PRETOKENIZER = pretokenizer.Pretokenizer()


@pytest.fixture(scope="module")
def library(byte_vocabulary):
    ranks = {
        token_bytes: rank
        for rank, token_bytes in enumerate(byte_vocabulary.spellings.to_pylist())
    }
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.text("''' \n\u00a0strevmldS1½.é😀\x1c", max_size=12), max_size=4))
def test_pretokenizer_splits_match_regex(texts):
    pieces = PRETOKENIZER.split(pa.array(texts, pa.string())).as_strings().to_pylist()
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@pytest.mark.parametrize(
    ("pattern", "kind"),
    [
        (r"\p{L}", pretokenizer.LETTER),
        (r"\p{N}", pretokenizer.NUMBER),
        (r"\s", pretokenizer.BLANK),
    ],
)
def test_code_point_classes_match_tiktoken(pattern, kind):
    all_chars = "".join(
        chr(point)
        for point in range(sys.maxunicode + 1)
        if not 0xD800 <= point < 0xE000
    )
    encoding = tiktoken.Encoding(
        "sieve", pat_str=pattern, mergeable_ranks=SINGLE_BYTES, special_tokens={}
    )
    matching_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
    assert (PRETOKENIZER.class_of == kind).nonzero()[0].tolist() == list(
        map(ord, matching_chars)
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, byte_vocabulary, library):
    rng = random.Random(1)
    noise = ["".join(chr(rng.randrange(0x3000)) for _ in range(200)) for _ in range(20)]
    long_pieces = [
        "a" * 30_000,
        "".join(rng.choices("abcdefgh", k=20_000)),
        "\n" * 500,
        "=" * 999,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        *long_pieces,
        *(random_text(rng, 300) for _ in range(20)),
    ]
    encoded_df = encode_documents(make_documents_df(spark, texts), byte_vocabulary)
    for row in (
        decode_documents(encoded_df, byte_vocabulary)
        .withColumn("part", decode_range(1, 4))
        .collect()
    ):
        data = (row.text or "").encode()
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == data
        assert row.part == library.decode_bytes(row.token_ids[1:4])
        bounds = zip(
            row.token_offsets, [*row.token_offsets[1:], len(data)], strict=False
        )
        assert [
            data[start:end] for start, end in bounds
        ] == library.decode_tokens_bytes(row.token_ids)


def test_cache_retains_frequent_pieces_without_changing_results(
    byte_vocabulary, library
):
    cache_misses = []

    def tokenize(pieces):
        cache_misses.extend(pieces.to_pylist())
        return byte_vocabulary.tokens_of(pieces)

    cache = PieceCache(tokenize, capacity=2)
    for batch in (
        ["rarely", "oftenest", "oftenest", "oftener", "oftener"],
        [],
        ["oftener", "rarely", "oftenest"],
    ):
        actual = cache.results_for(pa.array(batch, pa.large_string()))
        assert actual.to_pylist() == library.encode_ordinary_batch(batch)
    assert cache_misses == ["rarely", "oftenest", "oftener", "rarely"]


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges():
    vocabulary = ByteVocabulary(SINGLE_BYTES | {b"xyz": 256, b"aa": 257})
    assert vocabulary.tokens_of(pa.array(["xyz", "xyzx", "aaa"])).to_pylist() == [
        [256],
        [*b"xyzx"],
        [257, 97],
    ]


def test_invalid_utf8_is_replaced_and_unknown_token_id_raises(spark, byte_vocabulary):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.sql("SELECT string(X'61FF62') AS text")
    encoded_df = encode_documents(corrupt_df, byte_vocabulary)
    assert (
        decode_documents(encoded_df, byte_vocabulary).first().decoded
        == "a\ufffdb".encode()
    )
    with pytest.raises(PythonException):
        decode_documents(
            create_local_df(spark, [([50_256],)], "token_ids array<int>"),
            byte_vocabulary,
        ).collect()
