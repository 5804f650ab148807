"""Byte-level BPE encoding and decoding using a token ranks file."""

import base64
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.arrays import (
    RaggedArray,
    apply_to_slices,
    strings_to_bytes,
    lists_to_ragged,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from cohortcast.llm.frames import expand_struct, text_or_empty
from cohortcast.llm.pair_merging import GAP, RankedTokenMerger, PieceCache
from cohortcast.llm.pretokenizer import Pretokenizer


class ByteVocabulary:
    """A vocabulary mapping byte strings to ranks, which also serve as token ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        bytes_by_id = {token_id: token_bytes for token_bytes, token_id in ranks.items()}
        self.spellings = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
            pa.large_binary(),
        )
        self.byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.rules = RankedTokenMerger(ranks, range(len(self.spellings)))

    @classmethod
    def from_file(cls, path: str) -> "ByteVocabulary":
        """Load a vocabulary from ``base64 rank`` lines. The file only needs to exist on the driver."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {
                base64.b64decode(token_base64): int(rank)
                for token_base64, rank in entries
            }
        )

    def tokens_of(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece as token ids. A piece that is already in the vocabulary is not split."""
        data = strings_to_bytes(pieces)
        symbols = self.byte_tokens[data.values]
        piece_token_ids = (
            pc.index_in(pieces.cast(pa.large_binary()), self.spellings)
            .fill_null(GAP)
            .to_numpy()
        )
        matched = np.flatnonzero(piece_token_ids != GAP)
        symbols[concat_ranges(data.offsets[matched], data.lengths[matched])] = GAP
        symbols[data.offsets[matched]] = piece_token_ids[matched]
        return self.rules.merge(RaggedArray(symbols, data.offsets)).as_lists()

    def decode(self, token_ids: pa.Array) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        token_bytes = self.spellings.take(token_ids.flatten())
        if token_bytes.null_count:
            raise ValueError("A token id is null or not in the vocabulary")
        data = strings_to_bytes(token_bytes)
        return (
            RaggedArray(data.values, data.offsets[lists_to_ragged(token_ids).offsets])
            .as_strings()
            .cast(pa.binary())
        )


def encode_documents(documents: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets`` (each token's starting UTF-8 byte offset), without a shuffle.

    Special tokens such as ``<|endoftext|>`` are encoded as ordinary text. Null or empty text produces no tokens, and
    invalid UTF-8 is read as U+FFFD. Rows are encoded independently, so ids, duplicate rows and other columns do not
    affect the result. A column with the same name as a result column is overwritten.
    """
    return expand_struct(documents, encode_text(text_or_empty(), vocabulary))


def encode_text(text: Column, vocabulary: ByteVocabulary) -> Column:
    """Encode a non-null text column as a struct of ``token_ids`` and ``token_offsets``; see ``encode_documents``."""
    pretokenizer = Pretokenizer()
    token_sizes = strings_to_bytes(vocabulary.spellings).lengths
    return apply_to_slices(
        F.make_valid_utf8(text),
        "token_ids array<int>, token_offsets array<int>",
        lambda: partial(
            _encode, pretokenizer, PieceCache(vocabulary.tokens_of), token_sizes
        ),
    )


def decode_documents(encoded_df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null lists give empty bytes; unknown ids are an error."""
    return encoded_df.withColumn(
        "decoded",
        apply_to_slices(F.col("token_ids"), "binary", lambda: vocabulary.decode),
    )


def decode_range(start_token: int | Column, end_token: int | Column) -> Column:
    """Return the bytes of tokens [``start_token``, ``end_token``) by slicing ``encode_documents`` output by offset."""
    data = F.make_valid_utf8(text_or_empty()).cast("binary")
    start, stop = (
        F.coalesce(F.get("token_offsets", index), F.length(data))
        for index in (start_token, end_token)
    )
    return F.substring(data, start + 1, stop - start)


def _encode(
    pretokenizer: Pretokenizer,
    cache: PieceCache,
    token_sizes: np.ndarray,
    strings: pa.Array,
) -> pa.Array:
    text_offsets = strings_to_bytes(strings).offsets
    pieces = pretokenizer.split(strings)
    piece_tokens = lists_to_ragged(cache.results_for(pieces.as_strings()))
    tokens = RaggedArray(
        piece_tokens.values,
        piece_tokens.offsets[np.searchsorted(pieces.offsets, text_offsets)],
    )
    starts = lengths_to_offsets(token_sizes[tokens.values])[:-1] - np.repeat(
        text_offsets[:-1], tokens.lengths
    )
    return make_struct_array(
        token_ids=tokens.as_lists(),
        token_offsets=RaggedArray(starts.astype(np.int32), tokens.offsets).as_lists(),
    )
