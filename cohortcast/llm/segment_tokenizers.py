"""Tokenizers loaded from vocabulary files and applied once per distinct word rather than once per occurrence.

Each text is prefixed with a space and split into *segments* at every space that follows a visible character. Neither
tokenizer merges or uses context across these boundaries, so a text's tokens are its segments' tokens concatenated.
"""

import json
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from cohortcast.llm.arrays import (
    RaggedArray,
    strings_to_bytes,
    lists_to_ragged,
    make_struct_array,
)
from cohortcast.llm.pair_merging import PairListMerger, PieceCache
from cohortcast.llm.pretokenizer import Pretokenizer
from cohortcast.llm.token_counts import SPACE_MARK

SEGMENT_CACHE_SIZE = 1 << 17
# Byte-level vocabularies map these bytes to the same code point, and all other bytes to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
BPE_VARIANTS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
TOKEN_IDS_TYPE = pa.list_(pa.int32())

Encoder = Callable[[pa.Array], pa.ListArray]


class Tokenizer(Protocol):
    """``spellings`` maps token IDs to bytes. ``encoder`` is called within a task and returns a segment encoder."""

    spellings: pa.Array

    def encoder(self) -> Encoder: ...


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer in the ``tokenizers`` JSON format. Special tokens are encoded as plain text."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        pretokenizer_config = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pretokenizer_config.get("type") != "ByteLevel"
            or not pretokenizer_config.get("use_regex", True)
        ):
            raise ValueError(
                "The tokenizer must split words by the byte-level pattern and must not normalise texts"
            )
        if not all(token["special"] for token in config["added_tokens"]):
            raise ValueError(
                "Added tokens may span words, so all of them must be special"
            )
        model = config["model"]
        if model.get("type", "BPE") != "BPE" or any(
            model.get(variant) for variant in BPE_VARIANTS
        ):
            raise ValueError(
                f"The model must be plain BPE, without any of {', '.join(BPE_VARIANTS)}"
            )
        non_printable_bytes = (
            byte for byte in range(256) if byte not in PRINTABLE_BYTES
        )
        byte_decoder = dict(enumerate(non_printable_bytes, 0x100))
        id_to_token = {token_id: token for token, token_id in model["vocab"].items()}
        token_bytes = [
            id_to_token.get(token_id, "").translate(byte_decoder).encode("latin-1")
            for token_id in range(max(id_to_token) + 1)
        ]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.spellings = pa.array(token_bytes, pa.binary())
        self._byte_tokens = np.array(
            [token_bytes.index(bytes([byte])) for byte in range(256)]
        )
        self._pretokenizer = Pretokenizer()
        self._rules = PairListMerger(model["vocab"], merges)

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load the tokenizer from a JSON file, which only needs to exist on the driver."""
        return cls(Path(path).read_text("utf-8"))

    def encoder(self) -> Encoder:
        return self._encode

    def _encode(self, segments: pa.Array) -> pa.ListArray:
        pieces = self._pretokenizer.split(segments)
        tokens = self._rules.merge(
            RaggedArray(self._byte_tokens[pieces.values], pieces.offsets)
        )
        first_piece_indices = np.searchsorted(
            pieces.offsets, strings_to_bytes(segments).offsets
        )
        return RaggedArray(
            tokens.values, tokens.offsets[first_piece_indices]
        ).as_lists()


class PieceTokenizer:
    """A SentencePiece tokenizer. The model must prefix each text with a space, and its pieces must not span words."""

    def __init__(self, definition: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        pieces = [
            model.id_to_piece(token_id).replace(SPACE_MARK, " ")
            for token_id in range(model.get_piece_size())
        ]
        if (
            any(" " in piece.lstrip(" ") for piece in pieces)
            or model.normalize("a") != f"{SPACE_MARK}a"
        ):
            raise ValueError(
                "The model must put a space before each text, and its pieces must not span words"
            )
        token_bytes = (
            bytes.fromhex(piece[3:5]) if model.is_byte(token_id) else piece.encode()
            for token_id, piece in enumerate(pieces)
        )
        self.definition = definition
        self.spellings = pa.array(token_bytes, pa.binary())

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load the tokenizer from a model file, which only needs to exist on the driver."""
        return cls(Path(path).read_bytes())

    def encoder(self) -> Encoder:
        model = sentencepiece.SentencePieceProcessor(model_proto=self.definition)
        space_ids = [model.piece_to_id(SPACE_MARK)]

        def encode(segments: pa.Array) -> pa.ListArray:
            # Strip the leading space. The model adds it back unless the rest of the segment is empty.
            words = (
                pc.binary_replace_slice(segments, 0, 1, "")
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            return pa.array(
                [ids or space_ids for ids in model.encode(words, num_threads=1)],
                TOKEN_IDS_TYPE,
            )

        return encode


class TextEncoder:
    """Encodes texts with multiple named tokenizers within one task, caching the most frequent segments."""

    def __init__(self, tokenizers: Mapping[str, Tokenizer]):
        self._tokenizers = {
            name: (tokenizer.encoder(), tokenizer.spellings)
            for name, tokenizer in tokenizers.items()
        }
        result_type = pa.struct(
            {**dict.fromkeys(tokenizers, TOKEN_IDS_TYPE), "is_lossy": pa.bool_()}
        )
        self._cache = PieceCache(self._encode_segments, SEGMENT_CACHE_SIZE, result_type)

    def encode(self, texts: pa.Array) -> dict[str, pa.ListArray]:
        """Return each tokenizer's token IDs for the space-prefixed texts. The IDs are null if a text is empty or
        does not round-trip losslessly through every tokenizer.
        """
        prefixed_texts = strings_to_bytes(pc.binary_replace_slice(texts, 0, 0, " "))
        segments = split_segments(prefixed_texts)
        encoded = self._cache.results_for(segments.as_strings())
        null_mask = prefixed_texts.lengths == 1
        null_mask[
            prefixed_texts.rows_at(
                segments.offsets[:-1][
                    encoded.field("is_lossy").to_numpy(zero_copy_only=False)
                ]
            )
        ] = True

        first_segment_indices = np.searchsorted(
            segments.offsets, prefixed_texts.offsets
        )
        masked_indices = pa.array(np.arange(len(texts)), mask=null_mask)
        segment_tokens = {
            name: lists_to_ragged(encoded.field(name)) for name in self._tokenizers
        }
        text_tokens = {
            name: RaggedArray(ids.values, ids.offsets[first_segment_indices])
            for name, ids in segment_tokens.items()
        }
        return {
            name: ids.as_lists().take(masked_indices)
            for name, ids in text_tokens.items()
        }

    def _encode_segments(self, segments: pa.Array) -> pa.StructArray:
        ids_by_tokenizer = {}
        is_lossy = np.zeros(len(segments), bool)
        for name, (encode, token_bytes) in self._tokenizers.items():
            ids_by_tokenizer[name] = ids = encode(segments)
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values)), b""
            )
            is_lossy |= pc.not_equal(decoded, segments.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )
        return make_struct_array(**ids_by_tokenizer, is_lossy=is_lossy)


def split_segments(texts: RaggedArray) -> RaggedArray:
    """Split space-prefixed texts before each subsequent space that follows a visible character.

    In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    Texts are never split after any character with those lead bytes, since skipping a split is always safe.
    """
    data = texts.values
    space_positions = np.flatnonzero(data == 0x20)
    prev1, prev2, prev3 = (
        data[np.maximum(space_positions - lag, 0)] for lag in (1, 2, 3)
    )
    is_boundary = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    is_boundary[np.searchsorted(space_positions, texts.offsets[:-1])] = True
    return RaggedArray(data, np.append(space_positions[is_boundary], len(data)))
