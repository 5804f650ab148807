"""Frequent phrase mining with the partition algorithm of Savasere, Omiecinski and Navathe (SON, 1995).

Documents are hash-partitioned into shards. A phrase that reaches a given count in the corpus must, in at least one
shard, reach that count scaled by the shard's fraction of the corpus. Each shard is therefore mined in full at its
scaled support, and the union of the locally frequent phrases is then counted exactly across all shards.

Support is an absolute count, not a fraction. With one shard per task it would quickly drop to 1, making every phrase
a candidate. The number of shards is therefore fixed, and the work within a shard is split as the corpus grows: each
phrase is hashed to one of the shard's buckets (the ``cell`` column), and each bucket is mined independently.

The first pass identifies a phrase only by a truncated hash (the ``mark`` column), and the candidates are merged into
a bitmap of bounded size. Hash or bit collisions can cause false positives but never false negatives. The second pass
counts by the actual phrase text, so collisions do not affect the result.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import named_exprs
from cohortcast.llm.arrays import (
    RaggedArray,
    strings_to_bytes,
    run_start_mask,
    find_words,
    lengths_to_offsets,
    mix64,
    iter_slices,
)
from cohortcast.llm.frames import store, text_or_empty, work_folder
from cohortcast.runtime import compute_task_count

UNDETERMINED_LANG = "und"
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
DEFAULT_SHARDS = 4
# Bytes of text per bucket. The bucket's phrase hashes take about twice as much space.
BUCKET_BYTES = 8 << 20
PHRASE_HASH_BITS = 32
BITMAP_BYTES_PER_CANDIDATE = 2
MAX_BITMAP_BYTES = 64 << 20
# Size of the bitmaps produced by Spark's bitmap_construct_agg.
PAGE_BYTES = 4096


def frequent_phrases(
    documents: DataFrame,
    min_count: int,
    max_words: int,
    n_shards: int = DEFAULT_SHARDS,
    max_bitmap_bytes: int = MAX_BITMAP_BYTES,
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``n_words`` and ``count`` for every phrase of up to ``max_words`` words that occurs
    at least ``min_count`` times in its language. This includes the empty phrase, whose count is the total word count.

    ASCII letters are lowercased. Phrases never span ``PHRASE_DELIMITERS``, words are separated by spaces or tabs, and
    occurrences may overlap. A null language is treated as ``und`` and a null text as empty. Duplicate rows are each
    counted, other columns are ignored, and empty input returns no rows.

    Neither ``n_shards`` nor ``max_bitmap_bytes``, which caps the size of the only broadcast, affects the result. An
    undersized bitmap lets more false positives through to the counting pass.
    """
    if min_count < 1:
        raise ValueError("The minimum count must be at least 1")
    texts = documents.select(
        F.pmod(F.xxhash64("doc_id", "text"), n_shards).alias("shard"),
        F.coalesce("lang", F.lit(UNDETERMINED_LANG)).cast("binary").alias("lang"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    with work_folder(documents.sparkSession):
        candidates = store(
            _locally_frequent_hashes(texts, min_count, max_words, n_shards),
            "candidates",
        )
        bitmap_broadcast = documents.sparkSession.sparkContext.broadcast(
            _build_candidate_bitmap(candidates, max_bitmap_bytes)
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield from _count_candidates(block, max_words, bitmap_broadcast.value)

    partial_counts = texts.drop("shard").mapInArrow(
        count_partition, "lang binary, phrase binary, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )
    decoded = totals.selectExpr(
        "string(lang) AS lang", "string(phrase) AS phrase", "count"
    )
    return decoded.selectExpr(
        "lang", "phrase", "regexp_count(phrase, '[^ ]+') AS n_words", "count"
    )


def local_supports(shard_sizes: Mapping[int, int], min_count: int) -> dict[int, int]:
    """Return each shard's support threshold: ``min_count`` scaled by its relative size, rounded up.

    A phrase below the threshold in every shard cannot reach ``min_count``.
    """
    total = max(sum(shard_sizes.values()), 1)
    return {
        shard: max(-(-min_count * size // total), 1)
        for shard, size in shard_sizes.items()
    }


def _locally_frequent_hashes(
    texts: DataFrame, min_count: int, max_words: int, n_shards: int
) -> DataFrame:
    """Run the first pass: return a hash (``mark``) for each shard and phrase that meets the shard's support."""
    shard_sizes = dict(
        texts.groupBy("shard").agg(F.sum(F.octet_length("text"))).collect()
    )
    supports = local_supports(shard_sizes, min_count)
    n_bytes = sum(shard_sizes.values())
    n_tasks = compute_task_count(texts.sparkSession, n_bytes, BUCKET_BYTES)
    buckets_per_shard = max(
        n_tasks // n_shards, n_bytes // (BUCKET_BYTES * n_shards), 1
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield _bucket_phrase_hashes(
                block, max_words, buckets_per_shard, max(supports.values())
            )

    def mine_bucket(
        bucket_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        hash_batches = (
            strings_to_bytes(batch["marks"]).values.view(np.uint32) for batch in batches
        )
        frequent_hashes = _filter_by_support(
            hash_batches, supports[bucket_key[0].as_py() // buckets_per_shard]
        )
        yield pa.record_batch({"mark": frequent_hashes.astype(np.int64)})

    bucketed = texts.mapInArrow(
        assign_buckets, "cell int, marks binary"
    ).repartitionById(n_tasks, "cell")
    return bucketed.groupBy("cell").applyInArrow(mine_bucket, "mark long")


def _bucket_phrase_hashes(
    block: pa.RecordBatch, max_words: int, buckets_per_shard: int, max_copies: int
) -> pa.RecordBatch:
    """Pack a block's phrase hashes into one row per bucket, with at most ``max_copies`` copies of each hash."""
    words = _BlockWords.of(block)
    bucket_offsets = block["shard"].to_numpy().astype(np.uint64) * np.uint64(
        buckets_per_shard
    )
    keys = [
        (bucket_offsets[words.rows[starts]] + hashes % np.uint64(buckets_per_shard))
        << PHRASE_HASH_BITS
        | hashes >> PHRASE_HASH_BITS
        for starts, hashes in words.phrases(max_words)
    ]
    keys = _merge_with_copy_limit(max_copies, keys)
    bucket_starts = np.flatnonzero(run_start_mask(keys >> PHRASE_HASH_BITS))
    short_hashes = keys.astype(np.uint32)
    packed = RaggedArray(
        short_hashes.view(np.uint8),
        np.append(bucket_starts, len(keys)) * short_hashes.itemsize,
    ).as_strings()
    return pa.record_batch(
        {
            "cell": np.int32(keys[bucket_starts] >> PHRASE_HASH_BITS),
            "marks": packed.cast(pa.binary()),
        }
    )


def _filter_by_support(hash_batches: Iterator[np.ndarray], support: int) -> np.ndarray:
    """Return the hashes that occur at least ``support`` times.

    Excess copies are dropped incrementally, so hot hashes do not accumulate in memory.
    """
    buffers, n_pending = [np.zeros(0, np.uint32)], 0
    for hashes in hash_batches:
        if n_pending > len(buffers[0]):
            buffers = [_merge_with_copy_limit(support, buffers)]
            n_pending = 0
        buffers.append(hashes)
        n_pending += len(hashes)
    hashes = _merge_with_copy_limit(support, buffers)
    shifted = hashes[support - 1 :]
    return shifted[shifted == hashes[: len(shifted)]]


def _merge_with_copy_limit(max_copies: int, arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate and sort the arrays, keeping at most ``max_copies`` copies of each value."""
    values = np.concatenate(arrays)
    values.sort()
    keep_mask = np.ones(len(values), bool)
    keep_mask[max_copies:] = values[max_copies:] != values[:-max_copies]
    return values[keep_mask]


def _build_candidate_bitmap(candidates: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a bitmap, packed as bytes, with the bit at ``mark % n_bits`` set for each candidate."""
    n_pages = max(
        min(candidates.count() * BITMAP_BYTES_PER_CANDIDATE, max_bytes) // PAGE_BYTES, 1
    )
    page_bits = 8 * PAGE_BYTES
    by_page = candidates.groupBy(*named_exprs(page=f"mark DIV {page_bits} % {n_pages}"))
    page_bitmaps = by_page.agg(
        *named_exprs(bits=f"bitmap_construct_agg(mark % {page_bits})")
    ).toArrow()
    bitmap = np.zeros((n_pages, PAGE_BYTES), np.uint8)
    bitmap[page_bitmaps["page"].to_numpy()] = strings_to_bytes(
        page_bitmaps["bits"].combine_chunks()
    ).values.reshape(-1, PAGE_BYTES)
    return bitmap.ravel()


def _count_candidates(
    block: pa.RecordBatch, max_words: int, bitmap: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Run the second pass on one block: yield candidate counts for each phrase length from 0 to ``max_words``."""
    words = _BlockWords.of(block)
    space = pa.scalar(b" ")

    def build_counts_batch(
        langs: pa.Array, phrases: pa.Array, codes: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "lang": langs,
                "phrase": phrases,
                "count": np.bincount(codes, minlength=len(langs)),
            }
        )

    langs, phrase_codes = words.langs.spellings, words.langs.codes[words.rows]
    phrases = pa.repeat(b"", len(langs))
    yield build_counts_batch(langs, phrases, phrase_codes)
    for prefix_len, (starts, _) in enumerate(words.phrases(max_words, bitmap)):
        encoded = pa.array(
            phrase_codes[starts] << 32 | words.vocabulary.codes[starts + prefix_len]
        ).dictionary_encode()
        prefix_codes, last_word_codes = np.divmod(
            encoded.dictionary.to_numpy(), 1 << 32
        )
        langs, last_words = langs.take(prefix_codes), words.vocabulary.spellings.take(
            last_word_codes
        )
        phrases = (
            pc.binary_join_element_wise(phrases.take(prefix_codes), last_words, space)
            if prefix_len
            else last_words
        )
        phrase_codes[starts] = encoded.indices.to_numpy()
        yield build_counts_batch(langs, phrases, phrase_codes[starts])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in iter_slices(batch["text"]))


class _DictionaryEncoding(NamedTuple):
    """Dictionary-encoded strings: the distinct values, their hashes (stable across tasks) and each input's code."""

    spellings: pa.Array
    hashes: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Self:
        encoded = strings.cast(pa.binary()).dictionary_encode()
        data = strings_to_bytes(encoded.dictionary)
        positions = np.arange(len(data.values)) - np.repeat(
            data.offsets[:-1], data.lengths
        )
        byte_hashes = mix64(mix64((positions << 8 | data.values).view(np.uint64)))
        hashes = np.diff(
            lengths_to_offsets(byte_hashes.view(np.int64))[data.offsets]
        ).view(np.uint64)
        return cls(
            encoded.dictionary, hashes, encoded.indices.to_numpy().astype(np.int64)
        )


class _BlockWords(NamedTuple):
    """A block's words in order, with the row index and delimited segment id (``pieces``) of each word."""

    langs: _DictionaryEncoding
    vocabulary: _DictionaryEncoding
    rows: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch) -> Self:
        texts = strings_to_bytes(pc.ascii_lower(block["text"]))
        is_delimiter = np.isin(np.arange(256), list(PHRASE_DELIMITERS))[texts.values]
        words, starts = find_words(
            RaggedArray(
                np.where(is_delimiter, np.uint8(0x20), texts.values), texts.offsets
            )
        )
        rows = texts.rows_at(starts)
        segment_ids = rows + np.searchsorted(np.flatnonzero(is_delimiter), starts)
        return cls(
            _DictionaryEncoding.of(block["lang"]),
            _DictionaryEncoding.of(words.as_strings()),
            rows,
            segment_ids,
        )

    def phrases(
        self, max_words: int, bitmap: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start positions and (language, phrase) hashes for each phrase length from 1 to ``max_words``.

        A phrase that is not in ``bitmap`` is pruned, along with all longer phrases that have it as a prefix.
        """
        segment_ids = np.append(self.pieces, -1)
        word_hashes = self.vocabulary.hashes[self.vocabulary.codes]
        starts = np.arange(len(self.rows))
        hashes = self.langs.hashes[self.langs.codes][self.rows]
        for prefix_len in range(max_words):
            in_same_segment = segment_ids[starts + prefix_len] == segment_ids[starts]
            starts = starts[in_same_segment]
            hashes = mix64(hashes[in_same_segment] + word_hashes[starts + prefix_len])
            if bitmap is not None:
                bit_indices = (hashes >> PHRASE_HASH_BITS).view(np.int64) % (
                    8 * len(bitmap)
                )
                is_candidate = (
                    bitmap[bit_indices >> 3] >> (bit_indices & 7) & 1
                ).astype(bool)
                starts = starts[is_candidate]
                hashes = hashes[is_candidate]
            yield starts, hashes
