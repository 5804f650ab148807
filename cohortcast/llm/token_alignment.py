"""Which tokens of one tokenizer stand for which tokens of another in the same texts.

This carries labels, losses or a teacher's predictions from one vocabulary to the other. A slice of texts is aligned
as Arrow tables. Each tokenizer's lists of ids are flattened beside their parent indices, and cumulative sums that
restart with each document give the byte at which each token ends. A full hash join on document and end then has a
row for every such byte. Each row is one link: the two tokens that hold the byte before it overlap. A row that both
sides supply also closes a group.
"""

from functools import partial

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
    make_struct_array,
)
from cohortcast.llm.frames import expand_struct, text_or_empty
from cohortcast.llm.segment_tokenizers import TextEncoder, Tokenizer

SIDES = ("a", "b")
# Two numbers share one 64-bit key: a document and a byte in it, or the two ids of a pair.
HALF_BITS = 32
ALIGNMENT_SCHEMA = (
    "a_ids array<int>, a_group_ends array<int>, b_ids array<int>, b_group_ends array<int>,"
    " id_pairs array<long>, pair_links array<int>"
)


def align_tokens(documents: DataFrame, a: Tokenizer, b: Tokenizer) -> DataFrame:
    """Encode a space and each text by both tokenizers, and align the two. Nothing is shuffled.

    Adds ``a_ids`` and ``b_ids``. The bytes at which tokens of both end cut them into groups, and ``a_group_ends`` and
    ``b_group_ends`` say how many tokens lie up to the end of each. Two tokens are linked if their bytes overlap.
    ``id_pairs`` lists the distinct linked pairs in ascending order, each as ``a_id * 2**32 + b_id``, and
    ``pair_links`` how often each is linked.

    All lists are empty for a null or empty text, and for one that either tokenizer does not give back byte for byte.
    Invalid UTF-8 is read as U+FFFD. Each row is aligned alone and whole, so ids, repeated rows and other columns play
    no part; a column named like a result is replaced. An empty table gives no rows.
    """
    return expand_struct(documents, align_text(text_or_empty(), a, b))


def align_text(text: Column, a: Tokenizer, b: Tokenizer) -> Column:
    """The columns of ``align_tokens`` as a struct, for a text that is not null."""
    by_side = dict(zip(SIDES, (a, b), strict=True))
    token_sizes = {
        side: strings_to_bytes(tokenizer.spellings).lengths
        for side, tokenizer in by_side.items()
    }
    return apply_to_slices(
        F.make_valid_utf8(text),
        ALIGNMENT_SCHEMA,
        lambda: partial(_align_batch, TextEncoder(by_side), token_sizes),
    )


def _align_batch(
    encoder: TextEncoder, token_sizes: dict[str, np.ndarray], texts: pa.Array
) -> pa.StructArray:
    ids = encoder.encode(texts)
    tokens = {side: _token_table(ids[side], token_sizes[side], side) for side in SIDES}
    ends = tokens["a"].join(
        tokens["b"], "document_end", join_type="full outer", use_threads=False
    )
    ends = ends.sort_by("document_end")
    ends = ends.append_column(
        "document", pc.shift_right(ends["document_end"], HALF_BITS)
    )

    links = pa.table(
        {
            "document": ends["document"],
            **{side: pc.fill_null_backward(ends[side]) for side in SIDES},
        }
    )
    pairs = _distinct_pairs(links)
    groups = ends.drop_null()

    fields = {}
    for side in SIDES:
        fields[f"{side}_ids"] = lists_to_ragged(ids[side]).as_lists()
        fields[f"{side}_group_ends"] = _collect_by_document(
            groups, f"{side}_number", len(texts)
        )
    by_pair = {
        name: _collect_by_document(pairs, name, len(texts))
        for name in ("id_pairs", "pair_links")
    }
    return make_struct_array(**fields, **by_pair)


def _token_table(ids: pa.ListArray, token_sizes: np.ndarray, side: str) -> pa.Table:
    """A row per token: its id, its number in its document from 1, and the key of that document and its end there."""
    flat = pc.list_flatten(ids)
    documents = pc.list_parent_indices(ids).to_numpy().astype(np.int64)
    firsts = lists_to_ragged(ids).offsets[documents]
    bytes_before = lengths_to_offsets(token_sizes[flat.to_numpy()])
    ends = bytes_before[1:] - bytes_before[firsts]
    numbers = np.int32(np.arange(1, len(flat) + 1) - firsts)
    return pa.table(
        {
            "document_end": documents << HALF_BITS | ends,
            side: flat,
            f"{side}_number": numbers,
        }
    )


def _distinct_pairs(links: pa.Table) -> pa.Table:
    pair = pc.bit_wise_or(
        pc.shift_left(links["a"].cast(pa.int64()), HALF_BITS), links["b"]
    )
    keyed = pa.table({"document": links["document"], "id_pairs": pair})
    pairs = keyed.group_by(keyed.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    pairs = pairs.sort_by([(name, "ascending") for name in keyed.column_names])
    return pairs.append_column("pair_links", pairs["count_all"].cast(pa.int32()))


def _collect_by_document(rows: pa.Table, column: str, n_documents: int) -> pa.ListArray:
    """A list per document of the values in rows that are sorted by ``document``."""
    offsets = np.searchsorted(rows["document"].to_numpy(), np.arange(n_documents + 1))
    return RaggedArray(rows[column].to_numpy(), offsets).as_lists()


def format_alignment_groups(alignments: pa.StructArray) -> pa.Array:
    """Inside a task, each alignment's groups in the form ``a1,a2|b1;a3|b2,b3``."""
    comma, bar, semicolon = (pa.scalar(mark, pa.large_string()) for mark in ",|;")
    halves = []
    for side in SIDES:
        ids = lists_to_ragged(alignments.field(f"{side}_ids"))
        ends = lists_to_ragged(alignments.field(f"{side}_group_ends"))
        bounds = np.append(0, ends.values + np.repeat(ids.offsets[:-1], ends.lengths))
        decimals = pa.array(ids.values).cast(pa.large_string())
        halves.append(
            pc.binary_join(pa.LargeListArray.from_arrays(bounds, decimals), comma)
        )
    groups = pc.binary_join_element_wise(*halves, bar)
    return pc.binary_join(
        pa.LargeListArray.from_arrays(ends.offsets, groups), semicolon
    )
