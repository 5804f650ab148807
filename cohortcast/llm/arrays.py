"""Helpers for processing text as flat NumPy arrays inside Spark tasks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than their text, so Spark batches are sliced to about this length.
SLICE_LENGTH = 1 << 20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def heads(self) -> np.ndarray:
        """The index of the first element of each non-empty row."""
        return self.offsets[:-1][self.lengths > 0]

    @property
    def tails(self) -> np.ndarray:
        """The index of the last element of each non-empty row."""
        return self.offsets[1:][self.lengths > 0] - 1

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_strings(self) -> pa.LargeStringArray:
        return pa.LargeStringArray.from_buffers(
            self.n_rows, pa.py_buffer(self.offsets), pa.py_buffer(self.values)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths``, with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mix to unsigned 64-bit integers."""
    mixed = values * GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed


def strings_to_bytes(strings: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of an Arrow string or binary array."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def lists_to_ragged(lists: pa.Array) -> RaggedArray:
    """Convert an Arrow list array to a ``RaggedArray``. Null lists become empty rows."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return RaggedArray(
        lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
    )


def strings_to_code_points(strings: pa.Array) -> RaggedArray:
    code_points = np.frombuffer(
        strings_to_bytes(strings).values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return RaggedArray(
        code_points, lengths_to_offsets(pc.utf8_length(strings).to_numpy())
    )


def find_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the bytes and start offset of each word."""
    in_word = (texts.values != 0x20) & ((texts.values < 0x09) | (texts.values > 0x0D))
    is_start = in_word & ~np.roll(in_word, 1)
    is_end = in_word & ~np.roll(in_word, -1)
    is_start[texts.heads], is_end[texts.tails] = (
        in_word[texts.heads],
        in_word[texts.tails],
    )
    starts = np.flatnonzero(is_start)
    return (
        RaggedArray(
            texts.values[in_word],
            lengths_to_offsets(np.flatnonzero(is_end) + 1 - starts),
        ),
        starts,
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(batch: pa.Array) -> Iterator[slice]:
    """Split a batch of strings or lists into contiguous row slices of about ``SLICE_LENGTH`` bytes or items."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(batch).fill_null(0).to_numpy())[:-1]
    bounds = np.append(
        np.flatnonzero(run_start_mask(starts // SLICE_LENGTH)), len(batch)
    )
    return map(slice, bounds[:-1], bounds[1:])


def apply_to_slices(
    column: Column,
    schema: str,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
) -> Column:
    """Map a string or list column slice by slice, using a mapper that ``mapper_factory`` creates once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield mapper(batch[row_slice])

    return F.arrow_udf(apply, schema)(column)
