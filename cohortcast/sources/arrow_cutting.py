"""Vectorized fixed-width parsing. These functions run on executors through ``mapInArrow``."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortcast.functions.cells import NUMBER_PATTERN, PADDING_CHARS
from cohortcast.sources.layouts import Field

SLAB_CHARS = 1 << 22

_COUNTS_TYPE = pa.struct(
    {"origin": pa.string(), "n_rows": pa.int64(), "n_missing": pa.int64()}
)
CHUNK_SCHEMA = pa.schema(
    {"dataset": pa.string(), "counts": pa.list_(_COUNTS_TYPE), "cells": pa.binary()}
)


def typed_records(
    batches: Iterator[pa.RecordBatch], fields: Sequence[Field]
) -> Iterator[pa.RecordBatch]:
    """Parse batches of ``line_text`` into typed record batches."""
    for batch in batches:
        for numeric_matrix, string_arrays in _parse_chunks(batch["line_text"], fields):
            yield _build_record_batch(numeric_matrix, string_arrays, fields)


def pack_slabs(
    batches: Iterator[pa.RecordBatch],
    fields: Mapping[str, Sequence[Field]],
    origin: str,
) -> Iterator[pa.RecordBatch]:
    """Parse lines from multiple datasets into ``CHUNK_SCHEMA`` rows.

    Each row holds one serialized chunk of typed cells, with its row and null counts per ``origin`` value.
    """
    for batch in batches:
        for dataset in batch["dataset"].unique().to_pylist():
            dataset_rows = batch.filter(pc.equal(batch["dataset"], dataset))
            origins = dataset_rows[origin]
            for numeric_matrix, string_arrays in _parse_chunks(
                dataset_rows["line_text"], fields[dataset]
            ):
                null_masks = (
                    array.is_null().to_numpy(zero_copy_only=False)
                    for array in string_arrays
                )
                null_counts = pa.table(
                    {
                        "origin": origins[: len(numeric_matrix)],
                        "n": sum(null_masks, np.isnan(numeric_matrix).sum(axis=1)),
                    }
                )
                totals = null_counts.group_by("origin", use_threads=False).aggregate(
                    [("n", "count"), ("n", "sum")]
                )
                counts = totals.rename_columns(
                    [field.name for field in _COUNTS_TYPE]
                ).to_pylist()
                yield pa.record_batch(
                    [[dataset], [counts], [_serialize(numeric_matrix, string_arrays)]],
                    schema=CHUNK_SCHEMA,
                )
                origins = origins[len(numeric_matrix) :]


def unpack_slabs(
    batches: Iterator[pa.RecordBatch], fields: Sequence[Field]
) -> Iterator[pa.RecordBatch]:
    """Deserialize one dataset's chunks into typed record batches."""
    for batch in batches:
        for payload in batch["cells"]:
            numeric_rows, *string_arrays = (
                pa.ipc.open_stream(payload.as_buffer()).read_next_batch().columns
            )
            yield _build_record_batch(
                numeric_rows.flatten().to_numpy().reshape(len(numeric_rows), -1),
                string_arrays,
                fields,
            )


def _serialize(numeric_matrix: np.ndarray, string_arrays: Sequence[pa.Array]) -> bytes:
    numeric_rows = pa.ListArray.from_arrays(
        np.arange(len(numeric_matrix) + 1) * numeric_matrix.shape[1],
        numeric_matrix.ravel(),
    )
    batch = pa.record_batch(
        {
            str(position): column
            for position, column in enumerate([numeric_rows, *string_arrays])
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _build_record_batch(
    numbers: np.ndarray, strings: Sequence[pa.Array], fields: Sequence[Field]
) -> pa.RecordBatch:
    numbers, strings = iter(np.ascontiguousarray(numbers.T)), iter(strings)
    return pa.record_batch(
        {
            f.name: (
                next(strings)
                if f.is_string
                else pa.array(next(numbers), from_pandas=True)
            )
            for f in fields
        }
    )


def _parse_chunks(
    lines: pa.Array, fields: Sequence[Field]
) -> Iterator[tuple[np.ndarray, list[pa.Array]]]:
    """Parse lines in size-bounded chunks, yielding a matrix of numeric fields and one array per string field."""
    numeric_fields = [field for field in fields if not field.is_string]
    max_line_length = pc.max(pc.binary_length(lines)).as_py() or 0
    spans = [
        np.arange(field.start - 1, min(field.end, max_line_length))
        for field in numeric_fields
    ]
    width = min(
        max_line_length, max((field.end for field in numeric_fields), default=0)
    )
    chunk_size = max(1, SLAB_CHARS // max(width, sum(map(len, spans)), len(fields)))
    for offset in range(0, len(lines), chunk_size):
        chunk = lines.slice(offset, chunk_size)
        yield _parse_numeric_fields(chunk, spans, width), [
            _parse_string_field(chunk, field) for field in fields if field.is_string
        ]


def _parse_string_field(lines: pa.Array, field: Field) -> pa.Array:
    trimmed = pc.utf8_trim(
        pc.utf8_slice_codeunits(lines, field.start - 1, field.end), PADDING_CHARS
    )
    return pc.if_else(pc.equal(trimmed, ""), None, trimmed)


def _parse_numeric_fields(
    lines: pa.Array, spans: Sequence[np.ndarray], width: int
) -> np.ndarray:
    """Return a (lines, fields) matrix with NaN for null. ``spans`` holds each field's character positions."""
    if not any(map(len, spans)):
        return np.full((len(lines), len(spans)), np.nan)
    # Pad lines to equal length and use one byte per character so they can be reshaped into a matrix. Valid
    # numbers are ASCII-only, so each non-ASCII character can be replaced with a single non-numeric byte.
    padded = pc.utf8_rpad(pc.utf8_slice_codeunits(lines, 0, width), width)
    utf8_bytes = np.frombuffer(
        padded.buffers()[2], np.uint8, pc.sum(pc.binary_length(padded)).as_py()
    )
    char_matrix = np.minimum(utf8_bytes[utf8_bytes & 0xC0 != 0x80], 0x7F).reshape(
        len(lines), width
    )

    offsets = np.append(0, np.tile([len(span) for span in spans], len(lines))).cumsum(
        dtype=np.int32
    )
    field_bytes = char_matrix.take(np.concatenate(spans), axis=1)
    cells = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(field_bytes)
    )
    # Survey responses are mostly short codes, so dictionary-encode to validate and parse each distinct value once.
    dict_encoded = cells.dictionary_encode()
    trimmed = pc.utf8_trim(dict_encoded.dictionary, PADDING_CHARS)
    numbers = pc.if_else(
        pc.match_substring_regex(trimmed, rf"\A{NUMBER_PATTERN}\z"), trimmed, None
    ).cast(pa.float64())
    return numbers.to_numpy(zero_copy_only=False)[
        dict_encoded.indices.to_numpy()
    ].reshape(len(lines), len(spans))
