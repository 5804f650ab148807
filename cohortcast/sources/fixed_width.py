"""Parse fixed-width lines into typed columns.

Positions are in characters, not bytes. Short lines yield whichever characters are present, and implied
decimals are not applied. Input DataFrames have a ``line_text`` column, plus ``dataset`` if they mix datasets.
The position lookup tables broadcast here are bounded by the size check in ``read_layouts``.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortcast.functions.cells import trim_to_null, coerce_numeric, has_content
from cohortcast.functions.sql import named_exprs, quoted
from cohortcast.runtime import create_local_df
from cohortcast.sources.arrow_cutting import (
    CHUNK_SCHEMA,
    pack_slabs,
    typed_records,
    unpack_slabs,
)
from cohortcast.sources.layouts import Field, Layout, Layouts

# Spark's substr scans from the start of the line, so extracting every field is quadratic in the record width,
# and the generated code exceeds the JVM's compilation limit. Wider layouts are parsed with Arrow.
MAX_NATIVE_FIELDS = 32
# For the same reason, ``explode_cells`` first splits each line into field groups of about this many characters.
FIELD_GROUP_CHARS = 96


def read_fixed_width(
    lines: DataFrame, layout: Layout, max_native_fields: int = MAX_NATIVE_FIELDS
) -> DataFrame:
    """Parse one dataset's lines into records with a typed column per field. Blank lines are skipped."""
    records = lines.where(has_content("line_text")).select("line_text")
    if len(layout.fields) > max_native_fields:
        return records.mapInArrow(
            partial(typed_records, fields=layout.fields), layout.schema
        )
    cells = records.selectExpr(
        *(
            f"substr(line_text, {f.start}, {f.width}) AS {quoted(f.name)}"
            for f in layout.fields
        )
    )
    return cells.select(
        *(
            _cast_cell(f.name, f.is_string).alias(f.name, metadata=f.metadata)
            for f in layout.fields
        )
    )


def parse_to_chunks(lines: DataFrame, layouts: Layouts, origin: str) -> DataFrame:
    """Parse lines from multiple datasets in one pass into chunks, each holding many records of one ``dataset``.

    Use ``decode_chunk_records`` to get the records, and ``aggregate_chunk_counts`` to get their counts grouped
    by the string column ``origin``.
    """
    pack = partial(
        pack_slabs,
        fields={dataset: layout.fields for dataset, layout in layouts.items()},
        origin=origin,
    )
    records = _filter_dataset_lines(lines, layouts).select(
        *{"dataset", origin, "line_text"}
    )
    return records.mapInArrow(pack, from_arrow_schema(CHUNK_SCHEMA))


def decode_chunk_records(chunks: DataFrame, layout: Layout) -> DataFrame:
    """Decode one dataset's chunks into records with a typed column per field."""
    return chunks.select("cells").mapInArrow(
        partial(unpack_slabs, fields=layout.fields), layout.schema
    )


def aggregate_chunk_counts(chunks: DataFrame, origin: str) -> DataFrame:
    """Return the record count (``n_rows``) and null cell count (``n_missing``) for each ``origin`` value."""
    by_origin = chunks.selectExpr("inline(counts)").groupBy(
        F.col("origin").alias(origin)
    )
    return by_origin.agg(*named_exprs(n_rows="sum(n_rows)", n_missing="sum(n_missing)"))


def extract_fields(
    lines: DataFrame,
    field_mappings: Mapping[str, Mapping[str, Field]],
    string_cols: Sequence[str],
    numeric_cols: Sequence[str] = (),
) -> DataFrame:
    """Extract a common set of columns from datasets with different layouts, in one scan and without a shuffle.

    ``field_mappings`` maps each output column to its source field, per dataset; unmapped columns are null.
    Blank lines and lines from other datasets are skipped. Input columns other than ``line_text`` are preserved.
    """
    is_string_by_col = dict.fromkeys(string_cols, True) | dict.fromkeys(
        numeric_cols, False
    )
    rows = []
    for dataset, fields in field_mappings.items():
        spans = [
            (fields[name].start, fields[name].width) if name in fields else (1, 0)
            for name in is_string_by_col
        ]
        rows.append((dataset, *chain.from_iterable(spans)))
    column_ddls = (
        f"start_{idx} int NOT NULL, width_{idx} int NOT NULL"
        for idx in range(len(is_string_by_col))
    )
    positions = create_local_df(
        lines.sparkSession, rows, ", ".join(["dataset string", *column_ddls])
    )
    passthrough_cols = [column for column in lines.columns if column != "line_text"]
    substr_exprs = {
        name: f"substr(line_text, start_{idx}, width_{idx})"
        for idx, name in enumerate(is_string_by_col)
    }
    cells = (
        _filter_dataset_lines(lines, field_mappings)
        .join(F.broadcast(positions), "dataset")
        .select(*passthrough_cols, *named_exprs(**substr_exprs))
    )
    return cells.withColumns(
        {
            name: _cast_cell(name, is_string)
            for name, is_string in is_string_by_col.items()
        }
    )


def explode_cells(lines: DataFrame, fields: Mapping[str, Sequence[Field]]) -> DataFrame:
    """Explode each non-blank line into one row per listed field of its dataset, with ``field_name`` and ``cell``.

    The plan size is independent of the number of datasets and fields. Cell padding is preserved.
    """
    field_groups = create_local_df(
        lines.sparkSession,
        [
            (dataset, *group)
            for dataset, dataset_fields in fields.items()
            for group in _group_adjacent_fields(dataset_fields)
        ],
        "dataset string, stretch_start int, stretch_width int,"
        " fields array<struct<field_name: string, start: int, width: int>>",
    )
    passthrough_cols = [column for column in lines.columns if column != "line_text"]
    return (
        _filter_dataset_lines(lines, fields)
        .join(F.broadcast(field_groups), "dataset")
        .selectExpr(
            *passthrough_cols,
            "substr(line_text, stretch_start, stretch_width) AS stretch",
            "fields",
        )
        .selectExpr(*passthrough_cols, "stretch", "inline(fields)")
        .selectExpr(
            *passthrough_cols, "field_name", "substr(stretch, start, width) AS cell"
        )
    )


def _filter_dataset_lines(lines: DataFrame, datasets: Mapping) -> DataFrame:
    return lines.where(F.col("dataset").isin(list(datasets))).where(
        has_content("line_text")
    )


def _cast_cell(col_name: str, is_string: bool) -> Column:
    return trim_to_null(col_name) if is_string else coerce_numeric(col_name)


def _group_adjacent_fields(
    fields: Sequence[Field],
) -> Iterator[tuple[int, int, list[tuple]]]:
    """Group adjacent fields, yielding each group's start, width and fields with group-relative start positions."""
    groups: dict[int, list[Field]] = {}
    for field in fields:
        groups.setdefault(field.start // FIELD_GROUP_CHARS, []).append(field)
    for group in groups.values():
        offset = min(field.start for field in group) - 1
        relative_fields = [
            (field.name, field.start - offset, field.width) for field in group
        ]
        yield offset + 1, max(field.end for field in group) - offset, relative_fields
