import numpy as np
import pandas as pd
import pytest

from cohortcast.runtime import create_local_df
from cohortcast.sources.fixed_width import (
    parse_to_chunks,
    explode_cells,
    extract_fields,
    read_fixed_width,
    aggregate_chunk_counts,
    decode_chunk_records,
)
from cohortcast.sources.layouts import Field, Layout
from tests import brute_force
from tests.support import assert_same_rows, rows_of

PARAMETRIZE_PARSERS = pytest.mark.parametrize(
    "max_native_fields", [0, 1000], ids=["arrow", "native"]
)
OVERLAPPING_LAYOUT = Layout(
    tuple(
        Field(
            f"{n}F",
            start=1 + 9 * n,
            width=(1, 2, 3, 12, 0)[n % 5],
            is_string=n % 4 == 0,
        )
        for n in range(24)
    )[::-1]
)


def make_lines_df(spark, lines, dataset="a"):
    return create_local_df(
        spark,
        [(n, dataset, line) for n, line in enumerate(lines)],
        "line_id int, dataset string, line_text string",
    )


def make_fuzzed_lines() -> list[str]:
    """Generate random lines of varying length from numeric and non-numeric characters of 1-4 UTF-8 bytes."""
    rng = np.random.default_rng(0)
    alphabet = [*"0123456789" * 3, *"      \t.-+eEd", "é", "٣", "😀", "\n", "\0"]
    return ["", " \t "] + [
        "".join(alphabet[n] for n in rng.integers(len(alphabet), size=size))
        for size in range(260)
    ]


@PARAMETRIZE_PARSERS
def test_numeric_fields_parse_only_decimal_literals(spark, max_native_fields):
    valid_numbers = {
        "+3": 3.0,
        "4.": 4.0,
        " 08\t": 8.0,
        "1E1": 10.0,
        "-.5": -0.5,
        "-8": -8.0,
        "1e999": float("inf"),
        "1e-999": 0.0,
    }
    invalid_numbers = [
        ".",
        "*",
        "NA",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "1,200",
        "0x1p3",
        "1 2",
        "1e",
        "--1",
        "٣",
        "1\n",
    ]
    layout = Layout((Field("MARK", 1, 1, True), Field("N", 2, 8, False)))
    records_df = read_fixed_width(
        make_lines_df(
            spark, [f"x{text}" for text in (*valid_numbers, *invalid_numbers)]
        ),
        layout,
        max_native_fields,
    )
    assert [row.N for row in records_df.collect()] == [
        *valid_numbers.values(),
        *[None] * len(invalid_numbers),
    ]


@PARAMETRIZE_PARSERS
def test_parsing_fuzzed_lines_matches_python_slicing(spark, max_native_fields):
    records_df = read_fixed_width(
        make_lines_df(spark, make_fuzzed_lines()), OVERLAPPING_LAYOUT, max_native_fields
    )
    assert records_df.columns == [field.name for field in OVERLAPPING_LAYOUT.fields]
    assert list(map(tuple, records_df.collect())) == brute_force.parse_records(
        make_fuzzed_lines(), OVERLAPPING_LAYOUT.fields
    )


@PARAMETRIZE_PARSERS
def test_labels_round_trip_through_parquet_as_column_comments(
    spark, tmp_path, max_native_fields
):
    layout = Layout((Field("ID", 1, 3, True, "PERSON"),))
    read_fixed_width(
        make_lines_df(spark, ["007"]), layout, max_native_fields
    ).write.parquet(str(tmp_path / "table"))
    saved_df = spark.read.parquet(str(tmp_path / "table"))
    assert saved_df.schema["ID"].metadata == {"comment": "PERSON"}
    assert rows_of(saved_df) == [("007",)]


@pytest.mark.parametrize("slab_chars", [5000, 1 << 22])
def test_chunks_contain_records_and_null_counts_per_key(spark, monkeypatch, slab_chars):
    monkeypatch.setattr("cohortcast.sources.arrow_cutting.SLAB_CHARS", slab_chars)
    lines_df = make_lines_df(spark, make_fuzzed_lines()).union(
        make_lines_df(spark, ["1", "x"], "b")
    )
    layouts = {
        "a": OVERLAPPING_LAYOUT,
        "b": Layout((Field("N", 1, 1, False),)),
        "c": Layout((Field("T", 1, 1, True),)),
    }
    chunks_df = parse_to_chunks(
        lines_df.union(make_lines_df(spark, ["y"], "c")).coalesce(1), layouts, "dataset"
    )
    expected = brute_force.parse_records(make_fuzzed_lines(), OVERLAPPING_LAYOUT.fields)
    n_missing = sum(record.count(None) for record in expected)
    assert rows_of(aggregate_chunk_counts(chunks_df, "dataset")) == [
        ("a", len(expected), n_missing),
        ("b", 2, 1),
        ("c", 1, 0),
    ]
    for dataset, records in {
        "a": expected,
        "b": [(1.0,), (None,)],
        "c": [("y",)],
    }.items():
        assert (
            decode_chunk_records(
                chunks_df.where(f"dataset = '{dataset}'"), layouts[dataset]
            ).collect()
            == records
        )


def test_extract_fields_uses_per_dataset_offsets(spark):
    lines_df = (
        make_lines_df(spark, ["é1 25", "  "])
        .union(make_lines_df(spark, ["9 007"], "b"))
        .union(make_lines_df(spark, ["1"], "c"))
    )
    fields_by_dataset = {
        "a": {"id": Field("A", 1, 2, True), "n": Field("B", 3, 9, False)},
        "b": {"id": Field("C", 3, 3, False)},
    }
    assert rows_of(extract_fields(lines_df, fields_by_dataset, ["id"], ["n"])) == [
        (0, "a", "é1", 25.0),
        (0, "b", "007", None),
    ]
    assert extract_fields(lines_df, {}, ["id"], ["n"]).isEmpty()


def test_exploded_cells_match_line_substrings(spark):
    expected = [
        (line_id, "a", field.name, line[field.start - 1 : field.end])
        for line_id, line in enumerate(make_fuzzed_lines())
        if line.strip(" \t")
        for field in OVERLAPPING_LAYOUT.fields
    ]
    cells_df = explode_cells(
        make_lines_df(spark, make_fuzzed_lines()), {"a": OVERLAPPING_LAYOUT.fields}
    )
    assert_same_rows(
        cells_df,
        pd.DataFrame(expected, columns=["line_id", "dataset", "field_name", "cell"]),
    )
