from cohortcast.sources import layouts
from cohortcast.sources.layouts import Field
from tests.samples import layout_files
from tests.support import rows_of

# Synthetic layout with mixed line endings (CRLF, CR, LF), entry-like lines outside any section, and malformed entries.
MESSY_LAYOUT = (
    b"@1 OUTSIDE 4.\r\n"
    b"INPUT @1 DUID 5.\r"
    b"\t@1 DUPERSID $8.\n"
    b"  @9 WEIGHT 7.2  @16 SECOND 1.\n"
    b"\n"
    b"  @16 NOTE $CHAR2.  \n"
    b"  @18 lower 1.\n"
    b" ; @20 CLOSED 1.\n"
    b'LABEL DUID = "FIRST"\n'
    b'  DUID = " R\xc9SUM\xc9 "QUOTED" "\n'
    b"  WEIGHT = 'SINGLE'\n"
    b'  NOWHERE = "NO FIELD"\n'
    b";\n"
    b'DUPERSID = "OUTSIDE"'
)


def test_catalog_preserves_field_order_and_uses_last_label(spark):
    assert rows_of(
        layouts.build_layout_catalog(
            layout_files(spark, {"dispsp.txt": MESSY_LAYOUT, "notes.txt": MESSY_LAYOUT})
        )
    ) == [
        ("disp", 1, "DUID", 1, 5, False, ' RÉSUMÉ "QUOTED" '),
        ("disp", 2, "DUPERSID", 1, 8, True, None),
        ("disp", 3, "WEIGHT", 9, 7, False, None),
    ]


def test_unmatched_lines_are_reported_only_inside_sections(spark):
    assert rows_of(
        layouts.find_unmatched_lines(layout_files(spark, {"asp.txt": MESSY_LAYOUT}))
    ) == [
        ("a", 6, "INPUT", "@16 NOTE $CHAR2."),
        ("a", 7, "INPUT", "@18 lower 1."),
        ("a", 11, "LABEL", "WEIGHT = 'SINGLE'"),
    ]


def test_invalid_layouts_are_read_but_fail_validation(spark):
    files = {
        "goodsp.txt": b"INPUT\n@3 A $2.\n@1 B 1.",
        "emptysp.txt": b"",
        "twicesp.txt": b"INPUT\n@1 A 1.\n@2 A 1.",
        "zerosp.txt": b"INPUT\n@0 A 1.",
        "hugesp.txt": b"INPUT\n@99999999999 A 1.",
    }
    parsed_layouts = layouts.read_layouts(layout_files(spark, files))
    assert set(parsed_layouts) == {"good", "empty", "twice", "zero", "huge"}
    assert list(layouts.filter_valid_layouts(parsed_layouts)) == ["good"]
    assert not layouts.filter_valid_layouts(parsed_layouts, having="C")
    assert parsed_layouts["good"].fields == (
        Field("A", 3, 2, True),
        Field("B", 1, 1, False),
    )
    assert (
        parsed_layouts["good"].record_width,
        parsed_layouts["empty"].record_width,
    ) == (4, None)
