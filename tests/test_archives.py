import zipfile

import pandas as pd
import pytest

from cohortcast.plans import ingest
from cohortcast.sources.archives import (
    BLOCK_CHARS,
    explode_block_lines,
    get_archive_statuses,
    read_blocks,
)
from tests import brute_force
from tests.samples import make_archives_df, make_zip_bytes
from tests.support import rows_of


@pytest.mark.parametrize("block_chars", [1, 7, BLOCK_CHARS])
def test_lines_are_independent_of_block_boundaries(spark, block_chars):
    texts = [
        "",
        "\n",
        "\n\n",
        "a",
        "a\r\n\rb\n",
        "﻿mark\x0b\x85 kept\n",
        "é1\r\n \r\n" * 900 + "last",
    ]
    files = {
        f"{n}/adat.zip": make_zip_bytes({"a.dat": text.encode()})
        for n, text in enumerate(texts)
    }
    lines_df = explode_block_lines(
        read_blocks(make_archives_df(spark, files), block_chars=block_chars)
    )
    assert rows_of(lines_df.select("file_path", "line_no", "line_text")) == [
        (path, line_no, line)
        for path, content in files.items()
        for line_no, line in enumerate(brute_force.read_archive_lines(content)[1], 1)
    ]


def test_reads_first_data_member(spark):
    members = {
        "readme.txt": b"no",
        "mixed.Dat": b"no",
        "z/first.DAT": b"yes",
        "a.dat": b"no",
    }
    lines_df = explode_block_lines(
        read_blocks(
            make_archives_df(
                spark,
                {
                    "adat.zip": make_zip_bytes(members),
                    "adat.zip.tmp": make_zip_bytes(members),
                },
            )
        )
    )
    assert rows_of(lines_df) == [("a", "adat.zip", 1, "z/first.DAT", "yes")]


@pytest.mark.parametrize("block_chars", [4, BLOCK_CHARS], ids=["streamed", "held"])
def test_corrupt_archive_emits_no_partial_output(spark, block_chars):
    # Synthetic corrupt archives. The first two fail only at the last byte of data.
    body = b"0001  1\n" * 2000
    files = {
        "checksum/adat.zip": make_zip_bytes(
            {"a.dat": body + b"END"}, zipfile.ZIP_STORED
        ).replace(b"END", b"ENF"),
        "encoding/adat.zip": make_zip_bytes({"a.dat": body + b"\xc3"}),
        "cut/adat.zip": make_zip_bytes({"a.dat": body})[:-10],
        "memberless/adat.zip": make_zip_bytes({"a.txt": body}),
        "page/adat.zip": b"<html>Not found</html>",
        "empty/adat.zip": b"",
    }
    blocks_df = read_blocks(make_archives_df(spark, files), block_chars=block_chars)
    assert explode_block_lines(blocks_df).isEmpty()
    assert sorted(
        row.file_path for row in get_archive_statuses(blocks_df).collect() if row.reason
    ) == sorted(files)


def test_single_byte_corruption_does_not_fail_job(spark):
    # Overwrite every byte of each synthetic archive, one at a time.
    files = {}
    for compression in (zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA):
        valid_zip = make_zip_bytes({"a.dat": b"0001  1\n0002 22\n"}, compression)
        for offset in range(len(valid_zip)):
            for byte in (b"\x00", b"\x01", b"\xff"):
                files[f"{compression}/{offset}/{byte.hex()}/adat.zip"] = (
                    valid_zip[:offset] + byte + valid_zip[offset + 1 :]
                )
    blocks_df = read_blocks(make_archives_df(spark, files))
    assert get_archive_statuses(blocks_df).count() == len(files)
    assert rows_of(
        explode_block_lines(blocks_df).select("line_no", "line_text").distinct()
    ) == [(1, "0001  1"), (2, "0002 22")]


def test_ingested_archives_match_reference_unzip(spark, data, tmp_path):
    files = pd.read_parquet(f"{data}/data_archives.parquet").set_index("file_path")[
        "file_bytes"
    ]
    extracted_by_path = {
        path: brute_force.read_archive_lines(content)
        for path, content in files.items()
        if path.endswith("dat.zip")
    }
    assert rows_of(ingest.read_zipped_lines(spark, data, str(tmp_path))) == sorted(
        (path, line_no, extracted[0], line)
        for path, extracted in extracted_by_path.items()
        if extracted
        for line_no, line in enumerate(extracted[1], 1)
    )
    errors_df = ingest.archive_faults(spark, data)
    assert sorted(row.file_path for row in errors_df.collect()) == sorted(
        path for path, extracted in extracted_by_path.items() if not extracted
    )
    assert rows_of(
        spark.read.parquet(str(tmp_path / "unreadable_archives.parquet"))
    ) == rows_of(errors_df)
