import os
import zipfile
from collections import Counter, defaultdict
from datetime import datetime

import pandas as pd
import pytest

from cohortcast import filesystem
from cohortcast.operators.conversion import convert_archives
from cohortcast.operators.incremental_conversion import IncrementalConversion
from cohortcast.plans import ingest, records, records_sql
from cohortcast.plans.inputs import load_layouts
from cohortcast.runtime import get_scratch_root
from cohortcast.sources.keyed_table import KeyedTable
from cohortcast.sources.layouts import Field, Layout
from cohortcast.sources.tables import read_table
from cohortcast.streaming.archives import stream_convert_archives
from tests import brute_force
from tests.samples import VISITS_LAYOUT, make_archives_df, layout_files, make_zip_bytes
from tests.support import (
    assert_same_rows,
    snapshot_file_mtimes,
    rows_of,
    run_sql,
    to_pandas,
)


def stop(*_, **__):
    raise InterruptedError


def compute_expected_conversion(
    spark, data_dir: str
) -> tuple[pd.DataFrame, dict[str, Counter]]:
    """Return the expected conversion report for all input archives and the expected records per dataset."""
    layouts = load_layouts(spark, data_dir)
    report_rows = []
    tables = defaultdict(Counter)
    for path, landed_at, content in pd.read_parquet(
        f"{data_dir}/data_archives.parquet"
    ).itertuples(index=False):
        if not path.endswith("dat.zip"):
            continue
        dataset = path.split("/")[-1].removesuffix("dat.zip")
        extracted = brute_force.read_archive_lines(content)
        row = {"dataset": dataset, "file_path": path, "landed_at": landed_at}
        if dataset not in layouts or layouts[dataset].fault:
            report_rows.append(
                row | {"status": "bad_layout" if dataset in layouts else "no_layout"}
            )
        elif extracted is None:
            report_rows.append(row | {"status": "bad_archive"})
        else:
            rows = brute_force.parse_records(extracted[1], layouts[dataset].fields)
            tables[dataset].update(rows)
            row |= {
                "status": "converted",
                "n_rows": len(rows),
                "n_cols": len(layouts[dataset].fields),
            }
            report_rows.append(
                row | {"n_missing": sum(record.count(None) for record in rows)}
            )
    return pd.DataFrame(report_rows), tables


def test_archive_conversion_matches_reference(spark, data, tmp_path):
    expected, tables = compute_expected_conversion(spark, data)
    report_df = ingest.convert_raw_datasets(spark, data, str(tmp_path))
    assert_same_rows(
        report_df.where("status != 'no_archive'"), expected[report_df.columns]
    )
    assert_same_rows(
        report_df.select("dataset", "file_path"),
        ingest.pair_raw_files(spark, data).select("dataset", "file_path"),
    )
    assert {path.stem for path in (tmp_path / "tables").iterdir()} == set(tables)
    for dataset, rows in tables.items():
        assert (
            Counter(
                map(tuple, read_table(spark, f"{tmp_path}/tables", dataset).collect())
            )
            == rows
        )


def test_highly_compressed_large_dataset_is_written_by_multiple_tasks(spark, tmp_path):
    layout = Layout(
        (
            Field("ID", 1, 5, False),
            *(Field(f"Q{n}", 6 + n, 1, False) for n in range(99)),
        )
    )
    # Synthetic records with the same value in every answer field, so they are highly compressible.
    lines = [b"%05d" % record_id + b"7" * 99 for record_id in range(60_000)]
    texts = {
        "long": b"\n".join(lines),
        "short": b"\n".join(lines[:100]),
        "blank": b"\n",
    }
    archives_df = make_archives_df(
        spark,
        {
            f"{name}dat.zip": make_zip_bytes({"a.dat": text})
            for name, text in texts.items()
        },
    )
    report_df, _ = convert_archives(
        archives_df,
        dict.fromkeys(texts, layout),
        lambda dataset: f"{tmp_path}/{dataset}",
    )
    assert rows_of(report_df.select("dataset", "n_rows")) == [
        ("blank", 0),
        ("long", 60_000),
        ("short", 100),
    ]
    output_pdf = pd.read_parquet(tmp_path / "long")
    assert sorted(output_pdf.pop("ID")) == list(range(60_000))
    assert output_pdf.shape == (60_000, 99) and output_pdf.eq(7).all(axis=None)
    n_files = {name: len(list((tmp_path / name).glob("part-*"))) for name in texts}
    assert n_files == {
        "long": min(3, spark.sparkContext.defaultParallelism),
        "short": 1,
        "blank": 1,
    }


def test_landing_directory_conversion_is_idempotent(spark, tmp_path):
    # A synthetic landing directory with special characters in paths and deliberately corrupt files.
    files = {
        "visitssp.txt": VISITS_LAYOUT,
        "odd [1]%sp.txt": VISITS_LAYOUT,
        "hollowsp.txt": VISITS_LAYOUT,
        "waitingsp.txt": VISITS_LAYOUT,
        "pagesp.txt": b"<html></html>",
        "may/visitsdat.zip": make_zip_bytes({"v.dat": b"0001  2\n \n0002 NA\n"}),
        "june again/visitsdat.zip": make_zip_bytes({"v.dat": b"0001  2\n"}),
        "july/visitsdat.zip": b"not an archive",
        "july +#/visitsdat.zip": b"",
        "may/odd [1]%dat.zip": make_zip_bytes({"v.dat": b"0009  9"}),
        "may/hollowdat.zip": make_zip_bytes({"v.dat": b""}),
        "may/pagedat.zip": b"not an archive",
        "may/orphandat.zip": make_zip_bytes({"v.dat": b"1"}),
    }
    landing_dir = tmp_path / "landing zone"
    out_dir = tmp_path / "out"
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
    mtimes_before = snapshot_file_mtimes(landing_dir)
    scratch_before = set(filesystem.list_names(spark, get_scratch_root(spark)))

    for _ in range(2):
        assert rows_of(
            ingest.convert_raw_datasets(spark, str(landing_dir), str(out_dir))
        ) == [
            ("hollow", "may/hollowdat.zip", "converted", 0, 2, 0),
            ("odd [1]%", "may/odd [1]%dat.zip", "converted", 1, 2, 0),
            ("orphan", "may/orphandat.zip", "no_layout", None, None, None),
            ("page", "may/pagedat.zip", "bad_layout", None, None, None),
            ("visits", "july +#/visitsdat.zip", "bad_archive", None, None, None),
            ("visits", "july/visitsdat.zip", "bad_archive", None, None, None),
            ("visits", "june again/visitsdat.zip", "converted", 1, 2, 0),
            ("visits", "may/visitsdat.zip", "converted", 2, 2, 1),
            ("waiting", None, "no_archive", None, None, None),
        ]
    assert rows_of(read_table(spark, f"{out_dir}/tables", "visits")) == [
        ("0001", 2.0),
        ("0001", 2.0),
        ("0002", None),
    ]
    assert rows_of(read_table(spark, f"{out_dir}/tables", "odd [1]%")) == [
        ("0009", 9.0)
    ]
    assert read_table(spark, f"{out_dir}/tables", "hollow").dtypes == [
        ("DUPERSID", "string"),
        ("VISITS", "double"),
    ]
    assert snapshot_file_mtimes(landing_dir) == mtimes_before
    assert not [
        name
        for name in set(filesystem.list_names(spark, get_scratch_root(spark)))
        - scratch_before
        if "staging" in name
    ]


def test_interrupted_run_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    layouts_df = layout_files(
        spark, {"asp.txt": VISITS_LAYOUT, "bsp.txt": VISITS_LAYOUT}
    )
    initial_files = {
        "1/adat.zip": make_zip_bytes({"a.dat": b"0001  1"}),
        "1/bdat.zip": make_zip_bytes({"b.dat": b"0005  5"}),
    }
    redelivered_files = {"2/adat.zip": initial_files["1/adat.zip"]}
    removed_files = {"2/bdat.zip": make_zip_bytes({"b.dat": b"0006  6"})}
    conversion = IncrementalConversion(spark, str(tmp_path))
    conversion.run(make_archives_df(spark, initial_files), layouts_df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", stop)
        conversion.run(
            make_archives_df(spark, initial_files | redelivered_files | removed_files),
            layouts_df,
        )
    assert rows_of(conversion.read("a")) == [("0001", 1.0)]

    conversion.run(
        make_archives_df(spark, initial_files | redelivered_files), layouts_df
    )
    assert rows_of(conversion.read("a")) == [("0001", 1.0), ("0001", 1.0)]
    assert rows_of(conversion.read("b")) == [("0005", 5.0)]
    assert rows_of(conversion.ledger().select("file_path", "run_no")) == [
        ("1/adat.zip", 1),
        ("1/bdat.zip", 1),
        ("2/adat.zip", 2),
    ]

    mtimes_before = snapshot_file_mtimes(tmp_path)
    conversion.run(
        make_archives_df(spark, initial_files | redelivered_files), layouts_df
    )
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_retry_with_invalid_layout_discards_uncommitted_records(
    spark, tmp_path, monkeypatch
):
    initial_files, new_files = (
        {f"{n}/adat.zip": make_zip_bytes({"a.dat": f"000{n}  {n}".encode()})}
        for n in (1, 2)
    )
    conversion = IncrementalConversion(spark, str(tmp_path))
    valid_layouts_df = layout_files(spark, {"asp.txt": VISITS_LAYOUT})
    conversion.run(make_archives_df(spark, initial_files), valid_layouts_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", stop)
        conversion.run(
            make_archives_df(spark, initial_files | new_files), valid_layouts_df
        )

    conversion.run(
        make_archives_df(spark, initial_files | new_files),
        layout_files(spark, {"asp.txt": b"<html></html>"}),
    )
    assert rows_of(conversion.ledger().select("run_no", "status")) == [
        (1, "converted"),
        (2, "bad_layout"),
    ]
    assert rows_of(conversion.read("a")) == [("0001", 1.0)]
    assert read_table(spark, conversion.tables_dir, "a").count() == 1


def test_schema_evolution_allows_added_and_dropped_fields_but_rejects_type_changes(
    spark, tmp_path
):
    conversion = IncrementalConversion(spark, str(tmp_path))
    for version, fields in enumerate(
        ["@1 X 1.\n@2 RUN_NO 1.", "@1 Y $1.", "@1 X $1.", "@2 X 1."]
    ):
        archives_df = make_archives_df(
            spark, {f"{version}/adat.zip": make_zip_bytes({"a.dat": b"78"})}
        )
        conversion.run(
            archives_df,
            layout_files(spark, {"asp.txt": f"INPUT\n{fields}\n;".encode()}),
        )
    assert rows_of(conversion.ledger().select("run_no", "n_rows", "reason")) == [
        (1, 1, None),
        (2, 1, None),
        (3, None, "the layout changes the stored type of X"),
        (4, 1, None),
    ]
    assert conversion.read("a").columns == ["X", "RUN_NO", "Y"]
    assert rows_of(conversion.read("a")) == [
        (None, None, "7"),
        (7.0, 8.0, None),
        (8.0, None, None),
    ]


def test_table_is_marked_stale_until_corrupt_archives_are_fixed(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    out_dir = tmp_path / "out"
    landing_dir.mkdir()
    (landing_dir / "asp.txt").write_bytes(VISITS_LAYOUT)
    for is_valid in (True, False, True):
        (landing_dir / "adat.zip").write_bytes(
            make_zip_bytes({"a.dat": b"0001  1"}) if is_valid else b"not an archive"
        )
        report_df = ingest.convert_raw_datasets(spark, str(landing_dir), str(out_dir))
        assert (report_df.first().status == "converted") == is_valid
        stale_paths = [
            row.path
            for row in read_table(spark, str(out_dir), "stale_tables").collect()
        ]
        assert stale_paths == ([] if is_valid else [f"{out_dir}/tables/a.parquet"])
        assert (out_dir / "tables/a.parquet/_STALE").exists() != is_valid


def test_incremental_run_does_not_reread_processed_archives(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    out_dir = str(tmp_path / "out")

    def write_landing_file(name: str, content: bytes, day: int) -> None:
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
        os.utime(landing_dir / name, (86_400 * day, 86_400 * day))

    write_landing_file("asp.txt", VISITS_LAYOUT, day=1)
    write_landing_file(
        "old/adat.zip",
        make_zip_bytes({"a.dat": b"0001  1\n" * 1000}, zipfile.ZIP_STORED),
        day=2,
    )
    ingest.convert_new_archives(spark, str(landing_dir), out_dir)

    write_landing_file("new/adat.zip", make_zip_bytes({"a.dat": b"0002  2"}), day=3)
    write_landing_file("failed/adat.zip", b"", day=3)
    size_limited_session = spark.newSession()
    size_limited_session.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    ingest.convert_new_archives(size_limited_session, str(landing_dir), out_dir)

    write_landing_file(
        "backdated/adat.zip", make_zip_bytes({"a.dat": b"0003  3"}), day=1
    )
    assert rows_of(
        ingest.convert_new_archives(spark, str(landing_dir), out_dir).select(
            "run_no", "file_path", "n_rows"
        )
    ) == [
        (1, "old/adat.zip", 1000),
        (2, "failed/adat.zip", None),
        (2, "new/adat.zip", 1),
        (3, "backdated/adat.zip", 1),
    ]


def test_resumed_runs_match_full_conversion(spark, small_data, tmp_path):
    expected, tables = compute_expected_conversion(spark, small_data)
    expected = expected.assign(
        run_no=1 + (expected.landed_at >= datetime(2024, 7, 1)),
        n_rows=expected.n_rows.fillna(0).astype(int),
    )
    report_df = ingest.resume_conversion(spark, small_data, str(tmp_path))
    assert_same_rows(report_df, expected[report_df.columns])
    for dataset, rows in tables.items():
        assert (
            Counter(
                map(
                    tuple,
                    IncrementalConversion(spark, str(tmp_path)).read(dataset).collect(),
                )
            )
            == rows
        )


def test_streamed_archives_match_full_conversion(spark, small_data, tmp_path):
    expected, tables = compute_expected_conversion(spark, small_data)
    expected = expected.assign(
        n_converted=expected.status == "converted",
        n_rejected=expected.status != "converted",
    )
    totals_df = stream_convert_archives(spark, small_data, str(tmp_path))
    assert_same_rows(
        totals_df,
        expected[totals_df.columns].groupby("dataset").sum().astype(int).reset_index(),
    )
    for dataset, rows in tables.items():
        assert (
            Counter(
                map(
                    tuple,
                    IncrementalConversion(spark, str(tmp_path)).read(dataset).collect(),
                )
            )
            == rows
        )


def test_approx_distinct_persons_is_within_five_percent(spark, data):
    exact_pdf = run_sql(records_sql.EXACT_DISTINCT_PERSONS, data)
    joined_pdf = to_pandas(records.approx_distinct_persons(spark, data)).merge(
        exact_pdf, how="outer"
    )
    assert len(joined_pdf) == len(exact_pdf)
    assert (
        (joined_pdf.approx_ids - joined_pdf.n_ids).abs()
        <= (0.05 * joined_pdf.n_ids).clip(lower=2)
    ).all()
