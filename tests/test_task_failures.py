"""Fault tolerance tests: results must not change when tasks fail mid-execution and are retried."""

import pytest

from cohortcast.operators.conversion import convert_archives
from cohortcast.operators.joins import salted_join
from cohortcast.operators.sampling import add_row_numbers, stratified_split
from cohortcast.sources.layouts import read_layouts
from tests.samples import VISITS_LAYOUT, make_archives_df, layout_files, make_zip_bytes
from tests.support import assert_same_rows, inject_task_failures, rows_of


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: salted_join(
            df,
            df.sparkSession.range(99).selectExpr("id AS key", "-id AS other"),
            ["key"],
        ),
        lambda df: stratified_split(df, "label", "id"),
        lambda df: add_row_numbers(df.drop("id"), "number"),
    ],
    ids=["salted join", "split", "numbering"],
)
def test_operators_are_deterministic_on_task_retry(spark, operator):
    df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "int(id % 10 = 0) AS label"
    )
    assert_same_rows(operator(inject_task_failures(df)), operator(df))


def test_convert_archives_writes_records_exactly_once_on_task_retry(spark, tmp_path):
    zips_df = make_archives_df(
        spark,
        {f"{n}/adat.zip": make_zip_bytes({"a.dat": b"%04d  1" % n}) for n in range(20)},
    )
    layouts = read_layouts(layout_files(spark, {"asp.txt": VISITS_LAYOUT}))
    report_df, _ = convert_archives(
        inject_task_failures(zips_df), layouts, lambda dataset: f"{tmp_path}/{dataset}"
    )
    assert rows_of(report_df.select("status", "n_rows")) == [("converted", 1)] * 20
    assert rows_of(spark.read.parquet(f"{tmp_path}/a")) == [
        (f"{n:04d}", 1.0) for n in range(20)
    ]
