"""Tests for backfilling streaming jobs from stored tables, across file layouts and incremental appends."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortcast.operators.cohort import clean_cohort
from cohortcast.plans.ingest import convert_raw_datasets
from cohortcast.streaming import monitors, monitors_sql, persons_sql
from cohortcast.streaming.archives import stream_convert_archives
from cohortcast.streaming.feeds import PERSON_FEED, backfill
from cohortcast.streaming.job import StreamingJob
from cohortcast.streaming.persons import stream_cohort_features, stream_current_risk
from tests.samples import (
    VISITS_LAYOUT,
    make_archives_df,
    layout_files,
    make_persons_df,
    random_persons,
    save_tables,
    make_zip_bytes,
)
from tests.support import assert_same_rows, rows_of, run_sql

# The table grows from one file to two, and then to four.
DELIVERIES = ([0], [1], [2, 3])


def count_committed_batches(out_dir: Path) -> int:
    return len(list((out_dir / "progress/commits").glob("[0-9]*")))


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (stream_cohort_features, "person_panel", persons_sql.STREAM_COHORT_FEATURES),
        (stream_current_risk, "person_panel", persons_sql.STREAM_CURRENT_RISK),
        (
            monitors.stream_intake_quality,
            "person_panel",
            monitors_sql.STREAM_INTAKE_QUALITY,
        ),
        (
            monitors.stream_score_monitor,
            "model_scores",
            monitors_sql.STREAM_SCORE_MONITOR,
        ),
    ],
    ids=["features", "risk", "intake", "scores"],
)
def test_stream_matches_batch_result_after_each_append(
    spark, small_data, tmp_path, job, table, sql
):
    rows = pq.read_table(f"{small_data}/{table}.parquet")
    table_dir = tmp_path / f"{table}.parquet"
    table_dir.mkdir()
    for parts in DELIVERIES:
        for part in parts:
            pq.write_table(rows[part::4], table_dir / f"{9 - part}.parquet")
        expected = run_sql(sql, small_data, **{table: pq.read_table(table_dir)})
        assert_same_rows(job(spark, str(tmp_path), str(tmp_path / "out")), expected)
        assert count_committed_batches(tmp_path / "out") >= 3


def test_streamed_archives_match_batch_conversion_after_each_append(spark, tmp_path):
    data_dir = save_tables(
        tmp_path, layout_files=layout_files(spark, {"asp.txt": VISITS_LAYOUT})
    )
    for parts in DELIVERIES:
        for part in parts:
            archives_df = make_archives_df(
                spark,
                {f"{part}/adat.zip": make_zip_bytes({"a.dat": b"0001 NA\n" * 2**part})},
            )
            archives_df.coalesce(1).write.mode("append").parquet(
                f"{data_dir}/data_archives.parquet"
            )
        streamed_df = stream_convert_archives(
            spark, data_dir, f"{data_dir}/out"
        ).select("n_converted", "n_rows", "n_missing")
        batch_df = convert_raw_datasets(spark, data_dir).selectExpr(
            "count(*)", "sum(n_rows)", "sum(n_missing)"
        )
        assert rows_of(streamed_df) == rows_of(batch_df)


def test_partitioned_table_is_streamed_in_multiple_batches(spark, tmp_path):
    history_df = make_persons_df(spark, *random_persons(60))
    history_df.coalesce(1).write.partitionBy("panel").parquet(
        f"{tmp_path}/person_panel.parquet"
    )
    streamed_df = stream_cohort_features(spark, str(tmp_path), f"{tmp_path}/out")
    assert rows_of(streamed_df.select("row_id", "panel")) == rows_of(
        clean_cohort(history_df).select("row_id", "panel")
    )
    assert count_committed_batches(tmp_path / "out") >= 3


def test_in_place_streaming_does_not_copy_table(spark, tmp_path):
    history_df = make_persons_df(spark, *random_persons(60))
    out_dir = tmp_path / "out"
    for predicate in ("row_id <= 30", "row_id > 30"):
        history_df.filter(predicate).write.mode("append").partitionBy("panel").parquet(
            f"{tmp_path}/person_panel.parquet"
        )
        streamed_df = stream_cohort_features(
            spark, str(tmp_path), str(out_dir), in_place=True
        )
    assert rows_of(streamed_df.select("row_id", "panel")) == rows_of(
        clean_cohort(history_df).select("row_id", "panel")
    )
    assert not (out_dir / "history").exists()


@pytest.mark.parametrize("in_place", [False, True])
def test_changing_in_place_mode_between_runs_raises(spark, tmp_path, in_place):
    data_dir = save_tables(tmp_path, person_panel=make_persons_df(spark, {}))
    assert (
        stream_cohort_features(spark, data_dir, f"{data_dir}/out", in_place).count()
        == 1
    )
    with pytest.raises(ValueError, match="would take rows twice"):
        stream_cohort_features(spark, data_dir, f"{data_dir}/out", not in_place)


def test_interrupted_batch_is_replayed_in_full(spark, tmp_path):
    data_dir = save_tables(tmp_path, person_panel=make_persons_df(spark, *[{}] * 30))
    row_id_counts = Counter()
    failing_batch_ids = {1}

    def process_batch(batch_df, batch_id: int) -> None:
        if batch_id in failing_batch_ids:
            raise InterruptedError(failing_batch_ids.pop())
        row_id_counts.update(row.row_id for row in batch_df.collect())

    def build_job(stream_df) -> StreamingJob:
        return StreamingJob(
            spark, stream_df.writeStream.foreachBatch(process_batch), f"{data_dir}/out"
        )

    with pytest.raises(StreamingQueryException):
        backfill(spark, data_dir, f"{data_dir}/out", PERSON_FEED, build_job)
    backfill(spark, data_dir, f"{data_dir}/out", PERSON_FEED, build_job)
    assert row_id_counts == Counter(range(1, 31))


@pytest.mark.parametrize(
    "job", [stream_cohort_features, stream_current_risk, monitors.stream_intake_quality]
)
def test_empty_table_returns_empty_result(spark, tmp_path, job):
    assert job(
        spark, save_tables(tmp_path, person_panel=make_persons_df(spark))
    ).isEmpty()
