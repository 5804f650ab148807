"""Tests for batch and streaming updates to stored tables."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cohortcast import filesystem, presets
from cohortcast.operators.cohort import clean_cohort
from cohortcast.operators.features import build_features
from cohortcast.plans.maintenance import PersonStore, add_panel
from cohortcast.runtime import create_local_df
from cohortcast.sources.keyed_table import KeyedTable
from cohortcast.sources.tables import SCORES_SCHEMA
from cohortcast.streaming import monitors
from cohortcast.streaming.feeds import PERSON_FEED, SCORE_FEED
from cohortcast.streaming.persons import (
    current_risk_job,
    read_current_risk,
    stream_cohort_features,
)
from tests.samples import NAN, make_persons_df, random_persons
from tests.support import assert_same_rows, snapshot_file_mtimes, rows_of


def version(row_id: int, person_id: str | None, month: int, **overrides) -> dict:
    return {
        "row_id": row_id,
        "dupersid": person_id,
        "recorded_at": datetime(2015, month, 1),
        **overrides,
    }


def stop(*_):
    raise InterruptedError


def test_compacting_upserts_into_new_base_preserves_rows(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], max_writes=3), {}
    for step in range(5):
        updates = {step: step, step // 2: -step}
        table.upsert(
            create_local_df(
                spark,
                [(value, key) for key, value in updates.items()],
                "value int, key int",
            )
        )
        expected |= updates
        assert rows_of(table.read()) == sorted(
            (value, key) for key, value in expected.items()
        )
    assert table.version() == 5
    assert len(table.unused_folders()) == 4


def test_small_upserts_are_compacted_without_rewriting_large_base(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_writes=2)
    table.replace(spark.range(50_000).selectExpr("id", "0 AS step"))
    base_files = set(table.read().inputFiles())
    for step in range(1, 5):
        updates_df = create_local_df(
            spark, [(0, step), (step, step), (-step, step)], "id long, step int"
        )
        table.upsert(updates_df, overwrites=F.col("id") >= 0)
    assert base_files < set(table.read().inputFiles())
    assert table.read().count() == 50_004
    assert rows_of(table.read().filter("step > 0")) == [
        (key, abs(key) or 4) for key in range(-4, 5)
    ]


def test_merge_does_not_read_or_rewrite_unaffected_partitions(spark, tmp_path):
    store = PersonStore(spark, str(tmp_path))
    store.current.max_writes = 1
    store.merge(
        make_persons_df(
            spark, *(version(panel, "a", 1, panel=panel) for panel in range(18, 26))
        )
    )
    unaffected_paths = (
        path
        for panel in range(19, 25)
        for path in tmp_path.glob(f"current/*/part={panel}/*/*.parquet")
    )
    original_contents = {path: path.read_bytes() for path in unaffected_paths}
    assert len(original_contents) == 6
    for path in original_contents:
        path.write_bytes(b"unreadable for the time of the merge")
    store.merge(
        make_persons_df(
            spark, version(1, "a", 2, panel=18), version(2, "b", 2, panel=25)
        )
    )
    for path, content in original_contents.items():
        path.write_bytes(content)

    assert [row_id for (row_id,) in rows_of(store.current.read().select("row_id"))] == [
        1,
        2,
        *range(19, 26),
    ]
    assert {folder.rsplit("=", 1)[1] for folder in store.current.unused_folders()} == {
        "18",
        "25",
    }


def test_two_writers_cannot_publish_the_same_version(spark, tmp_path):
    filesystem.publish_text(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        filesystem.publish_text(spark, f"{tmp_path}/1.json", "second")
    assert filesystem.read_text(spark, f"{tmp_path}/1.json") == "first"


def test_merge_recovers_from_failed_commit_and_ignores_replays_and_stale_versions(
    spark, tmp_path, monkeypatch
):
    store = PersonStore(spark, str(tmp_path))
    first_batch = make_persons_df(
        spark,
        version(1, "a", 5, cost_y1=1),
        version(2, "b", 5, cost_y1=2),
        version(3, None, 5),
    )
    second_batch = make_persons_df(
        spark,
        version(4, "a", 4, cost_y1=4),
        version(5, "b", 5, cost_y1=NAN),
        version(6, "a", 1, cost_y1=6, panel=19),
        version(7, None, 5),
    )
    store.merge(first_batch)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "publish_text", stop)
        store.merge(second_batch)
    assert rows_of(store.current.read().select("row_id", "cost_y1")) == [
        (1, 1.0),
        (2, 2.0),
    ]

    store.merge(second_batch)
    mtimes_before_replay = snapshot_file_mtimes(tmp_path)
    store.merge(first_batch.union(second_batch))
    assert snapshot_file_mtimes(tmp_path) == mtimes_before_replay
    assert rows_of(store.current.read().select("row_id", "cost_y1")) == [
        (1, 1.0),
        (5, None),
        (6, 6.0),
    ]
    assert rows_of(store.quarantine.read().select("row_id")) == [(3,), (7,)]


def test_add_panel_matches_full_rebuild(spark, tmp_path):
    existing_rows = [
        {"cost_y1": 100 * n, "cost_y2": 100 * (n * 7 % 20)} for n in range(20)
    ]
    new_rows = [
        {"panel": 19, "cost_y1": 5000 + n, "cost_y2": 9000 * (n % 2)} for n in range(10)
    ]
    persons_df = make_persons_df(spark, *existing_rows, *new_rows)
    factors = presets.DEFAULT_PRICE_FACTORS
    table = KeyedTable(spark, str(tmp_path), ["row_id"])
    table.replace(
        build_features(clean_cohort(persons_df.filter("panel = 18")), factors)
    )

    change_counts = dict(
        add_panel(table, persons_df.filter("panel = 19"), factors)
        .groupBy("change_kind")
        .count()
        .collect()
    )
    assert change_counts["added"] == 10
    assert 0 < change_counts["relabelled"] < 20
    assert_same_rows(table.read(), build_features(clean_cohort(persons_df), factors))

    mtimes_before_replay = snapshot_file_mtimes(tmp_path)
    assert add_panel(table, persons_df.filter("panel = 19"), factors).isEmpty()
    assert snapshot_file_mtimes(tmp_path) == mtimes_before_replay


def test_stale_version_does_not_restore_deleted_person(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")

    def ingest_batch(*rows) -> list[tuple]:
        make_persons_df(spark, *rows).write.mode("append").parquet(input_dir)
        current_risk_job(
            PERSON_FEED.stream(spark, input_dir), {}, output_dir
        ).catch_up()
        return rows_of(
            read_current_risk(spark, output_dir).select("dupersid", "row_id")
        )

    assert ingest_batch(
        version(1, "a", 3), version(2, "b", 3, age_y1=17), version(3, None, 3)
    ) == [("a", 1)]
    assert ingest_batch(
        version(4, "a", 5, cancer_y1=1), version(5, "b", 3, age_y1=18)
    ) == [("b", 5)]
    assert ingest_batch(version(6, "a", 4)) == [("b", 5)]


def test_monitor_does_not_double_count_after_post_commit_failure(
    spark, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    replayed_row = (1, "m", 0.75, 1, datetime(2020, 5, 31, 23, 59))
    late_row = (2, "m", 0.25, 1, datetime(2015, 1, 1))
    original_replace = KeyedTable.replace
    original_conf = spark.conf.getAll

    def run_monitor() -> None:
        monitors.build_monitor_job(
            monitors.aggregate_monthly_model_quality(
                SCORE_FEED.stream(spark, input_dir)
            ),
            output_dir,
            3,
        ).catch_up()

    create_local_df(spark, [replayed_row], SCORES_SCHEMA).write.parquet(input_dir)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            KeyedTable, "replace", lambda *args: stop(original_replace(*args))
        )
        run_monitor()
    create_local_df(spark, [replayed_row, late_row], SCORES_SCHEMA).write.mode(
        "append"
    ).parquet(input_dir)
    run_monitor()
    assert rows_of(monitors.read_monitor(spark, output_dir)) == [
        ("m", date(2015, 1, 1), 1, 1, 0, 0.25, 0.0, None),
        ("m", date(2020, 5, 1), 1, 1, 1, 0.75, 1.0, 1.0),
    ]
    assert len(list((tmp_path / "out/progress/state/0").glob("[0-9]*"))) == 3
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("n_files", [1, 7])
def test_backfill_processes_rows_exactly_once_despite_old_files_and_reruns(
    spark, tmp_path, n_files
):
    history_df = make_persons_df(spark, *random_persons(60))
    output_dir = tmp_path / "out"
    history_df.repartition(n_files).write.parquet(
        str(tmp_path / "person_panel.parquet")
    )
    os.utime(max((tmp_path / "person_panel.parquet").glob("part-*")), (0, 0))
    for _ in range(2):
        streamed_df = stream_cohort_features(spark, str(tmp_path), str(output_dir))
        assert rows_of(streamed_df.select("row_id")) == rows_of(
            clean_cohort(history_df).select("row_id")
        )
    assert len(list((output_dir / "progress/commits").glob("[0-9]"))) == 3
