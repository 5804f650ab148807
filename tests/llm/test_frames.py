import pytest

from cohortcast.filesystem import list_names
from cohortcast.llm import frames
from cohortcast.runtime import get_scratch_root
from tests.support import get_physical_plan, rows_of


def test_stored_step_persists_only_final_result_and_cleans_up_on_failure(spark):
    @frames.stored
    def doubled(df, n_times: int):
        doubled_df = frames.store(df.selectExpr("id * 2 AS id"), "once")
        return doubled(doubled_df, n_times - 1) if n_times > 1 else doubled_df

    initial_entries = set(list_names(spark, get_scratch_root(spark)))
    initial_conf = spark.conf.getAll
    with pytest.raises(TypeError):
        doubled(spark.range(3), None)
    result_df = doubled(spark.range(3), 3)
    assert rows_of(result_df) == [(0,), (8,), (16,)]
    assert [
        name.split("-")[0]
        for name in set(list_names(spark, get_scratch_root(spark))) - initial_entries
    ] == ["doubled"]
    assert spark.conf.getAll == initial_conf


@pytest.mark.parametrize(("split_bytes", "is_dealt_out"), [(4 << 20, True), (1, False)])
def test_corpus_is_repartitioned_only_with_fewer_splits_than_cores(
    spark, data, monkeypatch, split_bytes, is_dealt_out
):
    monkeypatch.setattr(frames, "MIN_SPLIT_BYTES", split_bytes)
    assert (
        "Exchange" in get_physical_plan(frames.read_documents(spark, data))
    ) == is_dealt_out


@pytest.mark.parametrize(("limit", "is_broadcast"), [(5, True), (4, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(frames, "SMALL_TABLE_ROWS", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = frames.join_lookup(
        session.range(3000).selectExpr("id % 3 * id AS id"),
        session.range(5),
        ["id"],
        "inner",
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 1000 + len([1, 2, 4])
