"""Data skew tests: the rows of a hot key must not be concentrated in a single partition."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators import metrics
from cohortcast.operators.features import attach_group_thresholds, flag_cost_paths
from cohortcast.operators.joins import attach_columns
from cohortcast.operators.sampling import add_row_numbers
from cohortcast.operators.versions import get_latest_rows, upsert_latest
from cohortcast.runtime import SMALL_TABLE_ROWS
from cohortcast.sources.keyed_table import KeyedTable
from tests.support import get_physical_plan, to_pandas

N_ROWS = 240_000


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    """Return a skewed DataFrame in which two thirds of the rows have key 0.

    Automatic broadcast joins and AQE (partition coalescing) are disabled to mimic query plans for large tables.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session.range(0, N_ROWS, numPartitions=32).selectExpr(
        "id", "IF(id % 3 = 0, id, 0) AS key"
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == N_ROWS
    return max(partition_sizes) / N_ROWS


def test_attach_columns_distributes_skewed_join_key(rows):
    lookup_df = rows.sparkSession.range(N_ROWS).selectExpr(
        "id AS key", "-id AS partner"
    )
    assert largest_task_share(rows.join(lookup_df, "key")) > 2 / 3
    assert largest_task_share(attach_columns(rows, lookup_df, ["key"], "inner")) < 0.2


def test_threshold_sweep_distributes_skewed_model_with_narrow_score_range(rows):
    scores_df = rows.selectExpr(
        "sign(key) AS model", "0.5 + id / 1e13 AS score", "int(id % 2) AS label"
    )
    sweep_df = metrics.threshold_sweep(scores_df, "label", "score", ["model"])
    assert largest_task_share(sweep_df.where("point_no > 0")) < 0.2


def test_add_row_numbers_distributes_duplicate_rows(rows):
    assert largest_task_share(add_row_numbers(rows.select("key"), "row_id")) < 0.25


def test_flag_cost_paths_avoids_shuffling_skewed_group(rows):
    costs_df = rows.selectExpr(
        "int(sign(key)) AS panel", "id / 7 AS cost_y1_adj", "id / 3 AS cost_y2_adj"
    )
    assert "hashpartitioning" not in get_physical_plan(
        flag_cost_paths(costs_df, group="panel")
    )


def test_get_latest_rows_partially_deduplicates_before_shuffle(rows):
    assert "row_number(), 1, Partial" in get_physical_plan(
        get_latest_rows(rows, ["key"], ["id"])
    )


def test_keyed_table_read_avoids_shuffle_with_few_updates(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for version, batch_df in enumerate([spark.range(0, 100), spark.range(95, 200)]):
        upsert_latest(
            table, batch_df.withColumn("version", F.lit(version)), ["version"]
        )
    assert "hashpartitioning" not in get_physical_plan(table.read())
    assert dict(table.read().groupBy("version").count().collect()) == {0: 95, 1: 105}


@pytest.mark.parametrize("n_groups", [2000, N_ROWS])
def test_attach_group_thresholds_distributes_skewed_group_at_high_cardinality(
    rows, n_groups
):
    costs_df = rows.selectExpr(
        "id", f"IF(id % 2 = 0, 0, id % {n_groups}) AS clinic", "double(id) AS cost"
    )
    with_thresholds_df = attach_group_thresholds(
        costs_df, {"median": ("cost", 0.5)}, "clinic"
    )
    result_pdf = to_pandas(
        with_thresholds_df.withColumn("task", F.spark_partition_id())
    )
    assert len(result_pdf) == N_ROWS
    assert (
        result_pdf["median"] == result_pdf.groupby("clinic").cost.transform("median")
    ).all()
    assert result_pdf.task.value_counts().max() / N_ROWS < 0.2


def test_keyed_table_read_does_not_broadcast_many_updates_despite_small_files(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for version, batch_df in enumerate(
        [spark.range(10 * SMALL_TABLE_ROWS), spark.range(SMALL_TABLE_ROWS + 1)]
    ):
        upsert_latest(
            table, batch_df.withColumn("version", F.lit(version)), ["version"]
        )
    plan = get_physical_plan(table.read())
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert dict(table.read().groupBy("version").count().collect()) == {
        0: 899_999,
        1: 100_001,
    }
