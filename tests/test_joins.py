"""Tests that join helpers match a plain join, broadcast by measured size, and salt hot keys at any partition count."""

import pytest
from pyspark.sql import functions as F

from cohortcast.operators.joins import (
    attach_columns,
    fits_broadcast,
    find_hot_keys,
    salted_join,
)
from cohortcast.runtime import materialize, session_settings, create_local_df
from tests.support import get_physical_plan, rows_of, find_unhinted_joins


def session_with_partitions(spark, n_partitions: int):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(n_partitions))
    return session


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [attach_columns, salted_join])
def test_join_strategies_match_plain_join(spark, join, how):
    left_df = spark.range(6000).selectExpr(
        "id", "int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END) AS key"
    )
    right_df = spark.range(0, 3000, 7).selectExpr(
        "nullif(id, 0) / 2 AS key", "-id AS partner"
    )
    joined_df = join(left_df, right_df, ["key"], how)
    assert joined_df.columns == ["id", "key", "partner"][: 2 if "_" in how else 3]
    assert rows_of(joined_df) == rows_of(
        left_df.join(right_df, "key", how).select(*joined_df.columns)
    )


@pytest.mark.parametrize("join", [attach_columns, salted_join])
def test_join_handles_special_column_names_nested_types_and_empty_inputs(spark, join):
    left_df = spark.range(200).selectExpr(
        "map(1, 2) AS tags", "'x' AS `a.b`", "id % 2 AS key", "'mine' AS _SALT"
    )
    right_df = create_local_df(
        spark, [("x", 1, "theirs")], "`a.b` string, key int, _salt_ string"
    )
    joined_df = join(left_df, right_df, ["a.b", "key"], "inner")
    assert (
        list(map(tuple, joined_df.collect()))
        == [({1: 2}, "x", 1, "mine", "theirs")] * 100
    )
    assert join(left_df.where("key = 9"), right_df, ["a.b", "key"]).isEmpty()
    assert (
        join(left_df, right_df.where("key = 9"), ["a.b", "key"])
        .where("_salt_ IS NULL")
        .count()
        == 200
    )
    assert (
        join(
            left_df, right_df.selectExpr("NULL AS `a.b`"), ["a.b"], "left_anti"
        ).count()
        == 200
    )


@pytest.mark.parametrize(
    ("ansi", "own", "partner"),
    [
        ("true", "-0D", "0F"),
        ("true", "'07'", "7"),
        ("false", "'07'", "7"),
        ("false", "7.50BD", "'75e-1'"),
        ("false", "'2020-1-2'", "DATE'2020-01-02'"),
        ("true", "'A' COLLATE UTF8_LCASE", "'a' COLLATE UTF8_LCASE"),
        ("true", "array('é' COLLATE UNICODE_AI)", "array('e' COLLATE UNICODE_AI)"),
    ],
)
def test_salted_join_matches_hot_keys_under_type_coercion_and_collation(
    spark, ansi, own, partner
):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        left_df = spark.range(0, 300, numPartitions=2).selectExpr(
            "id", f"IF(id < 200, {own}, NULL) AS key"
        )
        right_df = spark.range(0, 2, numPartitions=1).selectExpr(
            f"IF(id = 0, {partner}, NULL) AS key"
        )
        assert left_df.join(right_df, "key").count() == 200
        assert salted_join(left_df, right_df, ["key"], "inner").count() == 200


@pytest.mark.parametrize(
    ("max_rows", "broadcast_side"), [(50_000, "BuildRight"), (49_999, None)]
)
def test_exploded_side_is_not_broadcast_despite_small_source_files(
    spark, max_rows, broadcast_side
):
    source_df = materialize(spark.range(10).coalesce(1), "packed")
    exploded_df = source_df.selectExpr("id", "explode(sequence(id, id + 19999)) AS key")
    right_df = materialize(
        spark.range(50_000).selectExpr("id AS key", "md5(string(id)) AS partner"),
        "partners",
    )
    assert "BuildLeft" in get_physical_plan(
        exploded_df.join(right_df, "key")
    ), "Spark's own choice"

    joined_df = attach_columns(exploded_df, right_df, ["key"], "inner", max_rows).agg(
        F.count("partner")
    )
    assert joined_df.collect()[0][0] == 200_000
    plan = get_physical_plan(joined_df)
    assert "isFinalPlan=true" in plan
    assert [side for side in ("BuildLeft", "BuildRight") if side in plan] == [
        broadcast_side
    ] * bool(broadcast_side)
    assert not find_unhinted_joins(joined_df)


@pytest.mark.parametrize(
    "value",
    [
        "repeat('é', 500)",
        "sequence(1, 125)",
        "map(1, repeat('x', 1000))",
        "struct(array(repeat('x', 1000)))",
    ],
)
def test_fits_broadcast_accounts_for_variable_length_values(spark, value):
    df = spark.range(20).selectExpr("id", f"IF(id < 10, {value}, NULL) AS value")
    assert fits_broadcast(df, max_bytes=11_000)
    assert not fits_broadcast(df, max_bytes=10_000)


def test_hot_key_threshold_depends_on_partition_count(spark):
    def make_skewed_df(session):
        return session.range(0, 1_000_000, numPartitions=1).selectExpr(
            "id", "IF(id % 500 = 0, 0, id) AS key"
        )

    assert find_hot_keys(make_skewed_df(session_with_partitions(spark, 8))) == {}
    session = session_with_partitions(spark, 2000)
    right_df = session.range(0, 200_000, numPartitions=2).selectExpr(
        "id AS key", "-id AS partner"
    )
    joined_df = attach_columns(make_skewed_df(session), right_df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_partition = (
        joined_df.where("key = 0 AND partner = 0")
        .toArrow()
        .to_pandas()
        .task.value_counts()
    )
    assert rows_per_partition.sum() == 2000
    assert rows_per_partition.max() <= 1_000_000 / 2000


def test_salt_count_is_proportional_to_key_frequency(spark):
    key_expr = "CASE WHEN id % 100 < 40 THEN -1 WHEN id % 100 < 50 THEN -2 WHEN id % 100 < 53 THEN -3 ELSE id END"
    skewed_df = (
        session_with_partitions(spark, 50)
        .range(500_000)
        .selectExpr(f"{key_expr} AS key")
    )
    assert find_hot_keys(skewed_df) == {-1: 64, -2: 16, -3: 4}
