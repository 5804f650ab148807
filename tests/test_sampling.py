import pytest

from cohortcast.operators import sampling
from cohortcast.plans import model_inputs
from cohortcast.runtime import create_local_df
from tests.samples import NAN
from tests.support import assert_same_rows, get_physical_plan, rows_of, to_pandas


def test_stratified_folds_match_ntile_per_class_including_rare_class(spark):
    df = spark.range(1006).selectExpr("xxhash64(id) AS key", "int(id < 3) AS label")
    folds_df = sampling.assign_stratified_folds(df, "label", "key")
    assert rows_of(folds_df) == rows_of(
        df.selectExpr("*", "ntile(5) OVER (PARTITION BY label ORDER BY key)")
    )
    assert "Exchange" not in get_physical_plan(folds_df)


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 90, 1: 10}, {0: 18, 1: 2}),
        ({0: 8, 1: 3}, {0: 2, 1: 1}),
        ({0: 1, 1: 1}, {0: 1, 1: 0}),
        ({1: 6}, {1: 2}),
        ({}, {}),
    ],
)
def test_holdout_counts_are_allocated_by_largest_remainder(sizes, quotas):
    assert sampling.allocate_holdout_counts(sizes, 20) == quotas


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1003).selectExpr("id", "int(id % 10 = 0) AS label")
    split_df = sampling.stratified_split(df, "label", "id")
    assert rows_of(split_df.where("is_test").groupBy("label").count()) == [
        (0, 181),
        (1, 20),
    ]
    assert rows_of(split_df) == rows_of(
        sampling.stratified_split(df.repartition(7), "label", "id")
    )
    assert rows_of(split_df) != rows_of(
        sampling.stratified_split(df, "label", "id", seed=7)
    )


def test_folds_and_split_handle_empty_input(spark):
    df = create_local_df(spark, [], "id bigint, label int")
    assert sampling.stratified_split(
        sampling.assign_stratified_folds(df, "label", "id"), "label", "id"
    ).isEmpty()


def test_cohort_split_has_exact_class_counts_and_is_balanced_across_panels(spark, data):
    panels_df = spark.read.parquet(f"{data}/person_panel.parquet").select(
        "row_id", "panel"
    )
    split = to_pandas(
        model_inputs.stratified_split(spark, data).join(panels_df, "row_id")
    )
    by_class = split.groupby("high_cost_y2").is_test
    assert by_class.sum().to_dict() == sampling.allocate_holdout_counts(
        by_class.size().to_dict(), 20
    )
    by_panel = split.groupby("panel").is_test
    assert by_panel.mean()[by_panel.size() >= 1000].between(0.14, 0.26).all()


def test_row_numbers_are_unique_and_deterministic_without_a_key(spark):
    rows = [("hot", 1.0)] * (2 * sampling.DUPLICATES_PER_BATCH + 1) + [
        (None, None),
        (None, NAN),
        ("a", None),
        ("a", None),
    ]
    df = create_local_df(
        spark, rows + [("b", float(n)) for n in range(300)], "name string, x double"
    )
    numbered_df = sampling.add_row_numbers(df, "row_id")
    assert sorted(row.row_id for row in numbered_df.collect()) == list(
        range(1, df.count() + 1)
    )
    assert_same_rows(numbered_df.drop("row_id"), df)
    assert_same_rows(numbered_df, sampling.add_row_numbers(df.repartition(5), "row_id"))


def test_row_numbers_are_unique_despite_hash_collisions(spark):
    df = create_local_df(spark, [(1, None), (None, 1), (1, None)], "a int, b int")
    assert rows_of(sampling.add_row_numbers(df, "row_id")) == [
        (1, None, 1),
        (2, 1, None),
        (3, 1, None),
    ]
