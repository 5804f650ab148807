"""Tests that block-based boosting of large tables produces the same scores as MLlib's gradient-boosted trees."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from cohortcast.operators import boosting
from cohortcast.operators.boosting import BoostingSettings, fit_boosted_trees
from cohortcast.operators.encoding import InputSpec
from cohortcast.plans import models, study
from tests import brute_force
from tests.support import assert_same_rows, inject_task_failures, to_pandas

SPEC = InputSpec(("x", "visits", "constant"), ("kind",), ("flag",))


def make_synthetic_df(spark, n_rows: int):
    """Generate data with nulls, zeros, negative values, a constant column, many duplicate feature rows and a noisy label."""
    df = spark.range(n_rows).selectExpr(
        "id AS row_id",
        "CASE WHEN id % 50 = 1 THEN NULL WHEN id % 3 = 0 THEN 0 ELSE sin(id) END AS x",
        "double(id % 11) AS visits",
        "2D AS constant",
        "nullif(double(id % 7), 6) AS kind",
        "int(id % 13 < 4) AS flag",
    )
    return df.selectExpr(
        "*",
        "int(nvl(x * kind, 0) / 4 + visits / 9 - flag / 3 + cos(row_id * row_id) > 1) AS label",
    )


def forbid_mllib(monkeypatch):
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *_: pytest.fail("The rows went through MLlib's passes"),
    )


def force_block_training(monkeypatch):
    forbid_mllib(monkeypatch)
    monkeypatch.setattr(boosting, "MAX_MLLIB_ROWS", 0, raising=False)


def fit_and_score(train_df, test_df, settings):
    return to_pandas(
        fit_boosted_trees(train_df, SPEC, "label", settings).score_rows(test_df)
    )


def test_large_table_uses_block_training_and_matches_mllib(spark, monkeypatch):
    train_df = make_synthetic_df(spark, 260_000)
    settings = BoostingSettings(n_trees=3, max_depth=4)
    test_df = make_synthetic_df(spark, 265_000).where("row_id >= 260000")
    with monkeypatch.context() as patch:
        patch.setattr(boosting, "MAX_MLLIB_ROWS", 260_000, raising=False)
        expected = fit_and_score(train_df, test_df, settings)
    forbid_mllib(monkeypatch)
    assert_same_rows(fit_and_score(train_df, test_df, settings), expected)


@pytest.mark.parametrize(
    "settings",
    [
        BoostingSettings(n_trees=23, max_depth=1, max_bins=32, seed=7),
        BoostingSettings(
            n_trees=2, max_bins=1000, min_rows_per_leaf=300, learning_rate=0.1
        ),
        BoostingSettings(n_trees=2, max_depth=0),
    ],
    ids=["past a checkpoint", "over 256 bins", "no split"],
)
def test_block_training_matches_mllib_across_settings(spark, monkeypatch, settings):
    df = make_synthetic_df(spark, 12_000)
    expected = fit_and_score(df, df, settings)
    force_block_training(monkeypatch)
    assert_same_rows(fit_and_score(df, df, settings), expected)


def test_block_training_is_deterministic_under_repartitioning_and_task_failures(
    spark, monkeypatch
):
    df = make_synthetic_df(spark, 70_000)
    settings = BoostingSettings(n_trees=2)
    force_block_training(monkeypatch)
    first, second = (
        fit_and_score(train_df, df, settings).sort_values("row_id")
        for train_df in (df, inject_task_failures(df))
    )
    np.testing.assert_array_equal(first.score, second.score)


def test_binning_input_is_narrow_and_partitioned_like_encoded_arrays(
    spark, monkeypatch
):
    base_df = make_synthetic_df(spark, 40_000).withColumn(
        "place", F.expr("double(row_id % 71)")
    )
    duplicates_df = (
        spark.range(9000)
        .join(base_df.where("row_id = 3"))
        .drop("id")
        .withColumn("x", F.lit(-0.0))
    )
    train_df = base_df.unionByName(duplicates_df)
    captured_args = []
    fit_binning = boosting.fit_binning
    force_block_training(monkeypatch)
    monkeypatch.setattr(
        boosting,
        "fit_binning",
        lambda *args: captured_args.extend(args) or fit_binning(*args),
    )
    spec = InputSpec(("visits", "x"), ("kind", "place"), ("flag",))
    encoding = fit_boosted_trees(
        train_df, spec, "label", BoostingSettings(n_trees=1, max_depth=1)
    ).encoding
    partitioned_df, terms, *_ = captured_args
    assert len(encoding.terms) == 80
    assert [dtype for _, dtype in partitioned_df.dtypes] == [
        "double",
        "double",
        "bigint",
        "bigint",
        "double",
        "int",
    ]

    array_counts_df = train_df.groupBy(
        F.expr(encoding.array_sql()).alias("terms"), "label"
    ).count()
    exploded_df = array_counts_df.selectExpr(
        "terms", "label", "explode(sequence(0, count - 1)) AS copy"
    )
    partition_keys = ("terms", "label", F.expr("copy - copy % 4096 + 1"))
    expected = exploded_df.repartition(3, *partition_keys).sortWithinPartitions(
        *partition_keys
    )
    actual = partitioned_df.select(
        F.spark_partition_id(), F.xxhash64(terms), "label"
    ).collect()
    assert (
        actual
        == expected.select(
            F.spark_partition_id(), F.xxhash64("terms"), "label"
        ).collect()
    )


def test_block_training_rejects_null_feature_without_fill_value(spark, monkeypatch):
    df = make_synthetic_df(spark, 100).withColumn("flag", F.expr("nullif(flag, 1)"))
    force_block_training(monkeypatch)
    with pytest.raises(Exception, match="missing without a fill value"):
        fit_boosted_trees(df, SPEC, "label")


def test_benchmark_cohort_scores_are_unchanged_by_block_training(
    spark, small_data, monkeypatch
):
    settings = BoostingSettings(n_trees=3, max_depth=2, min_rows_per_leaf=50)
    expected = to_pandas(models.fit_boosted_trees(spark, small_data, settings))
    force_block_training(monkeypatch)
    assert_same_rows(models.fit_boosted_trees(spark, small_data, settings), expected)


def test_raw_files_to_model_comparison_with_block_training(
    spark, small_data, tmp_path, monkeypatch
):
    force_block_training(monkeypatch)
    summary_df = study.raw_files_to_model_comparison(
        spark, small_data, str(tmp_path), BoostingSettings(n_trees=3)
    )
    scores_pdf = pd.read_parquet(tmp_path / "modelled/test_scores.parquet")
    expected = brute_force.compute_metrics(
        scores_pdf.high_cost_y2, scores_pdf.boosted_score
    )
    actual = to_pandas(summary_df).set_index("model_name").loc["Boosted Trees"]
    assert actual[list(expected)].to_dict() == pytest.approx(expected, nan_ok=True)
    assert actual.n_test == scores_pdf.boosted_score.between(0, 1).sum()
    assert scores_pdf.boosted_score.nunique() > 1
