import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cohortcast import presets
from cohortcast.errors import SingleClassError
from cohortcast.operators.block_sums import BlockAggregator
from cohortcast.operators.boosting import BoostingSettings, fit_boosted_trees
from cohortcast.operators.encoding import InputSpec, Term, fit_encoding
from cohortcast.operators.logistic import fit_logistic
from cohortcast.operators.scoring import LogisticModel
from cohortcast.operators.stacking import LATENT_SCORE_COLUMN, add_out_of_fold_scores
from cohortcast.plans import model_inputs, model_inputs_sql, models
from cohortcast.plans.inputs import load_cohort_features
from cohortcast.presets import HIGH_COST_LABEL, LATENT_LABEL
from cohortcast.runtime import create_local_df
from tests import brute_force
from tests.samples import STACKED_SPEC, STUDY_SPEC
from tests.support import rows_of, run_sql, to_pandas

EDGE_CASE_SPEC = InputSpec(("x", "constant", "hollow", "once"), ("kind",), ("flag",))


def to_sorted_pandas(df) -> pd.DataFrame:
    return to_pandas(df).sort_values("row_id").reset_index(drop=True)


@pytest.fixture(scope="module")
def inputs(spark, small_data) -> pd.DataFrame:
    pdf = to_sorted_pandas(run_sql(model_inputs_sql.SELECT_MODEL_INPUTS, small_data))
    pdf["is_test"] = to_sorted_pandas(
        model_inputs.stratified_split(spark, small_data)
    ).is_test
    return pdf.assign(
        **{
            LATENT_SCORE_COLUMN: brute_force.out_of_fold_scores(
                pdf, STUDY_SPEC, LATENT_LABEL
            )
        }
    )


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Edge cases: nulls, an outlier, constant and all-null columns, and a value and a category only in the first fold."""
    return spark.range(200).selectExpr(
        "id AS row_id",
        "CASE WHEN id = 50 THEN 1e6 WHEN id % 9 > 0 THEN sin(id) + int(id % 4 = 0) END AS x",
        "0.5D AS constant",
        "double(NULL) AS hollow",
        "IF(id = 1, 3D, NULL) AS once",
        "double(CASE WHEN id = 2 THEN 77 WHEN id % 7 > 0 THEN id % 3 - 1 END) AS kind",
        "int(id % 5 = 0) AS flag",
        "int(id % 4 = 0) AS label",
    )


def test_encoding_imputes_scales_and_ignores_unseen_categories(spark):
    schema = "id int, x double, kind double"
    train_df = create_local_df(
        spark, [(1, 1, 2), (2, 2, 2), (3, 3, 1), (4, 10, 1), (5, None, 3)], schema
    )
    encoding = fit_encoding(train_df, InputSpec(("x",), ("kind",)))
    sd = np.std([1, 2, 3, 10, 2.5])
    assert encoding.terms == (
        Term("x", None, 2.5, pytest.approx(3.7), pytest.approx(sd)),
        *(Term("kind", level, 1.0) for level in (1.0, 2.0, 3.0)),
    )
    assert rows_of(
        encoding.design_matrix(
            create_local_df(spark, [(6, None, None), (7, 3.7, 9)], schema), ["id"]
        )
    ) == [
        (6, 0, "x", None, pytest.approx(-1.2 / sd)),
        (6, 1, "kind", 1.0, 1.0),
        (7, 0, "x", None, pytest.approx(0)),
    ]


@pytest.mark.parametrize("fan_in", [2, 100], ids=["two steps", "one step"])
def test_block_sums_include_each_row_exactly_once(spark, fan_in):
    df = (
        spark.range(0, 30_000, numPartitions=5)
        .where("id >= 6000")
        .selectExpr("id", "nullif(id % 2, 0) AS odd")
    )
    total = BlockAggregator(df, ["id", "odd"], fan_in).total(
        lambda block: [block["id"].sum(), np.isnan(block["odd"]).sum()], (2,)
    )
    assert list(total) == [sum(range(6000, 30_000)), 12_000]


def test_out_of_fold_scores_match_per_fold_fits_on_edge_cases(odd_rows):
    actual = to_sorted_pandas(
        add_out_of_fold_scores(odd_rows, EDGE_CASE_SPEC, "label", "row_id")
    )
    assert list(actual.fold) == list(brute_force.assign_folds(actual, "label"))
    np.testing.assert_allclose(
        actual[LATENT_SCORE_COLUMN],
        brute_force.out_of_fold_scores(actual, EDGE_CASE_SPEC, "label"),
        rtol=1e-7,
    )


def test_logistic_coefficients_match_mllib(odd_rows):
    df = odd_rows.coalesce(1)
    model = fit_logistic(df, EDGE_CASE_SPEC, "label")
    features_df = df.withColumn(
        "features",
        array_to_vector(F.expr(fit_encoding(df, EDGE_CASE_SPEC).array_sql())),
    )
    weighted_df = features_df.withColumn("weight", F.expr("IF(label = 1, 2, 2 / 3)"))
    # MLlib regularises the mean loss rather than the sum, so divide regParam by the row count.
    mllib_model = LogisticRegression(
        weightCol="weight", regParam=1 / 200, standardization=False, tol=1e-12
    ).fit(weighted_df)
    np.testing.assert_allclose(
        [*model.coefficients, model.intercept],
        [*mllib_model.coefficients, mllib_model.intercept],
        atol=1e-3,
    )


def test_logistic_converges_on_separable_classes(spark):
    df = spark.range(5000).selectExpr(
        "id AS row_id", "pow(id, 3) AS x", "int(id >= 4990) AS label"
    )
    model = fit_logistic(df, InputSpec(("x",)), "label")
    expected = brute_force.fit_logistic_weights(
        to_sorted_pandas(df), InputSpec(("x",)), "label"
    )
    np.testing.assert_allclose(
        [*model.coefficients, model.intercept], expected, atol=1e-7
    )


def test_logistic_converges_with_high_cardinality_categorical(spark):
    df = spark.range(4000).selectExpr(
        "id AS row_id", "sin(id) AS x", "double(id % 500) AS kind"
    )
    df = df.selectExpr("*", "int(x + cos(kind) + cos(row_id * row_id) > 1) AS label")
    spec = InputSpec(("x",), ("kind",))
    scored = to_sorted_pandas(fit_logistic(df, spec, "label").score_rows(df))
    np.testing.assert_allclose(
        scored.score,
        brute_force.logistic_scores(scored, scored, spec, "label"),
        rtol=1e-7,
    )


@pytest.mark.parametrize(
    "fit",
    [
        fit_logistic,
        fit_boosted_trees,
        lambda *args: add_out_of_fold_scores(*args, "row_id"),
    ],
)
def test_fit_rejects_single_class_input(odd_rows, fit):
    with pytest.raises(SingleClassError, match="both classes"):
        fit(odd_rows.where("label = 0"), EDGE_CASE_SPEC, "label")


def test_logistic_rejects_non_binary_labels(odd_rows):
    with pytest.raises(ValueError, match="must be 0 or 1"):
        fit_logistic(
            odd_rows.withColumn("label", F.expr("IF(row_id = 3, NULL, label)")),
            EDGE_CASE_SPEC,
            "label",
        )


def test_boosted_trees_generalize_feature_interaction_to_holdout(spark):
    df = spark.range(2000).selectExpr(
        "id", "IF(id % 50 = 0, NULL, rand(1)) AS x", "double(id % 3) AS kind"
    )
    df = df.selectExpr("*", "int(nvl(x > 0.7, false) != (kind = 1)) AS label").coalesce(
        1
    )
    model = fit_boosted_trees(
        df.where("id < 1500"),
        InputSpec(("x",), ("kind",)),
        "label",
        BoostingSettings(n_trees=3),
    )
    assert (
        model.score_rows(df.where("id >= 1500")).where("predicted = label").count()
        >= 490
    )


def test_boosted_trees_are_independent_of_partitioning_and_row_order(spark):
    df = spark.range(90_000).selectExpr(
        "id AS row_id", "IF(id % 3 = 0, 0, sin(id)) AS x", "double(id % 3) AS kind"
    )
    df = df.selectExpr("*", "int(x * kind + cos(row_id * row_id) > 1) AS label")
    spec = InputSpec(("x",), ("kind",))
    settings = BoostingSettings(n_trees=5)
    first, second = (
        to_sorted_pandas(
            fit_boosted_trees(repartitioned_df, spec, "label", settings).score_rows(df)
        )
        for repartitioned_df in (
            df.repartition(2),
            df.repartition(5, "x").sortWithinPartitions("x"),
        )
    )
    assert first.predicted.equals(second.predicted)
    np.testing.assert_allclose(first.score, second.score, rtol=1e-12)


def test_baseline_matches_reference_fit_on_training_split(spark, small_data, inputs):
    actual = to_sorted_pandas(models.fit_baseline_logistic(spark, small_data))
    assert actual[["row_id", HIGH_COST_LABEL, "is_test"]].equals(
        inputs[["row_id", HIGH_COST_LABEL, "is_test"]]
    )
    expected = brute_force.logistic_scores(
        inputs, inputs[~inputs.is_test], STUDY_SPEC, HIGH_COST_LABEL
    )
    np.testing.assert_allclose(actual.score, expected, rtol=1e-7)
    assert (actual.predicted == (actual.score > 0.5)).all()


def test_latent_scores_calibration_and_summary_match_reference(
    spark, small_data, inputs
):
    actual = to_sorted_pandas(models.out_of_fold_latent_scores(spark, small_data))
    np.testing.assert_allclose(
        actual[LATENT_SCORE_COLUMN], inputs[LATENT_SCORE_COLUMN], rtol=1e-7
    )

    bins = actual.groupby(np.ceil(actual[LATENT_SCORE_COLUMN] * 10))
    calibration = (
        to_pandas(models.latent_score_calibration(spark, small_data))
        .set_index("bin")
        .sort_index()
    )
    assert calibration.n_rows.to_dict() == bins.size().to_dict()
    np.testing.assert_allclose(
        calibration[["mean_score", "positive_share"]],
        bins[[LATENT_SCORE_COLUMN, LATENT_LABEL]].mean(),
    )

    summary = (
        to_pandas(models.latent_score_summary(spark, small_data))
        .set_index("fold")
        .sort_index()
    )
    np.testing.assert_allclose(
        summary, actual.groupby("fold")[LATENT_SCORE_COLUMN].describe()
    )


def test_second_stage_matches_reference_fit_with_latent_scores(
    spark, small_data, inputs
):
    actual = to_sorted_pandas(models.fit_two_stage(spark, small_data))
    np.testing.assert_allclose(
        actual[LATENT_SCORE_COLUMN], inputs[LATENT_SCORE_COLUMN], rtol=1e-7
    )
    expected = brute_force.logistic_scores(
        inputs, inputs[~inputs.is_test], STACKED_SPEC, HIGH_COST_LABEL
    )
    np.testing.assert_allclose(actual.score, expected, rtol=1e-7)


def test_exported_coefficients_reproduce_saved_scores(
    spark, small_data, inputs, tmp_path
):
    coefficients = to_pandas(
        models.two_stage_coefficients(spark, small_data, str(tmp_path))
    ).sort_values("slot")
    assert list(coefficients.feature[-2:]) == [LATENT_SCORE_COLUMN, "intercept"]
    expected = brute_force.fit_logistic_weights(
        inputs[~inputs.is_test], STACKED_SPEC, HIGH_COST_LABEL
    )
    np.testing.assert_allclose(coefficients.coefficient, expected, atol=1e-7)
    (text_path,) = (tmp_path / "latent_risk_coefficient.txt").glob("*.txt")
    assert text_path.read_text().endswith(
        f": {coefficients.coefficient.iloc[-2]:.4f}\n"
    )

    saved_df = spark.read.parquet(str(tmp_path / "scores.parquet")).withColumnRenamed(
        "score", "saved_score"
    )
    loaded_model = LogisticModel.from_table(
        spark.read.parquet(str(tmp_path / "two_stage_coefficients.parquet"))
    )
    rescored = to_sorted_pandas(
        loaded_model.score_rows(
            model_inputs.select_model_inputs(spark, small_data).join(saved_df, "row_id")
        )
    )
    assert rescored.is_test.equals(inputs.is_test)
    np.testing.assert_allclose(rescored.score, rescored.saved_score, rtol=1e-12)


def test_forecasts_have_no_leakage_from_later_panels(spark, small_data):
    pdf = to_sorted_pandas(load_cohort_features(spark, small_data))
    is_train = pdf.start_year < 2018
    segment_cols = list(presets.SEGMENT_FEATURES)
    sds = pdf.loc[is_train, segment_cols].std(ddof=0).to_numpy()
    profiles = np.array(presets.CARE_PROFILES)
    nearest_profile = brute_force.squared_distances(
        pdf[segment_cols].to_numpy() / sds, profiles / sds
    ).argmin(axis=1)
    pdf[list(STUDY_SPEC.passthrough)] = np.eye(4)[nearest_profile]
    train = pdf[is_train].copy()
    holdout = pdf[~is_train].drop(columns="cost_y2_adj")
    holdout_labels = pdf.cost_y2_adj[~is_train] > train.cost_y2_adj.quantile(0.9)
    for label, probability in ((LATENT_LABEL, 0.85), (HIGH_COST_LABEL, 0.9)):
        train[label] = (
            train.cost_y2_adj > train.cost_y2_adj.quantile(probability)
        ).astype(int)
    train[LATENT_SCORE_COLUMN] = brute_force.out_of_fold_scores(
        train, STUDY_SPEC, LATENT_LABEL
    )
    holdout[LATENT_SCORE_COLUMN] = brute_force.logistic_scores(
        holdout, train, STUDY_SPEC, LATENT_LABEL
    )

    actual = to_sorted_pandas(models.leak_free_two_stage(spark, small_data))
    assert list(actual.row_id) == list(holdout.row_id)
    np.testing.assert_allclose(
        actual[LATENT_SCORE_COLUMN], holdout[LATENT_SCORE_COLUMN], rtol=1e-7
    )
    np.testing.assert_allclose(
        actual.score,
        brute_force.logistic_scores(holdout, train, STACKED_SPEC, HIGH_COST_LABEL),
        rtol=1e-7,
    )

    metrics = to_pandas(models.forecast_quality_by_panel(spark, small_data)).set_index(
        "panel"
    )
    assert metrics.n_rows.sum() == len(holdout)
    for panel, panel_scores in actual.assign(label=holdout_labels.to_numpy()).groupby(
        "panel"
    ):
        expected = brute_force.compute_metrics(panel_scores.label, panel_scores.score)
        assert metrics.loc[panel, list(expected)].to_dict() == pytest.approx(expected)


def test_full_boosted_benchmark_meets_holdout_auc_and_calibration_bounds(spark, data):
    features = to_sorted_pandas(run_sql(model_inputs_sql.SELECT_MODEL_INPUTS, data))
    actual = to_sorted_pandas(models.fit_boosted_trees(spark, data))
    assert actual[["row_id", HIGH_COST_LABEL]].equals(
        features[["row_id", HIGH_COST_LABEL]]
    )
    holdout = actual[actual.is_test]
    train = actual[~actual.is_test]
    cost_only_auc = brute_force.compute_metrics(
        features.high_cost_y2, features.cost_y1_adj
    )["auc_roc"]
    assert (
        brute_force.compute_metrics(holdout.high_cost_y2, holdout.score)["auc_roc"]
        >= cost_only_auc - 0.1
    )
    assert train.score.mean() == pytest.approx(train.high_cost_y2.mean(), abs=0.03)
    assert (actual.predicted == (actual.score > 0.5)).all()
