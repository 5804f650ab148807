"""Classifiers for high year-2 cost: a logistic regression baseline, the two-stage model and boosted trees."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import presets
from cohortcast.operators import boosting, metrics, profile, stacking
from cohortcast.operators.explanation import Explainer, rank_feature_importance
from cohortcast.operators.logistic import fit_logistic
from cohortcast.operators.sampling import stratified_split
from cohortcast.operators.scoring import LogisticModel
from cohortcast.operators.stacking import LATENT_SCORE_COLUMN
from cohortcast.plans.inputs import load_cohort_features
from cohortcast.plans.model_inputs import (
    IS_EARLIER_PANEL,
    LABELS,
    build_input_spec,
    with_labels_and_segments,
)
from cohortcast.presets import HIGH_COST_LABEL, LATENT_LABEL, ROW_ID
from cohortcast.runtime import (
    run_concurrently,
    materialize,
    new_scratch_path,
    ensure_min_partitions,
)
from cohortcast.sources.sinks import write_parquet, write_report_csv, write_report_text
from cohortcast.sources.tables import table_path

SCORECARD = LogisticModel.from_weights(
    presets.SCORECARD_WEIGHTS,
    presets.SCORECARD_INTERCEPT,
    presets.SCORECARD_FILL_VALUES,
)
SCORED_COLUMNS = (ROW_ID, HIGH_COST_LABEL, "is_test", "score", "predicted")
REASON_COLUMNS = (
    ROW_ID,
    "feature",
    "contribution",
    "reason_rank",
    "base_log_odds",
    "score",
)


class Forecast(NamedTuple):
    """Scored rows for the later panels, and the two-stage fit on the earlier panels used to score them."""

    rows: DataFrame
    fit: stacking.TwoStageFit


def materialize_model_inputs(
    features_df: DataFrame, fit_on: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Materialize the features and labels as a narrow table, so training passes do not rescan the panel."""
    labelled_df = with_labels_and_segments(features_df, fit_on)
    return materialize(
        ensure_min_partitions(
            labelled_df.select(
                ROW_ID, *keep, *build_input_spec(labelled_df).columns, *LABELS
            )
        ),
        "model-inputs",
    )


def with_holdout(df: DataFrame) -> DataFrame:
    """Add ``is_test``, the train/test split shared by all high-cost models."""
    return stratified_split(df, HIGH_COST_LABEL, ROW_ID)


def fit_both_stages(
    df: DataFrame, holdout: str | None = "is_test"
) -> stacking.TwoStageFit:
    """Fit the two-stage model with the study's features and labels."""
    return stacking.fit_two_stage(
        df, build_input_spec(df), LATENT_LABEL, HIGH_COST_LABEL, ROW_ID, holdout
    )


def fit_forecast_models(
    train_df: DataFrame,
) -> tuple[LogisticModel, stacking.TwoStageFit]:
    """Fit both stages for scoring unseen rows: stage 1 on all of ``train_df``, stage 2 on out-of-fold latent scores."""
    return run_concurrently(
        train_df.sparkSession,
        lambda: fit_logistic(train_df, build_input_spec(train_df), LATENT_LABEL),
        lambda: fit_both_stages(train_df, holdout=None),
    )


def save_two_stage_model(
    spark: SparkSession, model: LogisticModel, out_dir: str
) -> DataFrame:
    """Write ``two_stage_coefficients`` and ``latent_risk_coefficient.txt``, and return the coefficients."""
    coefficients_df = model.coefficient_table(spark)
    latent_coefficient_df = coefficients_df.filter(
        F.col("feature") == LATENT_SCORE_COLUMN
    ).select("feature", "coefficient")
    write_report_text(
        latent_coefficient_df,
        f"{out_dir}/latent_risk_coefficient.txt",
        "Log-odds weight of %s: %.4f",
    )
    write_parquet(
        coefficients_df.coalesce(1), table_path(out_dir, "two_stage_coefficients")
    )
    return coefficients_df


def score_cohort(
    spark: SparkSession, data_dir: str, model: LogisticModel = SCORECARD
) -> DataFrame:
    """Score the cohort with a pretrained logistic model, by default the preset scorecard."""
    return model.score_rows(load_cohort_features(spark, data_dir)).select(
        ROW_ID, "dupersid", "panel", "score", "predicted"
    )


def fit_baseline_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-balanced logistic baseline on the training set, and score every cohort row."""
    inputs_df = with_holdout(
        materialize_model_inputs(load_cohort_features(spark, data_dir))
    )
    model = fit_logistic(
        inputs_df.filter("NOT is_test"), build_input_spec(inputs_df), HIGH_COST_LABEL
    )
    return model.score_rows(inputs_df).select(*SCORED_COLUMNS)


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    settings: boosting.BoostingSettings = boosting.DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Fit the boosted-tree benchmark on the training set, and score every cohort row."""
    inputs_df = with_holdout(
        materialize_model_inputs(load_cohort_features(spark, data_dir))
    )
    model = boosting.fit_boosted_trees(
        inputs_df.filter("NOT is_test"),
        build_input_spec(inputs_df),
        HIGH_COST_LABEL,
        settings,
    )
    return model.score_rows(inputs_df).select(*SCORED_COLUMNS)


def out_of_fold_latent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: compute each cohort row's latent risk score with a model trained on the other folds."""
    inputs_df = materialize_model_inputs(load_cohort_features(spark, data_dir))
    scored_df = stacking.add_out_of_fold_scores(
        inputs_df, build_input_spec(inputs_df), LATENT_LABEL, ROW_ID
    )
    return scored_df.select(ROW_ID, LATENT_LABEL, "fold", LATENT_SCORE_COLUMN)


def latent_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare latent scores with observed event rates. Class weighting inflates scores, so expect overprediction."""
    return metrics.calibration_table(
        out_of_fold_latent_scores(spark, data_dir), LATENT_LABEL, LATENT_SCORE_COLUMN
    )


def latent_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latent score distribution per fold. Folds follow arrival order, so differences indicate drift."""
    return profile.describe_groups(
        out_of_fold_latent_scores(spark, data_dir), "fold", LATENT_SCORE_COLUMN
    )


def fit_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: predict high year-2 cost for every cohort row from the year-1 features and the latent score."""
    stacked_df, model = fit_both_stages(
        with_holdout(materialize_model_inputs(load_cohort_features(spark, data_dir)))
    )
    return model.score_rows(stacked_df).select(
        ROW_ID, HIGH_COST_LABEL, LATENT_SCORE_COLUMN, "is_test", "score", "predicted"
    )


def two_stage_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the two-stage model's named coefficients, and write each row's split and scores to ``scores``."""
    out_dir = out_dir or new_scratch_path(spark, "two-stage")
    stacked_df, model = fit_both_stages(
        with_holdout(materialize_model_inputs(load_cohort_features(spark, data_dir)))
    )
    scores_df = model.score_rows(stacked_df).select(
        ROW_ID, "is_test", LATENT_SCORE_COLUMN, "score"
    )
    write_parquet(scores_df, table_path(out_dir, "scores"))
    return save_two_stage_model(spark, model, out_dir)


def _forecast_later_panels(spark: SparkSession, data_dir: str) -> Forecast:
    features_df = load_cohort_features(spark, data_dir)
    inputs_df = materialize_model_inputs(
        features_df,
        fit_on=features_df.filter(IS_EARLIER_PANEL),
        keep=["panel", "start_year"],
    )
    latent_model, two_stage_fit = fit_forecast_models(
        inputs_df.filter(IS_EARLIER_PANEL)
    )
    later_panels_df = inputs_df.filter(f"NOT ({IS_EARLIER_PANEL})")
    return Forecast(
        two_stage_fit.model.score_rows(
            later_panels_df.withColumn(
                LATENT_SCORE_COLUMN, F.expr(latent_model.probability_sql())
            )
        ),
        two_stage_fit,
    )


def leak_free_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the later panels, fitting thresholds, scaling and both models on the earlier panels only."""
    return _forecast_later_panels(spark, data_dir).rows.select(
        ROW_ID, "panel", LATENT_SCORE_COLUMN, "score"
    )


def explain_risk_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decompose each leak-free forecast into per-feature log-odds contributions relative to the mean training row.

    The care segment indicators are grouped as one feature. Each row's ranked contributions are written to
    ``risk_reasons``, and the features, ranked by mean absolute contribution, to ``strongest_predictors.csv``.
    """
    out_dir = out_dir or new_scratch_path(spark, "explanations")
    forecasts_df, (train_df, model) = _forecast_later_panels(spark, data_dir)
    feature_groups = {
        name: [name]
        for name in (
            *presets.NUMERIC_INPUTS,
            *presets.CATEGORICAL_INPUTS,
            LATENT_SCORE_COLUMN,
        )
    }
    feature_groups["care_cluster"] = build_input_spec(train_df).passthrough
    contributions_df = Explainer.against(model, train_df).explain(
        forecasts_df, [ROW_ID, "score"], feature_groups
    )
    saved_df = write_parquet(
        contributions_df.select(*REASON_COLUMNS), table_path(out_dir, "risk_reasons")
    )
    write_report_csv(
        rank_feature_importance(saved_df),
        f"{out_dir}/strongest_predictors.csv",
        ["rank"],
    )
    return saved_df


def forecast_quality_by_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the leak-free forecasts for each later panel, using the earlier panels' high-cost threshold."""
    forecasts_df = _forecast_later_panels(spark, data_dir).rows
    return metrics.compare_models(
        metrics.threshold_sweep(forecasts_df, HIGH_COST_LABEL, "score", ["panel"]),
        ["panel"],
    )
