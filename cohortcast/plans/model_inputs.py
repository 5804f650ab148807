"""Training data preparation: features, labels, folds, the train/test split, class weights and encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import presets
from cohortcast.operators import sampling
from cohortcast.operators.encoding import (
    InputSpec,
    fit_encoding,
    fit_encodings,
    select_features,
)
from cohortcast.operators.features import add_indicator_columns, add_quantile_labels
from cohortcast.plans.inputs import (
    load_cohort_features,
    load_cohort,
    build_preset_segments,
)
from cohortcast.presets import HIGH_COST_LABEL, LATENT_LABEL, ROW_ID
from cohortcast.runtime import run_concurrently, create_local_df

LABELS = (LATENT_LABEL, HIGH_COST_LABEL)
IS_EARLIER_PANEL = f"start_year < {presets.FIRST_FORECAST_YEAR}"
FOLD_STATS_SCHEMA = (
    "fold int, feature string, n_train bigint, n_missing bigint,"
    " fill_value double, mean double, sd double, n_levels bigint"
)


def build_input_spec(df: DataFrame) -> InputSpec:
    """Build an input spec from the year-1 feature columns present in ``df``."""
    return select_features(
        df, presets.NUMERIC_INPUTS, presets.CATEGORICAL_INPUTS, "cluster_"
    )


def with_labels_and_segments(
    features_df: DataFrame, fit_on: DataFrame | None = None
) -> DataFrame:
    """Add both labels and one-hot care segment columns, fitting thresholds and scaling on ``fit_on`` if given.

    An existing ``care_cluster`` column is reused; otherwise rows are assigned to the preset care segments.
    """
    if "care_cluster" in features_df.columns:
        return add_indicator_columns(
            add_quantile_labels(features_df, fit_on), "care_cluster", "cluster"
        )
    labelled_df, segments = run_concurrently(
        features_df.sparkSession,
        lambda: add_quantile_labels(features_df, fit_on),
        lambda: build_preset_segments(features_df if fit_on is None else fit_on),
    )
    return add_indicator_columns(
        segments.assign(labelled_df),
        "care_cluster",
        "cluster",
        range(len(segments.centers)),
    )


def select_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 year-1 features and both labels for every cohort row, before imputation and scaling."""
    labelled_df = with_labels_and_segments(load_cohort_features(spark, data_dir))
    return labelled_df.select(ROW_ID, *build_input_spec(labelled_df).columns, *LABELS)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cohort rows to five unshuffled folds, stratified by the latent event label."""
    labelled_df = add_quantile_labels(load_cohort_features(spark, data_dir)).select(
        ROW_ID, LATENT_LABEL
    )
    return sampling.assign_stratified_folds(labelled_df, LATENT_LABEL, ROW_ID)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the cohort, exactly stratified by the high-cost label."""
    labelled_df = add_quantile_labels(load_cohort_features(spark, data_dir)).select(
        ROW_ID, HIGH_COST_LABEL
    )
    return sampling.stratified_split(labelled_df, HIGH_COST_LABEL, ROW_ID)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label class weights that give the minority and majority classes equal total weight."""
    return sampling.balanced_weights(
        add_quantile_labels(load_cohort_features(spark, data_dir)), LABELS
    )


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing health ratings and categorical features, fitting fill values on the earlier panels only."""
    spec = InputSpec(("mnhlth_rd1", "rthlth_rd1"), presets.CATEGORICAL_INPUTS)
    cohort_df = load_cohort(spark, data_dir).select(
        ROW_ID, F.expr(f"{IS_EARLIER_PANEL} AS is_train"), *spec.columns
    )
    return fit_encoding(cohort_df.filter("is_train"), spec).impute(cohort_df)


def fold_preprocessing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's imputation and scaling statistics from the other four folds."""
    folds_df = sampling.assign_stratified_folds(
        add_quantile_labels(load_cohort_features(spark, data_dir)), LATENT_LABEL, ROW_ID
    )
    train_folds = sampling.training_folds()
    encodings = fit_encodings(
        folds_df, build_input_spec(folds_df), "fold", list(train_folds.values())
    )
    rows = [
        (fold, *feature_stats, None if levels is None else len(levels))
        for fold, encoding in zip(train_folds, encodings, strict=True)
        for *feature_stats, levels in encoding.stats
    ]
    return create_local_df(spark, rows, FOLD_STATS_SCHEMA)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, scale and one-hot encode all rows in long format, fitting the encoding on the earlier panels."""
    features_df = load_cohort_features(spark, data_dir)
    segments, encoding = run_concurrently(
        spark,
        lambda: build_preset_segments(features_df),
        lambda: fit_encoding(
            features_df.filter(IS_EARLIER_PANEL), build_input_spec(features_df)
        ),
    )
    segmented_df = add_indicator_columns(
        segments.assign(features_df),
        "care_cluster",
        "cluster",
        range(len(segments.centers)),
    )
    return encoding.with_passthrough(
        *build_input_spec(segmented_df).passthrough
    ).design_matrix(segmented_df, [ROW_ID])
