"""Jobs that evaluate external model scores from the ``model_scores`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import presets
from cohortcast.functions.sql import literal, named_exprs
from cohortcast.operators import metrics, profile
from cohortcast.operators.features import (
    COST_PATH_CUTS,
    attach_thresholds,
    flag_cost_paths,
    add_quantile_labels,
)
from cohortcast.operators.joins import attach_columns, sort_merge_join
from cohortcast.operators.paired_comparison import compute_paired_auc_differences
from cohortcast.operators.reshape import unpivot_columns
from cohortcast.operators.versions import get_latest_rows
from cohortcast.plans.inputs import load_cohort_features, load_cohort
from cohortcast.runtime import checkpoint, new_scratch_path, create_local_df
from cohortcast.sources.sinks import write_report_csv
from cohortcast.sources.tables import read_table

BY_MODEL = ("model_name",)
RECALL_TARGETS = (70, 80, 90, 95)
SCREENED_PERCENTS = (1, 5, 10, 15, 25, 50)
SUBGROUP_FEATURES = ("sex", "race", "povcat_y1", "inscov_y1")
WATCHLIST_LENGTH = 50


def _read_valid_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(
        read_table(spark, data_dir, "model_scores"), "outcome", "score"
    )


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores").filter(
        metrics.is_probability("score")
    )


def _build_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_sweep(
        _read_valid_labelled_scores(spark, data_dir), "outcome", "score", BY_MODEL
    )


def save_model_comparison(sweep_df: DataFrame, out_dir: str) -> DataFrame:
    """Compare the models in a threshold sweep, write ``model_performance_comparison.csv`` and return the result."""
    comparison_df = checkpoint(metrics.compare_models(sweep_df, BY_MODEL))
    write_report_csv(
        comparison_df, f"{out_dir}/model_performance_comparison.csv", BY_MODEL
    )
    return comparison_df


def model_comparison_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the models by ROC AUC, average precision, recall and precision."""
    return save_model_comparison(
        _build_threshold_sweep(spark, data_dir),
        out_dir or new_scratch_path(spark, "comparison"),
    )


def model_gain_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the AUC difference between each pair of models exceeds sampling noise on the rows both scored.

    Scores are deduplicated to the latest per row and model. Ties are broken by highest score, then highest outcome.
    """
    latest_df = get_latest_rows(
        _read_valid_labelled_scores(spark, data_dir),
        ["row_id", *BY_MODEL],
        ["scored_at", "score", "outcome"],
    )
    return compute_paired_auc_differences(
        latest_df, "row_id", *BY_MODEL, "outcome", "score"
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC and average precision with bounded error, without ranking all distinct scores."""
    return metrics.approx_auc_metrics(
        _read_valid_labelled_scores(spark, data_dir), "outcome", "score", BY_MODEL
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix counts at every distinct score threshold."""
    return _build_threshold_sweep(spark, data_dir).selectExpr(
        *BY_MODEL,
        "threshold",
        "pos + neg AS n_at",
        "tp",
        "fp",
        "positives - tp AS fn",
        "negatives - fp AS tn",
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full precision-recall curve and no-skill baseline."""
    return metrics.pr_curve(_build_threshold_sweep(spark, data_dir), BY_MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ROC curve with redundant points dropped."""
    return metrics.roc_curve(_build_threshold_sweep(spark, data_dir), BY_MODEL)


def recall_first_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest threshold at which each model meets each recall target, with its false positive count."""
    return metrics.recall_cutoffs(
        _build_threshold_sweep(spark, data_dir), RECALL_TARGETS, BY_MODEL
    )


def screening_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's lift over random selection when only the top k percent of rows are screened."""
    return metrics.screening_lift(
        _build_threshold_sweep(spark, data_dir), SCREENED_PERCENTS, BY_MODEL
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's scores with observed outcome rates in ten equal-width bins."""
    return metrics.calibration_table(
        _read_valid_labelled_scores(spark, data_dir), "outcome", "score", BY_MODEL
    ).drop("n_positive")


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and out-of-range scores per model and compute summary statistics for the valid ones."""
    valid_score = F.expr(f"IF({metrics.is_probability('score')}, score, NULL)")
    return profile.describe_groups(
        read_table(spark, data_dir, "model_scores").withColumn("in_range", valid_score),
        "model_name",
        "in_range",
        n_rows="count(*)",
        n_missing="count(*) - count(nanvl(score, NULL))",
        n_out_of_range="count(nanvl(score, NULL)) - count(in_range)",
    )


def subgroup_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics for cohort subgroups by sex, race, income category and insurance coverage."""
    demographics_df = load_cohort(spark, data_dir).select("row_id", *SUBGROUP_FEATURES)
    scored_df = attach_columns(
        _read_valid_labelled_scores(spark, data_dir),
        demographics_df,
        ["row_id"],
        "inner",
    )
    unpivoted_df = unpivot_columns(
        scored_df, SUBGROUP_FEATURES, [*BY_MODEL, "outcome", "score"], "feature", "code"
    )
    group_cols = [*BY_MODEL, "feature", "code"]
    sweep_df = metrics.threshold_sweep(
        unpivoted_df.filter("code IS NOT NULL"), "outcome", "score", group_cols
    )
    return metrics.compare_models(sweep_df, group_cols).drop("prevalence")


def feature_ranking_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC and PR AUC of each numeric year-1 feature for predicting high year-2 cost.

    An all-null feature is still listed, with zero counts and null AUCs.
    """
    labelled_df = add_quantile_labels(load_cohort_features(spark, data_dir))
    unpivoted_df = unpivot_columns(
        labelled_df, presets.NUMERIC_INPUTS, [presets.HIGH_COST_LABEL], "feature"
    )
    sweep_df = metrics.threshold_sweep(
        unpivoted_df, presets.HIGH_COST_LABEL, "value", ["feature"]
    )
    metrics_df = metrics.compare_models(sweep_df, ["feature"]).select(
        "feature", "n_rows", "n_positive", "auc_roc", "pr_auc"
    )
    feature_names_df = create_local_df(
        spark, zip(presets.NUMERIC_INPUTS), "feature string"
    )
    return sort_merge_join(feature_names_df, metrics_df, "feature", "left").fillna(
        0, ["n_rows", "n_positive"]
    )


def hidden_riser_watchlist(
    spark: SparkSession, data_dir: str, length: int = WATCHLIST_LENGTH
) -> DataFrame:
    """Return the top-scoring rows per model and panel among those with year-1 cost below the cohort median.

    Spark applies the per-group limit in each task before the shuffle, so a large panel does not cause task skew.
    """
    with_threshold_df = attach_thresholds(
        load_cohort_features(spark, data_dir), {"low_cut": COST_PATH_CUTS["low_cut"]}
    )
    max_scores_df = (
        _read_valid_scores(spark, data_dir)
        .groupBy("row_id", *BY_MODEL)
        .agg(*named_exprs(score="max(score)"))
    )
    candidates_df = sort_merge_join(
        with_threshold_df.filter("cost_y1_adj < low_cut"), max_scores_df, "row_id"
    )
    risk_rank = named_exprs(
        risk_rank="row_number() OVER (PARTITION BY model_name, panel ORDER BY score DESC, row_id)"
    )
    ranked_df = candidates_df.select(
        *BY_MODEL, "panel", *risk_rank, "row_id", "dupersid", "cost_y1_adj", "score"
    )
    return ranked_df.filter(F.col("risk_rank") <= length)


def jumper_capture_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's flag rate across cost paths: jumpers (low to high cost), stable low and other."""
    cost_paths_df = flag_cost_paths(load_cohort_features(spark, data_dir)).selectExpr(
        "row_id",
        "IF(is_jumper = 1, 'jumper', IF(is_stable_low = 1, 'stable_low', 'other')) AS cost_path",
    )
    is_flagged = f"score > {literal(presets.DECISION_THRESHOLD)}"
    return (
        attach_columns(
            _read_valid_scores(spark, data_dir), cost_paths_df, ["row_id"], "inner"
        )
        .groupBy(*BY_MODEL, "cost_path")
        .agg(
            *named_exprs(
                n_rows="count(*)",
                n_flagged=f"count_if({is_flagged})",
                flag_rate=profile.predicate_rate_sql(is_flagged),
                mean_score="avg(score)",
            )
        )
    )
