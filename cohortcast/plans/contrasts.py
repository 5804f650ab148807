"""Early risk indicators: compare persons whose cost jumps (jumpers) with those whose cost stays low (stable-low)."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortcast import presets
from cohortcast.operators.contrast import (
    filter_contrast_population,
    group_contrast,
    rank_contrasts,
)
from cohortcast.operators.features import flag_cost_paths
from cohortcast.plans.inputs import load_cohort_features
from cohortcast.runtime import checkpoint, new_scratch_path
from cohortcast.sources.sinks import write_report_csv

log = logging.getLogger(__name__)

COST_PATH_FLAGS = ("is_jumper", "is_stable_low")
CHRONIC_FLAGS = ("diab_y1_flag", "hibp_y1_flag", "chol_y1_flag")
YEAR_1_FEATURES = (
    "age_y1",
    "mnhlth_rd1",
    "rthlth_rd1",
    *presets.UTILIZATION_COUNTS,
    *(cost_col for cost_col in presets.ADJUSTED_COSTS if cost_col != "cost_y2_adj"),
    *CHRONIC_FLAGS,
    "chronic_count",
    "mh_adverse",
    "interact_chronic_mental",
    "ratio_er_office",
)
REPORT_COLUMN_RENAMES = {
    "n_control": "n_stable_low",
    "n_case": "n_jumpers",
    "control_avg": "stable_low_avg",
    "case_avg": "jumper_avg",
    "ratio": "rel_risk_ratio",
}


def _pooled_contrast(flagged_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return group_contrast(
        filter_contrast_population(flagged_df, COST_PATH_FLAGS),
        *COST_PATH_FLAGS,
        feature_cols,
    )


def save_jumper_contrast(flagged_df: DataFrame, out_dir: str) -> DataFrame:
    """Write the ranked contrast of a feature table to ``feature_risk_ratios.csv`` and return it."""
    ranked_df = rank_contrasts(_pooled_contrast(flagged_df, presets.CONTRAST_FEATURES))
    ranked_df = checkpoint(ranked_df.withColumnsRenamed(REPORT_COLUMN_RENAMES))
    log.info(
        "Comparing %d jumpers with %d stable-low rows",
        *ranked_df.select("n_jumpers", "n_stable_low").first(),
    )
    report_df = ranked_df.drop("n_jumpers", "n_stable_low")
    write_report_csv(report_df, f"{out_dir}/feature_risk_ratios.csv", ["ratio_rank"])
    return report_df


def jumper_contrast_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank seven year-1 features by the ratio of their jumper mean to their stable-low mean, and save the report."""
    flagged_df = flag_cost_paths(load_cohort_features(spark, data_dir))
    return save_jumper_contrast(
        flagged_df, out_dir or new_scratch_path(spark, "contrast")
    )


def top_contrast_features(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Screen all year-1 features and return those with the highest ratio of jumper mean to stable-low mean."""
    contrast_df = _pooled_contrast(
        flag_cost_paths(load_cohort_features(spark, data_dir)), YEAR_1_FEATURES
    )
    top_df = rank_contrasts(
        contrast_df.filter("ratio IS NOT NULL").drop("n_control", "n_case"), top
    )
    return top_df.withColumnsRenamed(REPORT_COLUMN_RENAMES)


def diagnosis_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prevalence of each chronic diagnosis between jumpers and stable-low persons."""
    contrast_df = _pooled_contrast(
        flag_cost_paths(load_cohort_features(spark, data_dir)), CHRONIC_FLAGS
    )
    return contrast_df.withColumnsRenamed(REPORT_COLUMN_RENAMES)


def jumper_contrast_by_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contrast per panel with panel-specific thresholds, to check that it is stable over time."""
    flagged_df = flag_cost_paths(load_cohort_features(spark, data_dir), group="panel")
    contrast_df = group_contrast(
        flagged_df, *COST_PATH_FLAGS, presets.CONTRAST_FEATURES, by=["panel"]
    )
    return contrast_df.withColumnsRenamed(REPORT_COLUMN_RENAMES)
