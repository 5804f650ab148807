"""Feature engineering and labelling for the cleaned cohort."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast import presets
from cohortcast.errors import require_columns
from cohortcast.functions import columns as fn
from cohortcast.functions.sql import literal, quoted
from cohortcast.operators.joins import attach_columns
from cohortcast.operators.profile import distinct_levels
from cohortcast.operators.quantiles import Cuts, exact_quantiles, grouped_quantiles
from cohortcast.runtime import collect_bounded

MAX_INDICATORS = 1000
REQUIRED_INPUT_COLUMNS = (
    "start_year",
    "cost_y1",
    "cost_y2",
    "mnhlth_rd1",
    "mnhlth_rd5",
    "util_er_y1",
    "util_ob_y1",
)

# Threshold name -> (source column, quantile).
COST_PATH_CUTS = {
    "low_cut": ("cost_y1_adj", presets.LOW_COST_QUANTILE),
    "high_cut": ("cost_y2_adj", presets.HIGH_COST_QUANTILE),
}
LABEL_CUTS = {
    "latent_cut": ("cost_y2_adj", presets.LATENT_EVENT_QUANTILE),
    "high_cut": ("cost_y2_adj", presets.HIGH_COST_QUANTILE),
}

QuantileMethod = Callable[[DataFrame, Cuts], Mapping[str, float | None]]


def adjust_for_inflation(
    df: DataFrame,
    factors: Mapping[int, float],
    year_offsets: Mapping[str, int] = presets.COST_YEAR_OFFSETS,
    year_col: str = "start_year",
) -> DataFrame:
    """Add ``<cost>_adj`` in base-year dollars for each cost column present. Years without a factor are not adjusted."""
    require_columns(df, [year_col], "adjust prices")
    factor_by_offset = {
        offset: fn.price_factor(year_col, factors, offset)
        for offset in set(year_offsets.values())
    }
    present_offsets = {
        cost_col: offset
        for cost_col, offset in year_offsets.items()
        if cost_col in df.columns
    }
    return df.withColumns(
        {
            f"{cost_col}_adj": F.col(cost_col) * factor_by_offset[offset]
            for cost_col, offset in present_offsets.items()
        }
    )


def add_row_features(cohort_df: DataFrame, factors: Mapping[int, float]) -> DataFrame:
    """Add all row-level features. Supports streaming DataFrames."""
    require_columns(cohort_df, REQUIRED_INPUT_COLUMNS, "derive features")
    diagnosis_cols = [name for name in presets.DIAGNOSES if name in cohort_df.columns]
    diagnosis_flags = {
        f"{name}_flag": fn.code_flag(name, presets.YES_CODE) for name in diagnosis_cols
    }
    poor_mental_health = fn.threshold_flag(
        "mnhlth_rd1", presets.MENTAL_INTERACTION_MIN_RATING, inclusive=True
    )
    return (
        adjust_for_inflation(cohort_df, factors)
        .withColumns(
            {
                "mnhlth_change": fn.change_score("mnhlth_rd5", "mnhlth_rd1"),
                **diagnosis_flags,
            }
        )
        .withColumn("chronic_count", fn.flag_count(list(diagnosis_flags)))
        .withColumns(
            {
                "risk_bucket": fn.bucketize("cost_y2_adj", presets.RISK_BUCKET_EDGES),
                "mh_adverse": fn.threshold_flag(
                    "mnhlth_rd1", presets.MENTAL_ADVERSE_THRESHOLD
                ),
                "interact_chronic_mental": fn.interaction_term(
                    "chronic_count", poor_mental_health
                ),
                "ratio_er_office": fn.smoothed_ratio("util_er_y1", "util_ob_y1"),
            }
        )
    )


def attach_thresholds(
    df: DataFrame,
    cuts: Cuts,
    reference_df: DataFrame | None = None,
    method: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Add quantile thresholds as literal columns, computed over ``reference_df`` if given and otherwise over ``df``."""
    thresholds = method(df if reference_df is None else reference_df, cuts)
    return df.withColumns(
        {name: F.expr(literal(value)) for name, value in thresholds.items()}
    )


def attach_group_thresholds(df: DataFrame, cuts: Cuts, group: str) -> DataFrame:
    """Join exact per-group quantile thresholds onto each row. A skewed group is never sent to a single task."""
    return attach_columns(df.drop(*cuts), grouped_quantiles(df, group, cuts), [group])


def cost_path_flags(
    year1_cost_col: str = "cost_y1_adj", year2_cost_col: str = "cost_y2_adj"
) -> dict[str, Column]:
    """Return expressions for ``is_jumper`` (low cost, then high) and ``is_stable_low`` (low cost in both years).

    Requires the ``COST_PATH_CUTS`` columns. "Low" uses the year-1 threshold in both years, and all comparisons are
    strict.
    """
    return {
        "is_jumper": fn.flag(
            f"{quoted(year1_cost_col)} < low_cut AND {quoted(year2_cost_col)} > high_cut"
        ),
        "is_stable_low": fn.flag(
            f"{quoted(year1_cost_col)} < low_cut AND {quoted(year2_cost_col)} < low_cut"
        ),
    }


def outcome_flags(cost_col: str = "cost_y2_adj") -> dict[str, Column]:
    """Return the latent and high-cost label expressions. Requires the ``LABEL_CUTS`` columns; comparisons are strict."""
    return {
        presets.LATENT_LABEL: fn.flag(f"{quoted(cost_col)} > latent_cut"),
        presets.HIGH_COST_LABEL: fn.flag(f"{quoted(cost_col)} > high_cut"),
    }


def flag_cost_paths(
    features_df: DataFrame, group: str | None = None, cuts: Cuts = COST_PATH_CUTS
) -> DataFrame:
    """Add the ``cost_path_flags``, using per-group thresholds if ``group`` is given and global ones otherwise."""
    with_thresholds_df = (
        attach_group_thresholds(features_df, cuts, group)
        if group
        else attach_thresholds(features_df, cuts)
    )
    (year1_cost_col, _), (year2_cost_col, _) = cuts["low_cut"], cuts["high_cut"]
    return with_thresholds_df.withColumns(
        cost_path_flags(year1_cost_col, year2_cost_col)
    ).drop(*cuts)


def build_features(cohort_df: DataFrame, factors: Mapping[int, float]) -> DataFrame:
    """Add all derived features to the cleaned cohort."""
    return flag_cost_paths(add_row_features(cohort_df, factors))


def add_quantile_labels(
    features_df: DataFrame,
    reference_df: DataFrame | None = None,
    method: QuantileMethod = exact_quantiles,
    cuts: Cuts = LABEL_CUTS,
) -> DataFrame:
    """Add the ``outcome_flags`` and their threshold columns."""
    cost_col, _ = cuts["high_cut"]
    require_columns(features_df, [cost_col], "label the outcomes")
    return attach_thresholds(features_df, cuts, reference_df, method).withColumns(
        outcome_flags(cost_col)
    )


def add_indicator_columns(
    df: DataFrame, column: str, prefix: str, levels: Sequence | None = None
) -> DataFrame:
    """One-hot encode ``column`` as ``<prefix>_<level>`` columns, without dropping a reference level.

    ``levels`` defaults to the observed levels.
    """
    if levels is None:
        level_rows = collect_bounded(
            distinct_levels(df, column), f"levels of {column}", MAX_INDICATORS
        )
        levels = [row[0] for row in level_rows]
    return df.withColumns(
        {f"{prefix}_{level}": fn.code_flag(column, level) for level in levels}
    )
