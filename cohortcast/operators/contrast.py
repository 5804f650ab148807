"""Compare feature means between a case group and a control group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import literal, named_exprs, quoted


def filter_contrast_population(df: DataFrame, flag_columns: Sequence[str]) -> DataFrame:
    """Keep rows where at least one of the 0/1 flag columns is set."""
    return df.filter(" OR ".join(f"{quoted(name)} = 1" for name in flag_columns))


def group_contrast(
    df: DataFrame,
    case_column: str,
    control_column: str,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_control``, ``n_case``, ``control_avg``, ``case_avg`` and ``ratio`` per group and feature.

    ``case_column`` and ``control_column`` are 0/1 flags; a row with both set counts as a case. ``ratio`` is the case
    mean divided by the control mean, not a relative risk. It is null if either mean is null or the control mean is 0.
    """
    is_case = f"{quoted(case_column)} = 1"
    is_control = f"{quoted(control_column)} = 1 AND {quoted(case_column)} = 0"
    means_sql = ", ".join(
        f"({literal(feature)} AS feature, avg({quoted(feature)}) FILTER (WHERE {is_control}) AS control_avg,"
        f" avg({quoted(feature)}) FILTER (WHERE {is_case}) AS case_avg)"
        for feature in features
    )
    aggregated_df = df.groupBy(*by).agg(
        *named_exprs(
            n_control=f"count_if({is_control})",
            n_case=f"count_if({is_case})",
            means=f"array({means_sql})",
        )
    )
    per_feature_df = aggregated_df.selectExpr("*", "inline(means)").withColumn(
        "ratio", F.try_divide("case_avg", "control_avg")
    )
    return per_feature_df.select(
        *by, "feature", "n_control", "n_case", "control_avg", "case_avg", "ratio"
    )


def rank_contrasts(contrast_df: DataFrame, top_n: int | None = None) -> DataFrame:
    """Add ``ratio_rank`` to a table with one row per feature: ratio descending, nulls last, ties broken by name."""
    ranked_df = contrast_df.selectExpr(
        "*", "row_number() OVER (ORDER BY ratio DESC NULLS LAST, feature) AS ratio_rank"
    )
    return ranked_df if top_n is None else ranked_df.filter(f"ratio_rank <= {top_n}")
