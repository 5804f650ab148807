"""Paired AUC differences between models scored on the same rows, with standard errors.

ROC AUC and PR AUC are smooth functions of the row weights. A row's *influence* is the derivative of a metric with
respect to its weight, and the within-class variance of the influences estimates the standard error under stratified
resampling. This is DeLong's method for ROC AUC and the infinitesimal jackknife for average precision. It takes two
ranking passes where a bootstrap takes hundreds, and is deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import named_exprs
from cohortcast.operators.joins import attach_columns, sort_merge_join
from cohortcast.operators.metrics import compare_models, threshold_sweep
from cohortcast.operators.running_totals import add_running_totals
from cohortcast.runtime import materialize

MODEL_PAIR_COLUMNS = ("model_a", "model_b")
AUC_METRICS = ("pr_auc", "auc_roc")


def compute_paired_auc_differences(
    scores_df: DataFrame, key: str, model: str, label: str, score: str
) -> DataFrame:
    """Compute, per model pair, the shared row counts and each AUC difference (``model_b`` minus ``model_a``) with its
    standard error. The differences and standard errors are null unless both classes are present.

    ``scores_df`` must have at most one row per key and model. Rows are paired by joining on key and label.
    """
    left_df = scores_df.select(key, label, model, score).toDF(
        "key", "label", "model_a", "score_a"
    )
    right_df = left_df.toDF("key", "label", "model_b", "score_b")
    paired_df = sort_merge_join(left_df, right_df, ["key", "label"]).filter(
        "model_a < model_b"
    )
    counts_df = materialize(
        paired_df.groupBy(*MODEL_PAIR_COLUMNS, "label", "score_a", "score_b").agg(
            *named_exprs(n="count(*)")
        ),
        "shared-scores",
    )

    stacked_df = counts_df.selectExpr(
        *MODEL_PAIR_COLUMNS,
        "label",
        "n",
        "stack(2, -1, score_a, 1, score_b) AS (sign, score)",
    )
    sweep_df = materialize(
        threshold_sweep(
            stacked_df, "label", "score", [*MODEL_PAIR_COLUMNS, "sign"], weight="n"
        ),
        "paired-sweep",
    )
    influences_df = materialize(
        _compute_influence_values(sweep_df, [*MODEL_PAIR_COLUMNS, "sign"]), "influences"
    )
    for side, sign in (("a", -1), ("b", 1)):
        side_cols = named_exprs(
            **{f"score_{side}": "threshold", side: "struct(pr_auc, auc_roc)"}
        )
        join_keys = [*MODEL_PAIR_COLUMNS, "label", f"score_{side}"]
        counts_df = attach_columns(
            counts_df,
            influences_df.filter(f"sign = {sign}").select(
                *MODEL_PAIR_COLUMNS, "label", *side_cols
            ),
            join_keys,
            "inner",
        )

    variance_aggs = {
        x: f"sum(n * pow(b.{x} - a.{x}, 2)) - pow(sum(n * (b.{x} - a.{x})), 2) / sum(n)"
        for x in AUC_METRICS
    }
    std_error_aggs = {
        f"{x}_se": f"IF(count(*) = 2, round(sqrt(greatest(sum({x}), 0D)), 10), NULL)"
        for x in AUC_METRICS
    }
    std_errors_df = (
        counts_df.groupBy(*MODEL_PAIR_COLUMNS, "label")
        .agg(*named_exprs(**variance_aggs))
        .groupBy(*MODEL_PAIR_COLUMNS)
        .agg(*named_exprs(**std_error_aggs))
    )
    gain_aggs = {
        f"{x}_gain": f"IF(count(auc_roc) = 2, sum(sign * {x}), NULL)"
        for x in AUC_METRICS
    }
    by_pair = compare_models(sweep_df, [*MODEL_PAIR_COLUMNS, "sign"]).groupBy(
        *MODEL_PAIR_COLUMNS
    )
    gains_df = by_pair.agg(
        *named_exprs(n_rows="max(n_rows)", n_positive="max(n_positive)", **gain_aggs)
    )
    comparison_df = sort_merge_join(gains_df, std_errors_df, list(MODEL_PAIR_COLUMNS))
    return comparison_df.select(
        *MODEL_PAIR_COLUMNS,
        "n_rows",
        "n_positive",
        *(f"{x}_{suffix}" for x in AUC_METRICS for suffix in ("gain", "se")),
    )


def _compute_influence_values(sweep_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the influence of a single row on each AUC metric, per threshold and ``label``.

    A positive contributes its own precision and increases that of every positive at or below its score.
    A negative decreases the precision of those positives.
    """
    precision_derivatives = {
        "raises": F.expr("pos / pow(tp + fp, 2) * fp"),
        "lowers": F.expr("pos / pow(tp + fp, 2) * tp"),
    }
    cumulative_df = add_running_totals(
        sweep_df.withColumns(precision_derivatives),
        by,
        "threshold",
        list(precision_derivatives),
    )
    positive_influence = named_exprs(
        label="1",
        pr_auc="try_divide(tp / (tp + fp) + raises_running, positives)",
        auc_roc="try_divide(negatives - fp + neg / 2, double(positives) * negatives)",
    )
    negative_influence = named_exprs(
        label="0",
        pr_auc="try_divide(-lowers_running, positives)",
        auc_roc="try_divide(tp - pos / 2, double(positives) * negatives)",
    )
    return cumulative_df.select(
        *by,
        "threshold",
        F.inline(F.array(F.struct(*positive_influence), F.struct(*negative_influence))),
    )
