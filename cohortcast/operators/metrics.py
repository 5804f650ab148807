"""Exact per-group evaluation metrics for imbalanced binary classification.

Rows are first aggregated by distinct score, so scores are never binned and ties are handled exactly. Curves
and AUCs all derive from ``threshold_sweep``, which ignores rows with a missing score or a non-binary label.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast import presets
from cohortcast.functions.columns import bucketize, nan_as_null
from cohortcast.functions.sql import (
    quoted_column_list,
    literal,
    literal_array,
    named_exprs,
    quoted,
)
from cohortcast.operators.running_totals import add_running_totals
from cohortcast.runtime import broadcast_if_small, checkpoint, materialize

# Aggregates over a threshold sweep. ROC AUC gives tied pairs half credit. Average precision is a step-wise
# sum; MLlib's areaUnderPR uses the trapezoidal rule and gives a different result.
ROC_AUC_SQL = "try_divide(sum(neg * (tp - pos / 2)), CAST(max(positives) AS DOUBLE) * max(negatives))"
AVERAGE_PRECISION_SQL = "try_divide(sum(pos * (tp / (tp + fp))), max(positives))"

CELLS_PER_LOG_ODDS = 1024
ROC_TOLERANCE = 0.002
PRECISION_TOLERANCE = 0.005


def is_probability(score: str) -> str:
    """Return an SQL predicate for a score in [0, 1]. NaN fails it, since Spark orders NaN above every number."""
    return f"{quoted(score)} >= 0 AND {quoted(score)} <= 1"


def filter_valid_scores(df: DataFrame, label: str, score: str) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a score in [0, 1]."""
    return df.filter(f"{quoted(label)} IN (0, 1) AND {is_probability(score)}")


def _select_labels_and_scores(
    df: DataFrame, label: str, score: str, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    labelled_df = df.filter(f"{quoted(label)} IN (0, 1)")
    internal_cols = named_exprs(
        _label=quoted(label), _weight=quoted(weight) if weight else "1"
    )
    return labelled_df.select(
        *by, nan_as_null(score).alias("threshold"), *internal_cols
    )


def _class_count_aggregates() -> list[Column]:
    return named_exprs(
        pos="sum(IF(_label = 1, _weight, 0))", neg="sum(IF(_label = 0, _weight, 0))"
    )


def threshold_sweep(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group and distinct score (``threshold``), ranked in descending order by ``point_no``.

    ``pos`` and ``neg`` count the rows with that score, and ``pos_next`` and ``neg_next`` those with the next
    lower score. ``tp`` and ``fp`` count the rows at or above it; ``positives`` and ``negatives`` are group totals.
    ``weight`` names an integer column of frequency weights.
    """
    per_score_df = (
        _select_labels_and_scores(df, label, score, by, weight)
        .groupBy(*by, "threshold")
        .agg(*_class_count_aggregates())
    )
    counts_df = materialize(per_score_df, "score-tally").withColumn(
        "point", F.expr("1L")
    )
    cumulative_df = add_running_totals(
        counts_df,
        by,
        "threshold",
        ["pos", "neg", "point"],
        descending=True,
        with_next=True,
    )
    return cumulative_df.select(
        *by,
        "threshold",
        "pos",
        "neg",
        "pos_next",
        "neg_next",
        *named_exprs(point_no="point_running", tp="pos_running", fp="neg_running"),
        *named_exprs(positives="pos_total", negatives="neg_total"),
    )


def precision_recall_sql(
    true_positives: str, positives: str, predicted_positives: str
) -> dict[str, str]:
    """Build SQL for ``recall`` and ``precision`` from three count expressions; null on a zero denominator."""
    return {
        "recall": f"try_divide({true_positives}, {positives})",
        "precision": f"try_divide({true_positives}, {predicted_positives})",
    }


def compare_models(
    sweep_df: DataFrame,
    by: Sequence[str] = (),
    threshold: float = presets.DECISION_THRESHOLD,
) -> DataFrame:
    """Compute per-group counts, prevalence, ROC and PR AUC, and recall and precision for scores above ``threshold``."""
    is_flagged = f"threshold > {literal(threshold)}"
    return sweep_df.groupBy(*by).agg(
        *named_exprs(
            n_rows="sum(pos + neg)",
            n_positive="sum(pos)",
            prevalence="sum(pos) / sum(pos + neg)",
            auc_roc=ROC_AUC_SQL,
            pr_auc=AVERAGE_PRECISION_SQL,
            **precision_recall_sql(
                f"sum(IF({is_flagged}, pos, 0))",
                "sum(pos)",
                f"sum(IF({is_flagged}, pos + neg, 0))",
            ),
        )
    )


def _prepend_start_point(
    points_df: DataFrame, by: Sequence[str], start: dict[str, str], **values: str
) -> DataFrame:
    """Prepend a point to each curve with ``point_no`` 0, a null threshold and the ``start`` values."""
    exploded_df = points_df.withColumn(
        "is_start",
        F.expr("explode(IF(point_no = 1, array(true, false), array(false)))"),
    )
    start = {"point_no": "0L", "threshold": "NULL", **start}
    values = {"point_no": "point_no", "threshold": "threshold", **values}
    output_exprs = {
        name: f"IF(is_start, {start.get(name, sql)}, {sql})"
        for name, sql in values.items()
    }
    return exploded_df.select(*by, *named_exprs(**output_exprs))


def pr_curve(sweep_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the precision-recall curve and no-skill baseline for groups with at least one positive."""
    return _prepend_start_point(
        sweep_df.filter("positives > 0"),
        by,
        start={"recall": "0D", "precision": "1D"},
        **precision_recall_sql("tp", "positives", "tp + fp"),
        no_skill="positives / (positives + negatives)",
    )


def roc_curve(sweep_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve for groups with both classes, dropping intermediate points between identical steps."""
    both_classes_df = sweep_df.filter("positives > 0 AND negatives > 0")
    corners_df = both_classes_df.filter(
        "point_no = 1 OR NOT (pos <=> pos_next AND neg <=> neg_next)"
    )
    rates_df = corners_df.select(
        *by,
        "threshold",
        *named_exprs(fpr="fp / negatives", tpr="tp / positives", corner="1L"),
    )
    numbered_df = add_running_totals(
        checkpoint(rates_df), by, "threshold", ["corner"], descending=True
    )
    numbered_df = numbered_df.withColumnRenamed("corner_running", "point_no")
    return _prepend_start_point(
        numbered_df, by, start={"fpr": "0D", "tpr": "0D"}, fpr="fpr", tpr="tpr"
    )


def _first_rows_reaching_percents(
    sweep_df: DataFrame,
    percent_col: str,
    percents: Sequence[int],
    increment: str,
    cumulative: str,
    total: str,
) -> DataFrame:
    """Select, per group and percentage, the first row whose cumulative count reaches that share of the total."""
    targets_df = sweep_df.withColumn(
        percent_col, F.expr(f"explode({literal_array(percents)})")
    )
    return targets_df.filter(
        f"({cumulative} - ({increment})) * 100 < {percent_col} * ({total}) AND {percent_col} * ({total}) <= ({cumulative}) * 100"
    )


def recall_cutoffs(
    sweep_df: DataFrame, target_percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Find the highest threshold that meets each recall target, with its precision and false positive count."""
    return _first_rows_reaching_percents(
        sweep_df, "target_percent", target_percents, "pos", "tp", "positives"
    ).select(
        *by,
        "target_percent",
        "threshold",
        *named_exprs(
            n_flagged="tp + fp",
            n_false_alarms="fp",
            **precision_recall_sql("tp", "positives", "tp + fp"),
        ),
    )


def screening_lift(
    sweep_df: DataFrame, top_percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and lift over random screening for each top percentage of rows, including ties."""
    return _first_rows_reaching_percents(
        sweep_df,
        "top_percent",
        top_percents,
        "pos + neg",
        "tp + fp",
        "positives + negatives",
    ).select(
        *by,
        "top_percent",
        "threshold",
        *named_exprs(
            n_flagged="tp + fp",
            precision="tp / (tp + fp)",
            recall="try_divide(tp, positives)",
            lift="try_divide(tp / (tp + fp), positives / (positives + negatives))",
        ),
    )


def calibration_table(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compare the mean score with the observed positive rate in equal-width, right-closed bins numbered from 1.

    Expects rows that pass ``filter_valid_scores``.
    """
    bin_number = (
        bucketize(
            score, [edge / n_bins for edge in range(1, n_bins)], right_closed=True
        )
        + 1
    )
    return df.groupBy(*by, bin_number.alias("bin")).agg(
        *named_exprs(
            n_rows="count(*)",
            n_positive=f"count_if({quoted(label)} = 1)",
            mean_score=f"avg({quoted(score)})",
            positive_share=f"avg({quoted(label)})",
        )
    )


def approx_auc_metrics(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Approximate ROC and PR AUC to within ``ROC_TOLERANCE`` and ``PRECISION_TOLERANCE``, usually in one pass.

    Scores must be probabilities. They are binned on a fixed log-odds grid, which bounds the number of bins per
    group, and scores in the same bin are treated as tied. The bin counts also bound the resulting error.
    Groups whose error bound exceeds a tolerance fall back to the exact computation.
    """
    bin_expr = f"floor((ln(greatest(threshold, 1e-40D)) - ln(greatest(1 - threshold, 1e-40D))) * {CELLS_PER_LOG_ODDS})"
    bins = (
        _select_labels_and_scores(df, label, score, by)
        .filter("threshold IS NOT NULL")
        .groupBy(*by, *named_exprs(cell=bin_expr))
    )
    bins = bins.agg(
        *_class_count_aggregates(),
        *named_exprs(blurred="IF(min(threshold) < max(threshold), 1D, 0D)"),
    )
    partition_clause = f"PARTITION BY {quoted_column_list(by)}"
    running_window = f"OVER ({partition_clause} ORDER BY cell DESC)"
    sweep_df = bins.select(
        "*",
        *named_exprs(
            tp=f"sum(pos) {running_window}",
            fp=f"sum(neg) {running_window}",
            positives=f"sum(pos) OVER ({partition_clause})",
            negatives=f"sum(neg) OVER ({partition_clause})",
        ),
    )
    roc_error = "try_divide(sum(blurred * pos * neg) / 2, CAST(max(positives) AS DOUBLE) * max(negatives))"
    precision_error = (
        "try_divide(sum(blurred * pos * (pos + neg) / (tp + fp)), max(positives))"
    )
    estimates_df = sweep_df.groupBy(*by).agg(
        *named_exprs(
            n_rows="sum(pos + neg)",
            n_positive="sum(pos)",
            auc_roc=ROC_AUC_SQL,
            pr_auc=AVERAGE_PRECISION_SQL,
            too_coarse=f"coalesce({roc_error} > {ROC_TOLERANCE} OR {precision_error} > {PRECISION_TOLERANCE}, false)",
        )
    )
    estimates_df = checkpoint(estimates_df)
    within_tolerance_df = estimates_df.filter("NOT too_coarse").drop("too_coarse")
    fallback_groups_df = estimates_df.filter("too_coarse").select(
        F.struct(*by).alias("_group")
    )
    if fallback_groups_df.isEmpty():
        return within_tolerance_df
    fallback_rows_df = df.join(
        broadcast_if_small(fallback_groups_df),
        F.struct(*by) == F.col("_group"),
        "left_semi",
    )
    exact_df = compare_models(threshold_sweep(fallback_rows_df, label, score, by), by)
    return within_tolerance_df.unionByName(
        exact_df.select(*within_tolerance_df.columns)
    )
