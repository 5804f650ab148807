import numpy as np
import pytest

from cohortcast.operators import metrics
from cohortcast.plans import evaluation, evaluation_sql
from cohortcast.runtime import create_local_df
from tests import brute_force
from tests.samples import NAN
from tests.support import get_physical_plan, rows_of, run_sql, to_pandas


def make_scores_df(spark, rows):
    return create_local_df(spark, rows, "score double, label int")


def run_threshold_sweep(spark, rows):
    return metrics.threshold_sweep(make_scores_df(spark, rows), "label", "score")


def test_metrics_match_hand_computed_values(spark):
    rows = [
        (0.1, 0),
        (0.4, 0),
        (0.35, 1),
        (0.8, 1),
        (NAN, 1),
        (None, 1),
        (0.9, -9),
        (0.9, None),
    ]
    assert metrics.compare_models(
        run_threshold_sweep(spark, rows)
    ).first() == pytest.approx((4, 2, 0.5, 0.75, 5 / 6, 0.5, 1.0))


def test_metrics_with_all_scores_tied_at_threshold(spark):
    rows = [(0.5, 1), (0.5, 0), (0.5, 0), (0.5, 0)]
    assert metrics.compare_models(run_threshold_sweep(spark, rows)).first() == (
        4,
        1,
        0.25,
        0.5,
        0.25,
        0.0,
        None,
    )


def test_auc_matches_pairwise_reference_and_simplified_roc_curve(spark):
    rng = np.random.default_rng(0)
    scores = np.where(rng.random(3000) < 0.33, 0.25, rng.random(3000).round(3))
    labels = (rng.random(3000) < scores / 3).astype(int)
    sweep_df = run_threshold_sweep(spark, zip(scores, labels, strict=True))
    expected = brute_force.compute_metrics(labels, scores)
    assert metrics.compare_models(sweep_df).select(
        *expected
    ).first().asDict() == pytest.approx(expected)
    curve = to_pandas(metrics.roc_curve(sweep_df)).sort_values("point_no")
    assert list(curve.point_no) == list(range(len(curve)))
    assert len(curve) < len(set(scores))
    assert (
        curve.fpr.diff() * (curve.tpr + curve.tpr.shift()) / 2
    ).sum() == pytest.approx(expected["auc_roc"])


def test_calibration_bins_are_closed_on_the_right(spark):
    rows = [(0.0, 0), (0.1, 1), (0.3, 0), (0.1 + 0.2, 0), (1.0, 1)]
    bins_df = metrics.calibration_table(make_scores_df(spark, rows), "label", "score")
    assert rows_of(bins_df.select("bin", "n_rows", "positive_share")) == [
        (1, 2, 0.5),
        (3, 1, 0.0),
        (4, 1, 0.0),
        (10, 1, 1.0),
    ]


def test_approx_auc_is_within_tolerance_across_score_distributions(spark):
    df = spark.range(40_000).selectExpr("rand(1) AS risk", "rand(2) AS luck")
    df = df.selectExpr(
        "int(luck < risk * risk / 3) AS label",
        "stack(4, 'even', risk, 'near 0', pow(risk, 8) / 1e9, 'crowded', 0.5 + risk / 1e9, NULL, round(risk, 1))"
        " AS (model, score)",
    )
    exact = to_pandas(
        metrics.compare_models(
            metrics.threshold_sweep(df, "label", "score", ["model"]), ["model"]
        )
    )
    comparison = to_pandas(
        metrics.approx_auc_metrics(df, "label", "score", ["model"])
    ).merge(exact, on=["model", "n_rows", "n_positive"])
    assert len(comparison) == 4
    assert (
        (comparison.auc_roc_x - comparison.auc_roc_y).abs() <= metrics.ROC_TOLERANCE
    ).all()
    assert (
        (comparison.pr_auc_x - comparison.pr_auc_y).abs() <= metrics.PRECISION_TOLERANCE
    ).all()


def test_approx_ranking_metrics_match_exact_sql_report(spark, data):
    exact = (
        run_sql(evaluation_sql.MODEL_COMPARISON_REPORT, data)
        .set_index("model_name")
        .sort_index()
    )
    estimates = (
        to_pandas(evaluation.approx_ranking_metrics(spark, data))
        .set_index("model_name")
        .sort_index()
    )
    assert estimates[["n_rows", "n_positive"]].equals(exact[["n_rows", "n_positive"]])
    np.testing.assert_allclose(estimates.auc_roc, exact.auc_roc, atol=0.002)
    np.testing.assert_allclose(estimates.pr_auc, exact.pr_auc, atol=0.005)


def test_watchlist_applies_partial_limit_before_shuffle(spark, small_data):
    assert "row_number(), 50, Partial" in get_physical_plan(
        evaluation.hidden_riser_watchlist(spark, small_data)
    )
