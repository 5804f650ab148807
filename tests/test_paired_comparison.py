from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from cohortcast.plans.evaluation import model_gain_uncertainty
from cohortcast.runtime import create_local_df
from cohortcast.sources.tables import SCORES_SCHEMA
from tests.samples import save_tables
from tests.support import rows_of, to_pandas


def compute_aucs(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    """Return the average precision and ROC AUC."""
    positives = np.sort(positives)
    negatives = np.sort(negatives)
    tp = len(positives) - np.searchsorted(positives, positives)
    n_below = np.searchsorted(negatives, positives)
    n_at_or_below = np.searchsorted(negatives, positives, "right")
    return np.array(
        [
            np.mean(tp / (tp + len(negatives) - n_below)),
            np.mean(n_below + n_at_or_below) / 2 / len(negatives),
        ]
    )


def compute_auc_gains(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    return compute_aucs(positives[:, 1], negatives[:, 1]) - compute_aucs(
        positives[:, 0], negatives[:, 0]
    )


def test_auc_gains_are_exact_and_standard_errors_match_bootstrap(spark, data):
    scores = pd.read_parquet(f"{data}/model_scores.parquet").query(
        "0 <= score <= 1 and outcome in (0, 1)"
    )
    scores = (
        scores.sort_values(["scored_at", "score", "outcome"])
        .groupby(["row_id", "model_name"])
        .tail(1)
    )
    paired = scores.merge(scores, on=["row_id", "outcome"]).query(
        "model_name_x < model_name_y"
    )
    actual = to_pandas(model_gain_uncertainty(spark, data)).set_index(
        ["model_a", "model_b"]
    )
    assert (
        actual.n_rows.to_dict()
        == paired.groupby(["model_name_x", "model_name_y"]).size().to_dict()
    )

    rng = np.random.default_rng(0)
    large_sample_pairs = actual.query("n_positive >= 100")
    assert len(large_sample_pairs) >= 3
    for (model_a, model_b), row in large_sample_pairs.iterrows():
        pair_scores = paired[
            (paired.model_name_x == model_a) & (paired.model_name_y == model_b)
        ]
        scores_by_class = [
            pair_scores[pair_scores.outcome == label][["score_x", "score_y"]].to_numpy()
            for label in (1, 0)
        ]
        assert [row.pr_auc_gain, row.auc_roc_gain] == pytest.approx(
            compute_auc_gains(*scores_by_class), abs=1e-12
        )
        bootstrap_gains = [
            compute_auc_gains(
                *(rng.choice(rows, len(rows)) for rows in scores_by_class)
            )
            for _ in range(1000)
        ]
        assert [row.pr_auc_se, row.auc_roc_se] == pytest.approx(
            np.std(bootstrap_gains, axis=0), rel=0.15
        )


def test_pairs_latest_valid_scores_on_row_id_and_outcome(spark, tmp_path):
    early = datetime(2015, 1, 1)
    late = datetime(2016, 1, 1)
    rows = [
        (1, "a", 0.9, 1, early),
        (1, "a", 0.2, 1, late),
        (1, "a", 0.1, 1, late),
        (1, "a", None, 1, late),
    ]
    rows += [(2, "a", 0.5, 0, early), (3, "a", 0.5, 0, early), (3, "a", 0.5, 1, early)]
    rows += [
        (1, "Z", 0.7, 1, early),
        (2, "Z", 0.6, 0, early),
        (3, "Z", 0.9, 0, early),
        (2, "b", 0.5, 0, early),
    ]
    rows += [(9, "alone", 0.5, 1, early)]
    data_dir = save_tables(
        tmp_path, model_scores=create_local_df(spark, rows, SCORES_SCHEMA)
    )
    assert rows_of(model_gain_uncertainty(spark, data_dir)) == [
        ("Z", "a", 2, 1, -0.5, 0.0, -1.0, 0.0),
        ("Z", "b", 1, 0, None, None, None, None),
        ("a", "b", 1, 0, None, None, None, None),
    ]
