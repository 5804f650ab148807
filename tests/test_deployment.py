"""Tests for publishing the two-stage model and scoring survey tables from the published file."""

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cohortcast import presets
from cohortcast.errors import SingleClassError, UnusableModelError
from cohortcast.operators.cohort import clean_cohort
from cohortcast.operators.features import add_row_features
from cohortcast.operators.stacking import LATENT_SCORE_COLUMN
from cohortcast.plans import deployment
from cohortcast.plans.inputs import load_cohort_features
from cohortcast.plans.panel import load_and_stack_panels
from cohortcast.presets import HIGH_COST_LABEL, LATENT_LABEL
from tests import brute_force
from tests.samples import STACKED_SPEC, STUDY_SPEC, make_persons_df, save_tables
from tests.support import assert_same_rows, to_pandas


@pytest.fixture(scope="module")
def deployed(spark, small_data, tmp_path_factory) -> Path:
    out_dir = tmp_path_factory.mktemp("deployed")
    deployment.publish_and_apply_model(spark, small_data, str(out_dir))
    return out_dir


def test_scores_match_two_stage_reference_with_training_set_scaling(
    spark, small_data, deployed
):
    train_pdf = to_pandas(load_cohort_features(spark, small_data))
    segment_features = list(presets.SEGMENT_FEATURES)
    scoring_pdf = to_pandas(
        add_row_features(
            clean_cohort(load_and_stack_panels(spark, small_data)),
            presets.DEFAULT_PRICE_FACTORS,
        )
    )
    stddevs = train_pdf[segment_features].std(ddof=0).to_numpy()
    for pdf in (train_pdf, scoring_pdf):
        distances = brute_force.squared_distances(
            pdf[segment_features].to_numpy() / stddevs, presets.CARE_PROFILES / stddevs
        )
        pdf["care_cluster"] = distances.argmin(axis=1)
        pdf[list(STUDY_SPEC.passthrough)] = np.eye(4)[pdf.care_cluster]
    for label, quantile in ((LATENT_LABEL, 0.85), (HIGH_COST_LABEL, 0.9)):
        train_pdf[label] = (
            train_pdf.cost_y2_adj > train_pdf.cost_y2_adj.quantile(quantile)
        ).astype(int)
    train_pdf[LATENT_SCORE_COLUMN] = brute_force.out_of_fold_scores(
        train_pdf, STUDY_SPEC, LATENT_LABEL
    )
    scoring_pdf[LATENT_SCORE_COLUMN] = brute_force.logistic_scores(
        scoring_pdf, train_pdf, STUDY_SPEC, LATENT_LABEL
    )
    scoring_pdf["score"] = brute_force.logistic_scores(
        scoring_pdf, train_pdf, STACKED_SPEC, HIGH_COST_LABEL
    )
    expected = scoring_pdf.assign(predicted=(scoring_pdf.score > 0.5).astype(int))[
        list(deployment.SCORED_COLUMNS)
    ]
    assert_same_rows(pd.read_parquet(deployed / "scores.parquet"), expected, rtol=1e-6)


def test_scoring_works_without_training_data_second_year_columns_or_other_panels(
    spark, small_data, deployed, tmp_path, caplog
):
    shutil.copy(f"{small_data}/load_plan.parquet", tmp_path)
    survey_pdf = pd.read_parquet(f"{small_data}/survey_p23.parquet")
    second_year_columns = [
        "totexpy2",
        "povcaty2",
        "inscovy2",
        "age2x",
        "mnhlth5",
        "rthlth5",
    ]
    survey_pdf.drop(columns=second_year_columns).to_parquet(
        tmp_path / "survey_p23.parquet"
    )
    scores_df = deployment.apply_model(spark, str(tmp_path), str(deployed / "model"))
    assert_same_rows(
        scores_df, pd.read_parquet(deployed / "scores.parquet").query("panel == 23")
    )
    assert "survey_p18 is absent" in caplog.text
    assert "survey_p23 has no column for cost_y2" in caplog.text


def test_rejects_missing_or_truncated_model_until_valid_version_is_saved(
    spark, small_data, deployed, tmp_path
):
    model_json = (deployed / "model/1.json").read_text()
    (tmp_path / "1.json.stopped.draft").write_text(model_json)
    with pytest.raises(UnusableModelError, match="No model"):
        deployment.apply_model(spark, small_data, str(tmp_path))
    (tmp_path / "1.json").write_text(model_json[: len(model_json) // 2])
    with pytest.raises(UnusableModelError, match="not a complete model"):
        deployment.apply_model(spark, small_data, str(tmp_path))

    model = deployment.TwoStageModel.load(spark, str(deployed / "model"))
    assert model.save(spark, str(tmp_path)).endswith("/2.json")
    assert deployment.TwoStageModel.load(spark, str(tmp_path)) == model


def test_does_not_publish_model_from_single_class_data(spark, tmp_path):
    data_dir = save_tables(
        tmp_path, person_panel=make_persons_df(spark, *[{"cost_y2": 5}] * 20)
    )
    with pytest.raises(SingleClassError):
        deployment.publish_model(spark, data_dir, f"{tmp_path}/model")
    assert not (tmp_path / "model").exists()
