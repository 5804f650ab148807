"""Tests that feature contributions equal coefficients times centred terms and sum to the predicted log-odds."""

import numpy as np
import pandas as pd
import pytest

from cohortcast import presets
from cohortcast.errors import SingleClassError
from cohortcast.operators.encoding import InputSpec, Term
from cohortcast.operators.explanation import Explainer, rank_feature_importance
from cohortcast.operators.scoring import LogisticModel
from cohortcast.operators.stacking import LATENT_SCORE_COLUMN
from cohortcast.plans.inputs import load_cohort_features
from cohortcast.plans.model_inputs import IS_EARLIER_PANEL
from cohortcast.plans.models import explain_risk_scores, materialize_model_inputs
from cohortcast.presets import HIGH_COST_LABEL, LATENT_LABEL
from cohortcast.runtime import create_local_df
from tests import brute_force
from tests.samples import (
    STACKED_SPEC,
    STUDY_SPEC,
    make_persons_df,
    random_persons,
    save_tables,
)
from tests.support import get_physical_plan, read_csv_report, rows_of, to_pandas

# log-odds = 0.5 + 2 * (x - 10) / 4 + (kind == 1) - 3 * (kind == 2) + a - b
MODEL = LogisticModel(
    (
        Term("x", None, 12.0, 10.0, 4.0),
        Term("kind", 1.0, 2.0),
        Term("kind", 2.0, 2.0),
        Term("a"),
        Term("b"),
    ),
    (2.0, 1.0, -3.0, 1.0, -1.0),
    0.5,
)
FEATURES = {"x": ["x"], "kind": ["kind"], "pair": ["a", "b"], "unused": ["absent"]}
SCHEMA = "id int, x double, kind double, a int, b int"


@pytest.fixture(scope="module")
def explainer(spark) -> Explainer:
    """Explainer whose imputed baseline has mean(x) = 8, mean(a - b) = 0.5 and an even split of `kind`."""
    return Explainer.against(
        MODEL,
        create_local_df(spark, [(1, 4.0, 1.0, 1, 0), (2, None, None, 0, 0)], SCHEMA),
    )


def test_contributions_match_hand_computed_values(spark, explainer):
    df = create_local_df(spark, [(7, 10.0, 9.0, 0, 1), (8, None, None, 1, 0)], SCHEMA)
    contributions_df = explainer.explain(df, ["id"], FEATURES)
    assert explainer.base_log_odds == -1.0
    assert rows_of(
        contributions_df.select("id", "reason_rank", "feature", "contribution")
    ) == [
        (7, 1, "kind", 1.0),
        (7, 2, "x", 1.0),
        (7, 3, "unused", 0.0),
        (7, 4, "pair", -1.5),
        (8, 1, "x", 2.0),
        (8, 2, "pair", 0.5),
        (8, 3, "unused", 0.0),
        (8, 4, "kind", -2.0),
    ]
    assert "Exchange" not in get_physical_plan(contributions_df)
    assert rows_of(rank_feature_importance(contributions_df)) == [
        (1, "kind", 1.5, -0.5, 1),
        (2, "x", 1.5, 1.5, 1),
        (3, "pair", 1.0, -0.5, 0),
        (4, "unused", 0.0, 0.0, 0),
    ]
    assert rank_feature_importance(contributions_df.where("id = 0")).isEmpty()


@pytest.mark.parametrize("pair", [["a"], ["a", "b", "x"]])
def test_explain_rejects_missing_or_duplicate_inputs(spark, explainer, pair):
    with pytest.raises(ValueError, match="each of these inputs once"):
        explainer.explain(
            create_local_df(spark, [], SCHEMA), ["id"], FEATURES | {"pair": pair}
        )


def test_explainer_rejects_empty_baseline(spark):
    with pytest.raises(ValueError, match="no rows"):
        Explainer.against(MODEL, create_local_df(spark, [], SCHEMA))


def compute_expected_contributions(
    test_pdf: pd.DataFrame, train_pdf: pd.DataFrame
) -> tuple[pd.DataFrame, float]:
    train_pdf[LATENT_SCORE_COLUMN] = brute_force.out_of_fold_scores(
        train_pdf, STUDY_SPEC, LATENT_LABEL
    )
    test_pdf[LATENT_SCORE_COLUMN] = brute_force.logistic_scores(
        test_pdf, train_pdf, STUDY_SPEC, LATENT_LABEL
    )
    weights = brute_force.fit_logistic_weights(train_pdf, STACKED_SPEC, HIGH_COST_LABEL)
    means = brute_force.build_design_matrix(train_pdf, train_pdf, STACKED_SPEC).mean(
        axis=0
    )
    by_term = iter(
        (
            (brute_force.build_design_matrix(test_pdf, train_pdf, STACKED_SPEC) - means)
            * weights
        ).T
    )

    specs = {name: InputSpec(numeric=(name,)) for name in presets.NUMERIC_INPUTS}
    specs |= {
        name: InputSpec(categorical=(name,)) for name in presets.CATEGORICAL_INPUTS
    }
    n_terms = {
        name: brute_force.build_design_matrix(test_pdf, train_pdf, spec).shape[1] - 1
        for name, spec in specs.items()
    }
    n_terms |= {"care_cluster": 4, LATENT_SCORE_COLUMN: 1}
    by_feature = {
        name: sum(next(by_term) for _ in range(n)) for name, n in n_terms.items()
    }
    return pd.DataFrame(by_feature, index=test_pdf.row_id), means @ weights


def test_explanations_match_reference_fit_with_null_and_unseen_categories(
    spark, tmp_path
):
    """Marital status is always null in the training panels, and insurance category 9 appears only in the test panels."""
    persons = [
        row
        | (
            {"marry_y1": None}
            if row["start_year"] < 2018
            else {"inscov_y1": 9.0} if i % 4 == 0 else {}
        )
        for i, row in enumerate(random_persons(500))
    ]
    input_dir = save_tables(tmp_path, person_panel=make_persons_df(spark, *persons))
    output_dir = tmp_path / "out"
    spark.range(3).write.parquet(f"{output_dir}/risk_reasons.parquet")
    actual = to_pandas(explain_risk_scores(spark, input_dir, str(output_dir)))

    features_df = load_cohort_features(spark, input_dir)
    inputs = to_pandas(
        materialize_model_inputs(
            features_df, features_df.where(IS_EARLIER_PANEL), ["start_year"]
        )
    ).sort_values("row_id")
    expected, base_log_odds = compute_expected_contributions(
        inputs[inputs.start_year >= 2018].copy(),
        inputs[inputs.start_year < 2018].copy(),
    )
    pivoted = actual.pivot(index="row_id", columns="feature", values="contribution")
    assert (list(pivoted.index), pivoted.shape[1]) == (list(expected.index), 18)
    np.testing.assert_allclose(pivoted[expected.columns], expected, atol=1e-6)
    np.testing.assert_allclose(actual.base_log_odds, base_log_odds, atol=1e-6)
    assert not pivoted.marry_y1.any()

    log_odds = actual.base_log_odds + actual.groupby("row_id").contribution.transform(
        "sum"
    )
    np.testing.assert_allclose(1 / (1 + np.exp(-log_odds)), actual.score, atol=1e-12)
    ranked = actual.sort_values(
        ["row_id", "contribution", "feature"], ascending=[True, False, True]
    )
    assert list(ranked.reason_rank) == list(range(1, 19)) * len(pivoted)

    assert spark.read.parquet(f"{output_dir}/risk_reasons.parquet").count() == len(
        actual
    )
    report = read_csv_report(output_dir / "strongest_predictors.csv")
    expected_importance = expected.abs().mean()
    assert list(report.feature) == list(
        expected_importance.sort_values(ascending=False).index
    )
    np.testing.assert_allclose(
        report.mean_abs_contribution, expected_importance[report.feature], atol=1e-6
    )


def test_single_class_training_data_fails_before_writing_output(spark, tmp_path):
    input_dir = save_tables(
        tmp_path,
        person_panel=make_persons_df(
            spark, *[{}] * 10, {"start_year": 2019, "cost_y2": 9}
        ),
    )
    with pytest.raises(SingleClassError):
        explain_risk_scores(spark, input_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
