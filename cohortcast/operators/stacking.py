"""Two-stage stacking: the score for a broader latent event is a feature of the model for the rarer outcome."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators import logistic, sampling
from cohortcast.operators.encoding import InputSpec
from cohortcast.operators.scoring import LogisticModel, score_by_part
from cohortcast.runtime import run_concurrently

LATENT_SCORE_COLUMN = "prob_latent_risk"


class TwoStageFit(NamedTuple):
    """The input rows with ``fold`` and the latent score added, and the fitted stage 2 model."""

    rows: DataFrame
    model: LogisticModel


def add_out_of_fold_scores(
    df: DataFrame,
    spec: InputSpec,
    label_col: str,
    key_col: str,
    n_folds: int = sampling.FOLD_COUNT,
) -> DataFrame:
    """Run stage 1: add ``fold`` and the latent score, using an encoding and a model fitted on the other folds.

    This prevents a row's own label from leaking into its score. ``df`` is scanned several times, but each
    scan is shared by all folds.
    """
    folds_df = sampling.assign_stratified_folds(df, label_col, key_col, n_folds)
    train_folds = sampling.training_folds(n_folds)
    models = logistic.fit_logistic_models(
        folds_df, spec, label_col, "fold", list(train_folds.values())
    )
    return score_by_part(
        folds_df,
        dict(zip(train_folds, models, strict=True)),
        "fold",
        LATENT_SCORE_COLUMN,
    )


def fit_two_stage(
    df: DataFrame,
    spec: InputSpec,
    latent_label_col: str,
    label_col: str,
    key_col: str,
    holdout_col: str | None = None,
) -> TwoStageFit:
    """Score all rows out of fold, then fit ``label_col`` on the features with that score appended unscaled.

    Stage 2 excludes rows flagged by the boolean ``holdout_col``, but stage 1 still trains on their latent
    labels. For a leakage-free forecast, pass only earlier rows here and score the later ones separately.
    """
    is_training = ~F.col(holdout_col) if holdout_col else F.lit(True)
    stacked_spec = replace(spec, passthrough=(*spec.passthrough, LATENT_SCORE_COLUMN))
    # An unscaled feature needs no statistics, so the stage 2 encoding can be fitted concurrently with stage 1.
    scored_df, training_sets = run_concurrently(
        df.sparkSession,
        lambda: add_out_of_fold_scores(df, spec, latent_label_col, key_col),
        lambda: logistic.build_training_sets(
            df.filter(is_training), stacked_spec, label_col
        ),
    )
    blocks = logistic.pack_rows(
        scored_df.filter(is_training), stacked_spec.columns, label_col
    )
    return TwoStageFit(scored_df, *logistic.fit_coefficients(blocks, training_sets))
