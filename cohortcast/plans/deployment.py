"""Two-stage model deployment: train and publish the model, then score new data with the saved artifact."""

import json
import logging
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import filesystem
from cohortcast.errors import UnusableModelError
from cohortcast.operators.cohort import clean_cohort
from cohortcast.operators.encoding import Term
from cohortcast.operators.features import add_indicator_columns, add_row_features
from cohortcast.operators.kmeans import Segments
from cohortcast.operators.points import Scaler
from cohortcast.operators.scoring import LogisticModel
from cohortcast.operators.stacking import LATENT_SCORE_COLUMN
from cohortcast.plans.inputs import load_cohort_features, build_preset_segments
from cohortcast.plans.models import fit_forecast_models, materialize_model_inputs
from cohortcast.plans.panel import load_and_stack_panels
from cohortcast.runtime import new_scratch_path
from cohortcast.sources.sinks import write_parquet
from cohortcast.sources.tables import read_price_factors, table_path

log = logging.getLogger(__name__)

SCORED_COLUMNS = (
    "dupersid",
    "panel",
    "cost_y1_adj",
    "care_cluster",
    LATENT_SCORE_COLUMN,
    "score",
    "predicted",
)


@dataclass(frozen=True)
class TwoStageModel:
    """Self-contained scoring model: the care segments with their scaler, and both stages with their encodings."""

    segments: Segments
    first: LogisticModel
    second: LogisticModel

    def score_rows(self, features_df: DataFrame) -> DataFrame:
        """Add ``care_cluster``, the latent score, ``score`` and ``predicted``. Rows are scored independently."""
        cluster_ids = range(len(self.segments.centers))
        encoded_df = add_indicator_columns(
            self.segments.assign(features_df), "care_cluster", "cluster", cluster_ids
        )
        return self.second.score_rows(
            encoded_df.withColumn(
                LATENT_SCORE_COLUMN, F.expr(self.first.probability_sql())
            )
        )

    def save(self, spark: SparkSession, model_dir: str) -> str:
        """Atomically write the model as the next version in ``model_dir`` and return its path."""
        path = f"{model_dir}/{_latest_version(spark, model_dir) + 1}.json"
        filesystem.publish_text(spark, path, json.dumps(asdict(self), indent=1))
        return path

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the latest model version from ``model_dir``."""
        if not (version := _latest_version(spark, model_dir)):
            raise UnusableModelError(f"No model has been published in {model_dir}")
        path = f"{model_dir}/{version}.json"
        try:
            payload = json.loads(filesystem.read_text(spark, path))
            segments = Segments(
                Scaler(**payload["segments"]["scaler"]), payload["segments"]["centers"]
            )
            return cls(
                segments,
                _deserialize_stage(**payload["first"]),
                _deserialize_stage(**payload["second"]),
            )
        except (ValueError, KeyError, TypeError) as error:
            raise UnusableModelError(f"{path} is not a complete model") from error


def _latest_version(spark: SparkSession, model_dir: str) -> int:
    stems = (
        name.removesuffix(".json") for name in filesystem.list_names(spark, model_dir)
    )
    return max((int(stem) for stem in stems if stem.isdecimal()), default=0)


def _deserialize_stage(
    terms: list[list], coefficients: list[float], intercept: float
) -> LogisticModel:
    return LogisticModel(tuple(map(Term._make, terms)), tuple(coefficients), intercept)


def publish_model(spark: SparkSession, data_dir: str, model_dir: str) -> str:
    """Fit both stages on the full cohort, publish the model to ``model_dir`` and return the new file's path."""
    features_df = load_cohort_features(spark, data_dir)
    first_stage, second_stage = fit_forecast_models(
        materialize_model_inputs(features_df)
    )
    path = TwoStageModel(
        build_preset_segments(features_df), first_stage, second_stage.model
    ).save(spark, model_dir)
    log.info("Published %s", path)
    return path


def apply_model(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the cohort in the input survey tables with the latest published model and write the ``scores`` table.

    This job runs inference only, so the input tables do not need year-2 columns.
    """
    model = TwoStageModel.load(spark, model_dir)
    features_df = add_row_features(
        clean_cohort(load_and_stack_panels(spark, data_dir)),
        read_price_factors(spark, data_dir),
    )
    scores_path = table_path(
        out_dir or new_scratch_path(spark, "applied-model"), "scores"
    )
    return write_parquet(
        model.score_rows(features_df).select(*SCORED_COLUMNS), scores_path
    )


def publish_and_apply_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on the stacked panel, publish to ``model/``, then score the survey tables using only the saved model."""
    out_dir = out_dir or new_scratch_path(spark, "deployment")
    publish_model(spark, data_dir, f"{out_dir}/model")
    return apply_model(spark, data_dir, f"{out_dir}/model", out_dir)
