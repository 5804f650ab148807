"""End-to-end study pipeline: ingestion, preparation and modelling stages that exchange data through files."""

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import filesystem, presets
from cohortcast.errors import require_columns
from cohortcast.functions.columns import as_category
from cohortcast.functions.sql import named_exprs
from cohortcast.operators import harmonize, metrics
from cohortcast.operators.boosting import (
    DEFAULT_BOOSTING_SETTINGS,
    BoostingSettings,
    fit_boosted_trees,
)
from cohortcast.operators.cohort import clean_cohort, cohort_attrition
from cohortcast.operators.features import build_features
from cohortcast.operators.kmeans import fit_segments
from cohortcast.operators.logistic import fit_logistic
from cohortcast.operators.sampling import add_row_numbers
from cohortcast.operators.stacking import LATENT_SCORE_COLUMN, TwoStageFit
from cohortcast.plans.contrasts import save_jumper_contrast
from cohortcast.plans.costs import DERIVED_COLUMNS, build_feature_table
from cohortcast.plans.evaluation import BY_MODEL, save_model_comparison
from cohortcast.plans.ingest import convert_raw_datasets
from cohortcast.plans.model_inputs import build_input_spec
from cohortcast.plans.models import (
    fit_both_stages,
    materialize_model_inputs,
    save_two_stage_model,
    with_holdout,
)
from cohortcast.plans.panel import open_sources
from cohortcast.plans.segments import save_segment_reports
from cohortcast.presets import HIGH_COST_LABEL, LATENT_LABEL, ROW_ID
from cohortcast.runtime import (
    checkpoint,
    collect_bounded,
    run_concurrently,
    new_scratch_path,
)
from cohortcast.sources.sinks import write_parquet, write_report_csv
from cohortcast.sources.tables import (
    PlannedSource,
    read_aliases,
    read_load_plan,
    read_price_factors,
    read_table,
    table_path,
)

log = logging.getLogger(__name__)

STAGES = ("converted", "prepared", "modelled")
# Maps each model's column in the saved test scores to its display name in reports.
MODEL_NAMES = {
    "baseline_score": "Baseline LR",
    "two_stage_score": "Latent-Adjusted LR",
    "boosted_score": "Boosted Trees",
}
METRIC_COLUMNS = ("auc_roc", "pr_auc", "recall", "precision")


def prepare_panel_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Harmonize survey tables with schema drift, then save ``features`` with fitted care clusters, plus reports."""
    plan = read_load_plan(spark, data_dir, "table")
    out_dir = out_dir or new_scratch_path(spark, "prepared")
    features = _prepare_features(
        spark, plan, open_sources(spark, data_dir, plan), data_dir, out_dir
    )
    cohort_cols = (
        "dupersid",
        "panel",
        "start_year",
        "age_y1",
        *presets.SEGMENT_FEATURES,
    )
    return features.select(*cohort_cols, *DERIVED_COLUMNS, "care_cluster")


def prepare_converted(
    spark: SparkSession, converted_dir: str, settings_dir: str, out_dir: str
) -> DataFrame:
    """Prepare features and reports for the load plan's raw datasets, using the latest conversion in ``converted_dir``."""
    plan = read_load_plan(spark, settings_dir, "raw")
    report = read_table(spark, converted_dir, "conversion_report").filter(
        "status = 'converted'"
    )
    converted = {
        row.dataset
        for row in collect_bounded(report.select("dataset").distinct(), "datasets")
    }
    if missing := [source.name for source in plan if source.name not in converted]:
        log.warning("No archive was converted for %s", ", ".join(missing))
    sources = open_sources(
        spark,
        f"{converted_dir}/tables",
        [source for source in plan if source.name in converted],
    )
    return _prepare_features(spark, plan, sources, settings_dir, out_dir)


def _prepare_features(
    spark: SparkSession,
    plan: Sequence[PlannedSource],
    sources: dict[PlannedSource, DataFrame],
    settings_dir: str,
    out_dir: str,
) -> DataFrame:
    aliases = read_aliases(spark, settings_dir)
    price_factors = read_price_factors(spark, settings_dir)
    unioned_df = harmonize.union_panels(spark, sources, aliases)
    # Materialize the narrow table so that later passes do not rescan every wide source.
    panel = write_parquet(unioned_df, table_path(out_dir, "stacked_panel"))
    cohort = clean_cohort(panel)
    schemas = {
        source: sources[source].columns if source in sources else [] for source in plan
    }
    coverage = harmonize.schema_coverage(spark, schemas, aliases)
    features, segments, *_ = run_concurrently(
        spark,
        lambda: build_features(cohort, price_factors),
        lambda: fit_segments(cohort, presets.SEGMENT_FEATURES),
        lambda: _save_attrition(panel, out_dir),
        lambda: write_report_csv(
            coverage,
            f"{out_dir}/schema_coverage.csv",
            ["source_name", "canonical_name"],
        ),
    )
    clustered_df = (
        segments.assign(features)
        .drop("sq_distance")
        .withColumn("care_cluster", as_category("care_cluster"))
    )
    saved_df = write_parquet(clustered_df, table_path(out_dir, "features"))
    run_concurrently(
        spark,
        lambda: save_jumper_contrast(saved_df, out_dir),
        lambda: save_segment_reports(saved_df, out_dir),
    )
    return saved_df


def _save_attrition(panel: DataFrame, out_dir: str) -> None:
    attrition = checkpoint(cohort_attrition(panel, ["panel"]))
    write_report_csv(attrition, f"{out_dir}/cohort_attrition.csv", ["panel"])
    for row in sorted(attrition.collect()):
        log.log(
            logging.INFO if row.n_kept else logging.WARNING,
            "Panel %(panel)d: dropped %(n_not_adult)d non-adults and %(n_cancer)d with cancer, kept %(n_kept)d",
            row.asDict(),
        )


def model_saved_features(
    spark: SparkSession,
    features_path: str,
    out_dir: str,
    boosting: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Label a saved feature table, fit the three classifiers and compare them on the same holdout set.

    Saves the test scores, ROC and PR curves, model comparison, latent score calibration and two-stage model.
    """
    features = spark.read.parquet(features_path)
    require_columns(features, ["cost_y2_adj"], "label the outcomes")
    if ROW_ID not in features.columns:
        features = write_parquet(
            add_row_numbers(features, ROW_ID), table_path(out_dir, "numbered_features")
        )
    labeled_df = with_holdout(materialize_model_inputs(features))
    train_df = labeled_df.filter("NOT is_test")
    spec = build_input_spec(labeled_df)
    boosted_model, baseline_model, two_stage_fit, n_train = run_concurrently(
        spark,
        lambda: fit_boosted_trees(train_df, spec, HIGH_COST_LABEL, boosting),
        lambda: fit_logistic(train_df, spec, HIGH_COST_LABEL),
        lambda: _fit_and_save_both_stages(labeled_df, out_dir),
        train_df.count,
    )
    test_scores = boosted_model.score_rows(two_stage_fit.rows.filter("is_test")).select(
        ROW_ID,
        HIGH_COST_LABEL,
        *named_exprs(
            baseline_score=baseline_model.probability_sql(),
            two_stage_score=two_stage_fit.model.probability_sql(),
            boosted_score="score",
        ),
    )
    comparison = _save_evaluation(
        write_parquet(test_scores, table_path(out_dir, "test_scores")), out_dir
    )
    counts = named_exprs(
        n_train=f"{n_train}L", n_test="n_rows", n_test_positive="n_positive"
    )
    return write_parquet(
        comparison.select(*BY_MODEL, *counts, *METRIC_COLUMNS),
        table_path(out_dir, "study_summary"),
    )


def _fit_and_save_both_stages(labeled_df: DataFrame, out_dir: str) -> TwoStageFit:
    fit = fit_both_stages(labeled_df)
    calibration = metrics.calibration_table(fit.rows, LATENT_LABEL, LATENT_SCORE_COLUMN)
    write_report_csv(calibration, f"{out_dir}/latent_score_calibration.csv", ["bin"])
    save_two_stage_model(labeled_df.sparkSession, fit.model, out_dir)
    return fit


def _save_evaluation(test_scores: DataFrame, out_dir: str) -> DataFrame:
    renamed_df = test_scores.withColumnsRenamed(MODEL_NAMES)
    unpivoted_df = renamed_df.unpivot(
        HIGH_COST_LABEL, list(MODEL_NAMES.values()), "model_name", "score"
    )
    sweep = checkpoint(
        metrics.threshold_sweep(unpivoted_df, HIGH_COST_LABEL, "score", BY_MODEL)
    )
    return run_concurrently(
        test_scores.sparkSession,
        lambda: save_model_comparison(sweep, out_dir),
        lambda: write_parquet(
            metrics.pr_curve(sweep, BY_MODEL), table_path(out_dir, "pr_curves")
        ),
        lambda: write_parquet(
            metrics.roc_curve(sweep, BY_MODEL), table_path(out_dir, "roc_curves")
        ),
    )[0]


def risk_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Build the feature table from the stacked panel and compare three classifiers of high year-2 cost."""
    out_dir = out_dir or new_scratch_path(spark, "risk-study")
    build_feature_table(spark, data_dir, out_dir)
    return model_saved_features(
        spark, table_path(out_dir, "features"), out_dir, boosting
    )


def run_study(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    until: str = STAGES[-1],
    boosting: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> list[str]:
    """Run ``STAGES`` up to and including ``until``, skipping completed ones, and return the stages executed.

    Each stage writes to its own subdirectory and writes a completion marker as its last step. The marker
    records the upstream run IDs, so rerunning a stage invalidates all downstream stages.
    """
    converted_dir, prepared_dir, modelled_dir = (
        f"{out_dir}/{stage}" for stage in STAGES
    )
    stage_runners: list[Callable] = [
        partial(convert_raw_datasets, spark, landing_dir, converted_dir),
        partial(prepare_converted, spark, converted_dir, landing_dir, prepared_dir),
        partial(
            model_saved_features,
            spark,
            table_path(prepared_dir, "features"),
            modelled_dir,
            boosting,
        ),
    ]
    executed_stages, lineage = [], ""
    for stage, run_stage in zip(
        STAGES[: STAGES.index(until) + 1], stage_runners, strict=False
    ):
        marker_path = f"{out_dir}/{stage}/_FINISHED"
        marker = (
            filesystem.read_text(spark, marker_path)
            if filesystem.exists(spark, marker_path)
            else ""
        )
        if marker.startswith(lineage) and marker.endswith(f" {stage}\n"):
            log.info("Stage %s is finished and is skipped", stage)
        else:
            run_stage()
            marker = f"{lineage}{uuid.uuid4().hex} {stage}\n"
            filesystem.write_text(spark, marker_path, marker)
            executed_stages.append(stage)
        lineage = marker
    return executed_stages


def raw_files_to_model_comparison(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    boosting: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Run the pipeline on the landing directory and return the model comparison with per-stage row counts.

    Data preparation and modelling are separate runs; the second resumes from the output of the first.
    """
    out_dir = out_dir or new_scratch_path(spark, "study")
    run_study(spark, landing_dir, out_dir, until="prepared")
    run_study(spark, landing_dir, out_dir, boosting=boosting)
    converted_dir, prepared_dir, modelled_dir = (
        f"{out_dir}/{stage}" for stage in STAGES
    )
    counts = {
        "n_records": read_table(spark, converted_dir, "conversion_report")
        .agg(F.sum("n_rows"))
        .scalar(),
        "n_stacked": read_table(spark, prepared_dir, "stacked_panel")
        .agg(F.count("*"))
        .scalar(),
        "n_cohort": read_table(spark, prepared_dir, "features")
        .agg(F.count("*"))
        .scalar(),
    }
    summary = read_table(spark, modelled_dir, "study_summary").withColumns(counts)
    return summary.select(
        *BY_MODEL, *counts, "n_test", "n_test_positive", *METRIC_COLUMNS
    )
