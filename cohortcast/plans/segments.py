"""Care segmentation jobs: cluster on emergency, inpatient, office and prescription utilization counts."""

from pyspark.sql import DataFrame, SparkSession

from cohortcast.operators import profile
from cohortcast.operators.kmeans import KMeans, fit_segments
from cohortcast.operators.points import distinct_points, fit_scaler
from cohortcast.operators.segment_sweep import sweep_cluster_counts
from cohortcast.operators.silhouette import SAMPLE_POINTS, silhouette
from cohortcast.plans.inputs import (
    load_cohort_features,
    load_cohort,
    build_preset_segments,
)
from cohortcast.presets import CARE_PROFILES, SEGMENT_FEATURES, SEGMENT_PROFILE_MEASURES
from cohortcast.runtime import checkpoint, run_concurrently, new_scratch_path
from cohortcast.sources.sinks import write_parquet, write_report_csv
from cohortcast.sources.tables import table_path

ASSIGNMENT_COLUMNS = ("row_id", "care_cluster", "sq_distance")


def standardize_use_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the four utilization counts to mean 0 and population standard deviation 1."""
    cohort = load_cohort(spark, data_dir)
    z_columns = ["z_er", "z_ip", "z_ob", "z_rx"]
    return (
        fit_scaler(cohort, SEGMENT_FEATURES)
        .standardize(cohort, z_columns)
        .select("row_id", *z_columns)
    )


def assign_care_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cohort row to the nearest preset care profile."""
    cohort = load_cohort(spark, data_dir)
    return build_preset_segments(cohort).assign(cohort).select(*ASSIGNMENT_COLUMNS)


def fit_care_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four utilization clusters to the cohort and return each row's cluster assignment."""
    cohort = load_cohort(spark, data_dir)
    return (
        fit_segments(cohort, SEGMENT_FEATURES)
        .assign(cohort)
        .select(*ASSIGNMENT_COLUMNS)
    )


def refine_segment_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the preset care profiles to this cohort, preserving cluster IDs so segments stay comparable."""
    kmeans = KMeans(load_cohort(spark, data_dir), SEGMENT_FEATURES)
    return kmeans.center_table(kmeans.refine(CARE_PROFILES))


def segment_count_sweep(
    spark: SparkSession, data_dir: str, sample_points: int | None = None
) -> DataFrame:
    """Compare inertia and silhouette scores for two to six clusters, to help choose the cluster count.

    Silhouette scores are exact by default. If ``sample_points`` is set, they are estimated from about that
    many points per cluster.
    """
    return sweep_cluster_counts(
        load_cohort(spark, data_dir), SEGMENT_FEATURES, sample_points=sample_points
    )


def segment_silhouette(
    spark: SparkSession, data_dir: str, sample_points: int | None = None
) -> DataFrame:
    """Compute silhouette scores for the preset care segments. Scores are exact unless ``sample_points`` is set."""
    cohort = load_cohort(spark, data_dir)
    segments, points = run_concurrently(
        spark,
        lambda: build_preset_segments(cohort),
        lambda: distinct_points(cohort, SEGMENT_FEATURES),
    )
    return silhouette(
        segments.assign(points),
        segments.scaler,
        "care_cluster",
        sample_points=sample_points,
    )


def approx_segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate silhouette scores deterministically, for cohorts with too many distinct points to compare pairwise."""
    return segment_silhouette(spark, data_dir, SAMPLE_POINTS)


def segment_profile_by_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean utilization, age and year-2 cost of each preset care segment, by panel."""
    features = load_cohort_features(spark, data_dir)
    group_cols = ["panel", "care_cluster"]
    profiles = profile.group_means(
        build_preset_segments(features).assign(features),
        group_cols,
        SEGMENT_PROFILE_MEASURES,
    )
    return profile.with_share(profiles, ["panel"]).select(
        *group_cols, "n_rows", "share", *SEGMENT_PROFILE_MEASURES
    )


def segment_cost_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of year-2 cost for each preset care segment."""
    features = load_cohort_features(spark, data_dir)
    return profile.box_plot_stats(
        build_preset_segments(features).assign(features), "care_cluster", "cost_y2_adj"
    )


def save_segment_reports(clustered_df: DataFrame, out_dir: str) -> DataFrame:
    """Write ``care_cluster_profiles.csv`` and ``care_cluster_cost_boxes.csv``, and return the profiles."""
    group_cols = ["care_cluster"]

    def save_profiles() -> DataFrame:
        profiles = checkpoint(
            profile.group_means(clustered_df, group_cols, SEGMENT_PROFILE_MEASURES)
        )
        write_report_csv(profiles, f"{out_dir}/care_cluster_profiles.csv", group_cols)
        return profiles

    def save_box_plot_stats() -> None:
        write_report_csv(
            profile.box_plot_stats(clustered_df, *group_cols, "cost_y2_adj"),
            f"{out_dir}/care_cluster_cost_boxes.csv",
            group_cols,
        )

    return run_concurrently(
        clustered_df.sparkSession, save_profiles, save_box_plot_stats
    )[0]


def care_segment_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and profile four utilization clusters, saving the assignments to the ``care_clusters`` table."""
    out_dir = out_dir or new_scratch_path(spark, "segments")
    features = load_cohort_features(spark, data_dir)
    clustered_df = fit_segments(features, SEGMENT_FEATURES).assign(features)
    assignments = clustered_df.select(*ASSIGNMENT_COLUMNS, *SEGMENT_PROFILE_MEASURES)
    saved_df = write_parquet(assignments, table_path(out_dir, "care_clusters"))
    return save_segment_reports(saved_df, out_dir)
