import numpy as np
import pandas as pd
import pytest

from cohortcast.operators.kmeans import KMeans, Segments, fit_segments
from cohortcast.operators.points import (
    Scaler,
    distinct_points,
    fit_scaler,
    importance_sample,
)
from cohortcast.operators.silhouette import silhouette
from cohortcast.plans import segments
from cohortcast.plans.inputs import load_cohort_features
from cohortcast.presets import CARE_PROFILES, SEGMENT_FEATURES, SEGMENT_PROFILE_MEASURES
from cohortcast.runtime import create_local_df
from tests import brute_force
from tests.support import assert_same_rows, read_csv_report, rows_of, to_pandas

FEATURE_COLUMNS = list(SEGMENT_FEATURES)
IDENTITY_SCALER = Scaler(("x", "y"), means=(0.0, 0.0), inverse_sds=(1.0, 1.0))


@pytest.fixture(scope="module")
def cohort(spark, small_data) -> pd.DataFrame:
    return (
        to_pandas(load_cohort_features(spark, small_data))
        .set_index("row_id")
        .sort_index()
    )


def standardize_centers(centers, cohort) -> np.ndarray:
    return (np.array(centers) - cohort[FEATURE_COLUMNS].mean().to_numpy()) / cohort[
        FEATURE_COLUMNS
    ].std(ddof=0).to_numpy()


def make_points_df(spark, rows):
    return create_local_df(spark, rows, "x double, y double")


def test_assign_breaks_ties_by_lowest_cluster_id_and_ignores_constant_column(spark):
    df = make_points_df(spark, [(0, 0.1), (1, 0.1), (2, 0.1)])
    assigned_df = Segments(fit_scaler(df, "xy"), [(2, 50), (0, 0.1)]).assign(df)
    assert rows_of(assigned_df.select("x", "care_cluster", "sq_distance")) == [
        (0, 1, 0),
        (1, 0, pytest.approx(1.5)),
        (2, 0, 0),
    ]


def test_scaler_detects_constant_column_after_merging_partial_moments(spark):
    df = spark.range(0, 343, numPartitions=7).selectExpr("double(sign(id + 1)) AS x")
    assert fit_scaler(df, "x").inverse_sds == (0.0,)


def test_kmeans_recovers_ground_truth_clusters_including_rare_cluster(spark):
    true_cluster_expr = "CASE WHEN id < 5 THEN 3 WHEN id < 3000 THEN 2 WHEN id < 12000 THEN 1 ELSE 0 END AS planted"
    df = spark.range(40_000).selectExpr(true_cluster_expr)
    df = df.selectExpr(
        "planted",
        "array(0, 30, 0, 3000)[planted] + randn(1) AS x",
        "array(0, 0, 90, 900)[planted] + randn(2) AS y",
    )
    assigned_df = fit_segments(df, ["x", "y"]).assign(df)
    assert rows_of(assigned_df.select("planted", "care_cluster").distinct()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("max_iterations", [4, 300], ids=["cut short", "to the end"])
def test_kmeans_statistics_match_final_assignment_on_large_unclustered_data(
    spark, caplog, max_iterations
):
    df = spark.range(0, 110_000, numPartitions=4).selectExpr(
        "rand(1) AS x", "pow(rand(2), 2) AS y"
    )
    kmeans = KMeans(df, ["x", "y"])
    (result,) = kmeans.fit([4], max_iterations=max_iterations)
    assert ("still moved" in caplog.text) == (max_iterations == 4)

    assigned = to_pandas(kmeans.segments(result).assign(df))
    points = brute_force.standardize(assigned[["x", "y"]])
    labels = assigned.care_cluster.to_numpy()
    means = np.array([points[labels == n].mean(axis=0) for n in range(4)])
    np.testing.assert_allclose(
        assigned.sq_distance, np.square(points - means[labels]).sum(axis=1), atol=1e-9
    )
    assert list(result.sizes) == list(np.bincount(labels))
    assert result.inertias.sum() == pytest.approx(assigned.sq_distance.sum())
    assert (
        max_iterations == 4
        or result.inertias.sum() <= 1.1 * brute_force.best_inertia(points, 4)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, 1)], [(1, 1), (1, 1), (5, 1)]], ids=["none", "one", "two"]
)
def test_fewer_points_than_clusters(spark, rows):
    assigned = (
        fit_segments(make_points_df(spark, rows), ["x", "y"])
        .assign(make_points_df(spark, rows))
        .collect()
    )
    assert len({row.care_cluster for row in assigned}) == len(set(rows))
    assert all(row.sq_distance < 1e-20 for row in assigned)


def test_refine_preserves_empty_cluster_center_and_respects_max_iterations(spark):
    kmeans = KMeans(make_points_df(spark, [(0, 0), (1, 0), (4, 0), (6, 0)]), ["x", "y"])
    initial_centers = [(0, 0), (1, 0), (99, 7)]
    assert kmeans.refine(initial_centers).centers.tolist() == [
        [0.5, 0],
        [5, 0],
        [99, 7],
    ]
    assert kmeans.refine(initial_centers, max_iterations=1).sizes.tolist() == [1, 3, 0]


def test_refined_profiles_match_reference_lloyd_kmeans(spark, small_data, cohort):
    points = brute_force.standardize(cohort[FEATURE_COLUMNS])
    labels, centers = brute_force.run_lloyd_kmeans(
        points, standardize_centers(CARE_PROFILES, cohort)
    )
    refined = to_pandas(segments.refine_segment_centers(spark, small_data)).sort_values(
        "care_cluster"
    )
    assert list(refined.n_rows) == list(np.bincount(labels))
    np.testing.assert_allclose(
        standardize_centers(refined[FEATURE_COLUMNS], cohort), centers, rtol=1e-9
    )
    np.testing.assert_allclose(
        refined.inertia,
        np.bincount(labels, ((points - centers[labels]) ** 2).sum(axis=1)),
        rtol=1e-9,
    )


def test_fitted_segments_converge_with_inertia_close_to_reference(
    spark, small_data, cohort
):
    points = brute_force.standardize(cohort[FEATURE_COLUMNS])
    fitted = (
        to_pandas(segments.fit_care_segments(spark, small_data))
        .set_index("row_id")
        .loc[cohort.index]
    )
    distances = brute_force.squared_distances(
        points,
        np.array([points[fitted.care_cluster == n].mean(axis=0) for n in range(4)]),
    )
    assert (distances.argmin(axis=1) == fitted.care_cluster).all()
    np.testing.assert_allclose(fitted.sq_distance, distances.min(axis=1), rtol=1e-9)
    assert fitted.sq_distance.sum() <= 1.1 * brute_force.best_inertia(points, 4)


def test_sweep_metrics_match_reference_for_each_k(spark, small_data, cohort):
    points = brute_force.standardize(cohort[FEATURE_COLUMNS])
    sweep = to_pandas(segments.segment_count_sweep(spark, small_data)).sort_values(
        ["k", "care_cluster"]
    )
    assert sweep.groupby("k").size().to_dict() == {k: k for k in range(2, 7)}
    for k, clusters in sweep.groupby("k"):
        distances = brute_force.squared_distances(
            points, standardize_centers(clusters[FEATURE_COLUMNS], cohort)
        )
        assert list(clusters.n_rows) == list(np.bincount(distances.argmin(axis=1)))
        np.testing.assert_allclose(clusters.inertia, distances.min(axis=1).sum())
        assert clusters.inertia.max() <= 1.1 * brute_force.best_inertia(points, k)
        np.testing.assert_allclose(
            clusters.silhouette,
            brute_force.silhouette_scores(points, distances.argmin(axis=1)).mean(),
            atol=1e-9,
        )


def test_segment_report_matches_saved_clusters(spark, small_data, cohort, tmp_path):
    report_df = segments.care_segment_report(spark, small_data, str(tmp_path))
    clusters = (
        pd.read_parquet(tmp_path / "care_clusters.parquet")
        .set_index("row_id")
        .care_cluster
    )
    by_cluster = cohort.join(clusters).groupby("care_cluster")
    profiles = (
        by_cluster[list(SEGMENT_PROFILE_MEASURES)]
        .mean()
        .assign(n_rows=by_cluster.size())
    )
    expected = profiles.reset_index()[report_df.columns]
    assert expected.n_rows.sum() == len(cohort)
    assert_same_rows(report_df, expected)
    assert_same_rows(read_csv_report(tmp_path / "care_cluster_profiles.csv"), expected)
    np.testing.assert_allclose(
        read_csv_report(tmp_path / "care_cluster_cost_boxes.csv")["median"],
        by_cluster.cost_y2_adj.median(),
    )


@pytest.mark.parametrize(
    ("job", "tolerance"),
    [(segments.segment_silhouette, 1e-12), (segments.approx_segment_silhouette, 0.02)],
)
def test_cohort_silhouettes_match_pairwise_reference(
    spark, small_data, cohort, job, tolerance
):
    points = brute_force.standardize(cohort[FEATURE_COLUMNS])
    labels = brute_force.squared_distances(
        points, standardize_centers(CARE_PROFILES, cohort)
    ).argmin(axis=1)
    scores = brute_force.silhouette_scores(points, labels)
    actual = to_pandas(job(spark, small_data)).sort_values("care_cluster")
    assert list(actual.n_rows) == list(np.bincount(labels))
    np.testing.assert_allclose(
        actual.cluster_silhouette,
        np.bincount(labels, scores) / np.bincount(labels),
        atol=tolerance,
    )
    np.testing.assert_allclose(actual.overall_silhouette, scores.mean(), atol=tolerance)


@pytest.mark.parametrize("block_points", [2, 25])
def test_silhouettes_are_independent_of_block_size(spark, block_points):
    coordinates = np.random.default_rng(0).poisson(3, (300, 2)).astype(float)
    labels = np.append(2, coordinates[1:].sum(axis=1) > 6)
    df = create_local_df(
        spark, zip(*coordinates.T, labels, strict=True), "x double, y double, label int"
    )
    points_df = distinct_points(df, df.columns)
    actual = silhouette(
        points_df, IDENTITY_SCALER, "label", block_points=block_points
    ).orderBy("label")
    expected = np.bincount(
        labels, brute_force.silhouette_scores(coordinates, labels)
    ) / np.bincount(labels)
    assert [row.cluster_silhouette for row in actual.collect()] == pytest.approx(
        list(expected), abs=1e-12
    )


def test_silhouette_is_null_for_single_cluster(spark):
    points_df = create_local_df(
        spark,
        [(0, 0, 0, 2), (0, 1, 0, 1)],
        "label int, x double, y double, weight bigint",
    )
    assert rows_of(silhouette(points_df, IDENTITY_SCALER, "label")) == [
        (0, 3, None, None)
    ]


def test_sampled_silhouette_is_close_to_exact_for_large_and_small_clusters(spark):
    points_df = spark.range(30_000).selectExpr(
        "randn(1) AS x", "exp(randn(2)) AS y", "IF(id = 0, 15000, 1 + id % 2) AS weight"
    )
    points_df = points_df.selectExpr("*", "IF(y > 30, 2, int(x > 0.5)) AS label")
    assert (
        importance_sample(points_df, IDENTITY_SCALER, 4096, ["label"]).count() < 15_000
    )
    exact = to_pandas(silhouette(points_df, IDENTITY_SCALER, "label")).sort_values(
        "label"
    )
    estimate = to_pandas(
        silhouette(points_df, IDENTITY_SCALER, "label", sample_points=4096)
    ).sort_values("label")
    assert list(estimate.n_rows) == list(exact.n_rows)
    np.testing.assert_allclose(
        estimate.cluster_silhouette, exact.cluster_silhouette, atol=0.03
    )
    np.testing.assert_allclose(
        estimate.overall_silhouette, exact.overall_silhouette, atol=0.02
    )
    assert_same_rows(
        silhouette(
            points_df.repartition(3), IDENTITY_SCALER, "label", sample_points=4096
        ),
        estimate,
    )
