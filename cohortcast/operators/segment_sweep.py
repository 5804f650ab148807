"""Inertia and silhouette metrics for choosing the number of k-means clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import named_exprs
from cohortcast.operators.joins import sort_merge_join
from cohortcast.operators.kmeans import KMeans, Segments
from cohortcast.operators.silhouette import silhouette
from cohortcast.runtime import checkpoint, union_all

CLUSTER_COUNTS = (2, 3, 4, 5, 6)


def sweep_cluster_counts(
    df: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int] = CLUSTER_COUNTS,
    sample_points: int | None = None,
) -> DataFrame:
    """Fit k-means per ``k`` and return each cluster's centroid and size with overall ``inertia`` and ``silhouette``.

    By default the silhouette is exact, with a cost quadratic in the number of distinct points. With
    ``sample_points`` it is estimated from about that many points per cluster.
    """
    kmeans = KMeans(df, columns)
    center_dfs, assignment_dfs = [], []
    for k, fit_result in zip(k_values, kmeans.fit(k_values), strict=True):
        center_dfs.append(
            kmeans.center_table(fit_result)
            .drop("n_rows", "inertia")
            .withColumn("k", F.lit(k))
        )
        assignment_dfs.append(
            Segments(kmeans.scaler, fit_result.centers.tolist())
            .assign(kmeans.points)
            .withColumn("k", F.lit(k))
        )
    assigned_df = checkpoint(union_all(assignment_dfs))
    cluster_keys = ["k", "care_cluster"]
    stats_df = assigned_df.groupBy(*cluster_keys).agg(
        *named_exprs(n_rows="sum(weight)", inertia="sum(weight * sq_distance)")
    )
    silhouette_df = silhouette(
        assigned_df, kmeans.scaler, "care_cluster", ["k"], sample_points
    )
    overall_df = silhouette_df.groupBy("k").agg(
        F.max("overall_silhouette").alias("silhouette")
    )
    metrics_df = sort_merge_join(
        sort_merge_join(union_all(center_dfs), stats_df, cluster_keys, "left").fillna(
            0
        ),
        overall_df,
        "k",
        "left",
    )
    total_inertia = named_exprs(inertia="sum(inertia) OVER (PARTITION BY k)")
    return metrics_df.select(
        *cluster_keys, "n_rows", *columns, *total_inertia, "silhouette"
    )
