"""Silhouette scores with Euclidean distance. MLlib's evaluator uses squared distances, which inflates the score.

An exact silhouette needs all pairwise distances between distinct points. Pairs are never materialized as
rows: points are hashed into blocks, and a task processes one pair of blocks (a tile) at a time, returning only
each point's summed distance to each cluster. The estimate runs the same algorithm on a sample of bounded size.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.functions.sql import quoted_column_list, named_exprs, quoted
from cohortcast.operators.joins import sort_merge_join
from cohortcast.operators.points import Scaler, importance_sample
from cohortcast.runtime import checkpoint

BLOCK_POINTS = 4096
TILES_PER_TASK = 256
# With this many sampled points per cluster, the standard error of a cluster's silhouette is below 0.01.
SAMPLE_POINTS = 4096
_POINTS_PER_CHUNK = 16


def silhouette(
    points_df: DataFrame,
    scaler: Scaler,
    cluster_col: str,
    by: Sequence[str] = (),
    sample_points: int | None = None,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return each cluster's ``n_rows``, mean ``cluster_silhouette`` and its clustering's ``overall_silhouette``.

    ``points_df`` holds distinct, unscaled points with their row counts in ``weight``. Each ``by`` group is
    a separate clustering. A singleton cluster scores 0, and a clustering with only one cluster gives null.
    With ``sample_points`` the scores are estimated from a sample, which avoids the quadratic cost.
    """
    columns = scaler.columns
    points_df = points_df.select(*by, cluster_col, *columns, "weight")
    sizes_df = points_df.groupBy(*by, cluster_col).agg(
        *named_exprs(n_rows="sum(weight)")
    )
    if sample_points:
        points_df = importance_sample(
            points_df, scaler, sample_points, [*by, cluster_col]
        )

    point_keys = [*by, cluster_col, *columns, "weight"]
    same_cluster_filter = f"FILTER (WHERE other = {quoted(cluster_col)})"
    distances_df = (
        _sum_cluster_distances(
            checkpoint(scaler.standardize(points_df)),
            columns,
            cluster_col,
            by,
            block_points,
        )
        .groupBy(*point_keys, "other")
        .agg(*named_exprs(distance="sum(distance)", other_size="sum(other_weight)"))
        .groupBy(*point_keys)
        .agg(
            *named_exprs(
                within=f"max(try_divide(distance, other_size - 1)) {same_cluster_filter}",
                between=f"min(distance / other_size) FILTER (WHERE other != {quoted(cluster_col)})",
            )
        )
    )
    score_sql = "IF(between IS NULL, NULL, coalesce(try_divide(between - within, greatest(between, within)), 0))"
    scores_df = distances_df.groupBy(*by, cluster_col).agg(
        *named_exprs(cluster_silhouette=f"sum(weight * {score_sql}) / sum(weight)")
    )
    over_clause = f"OVER ({'PARTITION BY ' + quoted_column_list(by) if by else ''})"
    return sort_merge_join(sizes_df, scores_df, [*by, cluster_col], "left").selectExpr(
        "*",
        f"sum(n_rows * cluster_silhouette) {over_clause} / sum(n_rows) {over_clause} AS overall_silhouette",
    )


def _sum_cluster_distances(
    points_df: DataFrame,
    columns: Sequence[str],
    cluster_col: str,
    by: Sequence[str],
    block_points: int,
) -> DataFrame:
    """Compute the weighted sum of ``distance`` from each point to each ``other`` cluster's points, per block."""
    max_group_size = points_df.groupBy(*by).count().agg(F.max("count")).first()[0] or 1
    n_blocks = -(-max_group_size // block_points)
    n_tasks = max(
        points_df.sparkSession.sparkContext.defaultParallelism,
        n_blocks**2 // (2 * TILES_PER_TASK),
    )
    tile_keys = [*by, "_low", "_high"]
    tiled_df = (
        points_df.withColumn(
            "_block",
            F.expr(f"pmod(xxhash64({quoted_column_list(columns)}), {n_blocks})"),
        )
        .withColumn("_partner", F.expr(f"explode(sequence(0L, {n_blocks - 1}L))"))
        .withColumns(
            {
                "_low": F.least("_block", "_partner"),
                "_high": F.greatest("_block", "_partner"),
            }
        )
    )
    schema = StructType(list(points_df.schema)).add(
        "other", points_df.schema[cluster_col].dataType
    )
    schema = schema.add("distance", "double").add("other_weight", "double")
    passthrough_cols = points_df.columns
    return (
        tiled_df.repartition(n_tasks, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _compute_tile_distances(
                tile, columns, cluster_col, passthrough_cols
            ),
            schema,
        )
    )


def _compute_tile_distances(
    tile: pa.Table,
    columns: Sequence[str],
    cluster_col: str,
    passthrough_cols: Sequence[str],
) -> pa.Table:
    """Compute pairwise distances between two blocks, or within one, and sum them per point and cluster."""
    coordinates = np.array([tile[column].to_numpy() for column in columns])
    labels = tile[cluster_col].combine_chunks().dictionary_encode()
    n_clusters = len(labels.dictionary)
    membership = (
        np.eye(n_clusters)[labels.indices.to_numpy()]
        * tile["weight"].to_numpy()[:, None]
    )
    low_idx, high_idx = (
        np.flatnonzero(tile["_block"].to_numpy() == tile[block_col][0].as_py())
        for block_col in ("_low", "_high")
    )

    low_sums = np.zeros((len(low_idx), n_clusters))
    high_sums = np.zeros((len(high_idx), n_clusters))
    high_coordinates = np.ascontiguousarray(coordinates[:, high_idx])
    high_membership = membership[high_idx]
    for start in range(0, len(low_idx), _POINTS_PER_CHUNK):
        chunk_idx = low_idx[start : start + _POINTS_PER_CHUNK]
        axes = zip(coordinates[:, chunk_idx], high_coordinates, strict=True)
        distances = np.sqrt(
            sum(
                np.square(low_values[:, None] - high_values)
                for low_values, high_values in axes
            )
        )
        low_sums[start : start + _POINTS_PER_CHUNK] = distances @ high_membership
        high_sums += distances.T @ membership[chunk_idx]

    # When a block is paired with itself, low_idx equals high_idx and both assignments write the same values.
    distance = np.zeros_like(membership)
    other_weight = np.zeros_like(membership)
    distance[high_idx], other_weight[high_idx] = high_sums, membership[low_idx].sum(
        axis=0
    )
    distance[low_idx], other_weight[low_idx] = low_sums, high_membership.sum(axis=0)
    point_idx, cluster_idx = np.nonzero(other_weight)
    return (
        tile.select(passthrough_cols)
        .take(point_idx)
        .append_column("other", labels.dictionary.take(cluster_idx))
        .append_column("distance", pa.array(distance[point_idx, cluster_idx]))
        .append_column("other_weight", pa.array(other_weight[point_idx, cluster_idx]))
    )
