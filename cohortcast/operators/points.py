"""Standardise, deduplicate and sample rows as weighted points for clustering.

Utilisation counts are small integers, so billions of rows map to comparatively few distinct points. Deduplicating
first reduces the input to every later pass, and collapses the many persons with no utilisation into one point.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast import presets
from cohortcast.errors import require_columns
from cohortcast.functions.sql import quoted_column_list, literal, named_exprs, quoted
from cohortcast.runtime import broadcast_if_small, checkpoint


@dataclass(frozen=True)
class Scaler:
    """Column means and inverse population standard deviations. A constant column has inverse 0, so it scales to 0."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    inverse_sds: tuple[float, ...]

    def standardize(
        self, df: DataFrame, output_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Write the standardised values to ``output_cols``, replacing the input columns by default."""
        scaled_cols = [
            F.expr(f"({quoted(column)} - {literal(mean)}) * {literal(inverse_sd)}")
            for column, mean, inverse_sd in zip(
                self.columns, self.means, self.inverse_sds, strict=True
            )
        ]
        return df.withColumns(
            dict(zip(output_cols or self.columns, scaled_cols, strict=True))
        )

    def squared_distance_sql(self, center: Sequence[float]) -> str:
        """Return SQL for a row's squared standardised distance from ``center``, which is given in original units."""
        return " + ".join(
            f"pow(({quoted(column)} - {literal(float(coordinate))}) * {literal(inverse_sd)}, 2)"
            for column, coordinate, inverse_sd in zip(
                self.columns, center, self.inverse_sds, strict=True
            )
        )


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit each column's mean and population standard deviation. MLlib's scaler uses the sample standard deviation."""
    require_columns(df, columns, "standardise")
    # Merging partial moments can give a constant column a tiny nonzero standard deviation, so compare min and max.
    inverse_sd_aggs = [
        f"IF(min({name}) < max({name}), try_divide(1, stddev_pop({name})), 0)"
        for name in map(quoted, columns)
    ]
    stats = [
        value or 0.0
        for value in df.agg(*map(F.avg, columns), *map(F.expr, inverse_sd_aggs)).first()
    ]
    return Scaler(
        tuple(columns), tuple(stats[: len(columns)]), tuple(stats[len(columns) :])
    )


def distinct_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on ``columns``, which must not contain nulls, and record each point's row count as ``weight``."""
    return checkpoint(df.groupBy(*columns).agg(*named_exprs(weight="count(*)")))


def importance_sample(
    points_df: DataFrame,
    scaler: Scaler,
    size: int,
    by: Sequence[str] = (),
    seed: int = presets.SEED,
) -> DataFrame:
    """Draw a deterministic sample of distinct points, reweighted so that weighted sums are unbiased.

    A point's inclusion probability grows with its weight and its distance from the mean, so both frequent points
    and outliers are represented (based on Bachem, Lucic and Krause, "Scalable k-Means Clustering via Lightweight
    Coresets", 2018). Groups with at most ``size`` points are kept in full. For any larger group, the expected
    sample size is between ``size`` and three times ``size``.
    """
    leverage_df = points_df.withColumn(
        "_leverage", F.expr(f"weight * ({scaler.squared_distance_sql(scaler.means)})")
    )
    totals_df = leverage_df.groupBy(*by).agg(
        *named_exprs(
            _points="count(*)", _weights="sum(weight)", _leverages="sum(_leverage)"
        )
    )
    if by:
        leverage_df = leverage_df.join(broadcast_if_small(totals_df), list(by))
    else:
        leverage_df = leverage_df.withColumns(
            {
                name: F.expr(literal(total))
                for name, total in totals_df.first().asDict().items()
            }
        )
    importance = "greatest(try_divide(1, _points), try_divide(weight, _weights), try_divide(_leverage, _leverages))"
    uniform_hash = f"shiftrightunsigned(xxhash64({int(seed)}, {quoted_column_list(scaler.columns)}), 11) / {2**53}D"
    sampled_df = leverage_df.withColumn(
        "_chance", F.expr(f"least(1D, {size} * {importance})")
    ).filter(f"{uniform_hash} < _chance")
    return sampled_df.withColumn("weight", F.expr("weight / _chance")).select(
        *points_df.columns
    )
