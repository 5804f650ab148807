"""Scalable running totals for large or skewed groups.

A window function processes each group in a single task. To avoid that, the input is pre-aggregated by value
and split into range buckets of similar size. Each bucket is summed independently, starting from an offset
equal to the sum of the preceding buckets. A task processes only one bucket of a group at a time.
"""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from cohortcast.functions.sql import quoted_column_list, named_exprs, quoted
from cohortcast.runtime import get_shuffle_partitions

RANGES_PER_PARTITION = 4
MIN_RANGES = 128


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    weight_cols: Sequence[str],
    descending: bool = False,
    with_next: bool = False,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add per-group ``W_running`` (including the current row) and ``W_total`` for each weight column ``W``.

    ``df`` must have one row per group and value of the double column ``order_col``, unless ``tie_break`` columns
    make the order unique. Rows with a null ``order_col`` are dropped. ``df`` is scanned three times, so it should
    be materialized. ``with_next`` also adds the next row's weight as ``W_next`` and requires input without ties.
    """
    bucketed_df = _assign_range_buckets(
        df.filter(f"{quoted(order_col)} IS NOT NULL"), order_col
    )
    direction = "DESC" if descending else "ASC"
    partition_clause = f"PARTITION BY {quoted_column_list(by)}" if by else ""
    cross_bucket_window = f"{partition_clause} ORDER BY _range {direction}"
    sort_keys = ", ".join(
        [f"{quoted(order_col)} {direction} NULLS FIRST", *map(quoted, tie_break)]
    )
    bucket_window = (
        f"PARTITION BY {quoted_column_list(['_range', *by])} ORDER BY {sort_keys}"
    )
    over_cumulative = f"OVER ({bucket_window} ROWS UNBOUNDED PRECEDING)"

    bucket_aggs = {}
    offset_exprs = {}
    output_exprs = {}
    for name in weight_cols:
        bucket_aggs[f"{name}_sum"] = f"sum({name})"
        offset_exprs[name] = (
            f"sum({name}_sum) OVER ({cross_bucket_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        offset_exprs[f"{name}_all"] = f"sum({name}_sum) OVER ({partition_clause})"
        output_exprs[f"{name}_running"] = f"sum({name}) {over_cumulative}"
        output_exprs[f"{name}_total"] = f"first({name}_all) {over_cumulative}"
        if with_next:
            bucket_aggs[f"{name}_head"] = (
                f"{'max_by' if descending else 'min_by'}({name}, {quoted(order_col)})"
            )
            offset_exprs[f"{name}_beyond"] = (
                f"lead({name}_head) OVER ({cross_bucket_window})"
            )
            output_exprs[f"{name}_next"] = (
                f"coalesce(lead({name}) OVER ({bucket_window}), first({name}_beyond) {over_cumulative})"
            )

    # Union each bucket's offset in as an extra row to avoid a join. Its null sort key puts it first in the bucket.
    offsets_df = (
        bucketed_df.groupBy(*by, "_range")
        .agg(*named_exprs(**bucket_aggs))
        .select(*by, "_range", *named_exprs(**offset_exprs))
    )
    totals_df = bucketed_df.unionByName(offsets_df, allowMissingColumns=True).select(
        *df.columns, *named_exprs(**output_exprs)
    )
    return totals_df.filter(f"{quoted(order_col)} IS NOT NULL")


def _assign_range_buckets(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``_range``, an approximate quantile bucket of ``order_col``. The boundaries affect only performance."""
    n_buckets = max(
        MIN_RANGES, RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    boundaries = df.approxQuantile(
        order_col, [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    splits = sorted({float("-inf"), 0.0, float("inf"), *boundaries})
    return (
        Bucketizer(splits=splits, inputCol=order_col, outputCol="_range")
        .transform(df)
        .withMetadata("_range", {})
    )
