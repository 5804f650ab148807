"""Aggregates and ranks, either within groups of bounded size or globally over a table of any size.

An unpartitioned window runs in a single task. To avoid that, global aggregates are collected and added to the plan as
literals, and global ranks are computed within sorted range partitions, offset by the preceding partitions' row counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.frames import store


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Without ``group_cols``, ``df`` is evaluated eagerly, so materialize it first."""
    if group_cols:
        return df.withColumns(
            {
                name: agg.over(Window.partitionBy(*group_cols))
                for name, agg in aggregates.items()
            }
        )
    agg_df = df.agg(*(agg.alias(name) for name, agg in aggregates.items()))
    agg_row = agg_df.first()
    return df.withColumns(
        {name: F.lit(agg_row[name]).cast(dtype) for name, dtype in agg_df.dtypes}
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], *order_cols: Column | str
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group. ``order_cols`` must define an ordering with no ties."""
    if group_cols:
        return df.withColumn(
            "rank",
            F.row_number()
            .over(Window.partitionBy(*group_cols).orderBy(*order_cols))
            .cast("long"),
        )
    position_col = F.struct(
        F.spark_partition_id().alias("range"),
        F.monotonically_increasing_id().alias("number"),
    )
    sorted_df = store(df.orderBy(*order_cols).withColumn("rank", position_col), "ranks")
    partition_stats = sorted(
        sorted_df.groupBy("rank.range")
        .agg(F.min("rank.number"), F.count("*"))
        .collect()
    )

    offsets = [0] * (partition_stats[-1].range + 1 if partition_stats else 1)
    next_rank = 1
    for partition_id, first_row_id, n_rows in partition_stats:
        offsets[partition_id] = next_rank - first_row_id
        next_rank += n_rows
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[rank.range]"
    return sorted_df.withColumn("rank", F.expr(f"rank.number + {offset_expr}"))
