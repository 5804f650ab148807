"""Per-owner event histories with step numbers, gaps and running totals.

Each window partition is processed by a single task. Nearly all owners have few enough events for that, so their
histories are shuffled once and processed with window functions. Skewed owners, detected by row count, get the same
columns from aggregations and distributed running totals.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.sql import quoted_column_list, named_exprs, quoted
from cohortcast.operators.joins import attach_columns, sort_merge_join, salted_join
from cohortcast.operators.running_totals import add_running_totals
from cohortcast.runtime import materialize

MAX_STEPS = 1_000_000
STEP_COLUMNS = ("step_no", "periods_since_same", "n_items", "running_amount")


class EventColumns(NamedTuple):
    """Column names of an event table.

    ``owner`` is the grouping key and ``period`` is an integer time period. ``number`` is a unique integer event ID that
    orders events within a period. Only ``item`` is nullable.
    """

    owner: Sequence[str]
    period: str
    number: str
    item: str
    amount: str


def add_step_columns(
    events_df: DataFrame, columns: EventColumns, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Add the ``STEP_COLUMNS`` to a materialized event table.

    ``step_no`` numbers each owner's events from 1. ``periods_since_same`` is the number of periods since the previous
    step with the same item; it is null for a first occurrence or a null item. ``n_items`` is the running distinct item
    count and ``running_amount`` the running sum of amounts, both including the current step. No task processes more
    than ``max_steps`` events of one history, regardless of its length.
    """
    event_counts_df = events_df.groupBy(*columns.owner).count()
    skewed_owners_df = materialize(
        event_counts_df.filter(F.col("count") > max_steps).drop("count"),
        "long-histories",
    )
    if skewed_owners_df.isEmpty():
        return _add_steps_with_windows(events_df, columns)
    regular_df, skewed_df = (
        attach_columns(events_df, skewed_owners_df, columns.owner, how)
        for how in ("left_anti", "left_semi")
    )
    return _add_steps_with_windows(regular_df, columns).unionByName(
        _add_steps_with_range_partitions(skewed_df, columns)
    )


def _add_steps_with_windows(events_df: DataFrame, columns: EventColumns) -> DataFrame:
    owner_cols, period_col, id_col, item_col, amount_col = columns
    has_item = F.col(item_col).isNotNull()
    item_window = Window.partitionBy(*owner_cols, item_col).orderBy(period_col, id_col)
    running_window = (
        Window.partitionBy(*owner_cols)
        .orderBy(period_col, id_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Repartition by owner so that both windows share one shuffle.
    gaps_df = events_df.repartition(*owner_cols).withColumn(
        "periods_since_same",
        F.when(has_item, F.col(period_col) - F.lag(period_col).over(item_window)),
    )
    agg_exprs = {
        "step_no": F.count("*"),
        "n_items": F.count_if(has_item & F.isnull("periods_since_same")),
        "running_amount": F.sum(amount_col),
    }
    steps_df = gaps_df.withColumns(
        {name: expr.over(running_window) for name, expr in agg_exprs.items()}
    )
    return steps_df.select(*events_df.columns, *STEP_COLUMNS)


def _add_steps_with_range_partitions(
    events_df: DataFrame, columns: EventColumns
) -> DataFrame:
    """Add the ``STEP_COLUMNS`` for skewed owners using distributed running totals.

    Only an item's first event in a period can have a nonzero gap or be a first occurrence, so the lag window needs just
    one row per period. Each item spans few periods, which keeps the window partitions small.
    """
    owner_cols, period_col, id_col, item_col, amount_col = columns
    has_item = F.col(item_col).isNotNull()
    is_first_in_period = F.col("_is_new").isNotNull()
    prev_period = F.lag(period_col).over(
        Window.partitionBy(*owner_cols, item_col).orderBy(period_col)
    )
    first_events_df = (
        events_df.filter(has_item)
        .groupBy(*owner_cols, item_col, period_col)
        .agg(F.min(id_col).alias(id_col))
    )
    first_events_df = first_events_df.select(
        id_col,
        (F.col(period_col) - prev_period).alias("_gap"),
        prev_period.isNull().alias("_is_new"),
    )

    min_id, max_id = map(float, events_df.agg(F.min(id_col), F.max(id_col)).first())
    derived_exprs = {
        "_place": F.col(period_col)
        + (F.col(id_col) - min_id) / (2 * (max_id - min_id) + 1),
        "_step": F.lit(1),
        "_new": F.when(F.col("_is_new"), 1).otherwise(0),
        "_amount": F.col(amount_col),
        "periods_since_same": F.when(is_first_in_period, F.col("_gap")).when(
            has_item, 0
        ),
    }
    increments_df = materialize(
        sort_merge_join(events_df, first_events_df, id_col, "left").withColumns(
            derived_exprs
        ),
        "long-history-events",
    )
    totals_df = add_running_totals(
        increments_df,
        owner_cols,
        "_place",
        ["_step", "_new", "_amount"],
        tie_break=[id_col],
    )
    total_exprs = named_exprs(
        step_no="_step_running",
        n_items="_new_running",
        running_amount="_amount_running",
    )
    return totals_df.select("*", *total_exprs).select(*events_df.columns, *STEP_COLUMNS)


def nest_steps(
    df: DataFrame,
    steps_df: DataFrame,
    owner_cols: Sequence[str],
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Add a ``steps`` array of each row's owner's steps, sorted by ``step_no`` and empty if there are none.

    ``steps_df`` should be materialized. An array must fit in memory, so it holds at most ``max_steps`` elements. Longer
    histories are split across copies of the row, numbered from 0 in ``part``. Each array is built once, regardless of
    how many rows share the owner.
    """
    owner_cols = list(owner_cols)
    struct_fields = [
        "step_no",
        *(name for name in steps_df.columns if name not in ("step_no", *owner_cols)),
    ]
    chunked_df = steps_df.withColumn(
        "part", F.expr(f"int((step_no - 1) DIV {max_steps})")
    )
    step_arrays_df = chunked_df.groupBy(*owner_cols, "part").agg(
        *named_exprs(
            steps=f"sort_array(collect_list(struct({quoted_column_list(struct_fields)})))"
        )
    )
    overflow_owners_df = (
        chunked_df.filter(f"step_no > {max_steps}")
        .groupBy(*owner_cols)
        .agg(F.max("part").alias("_last_part"))
    )

    with_last_part_df = attach_columns(
        df, materialize(overflow_owners_df, "continued-histories"), owner_cols
    )
    exploded_df = with_last_part_df.selectExpr(
        *map(quoted, df.columns), "explode(sequence(0, nvl(_last_part, 0))) AS part"
    )
    return salted_join(exploded_df, step_arrays_df, [*owner_cols, "part"]).withColumn(
        "steps", F.expr("nvl(steps, array())")
    )
