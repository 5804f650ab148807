"""Descriptive statistics. Each uses partial aggregation before the shuffle, so skewed groups add no extra cost."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.sql import literal, named_exprs, quoted
from cohortcast.operators.joins import attach_columns, sort_merge_join
from cohortcast.operators.order_statistics import OrderStatistics, Quantile, Rank
from cohortcast.operators.quantiles import grouped_quantiles
from cohortcast.runtime import create_local_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SUMMARY_COLUMNS = ("n_values", "mean", "sd", "min_value", *QUARTILES, "max_value")


def preview(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], n: int = 5
) -> DataFrame:
    """Return the first ``n`` rows in key order, without a full sort."""
    return df.orderBy(*keys).limit(n).select(*columns)


def distinct_levels(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct non-null values in ascending order."""
    return df.select(column).dropna().distinct().orderBy(column)


def predicate_rate_sql(condition: str) -> str:
    """Return an SQL aggregate for the fraction of all rows that satisfy ``condition``; null counts as false."""
    return f"avg(IF({condition}, 1, 0))"


def with_share(
    groups: DataFrame, within: Sequence[str], name: str = "share"
) -> DataFrame:
    """Add each aggregated row's ``n_rows`` as a fraction of the total for rows with the same ``within`` values."""
    if within:
        total = F.sum("n_rows").over(Window.partitionBy(*within))
    else:
        total = groups.agg(F.sum("n_rows")).scalar()
    return groups.withColumn(name, F.try_divide("n_rows", total))


def group_means(
    df: DataFrame, by: Sequence[str], columns: Sequence[str] = (), prefix: str = ""
) -> DataFrame:
    """Compute ``n_rows`` and the mean of each column per group, excluding rows with a null grouping key."""
    mean_aggs = {f"{prefix}{column}": f"avg({quoted(column)})" for column in columns}
    non_null_keys_df = df.filter(
        " AND ".join(f"{quoted(key)} IS NOT NULL" for key in by)
    )
    return non_null_keys_df.groupBy(*by).agg(
        *named_exprs(n_rows="count(*)", **mean_aggs)
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Compute ``n_rows`` and ``share`` for each non-null value."""
    return with_share(group_means(df, [column]), within=())


def population_counts(
    df: DataFrame, id_column: str, flags: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute total rows, flagged rows, distinct flagged persons and the flag rate per group and binary flag."""
    per_person_df = df.groupBy(*by, id_column).agg(
        *named_exprs(
            n_rows="count(*)", **{name: f"sum({quoted(name)})" for name in flags}
        )
    )
    flag_structs = ", ".join(
        f"({literal(name)} AS flag_name, sum({quoted(name)}) AS n_flagged,"
        f" count_if({quoted(name)} > 0 AND {quoted(id_column)} IS NOT NULL) AS n_flagged_persons)"
        for name in flags
    )
    per_group_df = per_person_df.groupBy(*by).agg(
        *named_exprs(n_rows="sum(n_rows)", flags=f"array({flag_structs})")
    )
    return per_group_df.selectExpr("*", "inline(flags)").select(
        *by,
        "flag_name",
        "n_rows",
        "n_flagged",
        "n_flagged_persons",
        *named_exprs(rate="n_flagged / n_rows"),
    )


def null_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count missing values (null or NaN), negative codes and valid values per group and column."""
    count_aggs = {"n_rows": "count(*)"}
    for index, column in enumerate(map(quoted, columns)):
        count_aggs[f"known_{index}"] = f"count(nanvl({column}, NULL))"
        count_aggs[f"negative_{index}"] = f"count(IF({column} < 0, 1, NULL))"
    column_structs = ", ".join(
        f"({literal(column)} AS measure, n_rows, n_rows - known_{index} AS n_missing,"
        f" negative_{index} AS n_negative, known_{index} - negative_{index} AS n_valid)"
        for index, column in enumerate(columns)
    )
    return (
        df.groupBy(*by)
        .agg(*named_exprs(**count_aggs))
        .selectExpr(*map(quoted, by), f"inline(array({column_structs}))")
    )


def describe_exact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column, with its name in ``measure``, ``n_missing`` and the ``SUMMARY_COLUMNS``.

    ``sd`` is the sample standard deviation. The quartiles are exact, unlike those of ``DataFrame.summary``.
    """
    order_stats = OrderStatistics(df, columns, with_moments=True)
    quantile_values = order_stats.quantiles(
        [Quantile(column, p) for column in columns for p in QUARTILES.values()]
    )
    rows = []
    for column in columns:
        n_missing, n_values, mean, sum_squares, min_value, max_value = (
            order_stats.moments(column)
        )
        sd = math.sqrt(sum_squares / (n_values - 1)) if n_values > 1 else None
        quartiles = [quantile_values[Quantile(column, p)] for p in QUARTILES.values()]
        rows.append(
            (column, n_missing, n_values, mean, sd, min_value, *quartiles, max_value)
        )
    stats_schema = ", ".join(f"{name} double" for name in SUMMARY_COLUMNS[1:])
    return create_local_df(
        df.sparkSession,
        rows,
        f"measure string, n_missing bigint, n_values bigint, {stats_schema}",
    )


def _grouped_quartiles(df: DataFrame, group: str, column: str) -> DataFrame:
    return grouped_quantiles(
        df, group, {name: (column, p) for name, p in QUARTILES.items()}
    )


def describe_groups(
    df: DataFrame, group: str, column: str, **extra_aggs: str
) -> DataFrame:
    """Compute the SQL aggregates in ``extra_aggs``, followed by the ``SUMMARY_COLUMNS`` of ``column``, per group."""
    value_expr = f"nanvl({quoted(column)}, NULL)"
    agg_funcs = {
        "n_values": "count",
        "mean": "avg",
        "sd": "stddev_samp",
        "min_value": "min",
        "max_value": "max",
    }
    moments_df = df.groupBy(group).agg(
        *named_exprs(
            **extra_aggs,
            **{name: f"{func}({value_expr})" for name, func in agg_funcs.items()},
        )
    )
    return sort_merge_join(
        moments_df, _grouped_quartiles(df, group, column), group
    ).select(group, *extra_aggs, *SUMMARY_COLUMNS)


def box_plot_stats(
    df: DataFrame, group: str, column: str, iqr_factor: float = 1.5
) -> DataFrame:
    """Compute box plot statistics per group. Whiskers extend at most ``iqr_factor`` times the IQR beyond the box."""
    values_df = df.select(group, *named_exprs(value=f"nanvl({quoted(column)}, NULL)"))
    low_fence = f"q1 - {literal(iqr_factor)} * (q3 - q1)"
    high_fence = f"q3 + {literal(iqr_factor)} * (q3 - q1)"
    return (
        attach_columns(
            values_df, _grouped_quartiles(values_df, group, "value"), [group], "inner"
        )
        .groupBy(group)
        .agg(
            *named_exprs(
                n_rows="count(value)",
                whisker_low=f"least(min(value) FILTER (WHERE value >= {low_fence}), min(q1))",
                **{name: f"min({name})" for name in QUARTILES},
                whisker_high=f"greatest(max(value) FILTER (WHERE value <= {high_fence}), min(q3))",
                n_outliers=f"count_if(value < {low_fence} OR value > {high_fence})",
            )
        )
    )


def top_percent_concentration(
    df: DataFrame, column: str, top_percents: Sequence[int]
) -> DataFrame:
    """Compute the share of a column's total contributed by each top percentage (1 to 100) of rows.

    Returns ``top_percent``, ``n_top`` (rounded up), and the ``min_value``, ``top_sum`` and ``top_share`` of those rows.
    """
    order_stats = OrderStatistics(df, [column])
    n_values = order_stats.count(column)
    if n_values == 0:
        schema = "top_percent int, n_top bigint, min_value double, top_sum double, top_share double"
        return create_local_df(df.sparkSession, [], schema)
    top_counts = {percent: -(-n_values * percent // 100) for percent in top_percents}
    cutoffs = order_stats.values_at(
        Rank(column, n_values - n_top) for n_top in top_counts.values()
    )
    top_structs = []
    for percent, n_top in top_counts.items():
        cutoff = literal(float(cutoffs[Rank(column, n_values - n_top)]))
        # Each top row contributes the cutoff plus any excess over it, so no tie-breaking is needed.
        top_sum = f"{n_top} * {cutoff} + sum(greatest({quoted(column)} - {cutoff}, 0))"
        top_structs.append(
            f"({percent} AS top_percent, {n_top}L AS n_top, {cutoff} AS min_value, {top_sum} AS top_sum)"
        )
    return (
        df.dropna(subset=[column])
        .agg(
            *named_exprs(
                total=f"sum({quoted(column)})", tops=f"array({', '.join(top_structs)})"
            )
        )
        .selectExpr("inline(tops)", "total")
        .withColumn("top_share", F.try_divide("top_sum", "total"))
        .drop("total")
    )
