"""Exact and approximate quantiles of tables and groups. Exact ones interpolate linearly at position (n - 1) * p."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from cohortcast.errors import TooManyRowsError
from cohortcast.functions.sql import literal, literal_array, named_exprs, quoted
from cohortcast.operators.order_statistics import OrderStatistics, Quantile
from cohortcast.operators.reshape import unpivot_columns
from cohortcast.operators.running_totals import add_running_totals
from cohortcast.runtime import checkpoint, materialize, create_local_df

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000

# Maps each output name to the (column, probability) of its quantile.
Cuts = Mapping[str, tuple[str, float]]


def exact_quantiles(frame: DataFrame, cuts: Cuts) -> dict[str, float | None]:
    """Compute each quantile in ``cuts`` over the whole table; None for a column with no values."""
    queries = {name: Quantile(*cut) for name, cut in cuts.items()}
    quantile_values = OrderStatistics(frame, _distinct_cut_columns(cuts)).quantiles(
        list(queries.values())
    )
    return {name: quantile_values[quantile] for name, quantile in queries.items()}


def estimated_quantiles(frame: DataFrame, cuts: Cuts) -> dict[str, float | None]:
    """Approximate ``exact_quantiles`` in a single pass, using one mergeable sketch per column."""
    probabilities = sorted({probability for _, probability in cuts.values()})
    quantile_aggs = {
        column: approx_quantiles_sql(column, probabilities)
        for column in _distinct_cut_columns(cuts)
    }
    estimates = frame.agg(*named_exprs(**quantile_aggs)).first()
    return {
        name: estimates[column] and estimates[column][probabilities.index(p)]
        for name, (column, p) in cuts.items()
    }


def approx_quantiles_sql(column: str, probabilities: Sequence[float]) -> str:
    """Return an SQL aggregate that computes an array of a column's approximate quantiles."""
    return f"percentile_approx({quoted(column)}, {literal_array(map(float, probabilities))}, {SKETCH_ACCURACY})"


def grouped_quantiles(frame: DataFrame, group: str, cuts: Cuts) -> DataFrame:
    """Compute the exact quantiles in ``cuts``, returning one row per non-null value of ``group``.

    A low-cardinality ``group`` needs no row shuffle, however large the groups are. Otherwise this falls back to
    ``ranked_quantiles``. Either result is already materialised, so ``attach_columns`` can measure its size.
    """
    non_null_keys_df = frame.filter(f"{quoted(group)} IS NOT NULL")
    try:
        order_stats = OrderStatistics(
            non_null_keys_df, _distinct_cut_columns(cuts), part=group
        )
    except TooManyRowsError:
        return materialize(
            ranked_quantiles(non_null_keys_df, group, cuts), "group-quantiles"
        )
    queries_by_part = {
        part: [Quantile(*cut, frozenset([part])) for cut in cuts.values()]
        for part in order_stats.parts
    }
    quantile_values = order_stats.quantiles(
        [quantile for queries in queries_by_part.values() for quantile in queries]
    )
    schema = StructType(
        [frame.schema[group], *(StructField(name, DoubleType()) for name in cuts)]
    )
    rows = [
        (part, *(quantile_values[quantile] for quantile in queries))
        for part, queries in queries_by_part.items()
    ]
    return create_local_df(frame.sparkSession, rows, schema)


def ranked_quantiles(frame: DataFrame, group: str, cuts: Cuts) -> DataFrame:
    """Compute exact quantiles for any number of groups of any size, using cumulative counts of distinct values."""
    values_df = unpivot_columns(frame, _distinct_cut_columns(cuts), keep=[group])
    counts_df = checkpoint(
        values_df.groupBy(
            group, "measure", *named_exprs(value="nanvl(value, NULL)")
        ).agg(*named_exprs(n="count(*)"))
    )
    ranked_df = add_running_totals(counts_df, [group, "measure"], "value", ["n"])

    def quantile_sql(column: str, probability: float) -> str:
        measure_filter = f"measure = {literal(column)}"
        position = f"(n_total - 1) * {literal(float(probability))}"
        lower = f"min(value) FILTER (WHERE {measure_filter} AND n_running > floor({position}))"
        upper = f"min(value) FILTER (WHERE {measure_filter} AND n_running > ceil({position}))"
        fraction = f"max({position} % 1) FILTER (WHERE {measure_filter})"
        return f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {fraction})"

    all_groups_df = ranked_df.unionByName(
        counts_df.filter("value IS NULL"), allowMissingColumns=True
    )
    return all_groups_df.groupBy(group).agg(
        *named_exprs(**{name: quantile_sql(*cut) for name, cut in cuts.items()})
    )


def _distinct_cut_columns(cuts: Cuts) -> list[str]:
    return list(dict.fromkeys(column for column, _ in cuts.values()))
