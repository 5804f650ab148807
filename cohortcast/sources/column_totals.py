"""Control totals for reconciling converted tables against the source data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.sql import named_exprs, quoted
from cohortcast.runtime import create_local_df, union_all


def compute_column_totals(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the row count, null count and sum of values (or string lengths) for each table and column.

    Each row is converted to an array, exploded and aggregated by position. Aggregating each column separately
    would need thousands of expressions, which take longer to plan and compile than to run.
    """
    columns, cell_dfs = [], [create_local_df(spark, [], "slot int, amount double")]
    for name, table in tables.items():
        amount_exprs = (
            f"double(length({quoted(c)}))" if dtype == "string" else quoted(c)
            for c, dtype in table.dtypes
        )
        exploded = table.selectExpr(
            f"posexplode(array({', '.join(amount_exprs)})) AS (position, amount)"
        )
        cell_dfs.append(
            exploded.selectExpr(f"position + {len(columns)} AS slot", "amount")
        )
        columns += [(name, column, dtype == "string") for column, dtype in table.dtypes]

    grouped = union_all(cell_dfs).groupBy("slot")
    totals = grouped.agg(
        *named_exprs(
            n_rows="count(*)", n_missing="count(*) - count(amount)", total="sum(amount)"
        )
    )
    indexed_columns = [(idx, *column) for idx, column in enumerate(columns)]
    lookup_df = create_local_df(
        spark, indexed_columns, "slot int, table string, column string, is_text boolean"
    )
    sum_exprs = named_exprs(
        number_sum="IF(is_text, NULL, total)",
        text_chars="IF(is_text, bigint(total), NULL)",
    )
    return totals.join(F.broadcast(lookup_df), "slot").select(
        "table", "column", "n_rows", "n_missing", *sum_exprs
    )
