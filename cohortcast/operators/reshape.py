"""Reshape DataFrames from wide to long format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortcast.functions.sql import literal, quoted


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name_col: str = "measure",
    value_col: str = "value",
) -> DataFrame:
    """Unpivot numeric ``columns`` into one row per input row and column, with its name and its value as a double."""
    value_exprs = ", ".join(f"CAST({quoted(column)} AS DOUBLE)" for column in columns)
    exploded_df = df.selectExpr(
        *map(quoted, keep),
        f"posexplode(array({value_exprs})) AS (_slot, {quoted(value_col)})",
    )
    name_expr = (
        f"array({', '.join(map(literal, columns))})[_slot] AS {quoted(name_col)}"
    )
    return exploded_df.selectExpr(*map(quoted, keep), name_expr, quoted(value_col))
