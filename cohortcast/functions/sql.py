"""Helpers for writing Spark SQL expressions.

An SQL string reaches the JVM in one call, whereas the same expression built from ``Column`` operators takes
one call per operator. With hundreds of columns, these calls dominate the time it takes to build a plan.
"""

from collections.abc import Iterable, Mapping
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: str | float | Mapping | None) -> str:
    """Format a value as an SQL literal. Floats become full-precision doubles, never decimals."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, Mapping):
        return f"map({', '.join(literal(item) for entry in value.items() for item in entry)})"
    if isinstance(value, Integral):
        return f"({int(value)})"
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def literal_array(values: Iterable[str | float | None]) -> str:
    return f"array({', '.join(map(literal, values))})"


def named_exprs(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword, for ``select`` and ``agg``: ``named_exprs(n_rows="count(*)")``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
