"""Row-level features. Each function takes column names and returns a native Spark expression.

Features assume that cleaning has replaced NaN with null. Null conditions count as false, so flags are always 0 or 1.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.functions.sql import literal, quoted


def nan_as_null(column: str) -> Column:
    """Cast to double and replace NaN with null. Spark would otherwise sort NaN above every number."""
    return F.expr(f"nanvl(CAST({quoted(column)} AS DOUBLE), NULL)")


def negative_as_null(column: str) -> Column:
    """Replace NaN and negative sentinel codes ("not asked", "unknown") with null."""
    value = quoted(column)
    return F.expr(f"IF({value} >= 0, nanvl({value}, NULL), NULL)")


def flag(condition: str) -> Column:
    """Return 1 where the SQL condition is true, and 0 where it is false or null."""
    return F.expr(f"IF({condition}, 1, 0)")


def code_flag(column: str, code: float | str) -> Column:
    """Return 1 where the column equals ``code``, otherwise 0."""
    return flag(f"{quoted(column)} = {literal(code)}")


def threshold_flag(
    column: str, threshold: float | None, inclusive: bool = False
) -> Column:
    """Return 1 where the value exceeds ``threshold`` (or equals it, if ``inclusive``), otherwise 0."""
    return flag(f"{quoted(column)} {'>=' if inclusive else '>'} {literal(threshold)}")


def flag_count(flag_columns: Sequence[str]) -> Column:
    """Count how many of the 0/1 columns are set."""
    return F.expr(" + ".join(map(quoted, flag_columns)) or "0")


def change_score(later: str, earlier: str) -> Column:
    """Return the later value minus the earlier one, or null if either is null."""
    return F.expr(f"{quoted(later)} - {quoted(earlier)}")


def bucketize(
    column: str, edges: Sequence[float], right_closed: bool = False
) -> Column:
    """Return the zero-based bucket index for ascending ``edges``. Buckets are left-closed unless ``right_closed``."""
    value = quoted(column)
    op = "<=" if right_closed else "<"
    cases = " ".join(
        f"WHEN {value} {op} {literal(edge)} THEN {bucket}"
        for bucket, edge in enumerate(edges)
    )
    return F.expr(f"CASE {cases} WHEN {value} IS NOT NULL THEN {len(edges)} END")


def interaction_term(column: str, factor: Column) -> Column:
    """Multiply a column by another feature, such as a flag."""
    return F.col(quoted(column)) * factor


def smoothed_ratio(numerator: str, denominator: str, smoothing: float = 1) -> Column:
    """Return a ratio of counts, adding ``smoothing`` to the denominator to avoid division by zero."""
    return F.expr(
        f"try_divide({quoted(numerator)}, {quoted(denominator)} + {literal(smoothing)})"
    )


def as_category(column: str) -> Column:
    """Cast a numeric label to string so that downstream steps treat it as categorical."""
    return F.expr(f"CAST({quoted(column)} AS STRING)")


def price_factor(
    year_col: str,
    factors: Mapping[int, float],
    offset: int = 0,
    default: float | None = 1.0,
) -> Column:
    """Look up the price factor for ``year_col`` plus ``offset`` years, falling back to ``default``."""
    if not factors:
        return F.expr(literal(default))
    by_year = {
        price_year - offset: float(factor)
        for price_year, factor in sorted(factors.items())
    }
    return F.expr(
        f"coalesce(try_element_at({literal(by_year)}, {quoted(year_col)}), {literal(default)})"
    )


def month_start(timestamp_col: str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` column to the first day of its month, regardless of the session time zone."""
    return F.expr(f"trunc(CAST({quoted(timestamp_col)} AS DATE), 'month')")
