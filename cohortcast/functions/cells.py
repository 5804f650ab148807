"""Parsing expressions for fixed-width record cells: padding, blank lines and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.functions.sql import literal, quoted

PADDING_CHARS = " \t"
# Matches plain decimal numbers only. Spark's cast also accepts "NaN", "Infinity", "1d" and hexadecimal floats.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_PADDED_NUMBER_PATTERN = literal(
    rf"\A[{PADDING_CHARS}]*+{NUMBER_PATTERN}[{PADDING_CHARS}]*+\z"
)
_NON_PADDING_PATTERN = literal(f"[^{PADDING_CHARS}]")


def has_content(column: str) -> Column:
    """Return whether a line or cell contains any non-padding character."""
    return F.expr(f"{quoted(column)} RLIKE {_NON_PADDING_PATTERN}")


def is_number(column: str) -> Column:
    """Return whether a cell contains a plain decimal number, ignoring padding."""
    return F.expr(f"{quoted(column)} RLIKE {_PADDED_NUMBER_PATTERN}")


def trim_to_null(column: str) -> Column:
    """Strip padding, returning null if the result is empty. ``trim`` runs first as it removes spaces much faster."""
    return F.expr(
        f"nullif(btrim(trim({quoted(column)}), {literal(PADDING_CHARS)}), '')"
    )


def coerce_numeric(column: str) -> Column:
    """Cast a cell to double, returning null if it is empty or not a plain decimal number."""
    return F.expr(
        f"IF({quoted(column)} RLIKE {_PADDED_NUMBER_PATTERN}, try_cast({quoted(column)} AS DOUBLE), NULL)"
    )
