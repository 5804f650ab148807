"""Exceptions and validation for invalid job input."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """A table is missing required columns."""


class SingleClassError(ValueError):
    """The training data does not contain both label classes."""


class TooManyRowsError(ValueError):
    """A table that must be small, such as settings or category levels, exceeds its row limit."""


class UnusableModelError(ValueError):
    """A published model is missing or incomplete."""


def require_columns(df: DataFrame, columns: Iterable[str], operation: str) -> None:
    """Raise ``MissingColumnsError`` listing any of ``columns`` that are missing from ``df``."""
    existing = set(df.columns)
    missing = [column for column in columns if column not in existing]
    if missing:
        raise MissingColumnsError(
            f"Cannot {operation}: the table has no column {', '.join(missing)}"
        )
