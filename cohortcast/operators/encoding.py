"""Imputation, scaling and one-hot encoding, fitted on training data and applicable to any rows.

The corresponding MLlib stages give different results: its imputer does not interpolate the median and its scaler
uses the sample standard deviation. They would also scan the table once per stage and fold, whereas
``fit_encodings`` fits all stages for all folds in the same three passes.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.errors import require_columns
from cohortcast.functions.sql import literal, quoted
from cohortcast.operators.order_statistics import OrderStatistics, Parts, Quantile
from cohortcast.operators.reshape import unpivot_columns
from cohortcast.runtime import collect_bounded, run_concurrently


@dataclass(frozen=True)
class InputSpec:
    """A model's input columns, grouped by encoding type. Missing values must be represented as nulls."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    passthrough: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical, *self.passthrough)


def select_features(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], prefix: str
) -> InputSpec:
    """Select the listed features present in ``df``, plus the indicator columns whose names start with ``prefix``."""
    return InputSpec(
        tuple(column for column in numeric if column in df.columns),
        tuple(column for column in categorical if column in df.columns),
        tuple(column for column in df.columns if column.startswith(prefix)),
    )


class FeatureStats(NamedTuple):
    """Training statistics for one feature. ``levels`` is None for numeric features."""

    feature: str
    n_rows: int
    n_missing: int
    fill_value: float | None
    mean: float | None = None
    sd: float | None = None
    levels: tuple[float, ...] | None = None


class Term(NamedTuple):
    """One column of the design matrix: an indicator for ``code``, a standardised value, or an unscaled value."""

    feature: str
    code: float | None = None
    fill_value: float | None = None
    mean: float | None = None
    sd: float | None = None

    @property
    def filled_sql(self) -> str:
        value_sql = f"CAST({quoted(self.feature)} AS DOUBLE)"
        return (
            value_sql
            if self.fill_value is None
            else f"coalesce({value_sql}, {literal(self.fill_value)})"
        )

    @property
    def sql(self) -> str:
        """The term's value as a SQL expression. A standard deviation of 0 is treated as 1."""
        if self.code is not None:
            return f"IF({self.filled_sql} = {literal(self.code)}, 1D, 0D)"
        if self.mean is None:
            return self.filled_sql
        return f"({self.filled_sql} - {literal(self.mean)}) * {literal(1 / (self.sd or 1.0))}"


def encode_block(terms: Sequence[Term], block: dict[str, np.ndarray]) -> np.ndarray:
    """Evaluate the NumPy equivalent of ``Term.sql`` on a block, one matrix row per term. NaN represents null."""
    fill_values = {
        term.feature: term.fill_value for term in terms if term.fill_value is not None
    }
    imputed = block | {
        name: np.where(np.isnan(block[name]), fill, block[name])
        for name, fill in fill_values.items()
    }
    return np.array(
        [
            (
                (imputed[term.feature] - (term.mean or 0.0)) / (term.sd or 1.0)
                if term.code is None
                else imputed[term.feature] == term.code
            )
            for term in terms
        ],
        dtype=float,
    )


@dataclass(frozen=True)
class Encoding:
    """Fitted preprocessing that transforms input features into a design matrix."""

    stats: tuple[FeatureStats, ...]
    passthrough: tuple[str, ...] = ()

    @property
    def terms(self) -> tuple[Term, ...]:
        """The design matrix columns: numeric features, one indicator per training level, then passthrough columns.

        A feature with no non-null training values has no term, and an unseen level is encoded as all zeros.
        """
        terms = []
        for stats in self.stats:
            if stats.levels is not None:
                terms += [
                    Term(stats.feature, level, stats.fill_value)
                    for level in stats.levels
                ]
            elif stats.fill_value is not None:
                terms.append(
                    Term(stats.feature, None, stats.fill_value, stats.mean, stats.sd)
                )
        return (*terms, *map(Term, self.passthrough))

    def with_passthrough(self, *columns: str) -> "Encoding":
        """Return a copy with additional passthrough columns, which are unscaled and need no fitting."""
        return replace(self, passthrough=(*self.passthrough, *columns))

    def impute(self, df: DataFrame) -> DataFrame:
        """Fill nulls with the training median or mode, and count each row's imputed values in ``n_filled``."""
        fill_values = {
            stats.feature: stats.fill_value
            for stats in self.stats
            if stats.fill_value is not None
        }
        n_filled_sql = (
            " + ".join(
                f"IF({quoted(feature)} IS NULL, 1, 0)" for feature in fill_values
            )
            or "0"
        )
        imputed_columns = {
            feature: F.expr(Term(feature, fill_value=fill).filled_sql)
            for feature, fill in fill_values.items()
        }
        return df.withColumn("n_filled", F.expr(n_filled_sql)).withColumns(
            imputed_columns
        )

    def array_sql(self) -> str:
        """Return a SQL expression for one design matrix row as an array of doubles."""
        return f"CAST(array({', '.join(term.sql for term in self.terms)}) AS ARRAY<DOUBLE>)"

    def design_matrix(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the design matrix in long format, omitting zeros except in standardised numeric terms."""
        term_structs_sql = ", ".join(
            f"({literal(term.feature)} AS feature, {literal(term.code)} AS code, {term.mean is not None} AS is_dense)"
            for term in self.terms
        )
        metadata_sql = f"CAST(array({term_structs_sql}) AS ARRAY<STRUCT<feature: STRING, code: DOUBLE, is_dense: BOOLEAN>>)"
        exploded_df = df.selectExpr(
            *map(quoted, keys), f"posexplode({self.array_sql()}) AS (slot, term_value)"
        )
        sparse_df = exploded_df.selectExpr("*", f"{metadata_sql}[slot] AS term").filter(
            "term_value != 0 OR term.is_dense"
        )
        return sparse_df.select(
            *keys, "slot", "term.feature", "term.code", "term_value"
        )


def fit_encoding(training: DataFrame, spec: InputSpec) -> Encoding:
    """Fit imputation values, scaling parameters and category levels on the training rows."""
    return fit_encodings(training, spec, None, [None])[0]


def fit_encodings(
    df: DataFrame,
    spec: InputSpec,
    fold_column: str | None,
    training_sets: Sequence[Parts],
) -> list[Encoding]:
    """Fit one encoding per training set, each given as a set of values of the integer column ``fold_column``."""
    features = (*spec.numeric, *spec.categorical)
    require_columns(df, features, "encode the model inputs")
    numeric_stats, categorical_stats = run_concurrently(
        df.sparkSession,
        lambda: _compute_numeric_stats(df, spec.numeric, fold_column, training_sets),
        lambda: _compute_categorical_stats(
            df, spec.categorical, fold_column, training_sets
        ),
    )
    feature_stats = numeric_stats | categorical_stats
    return [
        Encoding(
            tuple(feature_stats[name, folds] for name in features), spec.passthrough
        )
        for folds in training_sets
    ]


def _compute_numeric_stats(
    df: DataFrame,
    features: Sequence[str],
    fold_column: str | None,
    training_sets: Sequence[Parts],
) -> dict[tuple[str, Parts], FeatureStats]:
    """Compute each feature's median, and its mean and population standard deviation after median imputation."""
    if not features:
        return {}
    order_stats = OrderStatistics(df, features, fold_column, with_moments=True)
    medians = order_stats.quantiles(
        [
            Quantile(feature, 0.5, folds)
            for feature in features
            for folds in training_sets
        ]
    )
    feature_stats = {}
    for (feature, _, folds), median in medians.items():
        n_missing, n_values, mean, sum_sq_dev, _, _ = order_stats.moments(
            feature, folds
        )
        n_rows, sd = n_missing + n_values, None
        if n_values:
            delta = median - mean
            mean += delta * n_missing / n_rows
            sd = math.sqrt(
                (sum_sq_dev + delta**2 * n_values * n_missing / n_rows) / n_rows
            )
        feature_stats[feature, folds] = FeatureStats(
            feature, n_rows, n_missing, median, mean, sd
        )
    return feature_stats


def _compute_categorical_stats(
    df: DataFrame,
    features: Sequence[str],
    fold_column: str | None,
    training_sets: Sequence[Parts],
) -> dict[tuple[str, Parts], FeatureStats]:
    """Compute each feature's levels and mode, breaking ties by the smallest level."""
    if not features:
        return {}
    long_df = unpivot_columns(
        df.withColumn("_part", F.col(fold_column) if fold_column else F.lit(0)),
        features,
        keep=["_part"],
    )
    count_rows = collect_bounded(
        long_df.groupBy("_part", "measure", "value").count(), "category levels"
    )
    feature_stats = {}
    for folds in training_sets:
        counts_by_feature = {feature: Counter() for feature in features}
        for fold, feature, level, count in count_rows:
            if folds is None or fold in folds:
                counts_by_feature[feature][level] += count
        for feature, level_counts in counts_by_feature.items():
            n_rows = level_counts.total()
            n_missing = level_counts.pop(None, 0)
            levels = tuple(sorted(level_counts))
            most_frequent = max(levels, key=level_counts.get, default=None)
            feature_stats[feature, folds] = FeatureStats(
                feature, n_rows, n_missing, most_frequent, levels=levels
            )
    return feature_stats
