"""Immutable logistic regression models: scoring rows and serializing to and from coefficient tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import presets
from cohortcast.errors import require_columns
from cohortcast.functions.columns import threshold_flag
from cohortcast.functions.sql import literal, named_exprs, quoted
from cohortcast.operators.encoding import Term
from cohortcast.runtime import collect_bounded, create_local_df

INTERCEPT = "intercept"
COEFFICIENTS_SCHEMA = "slot int, feature string, code double, fill_value double, mean double, sd double, coefficient double"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model and its feature encoding. Scoring is a SQL expression, so it also supports streaming."""

    terms: tuple[Term, ...]
    coefficients: tuple[float, ...]
    intercept: float

    @classmethod
    def from_weights(
        cls,
        weights: Mapping[str, float],
        intercept: float,
        fill_values: Mapping[str, float],
    ) -> Self:
        """Build a model from the weights of unscaled features."""
        terms = tuple(Term(name, fill_value=fill_values.get(name)) for name in weights)
        return cls(terms, tuple(weights.values()), intercept)

    @classmethod
    def from_table(cls, coefficients_df: DataFrame) -> Self:
        """Load a model from the output of ``coefficient_table``."""
        *rows, intercept_row = sorted(
            collect_bounded(
                coefficients_df.select("slot", *Term._fields, "coefficient"),
                "coefficients",
            )
        )
        return cls(
            tuple(Term(*row[1:-1]) for row in rows),
            tuple(row.coefficient for row in rows),
            intercept_row.coefficient,
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per term and the intercept last."""
        term_weights = zip(
            (*self.terms, Term(INTERCEPT)),
            (*self.coefficients, self.intercept),
            strict=True,
        )
        rows = [
            (slot, *term, weight) for slot, (term, weight) in enumerate(term_weights)
        ]
        return create_local_df(spark, rows, COEFFICIENTS_SCHEMA)

    def parameters(self) -> dict[tuple[str, str], float | dict[float, float]]:
        """Return the model parameters on the original feature scale, keyed by (role, feature).

        Each feature has a ``slope`` or a map of ``levels`` to log-odds, and optionally a ``fill`` value for nulls.
        """
        parameters = {("constant", INTERCEPT): self.intercept}
        for term, weight in zip(self.terms, self.coefficients, strict=True):
            if term.fill_value is not None:
                parameters["fill", term.feature] = term.fill_value
            if term.code is None:
                parameters["slope", term.feature] = slope = weight / (term.sd or 1.0)
                parameters["constant", INTERCEPT] -= slope * (term.mean or 0.0)
            else:
                parameters.setdefault(("levels", term.feature), {})[term.code] = weight
        return parameters

    @property
    def constant(self) -> float:
        """The intercept on the original feature scale, in log-odds."""
        return self.parameters()["constant", INTERCEPT]

    def addends_sql(self) -> dict[str, str]:
        """Return a SQL expression for each feature's contribution to the log-odds."""
        return _log_odds_terms_sql(
            {key: literal(value) for key, value in self.parameters().items()}
        )

    def probability_sql(self) -> str:
        """Return a SQL expression for the probability of class 1."""
        return _probability_sql(
            {key: literal(value) for key, value in self.parameters().items()}
        )

    def score_rows(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of class 1, and ``predicted``, the 0/1 prediction."""
        require_columns(df, [term.feature for term in self.terms], "apply the model")
        return with_prediction(df.withColumn("score", F.expr(self.probability_sql())))


def _log_odds_terms_sql(parameters: Mapping[tuple[str, str], str]) -> dict[str, str]:
    contributions = {}
    for (role, feature), parameter in parameters.items():
        value = f"coalesce({quoted(feature)}, {parameters.get(('fill', feature), literal(None))})"
        if role == "slope":
            contributions[feature] = f"{value} * {parameter}"
        elif role == "levels":
            contributions[feature] = (
                f"coalesce(try_element_at({parameter}, {value}), 0D)"
            )
    return contributions


def _probability_sql(parameters: Mapping[tuple[str, str], str]) -> str:
    """Build SQL for the sigmoid of the log-odds, given a SQL expression for each of a model's ``parameters``."""
    return f"1 / (1 + exp(-({' + '.join([parameters['constant', INTERCEPT], *_log_odds_terms_sql(parameters).values()])})))"


def score_by_part(
    df: DataFrame, models: Mapping[int, LogisticModel], part_col: str, output_col: str
) -> DataFrame:
    """Add the predicted probability as ``output_col``, using the model selected by each row's ``part_col``.

    Parameters come from a broadcast lookup table with one row per model. One expression per model would make the
    generated method too large for the JVM to compile. A feature missing from a model does not affect its score.
    """
    params_by_part = {part_id: model.parameters() for part_id, model in models.items()}
    param_cols = {}
    schema_fields = [f"{quoted(part_col)} int"]
    rows = {part_id: [part_id] for part_id in models}
    for role, feature in sorted(set().union(*params_by_part.values())):
        data_type, default = (
            ("map<double, double>", {}) if role == "levels" else ("double", 0.0)
        )
        param_cols[role, feature] = quoted(f"_{role}_{feature}")
        schema_fields.append(f"{param_cols[role, feature]} {data_type} NOT NULL")
        for part_id, model_params in params_by_part.items():
            rows[part_id].append(model_params.get((role, feature), default))
    params_df = create_local_df(
        df.sparkSession, rows.values(), ", ".join(schema_fields)
    )
    return df.join(F.broadcast(params_df), part_col).select(
        *df.columns, *named_exprs(**{output_col: _probability_sql(param_cols)})
    )


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add ``predicted``, which is 1 where ``score`` is strictly above the decision threshold."""
    return scored_df.withColumn(
        "predicted", threshold_flag("score", presets.DECISION_THRESHOLD)
    )
