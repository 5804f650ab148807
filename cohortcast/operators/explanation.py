"""Explain logistic model scores as per-feature log-odds contributions relative to a background mean.

The model is additive, so contributions are exact and need no sampling. Background means are embedded in the plan as
literals and features are ranked within each row, so explaining needs no shuffle and supports streaming DataFrames.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.errors import require_columns
from cohortcast.functions.sql import literal, named_exprs, quoted
from cohortcast.operators.scoring import LogisticModel
from cohortcast.runtime import collect_bounded, create_local_df

IMPORTANCE_SCHEMA = "rank int, feature string, mean_abs_contribution double, mean_contribution double, n_first bigint"


@dataclass(frozen=True)
class Explainer:
    """A logistic model and the mean log-odds term of each of its inputs."""

    model: LogisticModel
    averages: Mapping[str, float]

    @classmethod
    def against(cls, model: LogisticModel, background_df: DataFrame) -> Self:
        """Build an explainer from the unweighted, null-imputed means of ``background_df``, usually the training set."""
        terms = model.addends_sql()
        require_columns(background_df, terms, "explain the model")
        n_rows, *means = background_df.agg(
            F.count("*"), *(F.avg(F.expr(sql)) for sql in terms.values())
        ).first()
        if not n_rows:
            raise ValueError(
                "Cannot explain the model: there are no rows to compare with"
            )
        return cls(model, dict(zip(terms, means, strict=True)))

    @property
    def base_log_odds(self) -> float:
        """The mean log-odds of the background rows."""
        return math.fsum([self.model.constant, *self.averages.values()])

    def explain(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        feature_groups: Mapping[str, Sequence[str]],
    ) -> DataFrame:
        """Return one row per input row and feature, with the feature's contribution to the log-odds.

        The output columns are ``keep_cols``, ``feature``, ``contribution``, ``reason_rank`` and ``base_log_odds``.

        ``feature_groups`` maps feature names to inputs and must include each model input exactly once, so that a row's
        contributions sum to its log-odds minus the base log-odds. Inputs that the model does not use contribute 0.
        Rank 1 is the feature that raises the score most, and ties are broken by name.
        """
        terms = self.model.addends_sql()
        if sorted(
            name
            for inputs in feature_groups.values()
            for name in inputs
            if name in terms
        ) != sorted(terms):
            raise ValueError(
                f"The features must hold each of these inputs once: {', '.join(terms)}"
            )

        def build_reason_sql(feature: str, inputs: Sequence[str]) -> str:
            negated_terms = (
                f"({literal(self.averages[name])} - {terms[name]})"
                for name in inputs
                if name in terms
            )
            return f"struct({' + '.join(['0D', *negated_terms])} AS negated, {literal(feature)} AS feature)"

        reasons_sql = ", ".join(
            build_reason_sql(*group) for group in feature_groups.items()
        )
        ranked_df = df.selectExpr(
            *map(quoted, keep_cols),
            f"posexplode(sort_array(array({reasons_sql}))) AS (_place, _reason)",
        )
        output_exprs = named_exprs(
            feature="_reason.feature",
            contribution="0D - _reason.negated",
            reason_rank="_place + 1",
            base_log_odds=literal(self.base_log_odds),
        )
        return ranked_df.select(*map(quoted, keep_cols), *output_exprs)


def rank_feature_importance(contributions_df: DataFrame) -> DataFrame:
    """Rank the features in the output of ``Explainer.explain`` by mean absolute contribution, then by name.

    ``mean_contribution`` measures drift from the background data, and ``n_first`` counts the rows in which the
    feature ranks first.
    """
    agg_exprs = named_exprs(
        strength="avg(abs(contribution))",
        drift="avg(contribution)",
        n_first="count_if(reason_rank = 1)",
    )
    rows = collect_bounded(
        contributions_df.groupBy("feature").agg(*agg_exprs), "features"
    )
    rows.sort(key=lambda row: (-row.strength, row.feature))
    return create_local_df(
        contributions_df.sparkSession,
        [(rank, *row) for rank, row in enumerate(rows, 1)],
        IMPORTANCE_SCHEMA,
    )
