"""A sparse rule ensemble classifier based on RuleFit (Friedman and Popescu, 2008).

A random forest of shallow trees generates candidate rules: the path to each node is a conjunction of threshold
conditions. An L1-regularized (lasso) logistic regression fits the rule weights and shrinks most of them to 0. The
resulting model is interpretable and is evaluated as a single column expression.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.sql import literal, literal_array, named_exprs, quoted
from cohortcast.llm.arrays import lists_to_ragged
from cohortcast.llm.frames import store, work_folder
from cohortcast.runtime import collect_bounded, create_local_df

BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)
RULE_MATCH_EXPR = "substring(holds, number, 1) = X'01'"
RULES_SCHEMA = (
    "rule string, weight double, support double,"
    " conditions array<struct<column: string, is_above: boolean, threshold: double>>"
)


class Condition(NamedTuple):
    """A threshold predicate: ``column > threshold`` if ``is_above``, otherwise ``column <= threshold``."""

    column: str
    is_above: bool
    threshold: float

    @property
    def comparison(self) -> str:
        return ">" if self.is_above else "<="


class Rule(NamedTuple):
    """Adds ``weight`` to the log-odds when all conditions match. ``support`` is the fraction of examples matched."""

    conditions: tuple[Condition, ...]
    weight: float = 0.0
    support: float = 1.0

    def __str__(self) -> str:
        return (
            " and ".join(
                f"{c.column} {c.comparison} {c.threshold:.4g}" for c in self.conditions
            )
            or "always"
        )

    @property
    def sql(self) -> str:
        return " AND ".join(
            f"{quoted(c.column)} {c.comparison} {literal(c.threshold)}"
            for c in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted model. Scoring uses native Spark expressions (no Python UDFs) and supports streaming DataFrames."""

    intercept: float
    rules: tuple[Rule, ...] = ()

    def probability(self) -> Column:
        """Return the probability of label 1. A rule that references a null value does not match."""
        terms = (f"IF({rule.sql}, {literal(rule.weight)}, 0D)" for rule in self.rules)
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([literal(self.intercept), *terms])})))"
        )

    def strongest_objection(self) -> Column:
        """Return the text of the matching rule with the most negative weight, or null if no negative rule matches."""
        negative_rules = sorted(
            (rule for rule in self.rules if rule.weight < 0),
            key=lambda rule: rule.weight,
        )
        return F.coalesce(
            *(F.when(F.expr(rule.sql), str(rule)) for rule in negative_rules),
            F.lit(None).cast("string"),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to one row per rule. The intercept is stored as a rule with no conditions."""
        rules = (Rule((), self.intercept), *self.rules)
        rows = [
            (
                str(rule),
                rule.weight,
                rule.support,
                [c._asdict() for c in rule.conditions],
            )
            for rule in rules
        ]
        return create_local_df(spark, rows, RULES_SCHEMA)

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> Self:
        """Load a model from the output of ``to_table``."""
        rows = collect_bounded(rules_df, "rules")
        intercept_rule, *rules = sorted(
            Rule(tuple(Condition(*c) for c in r.conditions), r.weight, r.support)
            for r in rows
        )
        return cls(intercept_rule.weight, tuple(rules))


@dataclass(frozen=True)
class EnsembleSettings:
    """Training hyperparameters. L1 strength is ``penalty / sqrt(n)`` for n examples, to scale with sampling noise."""

    n_trees: int = 24
    max_conditions: int = 4
    n_thresholds: int = 255
    penalty: float = 0.05
    seed: int = 0


def fit_rule_ensemble(
    train_df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    settings: EnsembleSettings = EnsembleSettings(),
) -> RuleEnsemble:
    """Fit a model on a sample of bounded size. The numeric ``columns`` and 0/1 ``label_col`` must be non-null.

    Examples are sorted deterministically, so the model does not depend on input order or partitioning. Unless both
    classes are present, the result is an intercept-only model that predicts the Laplace-smoothed positive rate.
    """
    with work_folder(train_df.sparkSession):
        train_df = store(
            train_df.select(*map(quoted, (label_col, *columns))), "examples"
        )
        n_rows, n_positive = train_df.agg(
            F.count("*"), F.count_if(F.col(label_col) == 1)
        ).first()
        candidates = (
            _generate_candidate_rules(
                _sort_deterministically(train_df), columns, label_col, settings
            )
            if 0 < n_positive < n_rows
            else []
        )
        if not candidates:
            return RuleEnsemble(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
        # Aggregate examples with the same rule matches and label into one weighted row.
        indicators_df = train_df.select(
            _rule_indicators(candidates, columns).alias("holds"),
            F.col(label_col).alias("label"),
        )
        patterns_df = store(
            indicators_df.groupBy("holds", "label").count(), "rule-patterns"
        )
        return _fit_rule_weights(
            patterns_df,
            _deduplicate_rules(patterns_df, candidates, n_rows),
            settings.penalty / math.sqrt(n_rows),
        )


def _sort_deterministically(df: DataFrame) -> DataFrame:
    return df.coalesce(1).sortWithinPartitions(*map(quoted, df.columns))


def _as_doubles(columns: Sequence[str]) -> Column:
    return F.array(*(F.col(quoted(name)).cast("double") for name in columns))


def _generate_candidate_rules(
    train_df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    settings: EnsembleSettings,
) -> list[Rule]:
    """Train a random forest and return its distinct rules, shortest first."""
    forest = RandomForestClassifier(
        numTrees=settings.n_trees,
        maxDepth=settings.max_conditions,
        maxBins=settings.n_thresholds + 1,
        seed=settings.seed,
    )
    features = array_to_vector(_as_doubles(columns))
    debug_string = forest.fit(
        train_df.select(features, quoted(label_col)).toDF("features", "label")
    ).toDebugString
    return sorted(
        set(tree_paths(debug_string, columns)),
        key=lambda rule: (len(rule.conditions), rule),
    )


def tree_paths(debug_string: str, columns: Sequence[str]) -> Iterator[Rule]:
    """Parse MLlib's ``toDebugString`` into one rule per node path, keeping the tightest bound per column and direction."""
    path: dict[int, Condition] = {}
    for indent, feature, comparison, threshold in BRANCH_PATTERN.findall(debug_string):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            columns[int(feature)], comparison == ">", float(threshold)
        )
        tightest_bounds = {
            (condition.column, condition.is_above): condition
            for condition in path.values()
        }
        yield Rule(tuple(sorted(tightest_bounds.values())))


def _rule_indicators(rules: Sequence[Rule], columns: Sequence[str]) -> Column:
    """Return one byte per rule, 1 if it matches. Uses a UDF, as hundreds of rules are too many for one expression."""

    def evaluate_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = dict(
                zip(
                    columns,
                    lists_to_ragged(batch).values.reshape(-1, len(columns)).T,
                    strict=True,
                )
            )
            matches = [
                np.all(
                    [
                        (values[c.column] > c.threshold) == c.is_above
                        for c in r.conditions
                    ],
                    0,
                )
                for r in rules
            ]
            yield pa.array(map(bytes, np.column_stack(matches)), pa.binary())

    return F.arrow_udf(evaluate_rules, "binary")(_as_doubles(columns))


def _deduplicate_rules(
    patterns_df: DataFrame, rules: Sequence[Rule], n_rows: int
) -> dict[int, Rule]:
    """Deduplicate rules that match the same examples, keeping the first, and key them by 1-based rule number.

    Otherwise the lasso would split one weight across the duplicates.
    """
    exploded_df = patterns_df.selectExpr(
        "*",
        "xxhash64(holds) AS pattern",
        f"explode(sequence(1, {len(rules)})) AS number",
    )
    coverage_df = (
        exploded_df.filter(RULE_MATCH_EXPR)
        .groupBy("number")
        .agg(*named_exprs(n="sum(count)", signature="sum(0BD + pattern)"))
    )
    deduped_df = (
        coverage_df.groupBy("n", "signature")
        .agg(F.min("number").alias("number"))
        .select("number", "n")
    )
    return {
        number: rules[number - 1]._replace(support=n / n_rows)
        for number, n in sorted(deduped_df.collect())
    }


def _fit_rule_weights(
    patterns_df: DataFrame, rules: Mapping[int, Rule], reg_param: float
) -> RuleEnsemble:
    """Fit rule weights with a lasso. Indicators are not standardized, so low-support rules need stronger evidence."""
    indicators = F.expr(
        f"transform({literal_array(rules)}, number -> double({RULE_MATCH_EXPR}))"
    )
    lasso = LogisticRegression(
        elasticNetParam=1.0,
        regParam=reg_param,
        standardization=False,
        weightCol="count",
    )
    model = lasso.fit(
        _sort_deterministically(patterns_df).withColumn(
            "features", array_to_vector(indicators)
        )
    )
    rule_weights = zip(
        rules.values(), model.coefficients.toArray().tolist(), strict=True
    )
    return RuleEnsemble(
        model.intercept,
        tuple(sorted(rule._replace(weight=w) for rule, w in rule_weights if w)),
    )
