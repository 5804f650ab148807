"""Build the study cohort from the raw panel. Cleaning and filtering need no shuffle and also work on streams."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast import presets
from cohortcast.errors import require_columns
from cohortcast.functions.columns import nan_as_null, negative_as_null
from cohortcast.functions.sql import literal, named_exprs, quoted


@dataclass(frozen=True)
class CohortRules:
    """Cleaning rules and inclusion/exclusion criteria for the cohort. Only the age column is required.

    Children are excluded because their risks differ too much from adults' to share a model. People with a known
    cancer are excluded because it drives cost so strongly that it would mask the weaker signals under study.
    """

    coded_missing: tuple[str, ...] = (
        *presets.COSTS,
        *presets.UTILIZATION_COUNTS,
        *presets.AGES,
        *presets.HEALTH_RATINGS,
    )
    zero_when_missing: tuple[str, ...] = (*presets.COSTS, *presets.UTILIZATION_COUNTS)
    age_column: str = "age_y1"
    minimum_age: float = presets.ADULT_AGE
    exclusion_column: str = "cancer_y1"
    exclusion_code: float = presets.YES_CODE


DEFAULT_COHORT_RULES = CohortRules()


def _existing_columns(frame: DataFrame, columns: Sequence[str]) -> list[str]:
    return [column for column in columns if column in frame.columns]


def _at_least_sql(column: str, minimum: float) -> str:
    return f"{quoted(column)} >= {literal(minimum)} AND NOT isnan({quoted(column)})"


def _not_code_sql(frame: DataFrame, column: str, code: float) -> str:
    return (
        f"{quoted(column)} IS DISTINCT FROM {literal(code)}"
        if column in frame.columns
        else "true"
    )


def nans_to_null(frame: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Replace NaN with null in all floating-point columns except those in ``skip``."""
    float_columns = [
        name
        for name, dtype in frame.dtypes
        if dtype in ("double", "float") and name not in skip
    ]
    return frame.withColumns({name: nan_as_null(name) for name in float_columns})


def null_sentinels(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and the negative sentinel codes for "not asked" and "unknown" with null."""
    return frame.withColumns(
        {
            column: negative_as_null(column)
            for column in _existing_columns(frame, columns)
        }
    )


def zero_fill(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with 0, treating a missing cost or count as "none occurred"."""
    return frame.withColumns(
        {
            name: F.expr(f"coalesce({quoted(name)}, 0)")
            for name in _existing_columns(frame, columns)
        }
    )


def filter_minimum(frame: DataFrame, column: str, minimum: float) -> DataFrame:
    """Keep rows where ``column`` is at least ``minimum``. Rows with null or NaN are dropped."""
    return frame.filter(_at_least_sql(column, minimum))


def exclude_code(frame: DataFrame, column: str, code: float) -> DataFrame:
    """Drop rows where ``column`` equals ``code``. Rows are kept if the value is missing or the column is absent."""
    return frame.filter(_not_code_sql(frame, column, code))


def cohort_condition(
    panel: DataFrame, rules: CohortRules = DEFAULT_COHORT_RULES
) -> str:
    """Return a SQL predicate for cohort membership that never evaluates to null."""
    require_columns(panel, [rules.age_column], "select the cohort")
    meets_min_age = _at_least_sql(rules.age_column, rules.minimum_age)
    return f"coalesce({meets_min_age} AND {_not_code_sql(panel, rules.exclusion_column, rules.exclusion_code)}, false)"


def clean_values(
    panel: DataFrame, rules: CohortRules = DEFAULT_COHORT_RULES
) -> DataFrame:
    """Apply the missing-value rules to every row, regardless of cohort membership."""
    return (
        panel.transform(nans_to_null, skip=rules.coded_missing)
        .transform(null_sentinels, rules.coded_missing)
        .transform(zero_fill, rules.zero_when_missing)
    )


def clean_cohort(
    panel: DataFrame, rules: CohortRules = DEFAULT_COHORT_RULES
) -> DataFrame:
    """Return the cleaned cohort. Filters are applied first so that they are pushed down to the Parquet scan."""
    require_columns(panel, [rules.age_column], "select the cohort")
    adults_df = filter_minimum(panel, rules.age_column, rules.minimum_age)
    return clean_values(
        exclude_code(adults_df, rules.exclusion_column, rules.exclusion_code), rules
    )


def cohort_attrition(
    panel: DataFrame, by: Sequence[str] = (), rules: CohortRules = DEFAULT_COHORT_RULES
) -> DataFrame:
    """Count the rows removed by each successive filter and the rows remaining, in a single pass."""
    meets_min_age = _at_least_sql(rules.age_column, rules.minimum_age)
    in_cohort = cohort_condition(panel, rules)
    return panel.groupBy(*by).agg(
        *named_exprs(
            n_rows="count(*)",
            n_not_adult=f"count(*) - count_if({meets_min_age})",
            n_age_unknown=f"count(*) - count_if({_at_least_sql(rules.age_column, 0)})",
            n_cancer=f"count_if({meets_min_age}) - count_if({in_cohort})",
            n_kept=f"count_if({in_cohort})",
            share_kept=f"try_divide(count_if({in_cohort}), count(*))",
        )
    )
