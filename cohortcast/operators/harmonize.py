"""Map panels with differing column names and types onto a canonical schema."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from cohortcast import presets
from cohortcast.functions.sql import named_exprs, quoted
from cohortcast.runtime import create_local_df, union_all
from cohortcast.sources.tables import PANEL_SCHEMA, Aliases, PlannedSource

log = logging.getLogger(__name__)

COVERAGE_SCHEMA = "source_name string, canonical_name string, panel int, source_column string, n_candidates int, status string"


def find_available_aliases(
    columns: Iterable[str], aliases: Aliases
) -> dict[str, list[tuple[str, str]]]:
    """Return each measure's matching ``(alias, source column)`` pairs in priority order, ignoring case."""
    columns_by_lowercase = {column.lower(): column for column in columns}
    return {
        measure: [
            (alias, columns_by_lowercase[alias.lower()])
            for alias in candidates
            if alias.lower() in columns_by_lowercase
        ]
        for measure, candidates in aliases.items()
    }


def resolve_aliases(columns: Iterable[str], aliases: Aliases) -> dict[str, str]:
    """Map each measure to its source column. Only the schema is used, so a null never falls back to another alias."""
    return {
        measure: matches[0][1]
        for measure, matches in find_available_aliases(columns, aliases).items()
        if matches
    }


def is_optional(measure: str) -> bool:
    return any(marker in measure for marker in presets.OPTIONAL_MEASURE_MARKERS)


def harmonize_columns(
    source_df: DataFrame,
    aliases: Aliases,
    id_column: str,
    measures: Sequence[str] = presets.MEASURES,
) -> DataFrame:
    """Select the person ID as a string and each measure as a double. NaNs and unresolved measures become null."""
    person_id_sql = quoted(id_column)
    if isinstance(source_df.schema[id_column].dataType, FractionalType):
        person_id_sql = f"try_cast({person_id_sql} AS DECIMAL(38, 0))"
    resolved_cols = {
        measure: quoted(column)
        for measure, column in resolve_aliases(source_df.columns, aliases).items()
    }
    measure_exprs = {
        measure: f"nanvl(try_cast({resolved_cols.get(measure, 'NULL')} AS DOUBLE), NULL)"
        for measure in measures
    }
    return source_df.select(
        *named_exprs(
            **{presets.PERSON_ID: f"CAST({person_id_sql} AS STRING)"}, **measure_exprs
        )
    )


def tag_panel(df: DataFrame, panel: int, start_year: int) -> DataFrame:
    """Add ``panel`` and ``start_year`` as literal columns."""
    return df.withColumns({"panel": F.lit(panel), "start_year": F.lit(start_year)})


def union_panels(
    spark: SparkSession, sources: Mapping[PlannedSource, DataFrame], aliases: Aliases
) -> DataFrame:
    """Union all sources under the canonical schema. Sources without a person ID column are logged and skipped."""
    panel_dfs = [create_local_df(spark, [], PANEL_SCHEMA)]
    for source, source_df in sources.items():
        id_column = next(
            (
                column
                for column in source_df.columns
                if column.lower() == presets.PERSON_ID
            ),
            None,
        )
        if id_column is None:
            log.warning(
                "Source %s has no %s column and is skipped",
                source.name,
                presets.PERSON_ID,
            )
            continue
        resolved_cols = resolve_aliases(source_df.columns, aliases)
        if unresolved := [
            name
            for name in presets.MEASURES
            if name not in resolved_cols and not is_optional(name)
        ]:
            log.warning(
                "Source %s has no column for %s", source.name, ", ".join(unresolved)
            )
        panel_dfs.append(
            tag_panel(
                harmonize_columns(source_df, aliases, id_column),
                source.panel,
                source.start_year,
            )
        )
    return union_all(panel_dfs)


def schema_coverage(
    spark: SparkSession,
    columns_by_source: Mapping[PlannedSource, Sequence[str]],
    aliases: Aliases,
) -> DataFrame:
    """Report which alias will be loaded for each source and measure.

    The status is ``found``, ``optional`` or ``missing``; it is ``no_source`` for a source without columns.
    """
    rows = []
    for source, columns in columns_by_source.items():
        for measure, matches in find_available_aliases(columns, aliases).items():
            if matches:
                status = "found"
            elif not columns:
                status = "no_source"
            else:
                status = "optional" if is_optional(measure) else "missing"
            rows.append(
                (
                    source.name,
                    measure,
                    source.panel,
                    matches[0][0] if matches else None,
                    len(matches),
                    status,
                )
            )
    return create_local_df(spark, rows, COVERAGE_SCHEMA)
