"""Readers for stored tables and for the config tables: load plan, column aliases and price index."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from cohortcast import filesystem, presets
from cohortcast.runtime import collect_bounded

log = logging.getLogger(__name__)

ARCHIVES_SCHEMA = "file_path string, landed_at timestamp_ntz, file_bytes binary"
SCORES_SCHEMA = "row_id bigint, model_name string, score double, outcome int, scored_at timestamp_ntz"
PANEL_SCHEMA = "dupersid string, panel int, start_year int, " + ", ".join(
    f"{name} double" for name in presets.MEASURES
)
PERSON_ROWS_SCHEMA = f"row_id bigint, {PANEL_SCHEMA}, recorded_at timestamp_ntz"

Aliases = Mapping[str, Sequence[str]]


class PlannedSource(NamedTuple):
    """A panel to load: a converted ``table``, or a ``raw`` fixed-width dataset."""

    name: str
    kind: str
    panel: int
    start_year: int


def table_path(folder: str, name: str) -> str:
    """Return a table's path. Names can come from file names, so each is escaped to one non-hidden path segment."""
    segment = quote(name, safe="") or "%"
    if segment[0] in "._":
        segment = f"%{ord(segment[0]):X}{segment[1:]}"
    return f"{folder}/{segment}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read ``NAME.parquet`` from ``folder``, inferring the schema unless one is given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(folder, name))


def read_panel(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a source table. Log a warning and return None if it is missing or its Parquet footer is unreadable."""
    if not filesystem.exists(spark, table_path(folder, name)):
        log.warning("Source %s is absent from %s", name, folder)
        return None
    try:
        return read_table(spark, folder, name)
    except (PySparkException, Py4JJavaError) as error:
        log.warning("Source %s is unreadable: %s", name, str(error).splitlines()[0])
        return None


def _read_config_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str]
) -> list[Row] | None:
    """Collect a config table from Parquet, falling back to hand-edited CSV. Return None if neither exists."""
    if filesystem.exists(spark, table_path(folder, name)):
        config_df = read_table(spark, folder, name)
    elif filesystem.exists(spark, f"{folder}/{name}.csv"):
        config_df = spark.read.csv(
            f"{folder}/{name}.csv", header=True, inferSchema=True
        )
    else:
        return None
    return collect_bounded(config_df.select(*columns), name)


def read_load_plan(
    spark: SparkSession, folder: str, kind: str | None = None
) -> list[PlannedSource]:
    """Return the planned sources sorted by name, optionally filtered by ``kind``."""
    rows = _read_config_table(
        spark,
        folder,
        "load_plan",
        ["source_name", "source_kind", "panel", "start_year"],
    )
    if rows is None:
        raise FileNotFoundError(
            f"{folder} holds neither load_plan.parquet nor load_plan.csv"
        )
    return sorted(
        PlannedSource(*row) for row in rows if kind in (None, row.source_kind)
    )


def read_aliases(spark: SparkSession, folder: str) -> Aliases:
    """Return each measure's source column names in order of preference."""
    rows = _read_config_table(
        spark,
        folder,
        "column_aliases",
        ["canonical_name", "preference", "source_column"],
    )
    if rows is None:
        log.warning("%s has no column_aliases; using the built-in ones", folder)
        return presets.DEFAULT_ALIASES
    aliases: dict[str, list[str]] = {}
    for measure, _, source_column in sorted(rows):
        aliases.setdefault(measure, []).append(source_column)
    return aliases


def read_price_factors(spark: SparkSession, folder: str) -> Mapping[int, float]:
    """Return each year's inflation adjustment factor for converting to base-year dollars."""
    rows = _read_config_table(spark, folder, "price_index", ["price_year", "factor"])
    if rows is None:
        log.warning("%s has no price_index; using the built-in factors", folder)
        return presets.DEFAULT_PRICE_FACTORS
    return dict(rows)
