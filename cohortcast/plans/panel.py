"""Jobs that union the survey panels, profile them and select the cohort."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast import presets
from cohortcast.functions.sql import named_exprs
from cohortcast.operators import cohort, harmonize, profile
from cohortcast.operators.reshape import unpivot_columns
from cohortcast.operators.versions import repeated_ids
from cohortcast.plans.inputs import load_cohort, load_layouts, load_person_rows
from cohortcast.runtime import run_concurrently
from cohortcast.sources.tables import (
    PlannedSource,
    read_aliases,
    read_load_plan,
    read_panel,
)


def open_sources(
    spark: SparkSession, folder: str, plan: Sequence[PlannedSource]
) -> dict[PlannedSource, DataFrame]:
    """Read the load plan's tables from ``folder``. Missing or unreadable tables are reported and skipped."""
    dfs = run_concurrently(
        spark, *(partial(read_panel, spark, folder, source.name) for source in plan)
    )
    return {source: df for source, df in zip(plan, dfs, strict=True) if df is not None}


def load_and_stack_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the load plan's survey tables and union them under one schema, resolving column name and type drift."""
    sources, aliases = run_concurrently(
        spark,
        lambda: open_sources(spark, data_dir, read_load_plan(spark, data_dir, "table")),
        lambda: read_aliases(spark, data_dir),
    )
    return harmonize.union_panels(spark, sources, aliases)


def schema_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which column, if any, maps to each measure in each planned source. No column values are read."""
    plan, aliases, layouts = run_concurrently(
        spark,
        lambda: read_load_plan(spark, data_dir),
        lambda: read_aliases(spark, data_dir),
        lambda: load_layouts(spark, data_dir),
    )
    tables = open_sources(
        spark, data_dir, [source for source in plan if source.kind == "table"]
    )
    columns = {source: df.columns for source, df in tables.items()}
    columns |= {
        source: list(layouts[source.name].by_name)
        for source in plan
        if source.kind == "raw" and source.name in layouts
    }
    return harmonize.schema_coverage(
        spark, {source: columns.get(source, []) for source in plan}, aliases
    )


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the stacked panel, with year-1 and year-2 values side by side."""
    preview_columns = [
        "row_id",
        "dupersid",
        "panel",
        "cost_y1",
        "cost_y2",
        "mnhlth_rd1",
        "mnhlth_rd5",
    ]
    return cohort.nans_to_null(
        profile.preview(
            load_person_rows(spark, data_dir), preview_columns, keys=["row_id"]
        )
    )


def panel_inspection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the uncleaned panel: row count, distinct IDs, share with a cost increase, and raw cost distributions."""
    panel_df = cohort.nans_to_null(
        load_person_rows(spark, data_dir).select("dupersid", "cost_y1", "cost_y2")
    )
    overall_stats_df = panel_df.agg(
        *named_exprs(
            overall="(count(*) AS n_rows, count(DISTINCT dupersid) AS n_ids,"
            f" {profile.predicate_rate_sql('cost_y2 > cost_y1')} AS share_cost_rose)"
        )
    )
    cost_stats_df = profile.describe_exact(panel_df, ["cost_y1", "cost_y2"]).withColumn(
        "overall", overall_stats_df.scalar()
    )
    return cost_stats_df.select(
        "measure", "overall.*", "n_missing", *profile.SUMMARY_COLUMNS
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and negative sentinel codes per panel and measure."""
    return profile.null_counts(
        load_person_rows(spark, data_dir), presets.MEASURES, by=["panel"]
    )


def repeated_person_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row and person counts by listing IDs that are duplicated within a panel or reused across panels."""
    panel_df = cohort.nans_to_null(load_person_rows(spark, data_dir))
    return repeated_ids(
        panel_df, presets.PERSON_ID, "panel", ["start_year", *presets.MEASURES]
    )


def clean_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adults without cancer, with sentinel codes set to null and missing costs and counts set to zero."""
    return load_cohort(spark, data_dir).select(
        "row_id", "dupersid", "panel", "start_year", *presets.MEASURES
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cohort filter drops per panel, so that a fully excluded panel does not go unnoticed."""
    return cohort.cohort_attrition(load_person_rows(spark, data_dir), by=["panel"])


def describe_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every cleaned cost, utilization, age and health measure, with exact quartiles."""
    return profile.describe_exact(
        load_cohort(spark, data_dir), cohort.DEFAULT_COHORT_RULES.coded_missing
    ).drop("n_missing")


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the levels of each categorical feature, with their counts and the panel in which they first appear."""
    codes_df = unpivot_columns(
        load_cohort(spark, data_dir),
        presets.CATEGORICAL_INPUTS,
        ["panel"],
        "feature",
        "code",
    )
    return (
        codes_df.filter("code IS NOT NULL")
        .groupBy("feature", "code")
        .agg(*named_exprs(n_rows="count(*)", first_panel="min(panel)"))
        .withColumn(
            "code_order",
            F.row_number().over(Window.partitionBy("feature").orderBy("code")),
        )
        .transform(profile.with_share, ["feature"])
        .select("feature", "code", "code_order", "n_rows", "share", "first_panel")
    )
