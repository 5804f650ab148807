"""Jobs that parse and audit the plain-text fixed-width records in the ``record_lines`` table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import presets
from cohortcast.functions.cells import trim_to_null, has_content, is_number
from cohortcast.functions.sql import named_exprs
from cohortcast.operators.conversion import (
    convert_lines,
    find_layout_rejects,
    report_stale_tables,
)
from cohortcast.operators.harmonize import resolve_aliases
from cohortcast.plans.inputs import load_lines_and_layouts
from cohortcast.runtime import (
    run_concurrently,
    new_scratch_path,
    create_local_df,
    ensure_min_partitions,
)
from cohortcast.sources.column_totals import compute_column_totals
from cohortcast.sources.fixed_width import explode_cells, extract_fields
from cohortcast.sources.layouts import Layouts, filter_valid_layouts
from cohortcast.sources.sinks import write_parquet
from cohortcast.sources.tables import read_aliases, read_load_plan, table_path

log = logging.getLogger(__name__)

ID_FIELD = "DUPERSID"
# Marker fields that identify medicine and condition datasets.
MEDICINE_FIELD = "RXNAME"
CONDITION_FIELD = "CONDCODE"
# Longer lines are compared by SHA-256 hash to reduce shuffle size for wide records.
MAX_COMPARED_BYTES = 128
# 2^14 HyperLogLog buckets give a standard error of 0.8%.
ID_SKETCH_BITS = 14


def resolve_fields_by_name(
    lines: DataFrame,
    layouts: Layouts,
    texts: Sequence[str],
    numbers: Sequence[str] = (),
) -> DataFrame:
    """Extract the requested string and numeric columns from the layout fields with matching uppercase names."""
    field_mappings = {
        dataset: {field.name.lower(): field for field in layout.fields}
        for dataset, layout in layouts.items()
    }
    return extract_fields(lines, field_mappings, texts, numbers)


def report_skipped_datasets(lines: DataFrame, layouts: Layouts, out_dir: str) -> None:
    """Write the datasets that have lines but no valid layout to ``skipped_datasets``, with the reason."""
    skipped_df = find_layout_rejects(
        lines.groupBy("dataset").agg(*named_exprs(n_lines="count(*)")), layouts
    )
    path = table_path(out_dir, "skipped_datasets")
    if n_skipped := write_parquet(skipped_df, path).count():
        log.warning("%d dataset(s) have no usable layout; %s says why", n_skipped, path)


def convert_text_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the lines into one typed table per dataset under ``tables/``, and return per-column control totals.

    Datasets without a valid layout are written to ``skipped_datasets``, with the reason. Existing tables that this
    run does not overwrite are listed in ``stale_tables``.
    """
    out_dir = out_dir or new_scratch_path(spark, "converted-text")
    lines, layouts = load_lines_and_layouts(spark, data_dir)
    tables, _ = run_concurrently(
        spark,
        lambda: convert_lines(lines, layouts, f"{out_dir}/tables"),
        lambda: report_skipped_datasets(lines, layouts, out_dir),
    )
    report_stale_tables(spark, out_dir, tables)
    return compute_column_totals(spark, tables).withColumnsRenamed(
        {"table": "dataset", "column": "field_name"}
    )


def parse_medicine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all medicine datasets, whose field positions and widths differ, into one typed table of purchases."""
    lines, layouts = load_lines_and_layouts(spark, data_dir)
    purchases_df = resolve_fields_by_name(
        lines,
        filter_valid_layouts(layouts, having=MEDICINE_FIELD),
        texts=["dupersid", "rxname", "rxcode"],
        numbers=["panel", "rxyear", "rxmonth", "rxqty", "rxpaid"],
    )
    return purchases_df.select(
        "line_id",
        "dataset",
        "dupersid",
        "panel",
        "rxyear",
        "rxmonth",
        "rxname",
        "rxcode",
        "rxqty",
        "rxpaid",
    )


def parse_condition_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all condition datasets into one typed table of reported conditions."""
    lines, layouts = load_lines_and_layouts(spark, data_dir)
    conditions_df = resolve_fields_by_name(
        lines,
        filter_valid_layouts(layouts, having=CONDITION_FIELD),
        texts=["dupersid", "condcode"],
        numbers=["panel", "condyear", "condrnd", "injury", "visits", "agediag"],
    )
    return conditions_df.select(
        "line_id",
        "dataset",
        "dupersid",
        "panel",
        "condyear",
        "condrnd",
        "condcode",
        "injury",
        "visits",
        "agediag",
    )


def fixed_width_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stacked panel directly from the load plan's raw datasets, extracting only the required fields."""
    (lines, layouts), plan, aliases = run_concurrently(
        spark,
        lambda: load_lines_and_layouts(spark, data_dir),
        lambda: read_load_plan(spark, data_dir, "raw"),
        lambda: read_aliases(spark, data_dir),
    )
    layouts_with_id = filter_valid_layouts(layouts, having=ID_FIELD)
    field_mappings = {}
    for source in plan:
        if source.name not in layouts_with_id:
            log.warning(
                "Source %s has no usable layout with a %s field and is skipped",
                source.name,
                ID_FIELD,
            )
            continue
        fields = layouts_with_id[source.name].by_name
        column_to_field = resolve_aliases(fields, aliases) | {
            presets.PERSON_ID: ID_FIELD
        }
        field_mappings[source.name] = {
            column: fields[name] for column, name in column_to_field.items()
        }
    plan_df = create_local_df(
        spark, plan, "dataset string, kind string, panel int, start_year int"
    )
    panel_df = extract_fields(
        lines.join(F.broadcast(plan_df), "dataset"),
        field_mappings,
        [presets.PERSON_ID],
        presets.MEASURES,
    )
    return panel_df.select(
        "line_id", presets.PERSON_ID, "panel", "start_year", *presets.MEASURES
    )


def numeric_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each unparseable value in the numeric fields, which conversion silently coerces to null."""
    lines, layouts = load_lines_and_layouts(spark, data_dir)
    numeric_fields = {
        dataset: [field for field in layout.fields if not field.is_string]
        for dataset, layout in filter_valid_layouts(layouts).items()
    }
    invalid_df = explode_cells(ensure_min_partitions(lines), numeric_fields).filter(
        ~is_number("cell") & has_content("cell")
    )
    return invalid_df.groupBy(
        "dataset", "field_name", trim_to_null("cell").alias("cell_text")
    ).agg(*named_exprs(n_cells="count(*)", first_line_id="min(line_id)"))


def record_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, truncated, overlong and duplicate lines per dataset, checking lengths against its layout."""
    lines, layouts = load_lines_and_layouts(spark, data_dir)
    declared_widths = [
        (dataset, layout.record_width) for dataset, layout in layouts.items()
    ]
    widths_df = create_local_df(
        spark, declared_widths, "dataset string, record_width int"
    )
    line_counts_df = lines.groupBy(
        "dataset",
        has_content("line_text").alias("is_record"),
        *named_exprs(
            length="length(line_text)",
            text=f"IF(octet_length(line_text) > {MAX_COMPARED_BYTES}, sha2(line_text, 256), line_text)",
        ),
    ).agg(*named_exprs(n="count(*)"))

    def count_by_length_sql(comparison: str) -> str:
        return f"IF(record_width IS NULL, NULL, sum(IF(is_record AND length {comparison} record_width, n, 0)))"

    return (
        line_counts_df.join(F.broadcast(widths_df), "dataset", "left")
        .groupBy("dataset", "record_width")
        .agg(
            *named_exprs(
                n_lines="sum(n)",
                n_blank="sum(IF(is_record, 0, n))",
                n_short=count_by_length_sql("<"),
                n_exact=count_by_length_sql("="),
                n_long=count_by_length_sql(">"),
                n_repeated="sum(IF(is_record, n - 1, 0))",
                max_length="max(length)",
            )
        )
    )


def approx_distinct_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct person ID counts, per dataset and overall, using mergeable HyperLogLog sketches."""
    lines, layouts = load_lines_and_layouts(spark, data_dir)
    ids_df = resolve_fields_by_name(
        lines, filter_valid_layouts(layouts, having=ID_FIELD), ["dupersid"]
    )
    sketches_df = ids_df.groupBy("dataset").agg(
        *named_exprs(
            n_lines="count(dupersid)",
            sketch=f"hll_sketch_agg(dupersid, {ID_SKETCH_BITS})",
        )
    )
    rollup_input_df = sketches_df.filter("n_lines > 0").selectExpr(
        "explode(array(dataset, NULL)) AS dataset", "n_lines", "sketch"
    )
    total_placeholder_df = create_local_df(
        spark, [(None, 0, None)], "dataset string, n_lines bigint, sketch binary"
    )
    return (
        rollup_input_df.unionByName(total_placeholder_df)
        .groupBy(*named_exprs(scope="IF(dataset IS NULL, 'all', 'dataset')"), "dataset")
        .agg(
            *named_exprs(
                n_lines="sum(n_lines)",
                approx_ids="hll_sketch_estimate(hll_union_agg(sketch, true))",
            )
        )
    )
