"""Jobs that ingest layout files and ZIP archives from the landing zone into typed Parquet tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortcast.functions.sql import literal, named_exprs
from cohortcast.operators.conversion import (
    convert_archives,
    log_conversion_summary,
    report_stale_tables,
)
from cohortcast.operators.incremental_conversion import IncrementalConversion
from cohortcast.operators.joins import sort_merge_join
from cohortcast.runtime import new_scratch_path, union_all
from cohortcast.sources import archives, landing, layouts
from cohortcast.sources.landing import LandingZone
from cohortcast.sources.sinks import SMALL_ROW_GROUP_OPTIONS, write_parquet
from cohortcast.sources.tables import table_path

log = logging.getLogger(__name__)


def pair_raw_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Join archives to their layout files by dataset name and flag unmatched files."""
    landing_zone = LandingZone(spark, landing_dir)
    return landing.pair_raw_files(landing_zone.layout_files(), landing_zone.archives())


def layout_catalog(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build a data dictionary for all datasets, with each field's position, width, type and label."""
    return layouts.build_layout_catalog(LandingZone(spark, landing_dir).layout_files())


def layout_labels(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List all layout labels with a ``has_field`` flag. An orphaned label indicates a missing or unparsed field."""
    layout_files_df = LandingZone(spark, landing_dir).layout_files()
    fields_df = (
        layouts.parse_layout_fields(layout_files_df)
        .selectExpr("dataset", "field_name", "true AS has_field")
        .distinct()
    )
    labels_df = sort_merge_join(
        layouts.parse_layout_labels(layout_files_df),
        fields_df,
        ["dataset", "field_name"],
        "left",
    )
    return labels_df.fillna({"has_field": False})


def layout_unmatched_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the layout lines that failed to parse, so fields and labels are not dropped silently."""
    return layouts.find_unmatched_lines(LandingZone(spark, landing_dir).layout_files())


def archive_faults(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run a full integrity check on every archive without converting it, and list those that need redelivery."""
    blocks_df = archives.read_blocks(
        LandingZone(spark, landing_dir).archives(), with_text=False
    )
    return archives.get_archive_statuses(blocks_df).dropna(subset="reason")


def read_zipped_lines(
    spark: SparkSession, landing_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the text lines of all readable archives. Failures and their reasons go to ``unreadable_archives``."""
    out_dir = out_dir or new_scratch_path(spark, "zipped-lines")
    decompressed_df = archives.read_blocks(LandingZone(spark, landing_dir).archives())
    blocks_df = write_parquet(
        decompressed_df, table_path(out_dir, "blocks"), SMALL_ROW_GROUP_OPTIONS
    )
    unreadable_df = archives.get_archive_statuses(blocks_df).dropna(subset="reason")
    report_path = table_path(out_dir, "unreadable_archives")
    if n_unreadable := write_parquet(unreadable_df, report_path).count():
        log.warning(
            "%d archive(s) are unreadable; %s says why", n_unreadable, report_path
        )
    return archives.explode_block_lines(blocks_df).drop("dataset")


def convert_raw_datasets(
    spark: SparkSession, landing_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert all archives into one typed table per dataset under ``tables/``. A bad file does not fail the job.

    Returns one row per archive and per unmatched layout. The same rows, with failure reasons, are written to
    ``conversion_report``. Existing tables that this run does not overwrite are listed in ``stale_tables``.
    """
    out_dir = out_dir or new_scratch_path(spark, "converted")
    landing_zone = LandingZone(spark, landing_dir)
    layout_files_df = landing_zone.layout_files()
    archives_df = landing_zone.archives()
    get_table_path = partial(table_path, f"{out_dir}/tables")
    results_df, converted_datasets = convert_archives(
        archives_df, layouts.read_layouts(layout_files_df), get_table_path
    )
    report_stale_tables(spark, out_dir, converted_datasets)
    unmatched_layouts_df = landing.find_unmatched_layouts(
        layout_files_df, archives_df
    ).drop("layout_file")
    report_df = write_parquet(
        union_all([results_df, unmatched_layouts_df]),
        table_path(out_dir, "conversion_report"),
    )
    log_conversion_summary(report_df)
    return report_df.drop("reason")


def convert_new_archives(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    landed_before: str | None = None,
) -> DataFrame:
    """Incrementally load unprocessed archives into the tables in ``out_dir`` and return the ledger.

    If ``landed_before`` (a UTC timestamp) is set, archives that landed at or after it are deferred to a later run.
    """
    landing_zone = LandingZone(spark, landing_dir)
    archives_df = landing_zone.archives()
    if landed_before:
        archives_df = archives_df.filter(
            f"landed_at < TIMESTAMP_NTZ {literal(landed_before)}"
        )
    conversion = IncrementalConversion(spark, out_dir)
    conversion.run(archives_df, landing_zone.layout_files())
    return conversion.ledger()


def resume_conversion(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    first_cutoff: str = "2024-07-01 00:00:00",
) -> DataFrame:
    """Backfill a landing directory in three incremental runs and report which run processed each archive.

    The first run processes archives that landed before ``first_cutoff``, the second the rest, and the third any
    that arrived in the meantime.
    """
    out_dir = out_dir or new_scratch_path(spark, "resumed")
    for landed_before in (first_cutoff, None, None):
        ledger_df = convert_new_archives(spark, landing_dir, out_dir, landed_before)
    return ledger_df.select(
        "file_path",
        "dataset",
        "status",
        "run_no",
        *named_exprs(n_rows="coalesce(n_rows, 0)"),
    )
