"""Convert fixed-width deliveries containing many datasets into one typed Parquet table per dataset.

Each table has its own schema and therefore needs its own write. To avoid scanning the whole delivery for every
write, a single pass first stages the records, partitioned by dataset. There is no shuffle by dataset, so skew is
not a problem: a dataset with a third of all lines gets a third of the tasks.
"""

import logging
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import filesystem
from cohortcast.functions.cells import has_content
from cohortcast.functions.sql import named_exprs
from cohortcast.runtime import (
    checkpoint,
    collect_bounded,
    run_concurrently,
    get_scratch_root,
    create_local_df,
    ensure_min_partitions,
    union_all,
)
from cohortcast.sources.archives import (
    explode_block_lines,
    get_archive_statuses,
    read_blocks,
)
from cohortcast.sources.fixed_width import (
    parse_to_chunks,
    read_fixed_width,
    aggregate_chunk_counts,
    decode_chunk_records,
)
from cohortcast.sources.layouts import Layouts, filter_valid_layouts
from cohortcast.sources.sinks import SMALL_ROW_GROUP_OPTIONS, write_parquet
from cohortcast.sources.tables import table_path

log = logging.getLogger(__name__)

REPORT_SCHEMA = "dataset string, file_path string, status string, n_rows bigint, n_cols int, n_missing bigint, reason string"
# Below this many cells, an extra task and output file are not worth the overhead.
MIN_CELLS_PER_TASK = 2_000_000


class _StagedDatasets:
    """Rows of the given datasets, written once to a staging directory with one partition per dataset."""

    def __init__(self, df: DataFrame, datasets: Iterable[str], staging_path: str):
        self._spark = df.sparkSession
        self._schema = df.schema
        self._folder = staging_path
        slots = {dataset: slot for slot, dataset in enumerate(datasets)}
        keyed_df = df.join(
            F.broadcast(
                create_local_df(self._spark, slots.items(), "dataset string, slot int")
            ),
            "dataset",
        )
        keyed_df.write.mode("append").options(**SMALL_ROW_GROUP_OPTIONS).partitionBy(
            "slot"
        ).parquet(staging_path)
        written_dirs = set(filesystem.list_names(self._spark, staging_path))
        self.subfolders = {
            dataset: f"slot={slot}"
            for dataset, slot in slots.items()
            if f"slot={slot}" in written_dirs
        }

    def all_rows(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._folder).drop("slot")

    def rows_of(self, dataset: str) -> DataFrame:
        if dataset not in self.subfolders:
            return create_local_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(
            f"{self._folder}/{self.subfolders[dataset]}"
        )


def _build_table_writers(
    datasets: Iterable[str],
    layouts: Layouts,
    read_records: Callable[[str], DataFrame],
    get_path: Callable[[str], str],
) -> list[Callable[[], None]]:
    """Return one write callable per dataset. The widest tables come first because they take longest to write."""

    def write_table(dataset: str) -> None:
        read_records(dataset).write.mode("overwrite").parquet(get_path(dataset))

    return [
        partial(write_table, dataset)
        for dataset in sorted(datasets, key=lambda name: -len(layouts[name].fields))
    ]


def convert_lines(
    lines_df: DataFrame, layouts: Layouts, tables_dir: str
) -> dict[str, DataFrame]:
    """Convert plain-text lines and return the written tables. Datasets without a valid layout are skipped."""
    spark = lines_df.sparkSession
    records_df = lines_df.select("dataset", "line_text").filter(
        has_content("line_text")
    )
    get_path = partial(table_path, tables_dir)
    with filesystem.draft_folder(
        spark, get_scratch_root(spark), "staging"
    ) as staging_dir:
        staging = _StagedDatasets(
            records_df, filter_valid_layouts(layouts), staging_dir.path
        )
        datasets = list(staging.subfolders)

        def read_records(dataset: str) -> DataFrame:
            return read_fixed_width(staging.rows_of(dataset), layouts[dataset])

        run_concurrently(
            spark, *_build_table_writers(datasets, layouts, read_records, get_path)
        )
    return {
        dataset: spark.read.schema(layouts[dataset].schema).parquet(get_path(dataset))
        for dataset in datasets
    }


def convert_archives(
    archives_df: DataFrame, layouts: Layouts, get_path: Callable[[str], str]
) -> tuple[DataFrame, list[str]]:
    """Convert archives to tables at ``get_path(dataset)``. Return a per-archive report and the datasets written.

    The status is ``converted``, ``bad_archive``, ``bad_layout`` or ``no_layout``. Converted archives report their
    record, field and null cell counts; all others have a ``reason`` and contribute no rows.
    Each cell is parsed once, and both the tables and the report are built from the parsed cells.
    """
    spark = archives_df.sparkSession
    valid_layouts = filter_valid_layouts(layouts)
    rejects_df = find_layout_rejects(
        archives_df.select("dataset", "file_path"), layouts
    )
    with filesystem.draft_folder(
        spark, get_scratch_root(spark), "staging"
    ) as staging_dir:
        decompressed_df = read_blocks(
            archives_df.filter(F.col("dataset").isin(list(valid_layouts)))
        )
        blocks_df = write_parquet(
            decompressed_df, f"{staging_dir.path}/text", SMALL_ROW_GROUP_OPTIONS
        )
        valid_datasets_df = (
            get_archive_statuses(blocks_df)
            .filter("reason IS NULL")
            .select("dataset")
            .distinct()
        )
        staging, datasets = run_concurrently(
            spark,
            lambda: _StagedDatasets(
                parse_to_chunks(
                    explode_block_lines(blocks_df), valid_layouts, "file_path"
                ),
                valid_layouts,
                f"{staging_dir.path}/cells",
            ),
            lambda: [
                row.dataset for row in collect_bounded(valid_datasets_df, "datasets")
            ],
        )
        row_counts_df = (
            staging.all_rows()
            .selectExpr("dataset", "inline(counts)")
            .groupBy("dataset")
            .sum("n_rows")
        )
        row_counts = dict(collect_bounded(row_counts_df, "datasets"))

        def read_records(dataset: str) -> DataFrame:
            # Scans are split by bytes, but write cost scales with cells, and a tiny file can hold millions of codes.
            n_partitions = (
                row_counts.get(dataset, 0)
                * len(valid_layouts[dataset].fields)
                // MIN_CELLS_PER_TASK
            )
            return decode_chunk_records(
                ensure_min_partitions(staging.rows_of(dataset), n_partitions),
                valid_layouts[dataset],
            )

        writers = _build_table_writers(datasets, valid_layouts, read_records, get_path)
        archive_report_df = _build_archive_report(
            get_archive_statuses(blocks_df), staging.all_rows(), valid_layouts
        )
        report_df = union_all(
            [create_local_df(spark, [], REPORT_SCHEMA), archive_report_df, rejects_df]
        )
        return (
            run_concurrently(spark, partial(checkpoint, report_df), *writers)[0],
            datasets,
        )


def report_stale_tables(
    spark: SparkSession, out_dir: str, written_datasets: Iterable[str]
) -> None:
    """Record in ``stale_tables`` the tables under ``tables/`` that this run did not write.

    A stale table may be the last good copy of its dataset, so it is kept and flagged with a ``_STALE`` marker file.
    """
    tables_dir = f"{out_dir}/tables"
    existing_paths = {
        f"{tables_dir}/{name}" for name in filesystem.list_names(spark, tables_dir)
    }
    candidate_paths = existing_paths.difference(
        table_path(tables_dir, dataset) for dataset in written_datasets
    )
    stale_paths = sorted(
        path for path in candidate_paths if filesystem.exists(spark, f"{path}/_SUCCESS")
    )
    for path in stale_paths:
        log.warning(
            "%s is left from an earlier run; this one converted nothing for it", path
        )
        filesystem.write_text(
            spark, f"{path}/_STALE", "The latest conversion did not write this table.\n"
        )
    write_parquet(
        create_local_df(spark, zip(stale_paths), "path string").coalesce(1),
        table_path(out_dir, "stale_tables"),
    )


def find_layout_rejects(df: DataFrame, layouts: Layouts) -> DataFrame:
    """Return rows whose ``dataset`` has no valid layout, with ``status`` (no_layout or bad_layout) and ``reason``."""
    layout_errors = [
        (dataset, layout.fault) for dataset, layout in layouts.items() if layout.fault
    ]
    return (
        df.filter(~F.col("dataset").isin(list(filter_valid_layouts(layouts))))
        .join(
            F.broadcast(
                create_local_df(
                    df.sparkSession, layout_errors, "dataset string, fault string"
                )
            ),
            "dataset",
            "left",
        )
        .select(
            *df.columns,
            *named_exprs(
                status="IF(fault IS NULL, 'no_layout', 'bad_layout')",
                reason="nvl(fault, 'no layout has landed')",
            ),
        )
    )


def _build_archive_report(
    statuses_df: DataFrame, chunks_df: DataFrame, layouts: Layouts
) -> DataFrame:
    field_counts = [
        (dataset, len(layout.fields)) for dataset, layout in layouts.items()
    ]
    field_counts_df = create_local_df(
        statuses_df.sparkSession, field_counts, "dataset string, n_fields int"
    )
    return (
        statuses_df.join(F.broadcast(field_counts_df), "dataset")
        .join(
            aggregate_chunk_counts(chunks_df, "file_path").hint("merge"),
            "file_path",
            "left",
        )
        .select(
            "dataset",
            "file_path",
            "reason",
            *named_exprs(
                status="IF(reason IS NULL, 'converted', 'bad_archive')",
                n_rows="IF(reason IS NULL, coalesce(n_rows, 0), NULL)",
                n_cols="IF(reason IS NULL, n_fields, NULL)",
                n_missing="IF(reason IS NULL, coalesce(n_missing, 0), NULL)",
            ),
        )
    )


def log_conversion_summary(report_df: DataFrame) -> None:
    """Log a count and an example for each status in a conversion report. Failures are logged as warnings."""
    summary_df = report_df.groupBy("status").agg(
        *named_exprs(n="count(*)", example="min(coalesce(file_path, dataset))")
    )
    for status, count, example in sorted(collect_bounded(summary_df, "statuses")):
        log.log(
            logging.INFO if status == "converted" else logging.WARNING,
            "%s: %d, such as %s",
            status,
            count,
            example,
        )
