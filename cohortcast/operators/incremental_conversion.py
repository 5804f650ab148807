"""Incremental archive conversion that can resume after an interruption without losing or duplicating records."""

import json
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast import filesystem
from cohortcast.operators.conversion import (
    REPORT_SCHEMA,
    convert_archives,
    log_conversion_summary,
)
from cohortcast.operators.joins import sort_merge_join
from cohortcast.runtime import broadcast_if_small, create_local_df
from cohortcast.sources.keyed_table import KeyedTable
from cohortcast.sources.layouts import Layout, read_layouts
from cohortcast.sources.sinks import write_parquet
from cohortcast.sources.tables import table_path

log = logging.getLogger(__name__)

# Field names never contain a hyphen, so they cannot collide with this partition column.
RUN_PARTITION_COLUMN = "run-no"
SCHEMA_FILE_NAME = "_schema.json"
DISCARDED_MARKER_FILE = "_DISCARDED"


class IncrementalConversion:
    """Maintains per-dataset tables partitioned by run, and a ledger of processed archives.

    Run N writes to ``tables/DATASET.parquet/run-no=N`` and commits by upserting its archives into the ledger last.
    An interrupted run is therefore retried under the same number and overwrites its partial output.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.tables_dir = f"{out_dir}/tables"
        self._ledger = KeyedTable(spark, f"{out_dir}/ledger", ["file_path"])

    def ledger(self) -> DataFrame:
        """Return the conversion report for all processed archives, with the ``run_no`` that processed each."""
        if self._ledger.version() == 0:
            return create_local_df(self.spark, [], f"{REPORT_SCHEMA}, run_no int")
        return self._ledger.read()

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset's records from all committed runs. Fields missing from a run's layout are null for that run."""
        last_committed_run = self._ledger.version()
        schema = self._stored_schema(dataset, last_committed_run)
        if not schema:
            raise FileNotFoundError(
                f"No archive of {dataset} has been converted into {self.tables_dir}"
            )
        df = self.spark.read.schema(schema).parquet(
            table_path(self.tables_dir, dataset)
        )
        return df.filter(F.col(RUN_PARTITION_COLUMN) <= last_committed_run).drop(
            RUN_PARTITION_COLUMN
        )

    def run(self, archives_df: DataFrame, layout_files_df: DataFrame) -> None:
        """Convert the archives whose paths are not yet in the ledger. If there are none, no run is committed.

        Layouts may add or remove fields between runs. If a layout changes a stored field's type, its archives are
        rejected as ``bad_layout``, with the type conflict as the reason.
        """
        run_no = self._ledger.version() + 1
        self._discard_leftovers(run_no)
        new_archives_df = archives_df if run_no == 1 else self._unhandled(archives_df)
        if new_archives_df is None:
            log.info("No new archives")
            return

        def get_partition_path(dataset: str) -> str:
            return f"{table_path(self.tables_dir, dataset)}/{RUN_PARTITION_COLUMN}={run_no}"

        layouts = read_layouts(layout_files_df)
        stored_schemas = {
            dataset: self._stored_schema(dataset, run_no - 1) for dataset in layouts
        }
        checked_layouts = {
            name: replace(
                layout, conflict=_find_type_conflict(stored_schemas[name], layout)
            )
            for name, layout in layouts.items()
        }
        report_df, converted_datasets = convert_archives(
            new_archives_df, checked_layouts, get_partition_path
        )
        for dataset in converted_datasets:
            new_fields = [
                field
                for field in layouts[dataset].schema
                if field.name not in stored_schemas[dataset].names
            ]
            merged_schema = StructType([*stored_schemas[dataset], *new_fields])
            filesystem.write_text(
                self.spark,
                f"{get_partition_path(dataset)}/{SCHEMA_FILE_NAME}",
                merged_schema.json(),
            )
        self._ledger.upsert(
            report_df.withColumn("run_no", F.lit(run_no)), overwrites=False
        )
        log_conversion_summary(report_df)

    def _stored_schema(self, dataset: str, last_run: int) -> StructType:
        """Return a dataset's merged schema as of ``last_run``, or an empty schema if nothing had been written."""
        table_dir = table_path(self.tables_dir, dataset)
        partition_specs = (
            name.partition("=") for name in filesystem.list_names(self.spark, table_dir)
        )
        for run_no in sorted(
            (
                int(value)
                for column, _, value in partition_specs
                if column == RUN_PARTITION_COLUMN
            ),
            reverse=True,
        ):
            schema_path = (
                f"{table_dir}/{RUN_PARTITION_COLUMN}={run_no}/{SCHEMA_FILE_NAME}"
            )
            if run_no <= last_run and filesystem.exists(self.spark, schema_path):
                return StructType.fromJson(
                    json.loads(filesystem.read_text(self.spark, schema_path))
                )
        return StructType()

    def _discard_leftovers(self, run_no: int) -> None:
        """Overwrite an interrupted run's partitions with empty data, regardless of any layout changes since."""
        for table_name in filesystem.list_names(self.spark, self.tables_dir):
            partition_dir = (
                f"{self.tables_dir}/{table_name}/{RUN_PARTITION_COLUMN}={run_no}"
            )
            file_names = filesystem.list_names(self.spark, partition_dir)
            if file_names and DISCARDED_MARKER_FILE not in file_names:
                log.warning("Discarding what a stopped run wrote to %s", partition_dir)
                write_parquet(
                    create_local_df(self.spark, [], "`no-field` int"), partition_dir
                )
                filesystem.write_text(
                    self.spark, f"{partition_dir}/{DISCARDED_MARKER_FILE}", ""
                )

    def _unhandled(self, archives_df: DataFrame) -> DataFrame | None:
        """Return the archives that are not in the ledger, or None if there are none.

        New archives are identified by path alone. Filtering on their earliest arrival time then lets the
        scan skip the contents of older archives.
        """
        new_paths_df = sort_merge_join(
            archives_df.select("file_path", "landed_at"),
            self.ledger(),
            "file_path",
            "left_anti",
        )
        new_paths_df = broadcast_if_small(
            new_paths_df.selectExpr("file_path", "string(landed_at) AS arrival")
        )
        n_new, earliest_arrival = new_paths_df.agg(
            F.count("*"), F.min("arrival")
        ).first()
        if n_new == 0:
            return None
        recent_df = archives_df.filter(
            F.col("landed_at").isNull() | (F.col("landed_at") >= earliest_arrival)
        )
        return recent_df.join(new_paths_df, "file_path", "left_semi")


def _find_type_conflict(stored_schema: StructType, layout: Layout) -> str | None:
    stored_types = {field.name: field.dataType for field in stored_schema}
    changed_fields = [
        field.name
        for field in layout.schema
        if stored_types.get(field.name, field.dataType) != field.dataType
    ]
    return (
        f"the layout changes the stored type of {', '.join(changed_fields)}"
        if changed_fields
        else None
    )
