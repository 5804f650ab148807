"""Readers for the landing zone: layouts named ``DATASETsp.txt`` and archives named ``DATASETdat.zip``."""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import filesystem
from cohortcast.functions.sql import named_exprs
from cohortcast.runtime import broadcast_if_small, new_scratch_path, union_all
from cohortcast.sources.tables import read_table, table_path

LAYOUT_SUFFIX = "sp.txt"
ARCHIVE_SUFFIX = "dat.zip"
SCHEME_AND_HOST = r"^\w+:(//[^/]*)?"


class LandingZone(NamedTuple):
    """A folder of raw input files.

    Files are stored either individually, at any depth, or packed one per row in the ``layout_files`` and
    ``data_archives`` tables, which avoids listing millions of small files.
    """

    spark: SparkSession
    folder: str

    def layout_files(self) -> DataFrame:
        """Read layouts as ``dataset``, ``file_name`` and ``file_bytes``, keeping the latest unpacked file per name."""
        if self._is_packed("layout_files"):
            return filter_layout_files(
                read_table(self.spark, self.folder, "layout_files")
            )
        by_name = self._loose(LAYOUT_SUFFIX).groupBy(
            *named_exprs(file_name="substring_index(file_path, '/', -1)")
        )
        return filter_layout_files(
            by_name.agg(
                *named_exprs(file_bytes="max_by(file_bytes, (landed_at, file_path))")
            )
        )

    def archives(self) -> DataFrame:
        """Read archives as ``dataset``, ``file_path``, ``landed_at``, ``n_bytes`` and ``file_bytes``."""
        if self._is_packed("data_archives"):
            packed_df = read_table(self.spark, self.folder, "data_archives")
            return filter_archives(
                packed_df.withColumn(
                    "n_bytes", F.expr("CAST(length(file_bytes) AS BIGINT)")
                )
            )
        return filter_archives(self._loose(ARCHIVE_SUFFIX))

    def _is_packed(self, table: str) -> bool:
        return filesystem.exists(self.spark, table_path(self.folder, table))

    def _loose(self, suffix: str) -> DataFrame:
        root = filesystem.qualify_path(self.spark, self.folder).rstrip("/") + "/"
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
        )
        raw_df = reader.load(self.folder)
        files_df = raw_df.selectExpr(
            f"substr(path, {len(root) + 1}) AS file_path",
            "convert_timezone('UTC', _metadata.file_modification_time) AS landed_at",
            "length AS n_bytes",
            "content AS file_bytes",
        )
        # Spark lists empty files but returns no rows for them. Add them back so failed downloads are reported.
        manifest_path = new_scratch_path(self.spark, "listing")
        filesystem.write_file_manifest(raw_df, manifest_path)
        path = F.url_decode(
            F.replace(
                F.regexp_replace("value", SCHEME_AND_HOST, ""), F.lit("+"), F.lit("%2B")
            )
        )
        relative_path = F.substr(
            path, F.lit(len(re.sub(SCHEME_AND_HOST, "", root)) + 1)
        )
        manifest_df = self.spark.read.text(manifest_path).select(
            relative_path.alias("file_path")
        )
        empty_files_df = manifest_df.join(
            files_df.hint("merge"), "file_path", "left_anti"
        )
        return union_all(
            [
                files_df,
                empty_files_df.selectExpr(
                    "file_path", "0L AS n_bytes", "X'' AS file_bytes"
                ),
            ]
        )


def _strip_suffix(column: str, suffix: str) -> Column:
    return F.expr(f"left({column}, length({column}) - {len(suffix)})")


def filter_layout_files(files_df: DataFrame) -> DataFrame:
    """Keep files whose ``file_name`` has the layout suffix, and add a ``dataset`` column."""
    layouts_df = files_df.filter(F.col("file_name").endswith(LAYOUT_SUFFIX))
    return layouts_df.withColumn("dataset", _strip_suffix("file_name", LAYOUT_SUFFIX))


def filter_archives(files_df: DataFrame) -> DataFrame:
    """Keep files whose ``file_path`` has the archive suffix, and add a ``dataset`` column."""
    archives_df = files_df.filter(F.col("file_path").endswith(ARCHIVE_SUFFIX))
    return archives_df.withColumn(
        "dataset",
        F.substring_index(_strip_suffix("file_path", ARCHIVE_SUFFIX), "/", -1),
    )


def pair_raw_files(layouts_df: DataFrame, archives_df: DataFrame) -> DataFrame:
    """Return one row per archive and per unmatched layout, with status ``paired``, ``no_layout`` or ``no_archive``.

    A full outer join would send all archives of a dataset to one task. Instead, layouts are broadcast
    when small enough, so only the distinct dataset names are shuffled.
    """
    lookup_df = broadcast_if_small(
        layouts_df.selectExpr("dataset", "file_name AS layout_file")
    )
    joined_df = archives_df.join(lookup_df, "dataset", "left").selectExpr(
        "dataset",
        "file_path",
        "layout_file",
        "n_bytes",
        "IF(layout_file IS NULL, 'no_layout', 'paired') AS status",
    )
    return joined_df.unionByName(
        find_unmatched_layouts(layouts_df, archives_df), allowMissingColumns=True
    )


def find_unmatched_layouts(layouts_df: DataFrame, archives_df: DataFrame) -> DataFrame:
    """Return the layouts whose dataset has no archive."""
    unmatched_df = layouts_df.join(
        archives_df.select("dataset").distinct().hint("merge"), "dataset", "left_anti"
    )
    return unmatched_df.selectExpr(
        "dataset", "file_name AS layout_file", "'no_archive' AS status"
    )
