"""A keyed Parquet table with atomic upserts, for incremental jobs."""

import json
from bisect import bisect_left
from collections.abc import Collection, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast import filesystem
from cohortcast.functions.sql import quoted
from cohortcast.operators.joins import with_join_hint
from cohortcast.runtime import create_local_df

MAX_DELTA_WRITES = 12
# Data folders use Hive-style partition paths: written=VERSION-ID/part=NUMBER/overwrites=BOOLEAN. Only rows in
# an overwrites=true folder can supersede rows from earlier writes.
WRITTEN = "written"
PART = "part"
OVERWRITES = "overwrites"


class _DataPath(NamedTuple):
    """The three path segments of a data folder."""

    written: str
    part: str
    overwrites: str


class KeyedTable:
    """A merge-on-read Parquet table with one row per key, stored as a base plus a few deltas per partition.

    An upsert writes only the incoming rows to new folders, then commits a versioned manifest listing the active
    folders. An interrupted write therefore leaves the previous version readable. When a partition exceeds
    ``max_writes`` writes, its most recent writes are compacted into one. Concurrent writers are not supported.

    ``partition`` names an integer key column. If omitted, the table has a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        partition: str | None = None,
        max_writes: int = MAX_DELTA_WRITES,
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.partition = F.col(partition) if partition else F.lit(0)
        self.max_writes = max_writes

    def version(self) -> int:
        """Return the latest committed version, or 0 if none. Uses binary search to avoid listing all manifests."""

        def is_uncommitted(version: int) -> bool:
            return not filesystem.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_uncommitted)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot. If ``partitions`` is given, all others are pruned before file listing.

        When there are few overwriting rows, Spark broadcasts their keys and avoids a shuffle.
        """
        schema, folders = self._manifest(self.version())
        if partitions is not None:
            selected_parts = {f"{PART}={partition_id}" for partition_id in partitions}
            folders = [folder for folder in folders if folder.part in selected_parts]
        return self._merged(schema, folders).drop(WRITTEN, PART, OVERWRITES)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        version = self.version() + 1
        self._publish(
            version,
            df.schema,
            self._write(df.withColumn(OVERWRITES, F.lit(False)), version),
        )

    def upsert(self, df: DataFrame, overwrites: Column | bool = True) -> None:
        """Upsert ``df``, whose keys must be unique and non-null. Empty input adds no version to an existing table.

        Set ``overwrites`` to false for rows whose key is known to be new, so readers can skip the key lookup.
        """
        version = self.version() + 1
        if version == 1:
            self.replace(df)
            return
        schema, folders = self._manifest(version - 1)
        delta_df = df.withColumn(OVERWRITES, F.lit(overwrites)).to(
            StructType(list(schema)).add(OVERWRITES, "boolean")
        )
        if added := self._write(delta_df, version):
            by_partition = groupby(
                sorted(folders + added, key=lambda folder: folder.part),
                lambda folder: folder.part,
            )
            active = [
                folder
                for _, group in by_partition
                for folder in self._fold(schema, list(group), version)
            ]
            self._publish(version, schema, active)

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the current version. Deleting them is left to a retention job."""
        active = {
            (folder.written, folder.part)
            for folder in self._manifest(self.version())[1]
        }
        return [
            f"{self.folder}/{written}/{part}"
            for written in self._names(self.folder, WRITTEN)
            for part in self._names(f"{self.folder}/{written}", PART)
            if (written, part) not in active
        ]

    def _fold(
        self, schema: StructType, folders: list[_DataPath], version: int
    ) -> list[_DataPath]:
        """Compact a partition's most recent writes if it exceeds ``max_writes``, and return its active folders.

        Beyond the latest two, a write is included only if it is at most twice the total size of the newer ones. Small
        updates therefore never rewrite a large base, and write amplification is logarithmic in the table size.
        """
        if len({folder.written for folder in folders}) <= self.max_writes:
            return folders
        to_compact, total_bytes = [], 0
        for index, (_, group) in enumerate(
            groupby(sorted(folders, reverse=True), lambda folder: folder.written)
        ):
            write_folders = list(group)
            write_bytes = sum(
                filesystem.size(self.spark, self._path(folder))
                for folder in write_folders
            )
            if index >= 2 and write_bytes > 2 * total_bytes:
                break
            to_compact, total_bytes = (
                to_compact + write_folders,
                total_bytes + write_bytes,
            )
        older_folders = [folder for folder in folders if folder not in to_compact]
        overwrites_older = F.col(OVERWRITES).cast("boolean") & F.lit(
            bool(older_folders)
        )
        compacted_df = (
            self._merged(schema, to_compact)
            .drop(WRITTEN)
            .withColumn(OVERWRITES, overwrites_older)
        )
        return older_folders + self._write(compacted_df, version)

    def _merged(self, schema: StructType, folders: Sequence[_DataPath]) -> DataFrame:
        def scan(paths: Sequence[_DataPath]) -> DataFrame:
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.folder)
                .parquet(*map(self._path, paths))
            )

        if not folders:
            return create_local_df(self.spark, [], schema)
        df = scan(folders).alias("earlier")
        if overwrite_folders := [
            folder for folder in folders if folder.overwrites == f"{OVERWRITES}=true"
        ]:
            keys_match = " AND ".join(
                f"earlier.{key} = later.{key}" for key in map(quoted, self.keys)
            )
            is_overwritten = F.expr(
                f"{keys_match} AND earlier.{WRITTEN} < later.{WRITTEN}"
            )
            updated_keys_df = with_join_hint(
                scan(overwrite_folders).select(*map(quoted, self.keys), WRITTEN)
            )
            df = df.join(updated_keys_df.alias("later"), is_overwritten, "left_anti")
        return df

    def _write(self, df: DataFrame, version: int) -> list[_DataPath]:
        with filesystem.draft_folder(
            self.spark, self.folder, f"{WRITTEN}={version:010d}"
        ) as staging:
            df.withColumn(PART, self.partition).write.mode("append").partitionBy(
                PART, OVERWRITES
            ).parquet(staging.path)
            new_folders = [
                _DataPath(staging.name, part, overwrites)
                for part in self._names(staging.path, PART)
                for overwrites in self._names(f"{staging.path}/{part}", OVERWRITES)
            ]
            staging.keep = bool(new_folders)
        return new_folders

    def _names(self, parent: str, column: str) -> list[str]:
        return [
            name
            for name in filesystem.list_names(self.spark, parent)
            if name.startswith(f"{column}=")
        ]

    def _path(self, folder: _DataPath) -> str:
        return "/".join([self.folder, *folder])

    def _publish(
        self, version: int, schema: StructType, folders: Sequence[_DataPath]
    ) -> None:
        manifest = {"schema": schema.toNullable().jsonValue(), "folders": folders}
        filesystem.publish_text(
            self.spark, self._manifest_path(version), json.dumps(manifest)
        )

    def _manifest(self, version: int) -> tuple[StructType, list[_DataPath]]:
        if version == 0:
            raise FileNotFoundError(f"No table has been published in {self.folder}")
        manifest = json.loads(
            filesystem.read_text(self.spark, self._manifest_path(version))
        )
        return StructType.fromJson(manifest["schema"]), list(
            map(_DataPath._make, manifest["folders"])
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/manifests/{version:010d}.json"
