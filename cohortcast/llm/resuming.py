"""Checkpointing for long-running jobs, so that completed steps are skipped on restart."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortcast import filesystem
from cohortcast.llm.frames import SHUFFLE_CLEANUP_CONF, work_folder
from cohortcast.runtime import session_settings

log = logging.getLogger(__name__)


def materialize_once(
    spark: SparkSession,
    source_path: str,
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> str:
    """Apply ``transform`` to the Parquet table at ``source_path`` unless already done, and return the output path.

    Each attempt writes a new table under ``output_dir``, then a success marker that points to it. Markers are keyed by
    a fingerprint of the source files, so a completed table is reused until they change, and output from earlier runs
    is never overwritten. Intermediate tables materialized by the transform are deleted once its result is written.
    """
    marker_path = f"{output_dir}/{_table_fingerprint(spark, source_path)}.finished"
    if filesystem.exists(spark, marker_path):
        log.info("%s is finished and is skipped", output_dir)
    else:
        with work_folder(spark), filesystem.draft_folder(
            spark, output_dir, "table"
        ) as staging_dir:
            result_df = transform(spark.read.parquet(source_path))
            with session_settings(spark, SHUFFLE_CLEANUP_CONF):
                result_df.write.mode("append").parquet(staging_dir.path)
            staging_dir.keep = True
        filesystem.publish_text(spark, marker_path, staging_dir.name)
        log.info("Wrote %s", staging_dir.path)
    return f"{output_dir}/{filesystem.read_text(spark, marker_path)}"


def _table_fingerprint(spark: SparkSession, table_path: str) -> str:
    """Hash the paths, sizes and modification times of a table's files without reading their contents."""
    files_df = spark.read.load(table_path, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
