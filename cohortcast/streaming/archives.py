"""Streaming conversion of incoming archives."""

from pyspark.sql import DataFrame, SparkSession

from cohortcast.functions.sql import named_exprs
from cohortcast.operators.incremental_conversion import IncrementalConversion
from cohortcast.runtime import new_scratch_path
from cohortcast.sources.landing import LandingZone, filter_archives
from cohortcast.streaming.feeds import ARCHIVE_FEED, backfill
from cohortcast.streaming.job import StreamingJob


def build_conversion_job(
    files_df: DataFrame, layouts_dir: str, out_dir: str
) -> StreamingJob:
    """Build a job that adds records to the per-dataset tables and logs every archive, rejected or not, in the ledger.

    The ledger makes replaying a micro-batch after a restart idempotent. Layouts are reloaded for each micro-batch.
    """

    def convert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        IncrementalConversion(spark, out_dir).run(
            batch_df, LandingZone(spark, layouts_dir).layout_files()
        )

    return StreamingJob(
        files_df.sparkSession,
        filter_archives(files_df).writeStream.foreachBatch(convert_batch),
        out_dir,
    )


def stream_convert_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Convert the landed archives as a stream, and return conversion totals per dataset."""
    out_dir = out_dir or new_scratch_path(spark, "streamed-archives")
    backfill(
        spark,
        data_dir,
        out_dir,
        ARCHIVE_FEED,
        lambda df: build_conversion_job(df, data_dir, out_dir),
        in_place,
    )
    return (
        IncrementalConversion(spark, out_dir)
        .ledger()
        .groupBy("dataset")
        .agg(
            *named_exprs(
                n_converted="count_if(status = 'converted')",
                n_rejected="count_if(status != 'converted')",
                n_rows="coalesce(sum(n_rows), 0)",
                n_missing="coalesce(sum(n_missing), 0)",
            )
        )
    )
