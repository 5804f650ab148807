"""Read a folder of incoming files as a stream, and backfill streaming jobs from stored tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortcast import filesystem
from cohortcast.functions.sql import named_exprs
from cohortcast.sources import tables
from cohortcast.streaming.job import StreamingJob

MIN_BACKFILL_BATCHES = 3
MAX_FILES_PER_BATCH = 4000
# By default, Spark ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


class Feed(NamedTuple):
    """An input feed, defined by its history table and schema."""

    table: str
    schema: str

    def stream(
        self, spark: SparkSession, folder: str, **options: str | int
    ) -> DataFrame:
        """Stream the Parquet files that arrive in ``folder``. ``options`` are passed to Spark's file source."""
        defaults = {
            "maxFilesPerTrigger": MAX_FILES_PER_BATCH,
            "maxFileAge": MAX_FILE_AGE,
        }
        return (
            spark.readStream.schema(self.schema)
            .options(**defaults | options)
            .parquet(folder)
        )


ARCHIVE_FEED = Feed("data_archives", tables.ARCHIVES_SCHEMA)
PERSON_FEED = Feed("person_panel", tables.PERSON_ROWS_SCHEMA)
SCORE_FEED = Feed("model_scores", tables.SCORES_SCHEMA)


def backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    feed: Feed,
    build_job: Callable[[DataFrame], StreamingJob],
    in_place: bool = False,
) -> None:
    """Run a job over a feed's full history. Later calls resume from the checkpoint and pick up new files.

    By default, rows are first staged and split into files for several micro-batches. A new job processes one file
    and stops, so that errors surface early. It then restarts from its checkpoint and processes the rest.

    ``in_place`` skips staging and reads the table's files directly, which suits a large append-only table. This
    setting cannot change between runs, because the checkpoint tracks processed files by path.
    """
    staging_dir = f"{out_dir}/history"
    in_place_job = build_job(_read_table_stream(spark, data_dir, feed))
    if (
        in_place_job.has_progress()
        and filesystem.exists(spark, staging_dir) == in_place
    ):
        raise ValueError(
            f"The job in {out_dir} was started with in_place={not in_place}, and would take rows twice"
        )
    if in_place:
        in_place_job.catch_up()
        return

    inbox_dir = _stage_history(spark, data_dir, feed, staging_dir)
    files_df = spark.read.format("binaryFile").load(inbox_dir)
    n_files, first_file = files_df.agg(
        *named_exprs(n_files="count(*)", first="min(substring_index(path, '/', -1))")
    ).first()
    files_per_batch = min(
        MAX_FILES_PER_BATCH, max(1, n_files // (MIN_BACKFILL_BATCHES - 1))
    )
    full_job = build_job(
        feed.stream(spark, inbox_dir, maxFilesPerTrigger=files_per_batch)
    )
    # Filter only on the first run: the glob would also apply to a replayed micro-batch and skip its other files.
    if n_files and not full_job.has_progress():
        build_job(feed.stream(spark, inbox_dir, pathGlobFilter=first_file)).catch_up()
    full_job.catch_up()


def _stage_history(
    spark: SparkSession, data_dir: str, feed: Feed, staging_dir: str
) -> str:
    """Copy rows from a table's new files to a flat folder, split so that even one file yields several micro-batches.

    The copy is itself a stream, so Spark tracks the processed files and writes each row exactly once.
    """
    rows_per_file = -(
        -tables.read_table(spark, data_dir, feed.table, feed.schema).count()
        // MIN_BACKFILL_BATCHES
    )
    writer = _read_table_stream(spark, data_dir, feed).writeStream.format("parquet")
    inbox_dir = f"{staging_dir}/inbox"
    StreamingJob(
        spark,
        writer.options(path=inbox_dir, maxRecordsPerFile=rows_per_file),
        staging_dir,
    ).catch_up()
    return inbox_dir


def _read_table_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Stream a feed's table. Spark only streams folders and globs, so a single-file table is matched by a glob."""
    path = tables.table_path(data_dir, feed.table)
    return feed.stream(
        spark, f"{path[:-1]}[{path[-1]}]" if filesystem.is_file(spark, path) else path
    )
