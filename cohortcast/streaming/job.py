"""A configured streaming job that can be restarted from its checkpoint."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortcast import filesystem
from cohortcast.runtime import session_settings


@dataclass(frozen=True)
class StreamingJob:
    """A stream and its sink. The checkpoint is stored under ``out_dir``, and ``settings`` apply only to this job."""

    spark: SparkSession
    writer: DataStreamWriter
    out_dir: str
    settings: Mapping[str, str] = field(default_factory=dict)

    @property
    def progress_dir(self) -> str:
        return f"{self.out_dir}/progress"

    def has_progress(self) -> bool:
        """Return whether a checkpoint exists from a previous run."""
        return filesystem.exists(self.spark, self.progress_dir)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, resuming from any checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.writer.option("checkpointLocation", self.progress_dir)
        # A query copies the session config at startup, so the original values can be restored immediately.
        with session_settings(self.spark, self.settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()
