"""Small-file and directory operations on the cluster's file system (HDFS, object store or local)."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark's file sources report it."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_file_manifest(df: DataFrame, path: str) -> None:
    """Write the URIs of the input files of ``df``, one per line, directly from Spark's existing file listing."""
    jvm = df.sparkSession._jvm
    fs, hadoop_path = _resolve_path(df.sparkSession, path)
    stream = fs.create(hadoop_path, False)
    try:
        uris = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
        lines = jvm.scala.jdk.javaapi.CollectionConverters.asJavaCollection(uris)
        jvm.org.apache.commons.io.IOUtils.writeLines(lines, "\n", stream, "UTF-8")
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file atomically, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Another writer has published {path}")


@dataclass
class StagingFolder:
    path: str
    keep: bool = False

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[1]


@contextmanager
def draft_folder(
    spark: SparkSession, parent: str, label: str
) -> Iterator[StagingFolder]:
    """Create a uniquely named staging folder that is deleted on exit unless ``keep`` is set.

    This is the only place the library deletes files, apart from Spark overwriting a named output.
    """
    path = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    staging = StagingFolder(path)
    try:
        yield staging
    finally:
        if not staging.keep:
            fs.delete(hadoop_path, True)
