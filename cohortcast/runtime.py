"""Spark runtime helpers: shared scratch storage, bounded collects and concurrent actions."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortcast.errors import TooManyRowsError

log = logging.getLogger(__name__)

# Default row limit for collecting or broadcasting a table. Callers can override it.
SMALL_TABLE_ROWS = 100_000
MAX_CONCURRENT_ACTIONS = 8
MAX_SHUFFLE_TASKS = 1 << 18


def get_scratch_root(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach: the one named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="cohortcast-")
    if folder.startswith("file:") and not sc.master.startswith("local"):
        _warn_local_scratch_dir(folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


@cache
def _warn_local_scratch_dir(folder: str) -> None:
    log.warning(
        "The scratch folder %s is a local path; rows are lost unless every machine mounts it",
        folder,
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate to shared storage so that it is reusable and survives executor loss."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back.

    Prefer this to ``checkpoint`` for large tables: Parquet is compact and supports column pruning.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, prefix)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def collect_bounded(
    frame: DataFrame, description: str, max_rows: int = SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect all rows of a small table. Above ``max_rows``, raise ``TooManyRowsError`` instead of truncating."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyRowsError(f"Expected at most {max_rows} rows of {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of settings or fitted values as a local relation, so the optimizer knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def broadcast_if_small(frame: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Hint a broadcast join if the DataFrame has at most ``max_rows`` rows, and a sort-merge join otherwise."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        return frame.hint("merge")
    return F.broadcast(create_local_df(frame.sparkSession, rows, frame.schema))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return the number of tasks for a workload, with the session's shuffle partition count as the minimum."""
    return max(
        get_shuffle_partitions(spark),
        min(-(-total_size // size_per_task), MAX_SHUFFLE_TASKS),
    )


def get_partition_count(scan_df: DataFrame) -> int:
    """Return the partition count of a shuffle-free plan. Calling this on a plan with a shuffle triggers execution."""
    return scan_df.rdd.getNumPartitions()


def ensure_min_partitions(
    scan_df: DataFrame, max_tasks: int = MAX_SHUFFLE_TASKS
) -> DataFrame:
    """Repartition a scan up to the default parallelism, capped at ``max_tasks``. Larger scans are not shuffled."""
    n_tasks = min(scan_df.sparkSession.sparkContext.defaultParallelism, max_tasks)
    return (
        scan_df.repartition(n_tasks)
        if n_tasks and get_partition_count(scan_df) < n_tasks
        else scan_df
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, as a balanced tree to keep the plan shallow. Missing columns are filled with null."""
    if len(frames) <= 1:
        return frames[0]
    middle = len(frames) // 2
    return union_all(frames[:middle]).unionByName(
        union_all(frames[middle:]), allowMissingColumns=True
    )


def run_concurrently(spark: SparkSession, *actions: Callable) -> tuple:
    """Run independent Spark actions in a thread pool and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)
