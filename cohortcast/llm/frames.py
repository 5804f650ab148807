"""DataFrame helpers that the corpus operators share."""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import filesystem
from cohortcast.functions.sql import quoted
from cohortcast.operators.joins import attach_columns, sort_merge_join
from cohortcast.runtime import (
    SMALL_TABLE_ROWS,
    materialize,
    session_settings,
    get_scratch_root,
)
from cohortcast.sources.tables import read_table, table_path

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FINGERPRINT_BITS = 64
MAX_ID = 2**63 - 1
DOCUMENT_KEY = ["ordinal", "digest"]
# By default Spark cuts files into no smaller splits than this.
MIN_SPLIT_BYTES = 4 << 20
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_WORK_FOLDER = ContextVar("work_folder", default="")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A folder's ``documents``. A table too small to give every core a split is dealt out; no other is shuffled."""
    documents = read_table(spark, folder, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        filesystem.size(spark, table_path(folder, "documents"))
        < cores * MIN_SPLIT_BYTES
    )
    return documents.repartition(cores) if is_small else documents


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bit_mask(positions: Iterable[int]) -> int:
    """The signed 64-bit number with these bits set."""
    return sum(
        -(1 << position) if position == FINGERPRINT_BITS - 1 else 1 << position
        for position in positions
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, even where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_key() -> list[Column]:
    """The two columns of ``DOCUMENT_KEY``. They are never null, order documents, and tell apart texts of one id."""
    ordinal = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return [ordinal.alias("ordinal"), F.xxhash64(text_or_empty()).alias("digest")]


def stash_columns(
    table: DataFrame, *working: Column | str, only: Sequence[str] | None = None
) -> DataFrame:
    """An operator's working columns, beside the table's own, or ``only`` some, under names that clash with nothing."""
    own = table.columns if only is None else only
    return table.select(
        *(
            F.col(quoted(name)).alias(f"input_{number}")
            for number, name in enumerate(own)
        ),
        *working,
    )


def restore_columns(
    working: DataFrame, table: DataFrame, results: Sequence[str]
) -> DataFrame:
    """Undo ``set_aside``, keeping ``results`` of the working columns."""
    inputs = [
        F.col(f"input_{n}").alias(name)
        for n, name in enumerate(table.columns)
        if name.lower() not in results
    ]
    return working.select(*inputs, *results)


def apply_text_operator(
    documents: DataFrame,
    reads: Sequence[str],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Let an operator choose rows and change ``text``. The result has exactly the input's columns.

    The operator sees only ``text`` and the columns that it ``reads`` under their names, so it cannot overwrite others.
    """
    names = [
        name if name in ("text", *reads) else f"other_{n}"
        for n, name in enumerate(documents.columns)
    ]
    return operator(documents.toDF(*names)).select(*names).toDF(*documents.columns)


def expand_struct(table: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns. A generator does it, so a later filter cannot compute it again."""
    working = stash_columns(table, F.inline(F.array(record)))
    return restore_columns(working, table, working.columns[len(table.columns) :])


def store(frame: DataFrame, label: str) -> DataFrame:
    """Write a step's result to the shared folder, and let Spark free the step's shuffle files at once."""
    with session_settings(frame.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(frame, _WORK_FOLDER.get() + label)


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[None]:
    """Tables that are stored inside this block go to a new folder, which is removed at its end."""
    with filesystem.draft_folder(spark, get_scratch_root(spark), "work") as folder:
        outer = _WORK_FOLDER.set(f"{folder.name}/")
        try:
            yield
        finally:
            _WORK_FOLDER.reset(outer)


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function of a table: its result is stored, and the tables that it stored on the way are removed."""

    @wraps(step)
    def run(table: DataFrame, *arguments, **settings) -> DataFrame:
        outside = copy_context()
        with work_folder(table.sparkSession):
            return outside.run(
                store, step(table, *arguments, **settings), step.__name__.lstrip("_")
            )

    return run


def join_lookup(
    frame: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a stored table that has one short row per key, however often ``frame`` repeats a key.

    The table is measured: a small one is broadcast, and a large one is joined with the hot keys salted.
    """
    return attach_columns(frame, table, keys, how, SMALL_TABLE_ROWS)


def join_by_document(
    frame: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a table with one row per ``DOCUMENT_KEY``. It grows with the corpus, and its compressed size, by which
    Spark would judge it, does not bound the lists in it. So it is never broadcast.
    """
    return sort_merge_join(frame, findings, DOCUMENT_KEY, how)
