"""Duplicate person records: auditing repeated ids, deduplicating and upserting the latest version."""

import sys
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.sql import quoted_column_list, named_exprs, quoted
from cohortcast.operators.joins import sort_merge_join
from cohortcast.runtime import (
    SMALL_TABLE_ROWS,
    collect_bounded,
    materialize,
    session_settings,
)
from cohortcast.sources.keyed_table import KeyedTable

FILTER_BITS_PER_ID = 16


def repeated_ids(
    df: DataFrame, id_col: str, panel: str, values: Sequence[str]
) -> DataFrame:
    """Classify each duplicated non-null id as having ``conflicting`` values, ``resent`` rows or a ``reused`` id.

    Ids are counted first so that Spark's runtime Bloom filter can drop nearly all non-duplicated rows before their
    values are shuffled. The join removes the false positives. Exact duplicates are combined map-side and distinct
    versions are partitioned by their values, so a hot key causes no skew. The result is materialized.
    """
    non_null_df = df.dropna(subset=[id_col])
    duplicate_ids_df = materialize(
        non_null_df.groupBy(id_col)
        .agg(*named_exprs(n_rows="count(*)"))
        .filter("n_rows > 1"),
        "repeated-ids",
    )
    versions_df = non_null_df.select(id_col, panel, *values).distinct()
    version_counts_df = versions_df.groupBy(id_col).agg(
        *named_exprs(n_panels=f"count(DISTINCT {quoted(panel)})", n_versions="count(*)")
    )
    # The filter is repeated because Spark builds a Bloom filter only from a scan that has its own predicate.
    audit_df = sort_merge_join(
        duplicate_ids_df.filter("n_rows > 1"), version_counts_df, id_col
    )
    finding_sql = "IF(n_versions > n_panels, 'conflicting', IF(n_rows > n_panels, 'resent', 'reused'))"
    with session_settings(
        df.sparkSession, _bloom_filter_settings(max(duplicate_ids_df.count(), 1))
    ):
        return materialize(
            audit_df.withColumn("finding", F.expr(finding_sql)), "id-audit"
        )


def _bloom_filter_settings(n_ids: int) -> dict[str, str]:
    """Return settings that force a Bloom filter for ``n_ids`` at any table size. Spark caps it at 8 MiB by default."""
    settings = {
        "applicationSideScanSizeThreshold": 0,
        "creationSideThreshold": sys.maxsize,
        "expectedNumItems": n_ids,
        "numBits": n_ids * FILTER_BITS_PER_ID,
    }
    return {
        f"spark.sql.optimizer.runtime.bloomFilter.{name}": str(value)
        for name, value in settings.items()
    }


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Spark drops older rows within each task before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_cols))
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def upsert_latest(
    table: KeyedTable, batch_df: DataFrame, order_cols: Sequence[str]
) -> None:
    """Upsert a batch into ``table``, keeping the latest version of each key by ``order_cols``.

    Only new or newer rows are written, so the upsert is idempotent and the result does not depend on how
    versions are batched. The comparison reads only the table's key and order columns, and only
    from the partitions affected by the batch.
    """
    latest_df = get_latest_rows(batch_df, table.keys, order_cols)
    if table.version() == 0:
        table.replace(latest_df)
        return
    partition_counts = dict(
        collect_bounded(
            batch_df.select(table.partition.alias("part")).groupBy("part").count(),
            "partitions",
        )
    )
    existing_df = table.read(partition_counts).select(
        *table.keys, *named_exprs(_stored=f"struct({quoted_column_list(order_cols)})")
    )
    if sum(partition_counts.values()) <= SMALL_TABLE_ROWS:
        # The table has one row per key, so the matches cannot outnumber the batch and are also safe to broadcast.
        existing_df = F.broadcast(
            existing_df.join(F.broadcast(batch_df), table.keys, "left_semi")
        )
    else:
        existing_df = existing_df.hint("merge")
    changes_df = latest_df.join(existing_df, table.keys, "left").filter(
        f"_stored IS NULL OR struct({quoted_column_list(order_cols)}) > _stored"
    )
    table.upsert(changes_df, overwrites=F.col("_stored").isNotNull())


def split_by_arrival(
    history_df: DataFrame, arrival_col: str, n_batches: int
) -> list[DataFrame]:
    """Split a table into consecutive batches by a non-null integer column that increases with arrival order."""
    min_arrival, max_arrival = (
        bound or 0
        for bound in history_df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    )
    boundaries = [
        min_arrival + (max_arrival + 1 - min_arrival) * i // n_batches
        for i in range(n_batches + 1)
    ]
    return [
        history_df.filter(F.col(arrival_col).between(start, stop - 1))
        for start, stop in pairwise(boundaries)
    ]
