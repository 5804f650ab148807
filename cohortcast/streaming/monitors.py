"""Streaming monitors that compute monthly quality metrics for person rows and model scores.

Neither sets a watermark: late rows always count toward their event month, and duplicate scores are detected
however late they arrive. The monthly aggregates are tiny, but the score monitor's deduplication state grows
with the stream, so state is kept in RocksDB rather than on the heap.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortcast import presets
from cohortcast.functions.columns import month_start, negative_as_null
from cohortcast.functions.sql import literal, named_exprs
from cohortcast.operators.cohort import cohort_condition
from cohortcast.operators.metrics import precision_recall_sql, filter_valid_scores
from cohortcast.runtime import new_scratch_path
from cohortcast.sources.keyed_table import KeyedTable
from cohortcast.sources.tables import read_table
from cohortcast.streaming.feeds import PERSON_FEED, SCORE_FEED, backfill
from cohortcast.streaming.job import StreamingJob

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
ROWS_PER_STATE_STORE = 20_000_000


def aggregate_intake_quality(persons: DataFrame) -> DataFrame:
    """Compute row count, missing ids, missing outcomes, cohort size and mean outcome per panel and month recorded."""
    monthly_df = persons.withColumns(
        {
            "month_start": month_start("recorded_at"),
            "outcome": negative_as_null("cost_y2"),
        }
    )
    return monthly_df.groupBy("panel", "month_start").agg(
        *named_exprs(
            n_rows="count(*)",
            n_no_id="count(*) - count(dupersid)",
            n_no_outcome="count(*) - count(outcome)",
            n_cohort=f"count_if({cohort_condition(persons)})",
            mean_cost_y2="avg(outcome)",
        )
    )


def aggregate_monthly_model_quality(scores_df: DataFrame) -> DataFrame:
    """Deduplicate valid scores, then compute counts, mean score, recall and precision per model and month scored."""
    deduped_df = filter_valid_scores(scores_df, "outcome", "score").dropDuplicates()
    is_flagged = f"score > {literal(presets.DECISION_THRESHOLD)}"
    n_positive_sql = "count_if(outcome = 1)"
    n_flagged_sql = f"count_if({is_flagged})"
    return deduped_df.groupBy(
        "model_name", month_start("scored_at").alias("month_start")
    ).agg(
        *named_exprs(
            n_rows="count(*)",
            n_positive=n_positive_sql,
            n_flagged=n_flagged_sql,
            mean_score="avg(score)",
            **precision_recall_sql(
                f"count_if(outcome = 1 AND {is_flagged})", n_positive_sql, n_flagged_sql
            ),
        )
    )


def _get_monitor_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/monitor", keys=[])


def build_monitor_job(
    metrics_df: DataFrame, out_dir: str, n_state_stores: int
) -> StreamingJob:
    """Build a job that atomically publishes a full snapshot of a streaming aggregate after each micro-batch.

    The number of state stores cannot change after the first run. One is enough for monthly aggregates alone,
    because each task partially aggregates before the shuffle. A monitor that deduplicates sends every row to a
    state store, so allocate one per ``ROWS_PER_STATE_STORE`` rows expected over its lifetime.
    """

    def publish_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        _get_monitor_table(batch_df.sparkSession, out_dir).replace(batch_df)

    writer = metrics_df.writeStream.outputMode("complete").foreachBatch(
        publish_snapshot
    )
    settings = ROCKSDB_STATE_CONF | {
        "spark.sql.shuffle.partitions": str(n_state_stores)
    }
    return StreamingJob(metrics_df.sparkSession, writer, out_dir, settings)


def read_monitor(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read a monitor's latest published snapshot."""
    return _get_monitor_table(spark, out_dir).read()


def stream_intake_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Stream the person rows through the intake monitor, and return its final snapshot."""
    out_dir = out_dir or new_scratch_path(spark, "intake-monitor")

    def build_job(persons: DataFrame) -> StreamingJob:
        return build_monitor_job(aggregate_intake_quality(persons), out_dir, 1)

    backfill(spark, data_dir, out_dir, PERSON_FEED, build_job, in_place)
    return read_monitor(spark, out_dir)


def stream_score_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Stream the scores through the model monitor, and return its final snapshot."""
    out_dir = out_dir or new_scratch_path(spark, "score-monitor")
    n_scores = read_table(spark, data_dir, SCORE_FEED.table, SCORE_FEED.schema).count()
    n_state_stores = max(
        spark.sparkContext.defaultParallelism, n_scores // ROWS_PER_STATE_STORE
    )

    def build_job(scores_df: DataFrame) -> StreamingJob:
        return build_monitor_job(
            aggregate_monthly_model_quality(scores_df), out_dir, n_state_stores
        )

    backfill(spark, data_dir, out_dir, SCORE_FEED, build_job, in_place)
    return read_monitor(spark, out_dir)
