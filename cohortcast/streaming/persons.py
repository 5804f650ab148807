"""Streaming jobs that compute features and risk scores for incoming person rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.cohort import clean_cohort, clean_values, cohort_condition
from cohortcast.operators.features import add_row_features
from cohortcast.operators.scoring import LogisticModel
from cohortcast.operators.versions import upsert_latest
from cohortcast.plans.models import SCORECARD
from cohortcast.presets import PERSON_KEY, ROW_ID, VERSION_ORDER
from cohortcast.runtime import new_scratch_path
from cohortcast.sources.keyed_table import KeyedTable
from cohortcast.sources.tables import read_price_factors, read_table, table_path
from cohortcast.streaming.feeds import PERSON_FEED, backfill
from cohortcast.streaming.job import StreamingJob

STREAMED_FEATURES = (
    "cost_y1_adj",
    "cost_y2_adj",
    "mnhlth_change",
    "chronic_count",
    "risk_bucket",
    "mh_adverse",
    "interact_chronic_mental",
    "ratio_er_office",
)


def cohort_features_job(
    persons: DataFrame, factors: Mapping[int, float], out_dir: str
) -> StreamingJob:
    """Build a job that appends each cohort row's features to ``cohort_features`` exactly once.

    Flags that depend on cohort-wide quantiles are left to the batch jobs.
    """
    features_df = add_row_features(clean_cohort(persons), factors).select(
        ROW_ID, "dupersid", "panel", *STREAMED_FEATURES
    )
    writer = features_df.writeStream.format("parquet").option(
        "path", table_path(out_dir, "cohort_features")
    )
    return StreamingJob(persons.sparkSession, writer, out_dir)


def stream_cohort_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Clean the person rows as a stream, and return the table of row-level features."""
    out_dir = out_dir or new_scratch_path(spark, "streamed-features")
    build_job = partial(
        cohort_features_job,
        factors=read_price_factors(spark, data_dir),
        out_dir=out_dir,
    )
    backfill(spark, data_dir, out_dir, PERSON_FEED, build_job, in_place)
    return read_table(spark, out_dir, "cohort_features")


def _get_risk_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/current_risk", PERSON_KEY, partition="panel")


def current_risk_job(
    persons: DataFrame,
    factors: Mapping[int, float],
    out_dir: str,
    model: LogisticModel = SCORECARD,
) -> StreamingJob:
    """Build a job that upserts the score of each person's latest record into the risk table.

    A person who leaves the cohort is kept as a tombstone (``in_cohort`` is false), so that a late-arriving
    older record cannot reinsert them.
    """
    keyed_df = persons.filter("dupersid IS NOT NULL").withColumn(
        "in_cohort", F.expr(cohort_condition(persons))
    )
    scored_df = model.score_rows(add_row_features(clean_values(keyed_df), factors))

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_latest(
            _get_risk_table(batch_df.sparkSession, out_dir), batch_df, VERSION_ORDER
        )

    writer = scored_df.select(
        *PERSON_KEY, *VERSION_ORDER, "in_cohort", "score", "predicted"
    ).writeStream
    return StreamingJob(
        persons.sparkSession, writer.foreachBatch(upsert_batch), out_dir
    )


def read_current_risk(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the scores of persons whose latest record is in the cohort."""
    return (
        _get_risk_table(spark, out_dir)
        .read()
        .filter("in_cohort")
        .select(*PERSON_KEY, ROW_ID, "score", "predicted")
    )


def stream_current_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Stream new and updated person rows through the scorecard, and return each cohort member's current risk."""
    out_dir = out_dir or new_scratch_path(spark, "streamed-risk")
    build_job = partial(
        current_risk_job, factors=read_price_factors(spark, data_dir), out_dir=out_dir
    )
    backfill(spark, data_dir, out_dir, PERSON_FEED, build_job, in_place)
    return read_current_risk(spark, out_dir)
