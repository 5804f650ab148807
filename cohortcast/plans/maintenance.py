"""Incremental maintenance of stored tables as corrections and new panels arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.cohort import clean_cohort, nans_to_null
from cohortcast.operators.features import (
    build_features,
    flag_cost_paths,
    add_row_features,
)
from cohortcast.operators.joins import sort_merge_join
from cohortcast.operators.versions import split_by_arrival, upsert_latest
from cohortcast.plans.inputs import load_person_rows
from cohortcast.presets import PERSON_ID, PERSON_KEY, ROW_ID, VERSION_ORDER
from cohortcast.runtime import run_concurrently, materialize, new_scratch_path
from cohortcast.sources.keyed_table import KeyedTable
from cohortcast.sources.tables import read_price_factors


class PersonStore:
    """Panel storage: ``current`` holds the latest row per person, and ``quarantine`` holds rows with a null ID."""

    def __init__(self, spark: SparkSession, folder: str):
        self.current = KeyedTable(
            spark, f"{folder}/current", PERSON_KEY, partition="panel"
        )
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", [ROW_ID])

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert new, late-arriving, duplicate and corrected rows. If interrupted, retry with the same batch."""
        normalized_df = nans_to_null(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: upsert_latest(
                self.current,
                normalized_df.filter(f"{PERSON_ID} IS NOT NULL"),
                VERSION_ORDER,
            ),
            lambda: upsert_latest(
                self.quarantine,
                normalized_df.filter(f"{PERSON_ID} IS NULL"),
                VERSION_ORDER,
            ),
        )


def upsert_person_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Upsert the input person rows into a stored panel in batches, and return its current rows."""
    store = PersonStore(spark, out_dir or new_scratch_path(spark, "persons"))
    for batch_df in split_by_arrival(
        load_person_rows(spark, data_dir), ROW_ID, n_batches
    ):
        store.merge(batch_df)
    current_df = store.current.read().drop("recorded_at")
    return current_df.select(*PERSON_KEY, *current_df.drop(*PERSON_KEY).columns)


def add_panel(
    table: KeyedTable, panel: DataFrame, factors: Mapping[int, float]
) -> DataFrame:
    """Add a raw panel's cohort to a stored feature table, and return the inserted and relabelled rows.

    New rows shift the pooled cost thresholds, which can change the flags of existing rows near a threshold. Only
    new and changed rows are written. The previous flags are returned in ``was_jumper`` and ``was_stable_low``.
    """
    existing_df = table.read().withColumnsRenamed(
        {"is_jumper": "was_jumper", "is_stable_low": "was_stable_low"}
    )
    new_df = sort_merge_join(
        add_row_features(clean_cohort(panel), factors),
        existing_df,
        table.keys,
        "left_anti",
    )
    pooled_df = flag_cost_paths(
        existing_df.unionByName(
            materialize(new_df, "new-rows"), allowMissingColumns=True
        )
    )
    is_unchanged = "is_jumper <=> was_jumper AND is_stable_low <=> was_stable_low"
    changes_df = materialize(pooled_df.filter(f"NOT ({is_unchanged})"), "changes")
    table.upsert(changes_df, overwrites=F.col("was_jumper").isNotNull())
    return changes_df.withColumn(
        "change_kind", F.expr("IF(was_jumper IS NULL, 'added', 'relabelled')")
    )


def add_panel_and_relabel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the latest panel to the feature table in ``out_dir``, bootstrapping it from the other panels if missing."""
    table = KeyedTable(
        spark, f"{out_dir or new_scratch_path(spark, 'relabelled')}/features", [ROW_ID]
    )
    persons_df = load_person_rows(spark, data_dir)
    factors = read_price_factors(spark, data_dir)
    is_latest_panel = F.col("panel").eqNullSafe(
        clean_cohort(persons_df).agg(F.max("panel")).first()[0]
    )
    if table.version() == 0:
        table.replace(
            build_features(clean_cohort(persons_df.filter(~is_latest_panel)), factors)
        )
    changes_df = add_panel(table, persons_df.filter(is_latest_panel), factors)
    return changes_df.select(
        ROW_ID,
        "panel",
        "change_kind",
        "was_jumper",
        "was_stable_low",
        "is_jumper",
        "is_stable_low",
    )
