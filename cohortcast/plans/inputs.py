"""Loaders for the input tables shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from cohortcast import presets
from cohortcast.operators.cohort import clean_cohort
from cohortcast.operators.features import add_row_features
from cohortcast.operators.kmeans import Segments
from cohortcast.operators.points import fit_scaler
from cohortcast.runtime import run_concurrently
from cohortcast.sources.landing import LandingZone
from cohortcast.sources.layouts import Layouts, read_layouts
from cohortcast.sources.tables import read_price_factors, read_table


def load_layouts(spark: SparkSession, data_dir: str) -> Layouts:
    """Load the layouts of all datasets, including invalid ones."""
    return read_layouts(LandingZone(spark, data_dir).layout_files())


def load_lines_and_layouts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Layouts]:
    """Load the raw plain-text records and the layouts of all datasets."""
    return run_concurrently(
        spark,
        lambda: read_table(spark, data_dir, "record_lines"),
        lambda: load_layouts(spark, data_dir),
    )


def load_person_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stacked panel before cleaning, with one row per version of a person's record."""
    return read_table(spark, data_dir, "person_panel")


def load_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned cohort of adults without cancer. Persons are not deduplicated."""
    return clean_cohort(load_person_rows(spark, data_dir))


def load_cohort_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cohort with its row-level features. Column pruning skips any features a job does not use."""
    cohort_df, price_factors = run_concurrently(
        spark,
        lambda: load_cohort(spark, data_dir),
        lambda: read_price_factors(spark, data_dir),
    )
    return add_row_features(cohort_df, price_factors)


def build_preset_segments(cohort_df: DataFrame) -> Segments:
    """Build segments with the preset care profiles as centroids and a scaler fitted on this cohort."""
    return Segments(
        fit_scaler(cohort_df, presets.SEGMENT_FEATURES), presets.CARE_PROFILES
    )
