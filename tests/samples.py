"""Builders for small test inputs. All persons, records and corrupt files are synthetic."""

import io
import zipfile
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortcast import presets
from cohortcast.operators.encoding import InputSpec
from cohortcast.operators.stacking import LATENT_SCORE_COLUMN
from cohortcast.runtime import create_local_df
from cohortcast.sources.landing import filter_archives, filter_layout_files
from cohortcast.sources.tables import ARCHIVES_SCHEMA, PERSON_ROWS_SCHEMA

NAN = float("nan")

STUDY_SPEC = InputSpec(
    presets.NUMERIC_INPUTS,
    presets.CATEGORICAL_INPUTS,
    tuple(f"cluster_{n}" for n in range(4)),
)
STACKED_SPEC = replace(
    STUDY_SPEC, passthrough=(*STUDY_SPEC.passthrough, LATENT_SCORE_COLUMN)
)

VISITS_LAYOUT = b"""INPUT
  @1 DUPERSID $4.
  @5 VISITS 3.
;
LABEL
  VISITS = "NUMBER OF VISITS"
;
"""


def save_tables(data_dir: Path, **tables: DataFrame) -> str:
    """Write one Parquet file per table to ``data_dir`` and return the directory path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_zip_bytes(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def layout_files(spark: SparkSession, files: dict[str, bytes]) -> DataFrame:
    return filter_layout_files(
        create_local_df(spark, files.items(), "file_name string, file_bytes binary")
    )


def make_archives_df(spark: SparkSession, files: dict[str, bytes]) -> DataFrame:
    rows = [(path, datetime(2024, 1, 1), content) for path, content in files.items()]
    return filter_archives(create_local_df(spark, rows, ARCHIVES_SCHEMA))


def make_persons_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build person rows with IDs starting at 1. Each row defaults to an adult in panel 18 with all other measures null."""
    rows_with_defaults = [
        {"row_id": row_id, "dupersid": f"{row_id:04d}", "panel": 18, "start_year": 2013}
        | dict.fromkeys(presets.MEASURES)
        | {"age_y1": 40, "recorded_at": datetime(2015, 1, 1)}
        | row
        for row_id, row in enumerate(rows, 1)
    ]
    return create_local_df(
        spark, [tuple(row.values()) for row in rows_with_defaults], PERSON_ROWS_SCHEMA
    )


def random_persons(n: int, seed: int = 0) -> list[dict]:
    """Generate person rows with key skew (a third share one ID), many ties, and nulls, NaNs or negative codes in every measure."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        panel = int(rng.choice([18, 18, 18, 21, 23, 25]))
        severity = rng.exponential()
        row = {name: float(rng.integers(1, 4)) for name in presets.MEASURES}
        row |= {
            name: float(rng.poisson(2 * severity))
            for name in presets.UTILIZATION_COUNTS
        }
        row |= {
            name: float(1000 * rng.poisson(8 * severity * rng.exponential()))
            for name in presets.COSTS
        }
        row |= {name: float(rng.integers(1, 6)) for name in presets.HEALTH_RATINGS}
        row |= {
            "age_y1": float(rng.integers(10, 86)),
            "cancer_y1": 1.0 if rng.random() < 0.1 else 2.0,
        }
        row |= {
            name: (None, NAN, -8.0)[rng.integers(3)]
            for name in row
            if rng.random() < 0.1
        }
        person_id = ("0007", f"{rng.integers(n):04d}", f"{rng.integers(n):04d}")[
            rng.integers(3)
        ]
        recorded_at = datetime(2015, int(rng.integers(1, 4)), 1)
        row |= {"panel": panel, "start_year": 1995 + panel, "recorded_at": recorded_at}
        rows.append(row | {"dupersid": None if rng.random() < 0.05 else person_id})
    return rows + rows[:10]
