"""Test helpers for comparing results, running reference SQL, and injecting task failures."""

import io
import os
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pd.DataFrame:
    """Run DuckDB SQL over the Parquet tables in ``data_dir``. Keyword arguments override tables of the same name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in tables:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table().to_pandas()


def to_pandas(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    return df if isinstance(df, pd.DataFrame) else df.toArrow().to_pandas()


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pd.DataFrame,
    expected: DataFrame | pd.DataFrame,
    rtol: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``rtol``."""
    actual = to_pandas(actual)
    expected = to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    pd.testing.assert_frame_equal(
        _sort_for_comparison(actual),
        _sort_for_comparison(expected),
        rtol=rtol,
        atol=1e-12,
        check_dtype=False,
    )


def _sort_for_comparison(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sort by non-float columns, then by floats at float32 precision, so that rounding noise does not reorder rows."""
    pdf = pdf.reset_index(drop=True)
    float_columns = list(pdf.select_dtypes("float").columns)
    sort_keys = pdf.astype(dict.fromkeys(float_columns, "float32"))
    return pdf.loc[
        sort_keys.sort_values(
            [*pdf.columns.difference(float_columns), *float_columns]
        ).index
    ].reset_index(drop=True)


def read_csv_report(report_dir: Path) -> pd.DataFrame:
    """Read the single CSV file in a report directory."""
    (csv_path,) = report_dir.glob("*.csv")
    return pd.read_csv(csv_path)


def snapshot_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map every file to its modification time, for checking that a run changed nothing."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def find_unhinted_joins(df: DataFrame) -> list[str]:
    """Return the joins that have no strategy hint and so depend on Spark's size estimates."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [
        join
        for join in re.findall(r"\bJoin \w+.*", plan)
        if "Hint=(strategy=" not in join
    ]


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but kill each task's first attempt after it has emitted partial output."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)

    return df.repartition(2).mapInArrow(fail_first_attempt, df.schema)
