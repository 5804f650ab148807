"""Writers for tables and reports. Each overwrites its previous output, so reruns are idempotent."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Raw text takes far longer to parse than to read, so use small row groups to split one file across many tasks.
# Rows can be large, so check the row group size starting from the first row.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_parquet(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a table of any size as Parquet and return a DataFrame that reads it back."""
    df.write.mode("overwrite").options(**options or {}).parquet(path)
    log.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report_csv(report_df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write an aggregated report to a folder as a single sorted CSV file with a header."""
    sorted_df = report_df.repartition(1).sortWithinPartitions(*order_by)
    sorted_df.write.mode("overwrite").csv(path, header=True, escape='"')
    log.info("Wrote %s", path)


def write_report_text(report_df: DataFrame, path: str, template: str) -> None:
    """Write an aggregated report as text, formatting each row as one line with a printf template."""
    report_df.select(F.format_string(template, *report_df.columns)).repartition(
        1
    ).write.mode("overwrite").text(path)
    log.info("Wrote %s", path)
