import pytest
from pyspark.sql import functions as F

from cohortcast.llm.ranking import with_rank, with_group_aggregates
from cohortcast.runtime import session_settings
from tests.support import rows_of


@pytest.mark.parametrize("n_rows", [0, 1, 3, 5003])
def test_global_rank_uses_multiple_range_partitions(spark, n_rows):
    df = spark.range(n_rows).selectExpr("nullif(id * 7919 % 5003, 0) AS value")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked_df = with_rank(df, [], F.col("value").asc_nulls_first())
    assert rows_of(ranked_df) == [
        (value, rank) for rank, (value,) in enumerate(rows_of(df), 1)
    ]
    if n_rows > 1000:
        assert (
            max(n for _, n in ranked_df.groupBy(F.input_file_name()).count().collect())
            < n_rows / 4
        )


def test_computes_ranks_and_aggregates_per_group(spark):
    df = spark.range(5).selectExpr("id % 2 AS side", "id")
    result_df = with_group_aggregates(
        with_rank(df, ["side"], F.desc("id")), ["side"], total=F.sum("id")
    )
    assert rows_of(result_df) == [
        (0, 0, 3, 6),
        (0, 2, 2, 6),
        (0, 4, 1, 6),
        (1, 1, 2, 4),
        (1, 3, 1, 4),
    ]


def test_global_aggregates_preserve_types_on_empty_input(spark):
    assert rows_of(with_group_aggregates(spark.range(3), [], mean=F.avg("id"))) == [
        (0, 1.0),
        (1, 1.0),
        (2, 1.0),
    ]
    assert with_group_aggregates(spark.range(0), [], mean=F.avg("id")).dtypes == [
        ("id", "bigint"),
        ("mean", "double"),
    ]
