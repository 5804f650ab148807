"""Tests for the duplicate ID audit. All IDs and values are synthetic."""

import pytest

from cohortcast.operators import versions
from cohortcast.runtime import materialize, create_local_df
from tests.support import get_physical_plan, rows_of

SCHEMA = "person string, panel int, cost double, age double"


def run_repeated_id_audit(df):
    return rows_of(versions.repeated_ids(df, "person", "panel", ["cost", "age"]))


def test_unique_ids_are_filtered_before_value_columns_are_shuffled(spark, monkeypatch):
    plans = []

    def materialize_spy(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(versions, "materialize", materialize_spy)
    persons_df = spark.range(1000).selectExpr(
        "string(id % 999) AS person", "18 AS panel", "id / 2 AS cost", "40D AS age"
    )
    assert run_repeated_id_audit(materialize(persons_df, "persons")) == [
        ("0", 2, 1, 2, "conflicting")
    ]
    count_plan, compare_plan = plans
    assert "cost" not in count_plan
    assert compare_plan.index("might_contain") < compare_plan.index(
        "hashpartitioning(person", compare_plan.index("cost")
    )
    assert "Broadcast" not in count_plan + compare_plan


@pytest.mark.parametrize("bits_per_id", [1, versions.FILTER_BITS_PER_ID])
def test_edge_case_counts_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, bits_per_id
):
    monkeypatch.setattr(versions, "FILTER_BITS_PER_ID", bits_per_id)
    rows = [
        (None, 18, 1.0, 1.0),
        ("", 18, None, None),
        ("no panel", None, 1.0, 1.0),
    ] * 2
    rows += [
        ("moved", 18, None, 1.0),
        ("moved", 18, 1.0, None),
        ("zero", 18, 0.0, 1.0),
        ("zero", 18, -0.0, 1.0),
    ]
    rows += [
        (person, 18, 1.0, 1.0) for person in ("a", "A", "a ", *map(str, range(500)))
    ]
    assert run_repeated_id_audit(
        materialize(create_local_df(spark, rows, SCHEMA), "persons")
    ) == [
        ("", 2, 1, 1, "resent"),
        ("moved", 2, 1, 2, "conflicting"),
        ("no panel", 2, 0, 1, "conflicting"),
        ("zero", 2, 1, 1, "resent"),
    ]


@pytest.mark.parametrize("rows", [[], [("once", 18, 1.0, 1.0)]])
def test_audit_is_empty_without_duplicate_ids(spark, rows):
    assert (
        run_repeated_id_audit(
            materialize(create_local_df(spark, rows, SCHEMA), "persons")
        )
        == []
    )
