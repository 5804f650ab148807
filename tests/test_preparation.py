"""Tests for schema harmonisation, cohort cleaning and row-level features."""

import pytest

from cohortcast import presets
from cohortcast.errors import MissingColumnsError
from cohortcast.functions.columns import bucketize
from cohortcast.operators.cohort import clean_cohort, cohort_attrition
from cohortcast.operators.contrast import group_contrast, rank_contrasts
from cohortcast.operators.features import (
    build_features,
    add_indicator_columns,
    add_quantile_labels,
    add_row_features,
)
from cohortcast.plans import costs, panel
from cohortcast.runtime import create_local_df
from tests.samples import NAN, make_persons_df, random_persons
from tests.support import assert_same_rows, get_physical_plan, rows_of

PRICE_FACTORS = presets.DEFAULT_PRICE_FACTORS


@pytest.fixture
def six_persons(spark):
    columns = [
        "start_year",
        "age_y1",
        "cancer_y1",
        "cost_y1",
        "cost_y2",
        "mnhlth_rd1",
        "mnhlth_rd5",
    ]
    columns += ["diab_y1", "hibp_y1", "util_er_y1", "util_ob_y1"]
    rows = [
        (2013, 18, 2, 1000, 1000, 3, 5, 1, 1, 2, 0),
        (2018, 40, None, -8, 20000, 4, -1, 1, -8, 1, 3),
        (2019, 70, -8, 100, 5000, NAN, 2, 2, None, -1, None),
        (2013, 17, 1, 1, 1, 1, 1, 2, 2, 0, 0),
        (2013, NAN, 2, 1, 1, 1, 1, 2, 2, 0, 0),
        (2013, 50, 1, 1, 1, 1, 1, 2, 2, 0, 0),
    ]
    return make_persons_df(
        spark, *(dict(zip(columns, row, strict=True)) for row in rows)
    )


def test_row_features_match_worked_example(six_persons):
    features_df = add_row_features(clean_cohort(six_persons), PRICE_FACTORS)
    columns = [
        "row_id",
        "cost_y1_adj",
        "cost_y2_adj",
        "risk_bucket",
        "mnhlth_change",
        "chronic_count",
        "mh_adverse",
    ]
    assert rows_of(
        features_df.select(*columns, "interact_chronic_mental", "ratio_er_office")
    ) == [
        (1, 1450.0, 1410.0, 0, 2.0, 2, 1, 0, 2.0),
        (2, 0.0, 24000.0, 2, None, 1, 1, 1, 0.25),
        (3, 120.0, 5000.0, 1, None, 0, 0, 0, 0.0),
    ]


def test_attrition_attributes_dropped_rows_to_first_failed_filter(six_persons):
    assert rows_of(cohort_attrition(six_persons)) == [(6, 2, 1, 1, 3, 0.5)]


def test_clean_cohort_is_idempotent(spark):
    cohort_df = clean_cohort(make_persons_df(spark, *random_persons(100)))
    assert_same_rows(clean_cohort(cohort_df), cohort_df)


def test_build_features_allows_missing_optional_columns(six_persons):
    features_df = build_features(
        clean_cohort(six_persons.drop("cancer_y1", "hibp_y1", "cost_ip_y1")),
        PRICE_FACTORS,
    )
    assert not {"cancer_y1_flag", "hibp_y1_flag", "cost_ip_y1_adj"} & set(
        features_df.columns
    )
    assert rows_of(features_df.select("row_id", "chronic_count")) == [
        (1, 1),
        (2, 1),
        (3, 0),
        (6, 0),
    ]


@pytest.mark.parametrize("required", ["age_y1", "cost_y2", "start_year"])
def test_missing_required_column_is_named_in_error(six_persons, required):
    with pytest.raises(MissingColumnsError, match=required):
        build_features(clean_cohort(six_persons.drop(required)), PRICE_FACTORS)


def test_bucketize_assigns_boundary_to_upper_bucket_unless_right_closed(spark):
    df = create_local_df(spark, [(None,), (4.9,), (5,), (15,), (99,)], "x double")
    buckets_df = df.select(
        bucketize("x", [5, 15]), bucketize("x", [5, 15], right_closed=True)
    )
    assert rows_of(buckets_df) == [(None, None), (0, 0), (1, 0), (2, 1), (2, 2)]


def test_quantile_labels_require_cost_strictly_above_threshold(spark):
    labeled_df = add_quantile_labels(
        create_local_df(spark, [(0,)] * 10 + [(7,)] * 10 + [(9,)], "cost_y2_adj double")
    )
    assert rows_of(labeled_df.distinct()) == [
        (0.0, 7.0, 7.0, 0, 0),
        (7.0, 7.0, 7.0, 0, 0),
        (9.0, 7.0, 7.0, 1, 1),
    ]


def test_adds_indicator_column_per_observed_category(spark):
    indicators_df = add_indicator_columns(
        create_local_df(spark, [("b",), (None,), ("a'",)], "kind string"), "kind", "is"
    )
    assert indicators_df.columns == ["kind", "is_a'", "is_b"]
    assert rows_of(indicators_df) == [(None, 0, 0), ("a'", 1, 0), ("b", 0, 1)]


def test_null_ratios_rank_last_and_case_flag_overrides_control(spark):
    df = create_local_df(
        spark,
        [(1, 1, 6, 4, 1), (0, 1, 3, 2, 0), (0, 0, 9, 9, 9)],
        "case int, control int, c int, b int, a int",
    )
    ranked_df = rank_contrasts(group_contrast(df, "case", "control", ["c", "b", "a"]))
    assert rows_of(ranked_df.select("ratio_rank", "feature", "ratio")) == [
        (1, "b", 2.0),
        (2, "c", 2.0),
        (3, "a", None),
    ]


def test_panel_union_resolves_aliases_per_table_and_skips_invalid_sources(
    spark, tmp_path, caplog
):
    tables = {
        "both": create_local_df(
            spark,
            [("007", None, 30, 5)],
            "DUPERSID string, AGEY1X double, AGE1X bigint, TOTEXPY1 bigint",
        ),
        "second": create_local_df(
            spark,
            [(100000001.0, 41, NAN)],
            "dupersid double, age1x bigint, totexpy1 double",
        ),
        "anonymous": create_local_df(spark, [(50,)], "age1x double"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    (tmp_path / "broken.parquet").write_text(
        "Made up for the test: not a Parquet file."
    )
    load_plan = [
        f"{name},table,{panel_id},2013"
        for panel_id, name in enumerate([*tables, "broken", "absent"], 18)
    ]
    (tmp_path / "load_plan.csv").write_text(
        "\n".join(["source_name,source_kind,panel,start_year", *load_plan])
    )

    panels_df = panel.load_and_stack_panels(spark, str(tmp_path))
    assert rows_of(panels_df.select("dupersid", "panel", "age_y1", "cost_y1")) == [
        ("007", 18, None, 5.0),
        ("100000001", 19, 41.0, None),
    ]
    for warning in (
        "anonymous has no dupersid",
        "broken is unreadable",
        "absent is absent",
        "no column for wgt_y1, cost_y2",
    ):
        assert warning in caplog.text
    assert "bmi_rd1" not in caplog.text
    assert "util_ip_y1" not in caplog.text


def test_cohort_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(costs.outcome_labels(spark, small_data))
    assert "GreaterThanOrEqual(age_y1,18.0)" in plan
    assert (
        "struct<row_id:bigint,start_year:int,cost_y2:double,age_y1:double,cancer_y1:double>"
        in plan
    )
    assert "Exchange" not in plan
