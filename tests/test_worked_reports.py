"""Test reports on a small synthetic cohort against hand-calculated results."""

import statistics
from datetime import datetime

import pytest

from cohortcast.plans import contrasts, costs, evaluation, panel, records
from cohortcast.runtime import create_local_df
from cohortcast.sources.tables import SCORES_SCHEMA
from tests.samples import NAN, layout_files, make_persons_df, save_tables
from tests.support import rows_of

# Panel 18 starts in 2013, the only year with a price factor of 2, and panel 19 in 2014. Across these eleven persons,
# the adjusted year-1 median is 5,000 and the year-2 0.9 quantile is 30,000, so row 1 is the only jumper and rows 3
# and 7 are stable-low.
COHORT_COLUMNS = (
    "panel",
    "cost_y1",
    "cost_y2",
    "mnhlth_rd1",
    "mnhlth_rd5",
    "age_y1",
    "sex",
)
COHORT_ROWS = [
    (18, 1000, 40_000, 1, 3, 60, 1),
    (18, 2499, 30_000, 2, 4, 70, 1),
    (18, 500, 1000, 3, 3, 30, 2),
    (18, 2500, 4999, 3, 3, 60, 2),
    (18, 7500, 15_000, -8, 3, 20, None),
    (19, -1, 5000, 4, 3, 20, -9),
    (19, 100, NAN, 4, None, 20, 1),
    (19, 14_999, 15_000, 5, -1, 20, 1),
    (19, 15_000, 14_999, 5, 5, 20, 10),
    (19, 29_999, 0, 5, 5, 20, NAN),
    (19, 30_000, 29_999, 5, 5, 20, 1),
]
EXCLUDED_ROWS = [
    {"age_y1": 17, "cost_y1": 5, "cost_y2": 6, "dupersid": "0001", "sex": 7},
    {"cancer_y1": 1, "dupersid": None},
]
# Each tuple is (row_id, score, label).
SCORE_ROWS = [
    (1, 0.75, 1),
    (1, 0.75, 1),
    (2, 0.75, 0),
    (7, 0.5, 1),
    (8, 0, 0),
    (3, 1, -9),
    (4, 0.25, 0),
    (12, 0.25, 1),
]
INVALID_SCORE_ROWS = [(1, None, 1), (1, NAN, 1), (1, 1.5, 1), (1, -0.25, 1)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    people = [
        dict(zip(COHORT_COLUMNS, row, strict=True), start_year=1995 + row[0])
        for row in COHORT_ROWS
    ]
    scores = [
        (row_id, "m", *values) for row_id, *values in SCORE_ROWS + INVALID_SCORE_ROWS
    ] + [(1, "M", None, 0)]
    return save_tables(
        tmp_path_factory.mktemp("reports"),
        person_panel=make_persons_df(spark, *people, *EXCLUDED_ROWS),
        price_index=create_local_df(
            spark, [(2013, 2.0), (2014, 1.0)], "price_year int, factor double"
        ),
        model_scores=create_local_df(
            spark, [(*row, datetime(2015, 1, 1)) for row in scores], SCORES_SCHEMA
        ),
    )


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def test_yearly_cost_trend_aggregates_overlapping_panels_by_calendar_year(
    spark, folder
):
    assert rows_of(costs.yearly_cost_trend(spark, folder)) == approx_rows(
        (2013, 2.0, True, 5, 13_999, 27_998 / 5, 4998),
        (2014, 1.0, True, 11, 181_097, 181_097 / 11, 15_000),
        (2015, 1.0, False, 6, 64_998, 10_833, 9999.5),
    )


def test_cost_increase_is_measured_after_inflation_adjustment(spark, folder):
    assert rows_of(costs.mental_health_change_costs(spark, folder)) == approx_rows(
        (-1, 1, 0, 5000, 1.0, 0.0),
        (0, 5, 80_999 / 5, 50_997 / 5, 0.0, 0.0),
        (2, 2, 3499, 35_000, 1.0, 0.5),
    )


def test_boundary_cost_is_assigned_to_upper_risk_bucket(spark, folder):
    assert rows_of(costs.risk_bucket_transitions(spark, folder)) == approx_rows(
        (0, 0, 2, 0.4, 550, 500),
        (0, 1, 1, 0.2, 0, 5000),
        (0, 3, 2, 0.4, 3499, 35_000),
        (1, 0, 1, 0.5, 5000, 4999),
        (1, 2, 1, 0.5, 14_999, 15_000),
        (2, 0, 1, 1 / 3, 29_999, 0),
        (2, 1, 1, 1 / 3, 15_000, 14_999),
        (2, 2, 1, 1 / 3, 15_000, 15_000),
        (3, 2, 1, 1.0, 30_000, 29_999),
    )


def test_subgroup_metrics_use_only_valid_scores_within_subgroup(spark, folder):
    # Sex 1 has three positives and two negatives. Of the six pairs, three are concordant and two are tied.
    assert rows_of(evaluation.subgroup_model_metrics(spark, folder)) == approx_rows(
        ("m", "sex", 1, 5, 3, 4 / 6, 2 / 3 * 2 / 3 + 1 / 3 * 3 / 4, 2 / 3, 2 / 3),
        ("m", "sex", 2, 1, 0, None, None, None, None),
    )


def test_feature_ranking_does_not_invert_auc_below_half(spark, folder):
    metrics = {
        row[0]: row[1:]
        for row in rows_of(evaluation.feature_ranking_screen(spark, folder))
    }
    assert len(metrics) == 11
    assert [
        metrics[name]
        for name in ("age_y1", "mnhlth_rd1", "cost_y1_adj", "util_er_y1", "rthlth_rd1")
    ] == approx_rows(
        (11, 1, 0.85, 1 / 3),
        (10, 1, 0.0, 1 / 10),
        (11, 1, 0.3, 1 / 8),
        (11, 1, 0.5, 1 / 11),
        (0, 0, None, None),
    )


def test_jumper_capture_ignores_label_and_flags_only_scores_above_half(spark, folder):
    assert rows_of(evaluation.jumper_capture_by_model(spark, folder)) == approx_rows(
        ("m", "jumper", 2, 2, 1.0, 0.75),
        ("m", "other", 3, 1, 1 / 3, 1 / 3),
        ("m", "stable_low", 2, 1, 0.5, 0.75),
    )


def test_jumper_contrast_uses_per_panel_thresholds(spark, folder):
    # Panel 19's year-1 median is 14,999.5, so row 6 is also stable-low. Panel 18's median is 4,998.
    contrast_df = contrasts.jumper_contrast_by_panel(spark, folder)
    assert rows_of(
        contrast_df.filter("feature IN ('age_y1', 'mnhlth_rd1', 'util_er_y1')")
    ) == approx_rows(
        (18, "age_y1", 1, 1, 30, 60, 2.0),
        (18, "mnhlth_rd1", 1, 1, 3, 1, 1 / 3),
        (18, "util_er_y1", 1, 1, 0, 0, None),
        (19, "age_y1", 2, 0, 20, None, None),
        (19, "mnhlth_rd1", 2, 0, 4, None, None),
        (19, "util_er_y1", 2, 0, 0, None, None),
    )


def test_valid_score_range_includes_0_and_1(spark, folder):
    stddev = statistics.stdev(score for _, score, _ in SCORE_ROWS)
    assert rows_of(evaluation.score_distribution(spark, folder)) == approx_rows(
        ("M", 1, 1, 0, 0, *[None] * 7),
        ("m", 12, 2, 2, 8, 4.25 / 8, stddev, 0.0, 0.25, 0.625, 0.75, 1.0),
    )


def test_category_levels_sort_numerically_and_include_negative_codes(spark, folder):
    assert rows_of(panel.category_levels(spark, folder)) == approx_rows(
        ("sex", -9, 1, 1, 1 / 9, 19),
        ("sex", 1, 2, 5, 5 / 9, 18),
        ("sex", 2, 3, 2, 2 / 9, 18),
        ("sex", 10, 4, 1, 1 / 9, 19),
    )


def test_panel_inspection_uses_raw_rows_and_nominal_costs(spark, folder):
    costs_y1 = [-1, 5, 100, 500, 1000, 2499, 2500, 7500, 14_999, 15_000, 29_999, 30_000]
    costs_y2 = [0, 6, 1000, 4999, 5000, 14_999, 15_000, 15_000, 29_999, 30_000, 40_000]
    moments = [
        (statistics.mean(values), statistics.stdev(values))
        for values in (costs_y1, costs_y2)
    ]
    assert rows_of(panel.panel_inspection_report(spark, folder)) == approx_rows(
        (
            "cost_y1",
            13,
            11,
            8 / 13,
            1,
            12,
            *moments[0],
            -1,
            400,
            2499.5,
            14_999.25,
            30_000,
        ),
        (
            "cost_y2",
            13,
            11,
            8 / 13,
            2,
            11,
            *moments[1],
            0,
            2999.5,
            14_999,
            22_499.5,
            40_000,
        ),
    )


def test_blank_field_does_not_fall_back_to_another_alias(spark, tmp_path):
    layouts = {
        "asp.txt": b"INPUT\n@1 DUPERSID $3.\n@4 AGE1X 2.\n@6 AGEY1X 2.\n@8 SEX 2.\n;",
        "bsp.txt": b"INPUT\n@1 AGE1X 3.\n@4 DUPERSID $3.\n;",
        "no_idsp.txt": b"INPUT\n@1 AGE1X 3.\n;",
        "tablesp.txt": b"INPUT\n@1 DUPERSID $3.\n;",
    }
    lines = [
        ("a", "0é73040-9"),
        ("a", "00830   1"),
        ("a", "   554"),
        ("a", " \t"),
        ("b", "1E1009"),
        ("b", " 1d009"),
    ]
    lines += [("no_id", "050"), ("table", "010")]
    plan = [
        ("a", "raw", 18, 2013),
        ("b", "raw", 19, 2014),
        ("no_id", "raw", 20, 2015),
        ("table", "table", 21, 2016),
    ]
    aliases = [("age1x", "age_y1", 2), ("agey1x", "age_y1", 1), ("sex", "sex", 1)]
    numbered_lines = [(line_id, *line) for line_id, line in enumerate(lines)]
    data_dir = save_tables(
        tmp_path,
        layout_files=layout_files(spark, layouts),
        record_lines=create_local_df(
            spark, numbered_lines, "line_id long, dataset string, line_text string"
        ),
        load_plan=create_local_df(
            spark,
            plan,
            "source_name string, source_kind string, panel int, start_year int",
        ),
        column_aliases=create_local_df(
            spark,
            aliases,
            "source_column string, canonical_name string, preference int",
        ),
    )
    panel_df = records.fixed_width_to_panel(spark, data_dir)
    assert rows_of(
        panel_df.select(
            "line_id", "dupersid", "panel", "start_year", "age_y1", "sex", "cost_y1"
        )
    ) == [
        (0, "0é7", 18, 2013, 40, -9, None),
        (1, "008", 18, 2013, None, 1, None),
        (2, None, 18, 2013, 4, None, None),
        (4, "009", 19, 2014, 10, None, None),
        (5, "009", 19, 2014, None, None, None),
    ]
