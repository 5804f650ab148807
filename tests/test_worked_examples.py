"""Test jobs on small datasets against hand-calculated results."""

from datetime import datetime

import pytest

from cohortcast.operators import harmonize, profile
from cohortcast.operators.contrast import filter_contrast_population
from cohortcast.operators.features import flag_cost_paths
from cohortcast.plans import (
    contrasts,
    costs,
    evaluation,
    events,
    model_inputs,
    models,
    panel,
    records,
)
from cohortcast.plans.inputs import load_cohort_features
from cohortcast.runtime import create_local_df
from cohortcast.sources.tables import SCORES_SCHEMA, PlannedSource
from tests.samples import NAN, layout_files, make_persons_df, save_tables
from tests.support import assert_same_rows, get_physical_plan, read_csv_report, rows_of

# With eleven persons, the thresholds fall on observed values: the year-1 median is 50, the year-2 0.9 quantile is 900.
COST_PAIRS = [
    (10, 901),
    (20, 900),
    (30, 50),
    (40, 49),
    (0, 0),
    (50, 10),
    (60, 10),
    (70, 70),
    (80, 80),
    (90, 90),
    (99, 99),
]
DIABETIC_IDS = (1, 4)
LAYOUT_FILES = {
    "medsp.txt": b"INPUT\n@1 DUPERSID $4.\n@5 PANEL 2.\n@7 RXYEAR 4.\n@11 RXNAME $1.\n@12 RXCODE $3.\n@15 RXPAID 4.\n;",
    "consp.txt": b"INPUT\n@1 CONDCODE $3.\n@4 CONDYEAR 4.\n@8 PANEL 2.\n@10 DUPERSID $4.\n@14 VISITS 2.\n;",
    "pagesp.txt": b"<html></html>",
}
# Synthetic records, some deliberately truncated or malformed.
FIXED_WIDTH_LINES = [
    ("med", "0001182013é007 2.5"),
    ("med", "0001182013é007 2.5"),
    ("med", "0001182013a  7  -9"),
    ("med", "0001182014a008  10"),
    ("med", "0002182013a007  NA!"),
    ("med", "0002192013a007 NA"),
    ("med", " \t"),
    ("con", "E11201318000203"),
    ("con", "e112013180002 *"),
    ("con", "   2013180003"),
    ("page", "anything"),
]
SCORE_LABEL_PAIRS = [
    (0.9, 1),
    (0.8, 0),
    (0.8, 1),
    (0.6, 1),
    (0.5, 0),
    (0.4, 1),
    (0.3, 0),
    (0.2, 0),
    (0.2, 1),
    (0.1, 0),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    people = [
        {"cost_y1": y1, "cost_y2": y2, "diab_y1": 2 - (n in DIABETIC_IDS)}
        for n, (y1, y2) in enumerate(COST_PAIRS, 1)
    ]
    scores = [
        (n, "m", score, label, datetime(2015, 1, 1))
        for n, (score, label) in enumerate(SCORE_LABEL_PAIRS)
    ]
    lines = [(line_id, *line) for line_id, line in enumerate(FIXED_WIDTH_LINES)]
    return save_tables(
        tmp_path_factory.mktemp("worked"),
        person_panel=make_persons_df(spark, *people),
        price_index=create_local_df(
            spark, [(1999, 2.0)], "price_year int, factor double"
        ),
        model_scores=create_local_df(spark, scores, SCORES_SCHEMA),
        layout_files=layout_files(spark, LAYOUT_FILES),
        record_lines=create_local_df(
            spark, lines, "line_id long, dataset string, line_text string"
        ),
    )


def test_cost_equal_to_threshold_is_neither_low_nor_high(spark, folder):
    flagged_df = costs.build_feature_table(spark, folder).select(
        "row_id", "is_jumper", "is_stable_low"
    )
    assert rows_of(
        filter_contrast_population(flagged_df, ["is_jumper", "is_stable_low"])
    ) == [(1, 1, 0), (4, 0, 1), (5, 0, 1)]


def test_jumper_requires_first_year_cost_strictly_below_median(spark, folder):
    swapped_df = load_cohort_features(spark, folder).replace(
        {10.0: 50.0, 50.0: 10.0}, subset="cost_y1_adj"
    )
    assert flag_cost_paths(swapped_df).filter("is_jumper = 1").isEmpty()


def test_diagnosis_contrast(spark, folder):
    assert rows_of(contrasts.diagnosis_contrast(spark, folder)) == [
        ("chol_y1_flag", 2, 1, 0.0, 0.0, None),
        ("diab_y1_flag", 2, 1, 0.5, 1.0, 2.0),
        ("hibp_y1_flag", 2, 1, 0.0, 0.0, None),
    ]


def test_balanced_class_weights(spark, folder):
    weights = [
        row[-1] for row in rows_of(model_inputs.balanced_class_weights(spark, folder))
    ]
    assert weights == pytest.approx([11 / 20, 11 / 2, 11 / 18, 11 / 4])


def test_score_cohort_applies_scorecard(spark, tmp_path):
    high_risk = {
        "age_y1": 80,
        "diab_y1": 1,
        "mnhlth_rd1": 5,
        "util_er_y1": 2,
        "util_ip_y1": 1,
        "util_rx_y1": 10,
    }
    persons_df = make_persons_df(
        spark, {"mnhlth_rd1": -8}, high_risk | {"cost_y1": 10_000}, {"age_y1": 17}
    )
    # The log-odds are -3.4821573 + 0.8 + 0.24, and -3.4821573 + 1.6 + 0.55 + 0.6 + 0.5 + 0.5 + 0.4 + 0.29.
    assert rows_of(
        models.score_cohort(spark, save_tables(tmp_path, person_panel=persons_df))
    ) == [
        (1, "0001", 18, pytest.approx(0.080014, abs=1e-6), 0),
        (2, "0002", 18, pytest.approx(0.722690, abs=1e-6), 1),
    ]


def test_precision_recall_curve(spark, folder):
    curve_df = evaluation.pr_curve(spark, folder).select(
        "point_no", "threshold", "recall", "precision", "no_skill"
    )
    assert rows_of(curve_df) == [
        (0, None, 0.0, 1.0, 0.5),
        (1, 0.9, 0.2, 1.0, 0.5),
        (2, 0.8, 0.4, 2 / 3, 0.5),
        (3, 0.6, 0.6, 3 / 4, 0.5),
        (4, 0.5, 0.6, 3 / 5, 0.5),
        (5, 0.4, 0.8, 4 / 6, 0.5),
        (6, 0.3, 0.8, 4 / 7, 0.5),
        (7, 0.2, 1.0, 5 / 9, 0.5),
        (8, 0.1, 1.0, 5 / 10, 0.5),
    ]


def test_cutoff_is_not_lowered_when_recall_equals_target(spark, folder):
    assert rows_of(evaluation.recall_first_cutoffs(spark, folder)) == [
        ("m", 70, 0.4, 6, 2, 0.8, 4 / 6),
        ("m", 80, 0.4, 6, 2, 0.8, 4 / 6),
        ("m", 90, 0.2, 9, 4, 1.0, 5 / 9),
        ("m", 95, 0.2, 9, 4, 1.0, 5 / 9),
    ]


def test_screening_lift_includes_all_ties_at_cutoff(spark, folder):
    assert rows_of(evaluation.screening_lift(spark, folder).drop("model_name")) == [
        *((percent, 0.9, 1, 1.0, 0.2, 2.0) for percent in (1, 5, 10)),
        *((percent, 0.8, 3, 2 / 3, 0.4, 4 / 3) for percent in (15, 25)),
        (50, 0.5, 5, 0.6, 0.6, 1.2),
    ]


def test_repeated_person_audit_classifies_duplicate_ids(spark, tmp_path):
    rows = (
        [{"dupersid": "again"}] * 2 + [{"dupersid": None}] * 2 + [{"dupersid": "once"}]
    )
    rows += [{"dupersid": "both", "panel": panel_id} for panel_id in (18, 19)]
    rows += [{"dupersid": "changed", "cost_y1": cost} for cost in (1, 1, 2)]
    audit_df = panel.repeated_person_audit(
        spark, save_tables(tmp_path, person_panel=make_persons_df(spark, *rows))
    )
    assert rows_of(audit_df) == [
        ("again", 2, 1, 1, "resent"),
        ("both", 2, 2, 2, "reused"),
        ("changed", 3, 1, 2, "conflicting"),
    ]


def test_profile_counts_rates_and_preview(spark):
    rows = [
        (4, "a", 1, 5.0),
        (3, "a", 1, NAN),
        (2, None, 1, -8.0),
        (1, "b", 0, None),
        (0, "c", 0, 0.0),
    ]
    df = create_local_df(spark, rows, "n int, id string, flag int, x double")
    assert rows_of(profile.population_counts(df, "id", ["flag"])) == [
        ("flag", 5, 3, 1, 0.6)
    ]
    assert df.selectExpr(profile.predicate_rate_sql("x <= 0")).first()[0] == 0.4
    assert rows_of(profile.null_counts(df, ["x"])) == [("x", 5, 2, 1, 2)]
    assert rows_of(profile.value_counts(df, "id")) == [
        ("a", 2, 0.5),
        ("b", 1, 0.25),
        ("c", 1, 0.25),
    ]
    assert [row.id for row in profile.preview(df, ["id"], ["n"], 3).collect()] == [
        "c",
        "b",
        None,
    ]


def test_schema_coverage(spark):
    aliases = {"age_y1": ["age1x", "agey1x"], "sex": ["sex"], "bmi_rd1": ["bmindx53"]}
    present_source = PlannedSource("here", "table", 18, 2013)
    missing_source = PlannedSource("lost", "raw", 19, 2014)
    schemas = {present_source: ["AGEY1X", "AGE1X"], missing_source: []}
    assert rows_of(harmonize.schema_coverage(spark, schemas, aliases)) == [
        ("here", "age_y1", 18, "age1x", 2, "found"),
        ("here", "bmi_rd1", 18, None, 0, "optional"),
        ("here", "sex", 18, None, 0, "missing"),
        *(("lost", measure, 19, None, 0, "no_source") for measure in sorted(aliases)),
    ]


def test_parse_condition_records(spark, folder):
    assert rows_of(records.parse_condition_records(spark, folder)) == [
        (7, "con", "0002", 18, 2013, None, "E11", None, 3, None),
        (8, "con", "0002", 18, 2013, None, "e11", None, None, None),
        (9, "con", "0003", 18, 2013, None, None, None, None, None),
    ]


def test_record_length_and_numeric_field_audits(spark, folder):
    assert rows_of(records.record_length_audit(spark, folder)) == [
        ("con", 15, 3, 0, 1, 2, 0, 0, 15),
        ("med", 18, 7, 1, 1, 4, 1, 1, 19),
        ("page", None, 1, 0, None, None, None, 0, 8),
    ]
    rejected_df = records.numeric_field_audit(spark, folder)
    assert rows_of(rejected_df) == [
        ("con", "VISITS", "*", 1, 8),
        ("med", "RXPAID", "NA", 2, 4),
    ]


def test_text_conversion_computes_totals_with_splittable_scan(spark, folder):
    totals_df = records.convert_text_datasets(spark, folder)
    assert "binaryFile" not in get_physical_plan(totals_df)
    assert rows_of(totals_df) == [
        ("con", "CONDCODE", 3, 1, None, 6),
        ("con", "CONDYEAR", 3, 0, 6039, None),
        ("con", "DUPERSID", 3, 0, None, 12),
        ("con", "PANEL", 3, 0, 54, None),
        ("con", "VISITS", 3, 2, 3, None),
        ("med", "DUPERSID", 6, 0, None, 24),
        ("med", "PANEL", 6, 0, 109, None),
        ("med", "RXCODE", 6, 0, None, 16),
        ("med", "RXNAME", 6, 0, None, 6),
        ("med", "RXPAID", 6, 2, 6, None),
        ("med", "RXYEAR", 6, 0, 12079, None),
    ]


def test_event_totals_include_only_matching_panel_and_first_year(spark, folder):
    totals = rows_of(events.attach_event_totals(spark, folder))
    assert totals == [
        (1, 3, 2, 5.0, 0),
        (2, 1, 1, 0.0, 2),
        *((row_id, 0, 0, 0.0, 0) for row_id in range(3, 12)),
    ]


def test_event_code_risk_report(spark, folder, tmp_path):
    report_df = events.event_code_risk_report(spark, folder, str(tmp_path))
    assert rows_of(report_df) == [
        ("condition", "E11", 1, 0, 0, 900.0, 0.0),
        ("condition", "e11", 1, 0, 0, 900.0, 0.0),
        ("medicine", "007", 2, 1, 1, 900.5, None),
        ("medicine", "7", 1, 1, 1, 901.0, None),
    ]
    assert_same_rows(read_csv_report(tmp_path / "event_code_risks.csv"), report_df)
    skipped_df = spark.read.parquet(f"{tmp_path}/skipped_datasets.parquet")
    assert rows_of(skipped_df.select("dataset", "status")) == [("page", "bad_layout")]
