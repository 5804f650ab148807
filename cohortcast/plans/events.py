"""Jobs that join raw medicine and condition records to cohort rows by person and first panel year."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.columns import price_factor
from cohortcast.functions.sql import named_exprs
from cohortcast.operators.features import (
    COST_PATH_CUTS,
    attach_thresholds,
    cost_path_flags,
    outcome_flags,
    add_quantile_labels,
)
from cohortcast.operators.histories import (
    MAX_STEPS,
    EventColumns,
    nest_steps,
    add_step_columns,
)
from cohortcast.operators.joins import attach_columns, salted_join
from cohortcast.plans.inputs import (
    load_cohort_features,
    load_cohort,
    load_lines_and_layouts,
)
from cohortcast.plans.records import (
    CONDITION_FIELD,
    MEDICINE_FIELD,
    report_skipped_datasets,
    resolve_fields_by_name,
)
from cohortcast.presets import HIGH_COST_LABEL, ROW_ID
from cohortcast.runtime import (
    checkpoint,
    run_concurrently,
    materialize,
    new_scratch_path,
    create_local_df,
)
from cohortcast.sources.layouts import Layouts, filter_valid_layouts
from cohortcast.sources.sinks import write_parquet, write_report_csv
from cohortcast.sources.tables import read_price_factors, table_path

log = logging.getLogger(__name__)

PERSON_YEAR_KEYS = ["dupersid", "panel", "year"]
FIRST_YEAR_KEY_EXPRS = (
    "dupersid",
    "double(panel) AS panel",
    "double(start_year) AS year",
)
PURCHASE_COLUMNS = EventColumns(
    PERSON_YEAR_KEYS,
    period="rxmonth",
    number="line_id",
    item="rxcode",
    amount="paid_adj",
)
PURCHASE_STEP_EXPRS = (
    "step_no",
    "line_id",
    "rxmonth",
    "rxcode",
    "periods_since_same AS months_since_same",
    "n_items AS n_medicines",
    "running_amount AS cum_paid_adj",
)


def _parse_events(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Parse medicine and condition records in one scan into person-year keys, ``event_kind``, ``code`` and ``paid``."""
    medicine_layouts, condition_layouts = (
        filter_valid_layouts(layouts, having=field)
        for field in (MEDICINE_FIELD, CONDITION_FIELD)
    )
    records_df = resolve_fields_by_name(
        lines,
        medicine_layouts | condition_layouts,
        ["dupersid", "rxcode", "condcode"],
        ["panel", "rxyear", "rxpaid", "condyear"],
    ).withColumn("is_medicine", F.col("dataset").isin(list(medicine_layouts)))
    # Explode each record into both event kinds. The kind that does not apply has a null year and is dropped.
    purchase_cols = named_exprs(
        event_kind="'medicine'",
        year="IF(is_medicine, rxyear, NULL)",
        code="rxcode",
        paid="rxpaid",
    )
    condition_cols = named_exprs(
        event_kind="'condition'", year="condyear", code="condcode", paid="0D"
    )
    events_df = records_df.select(
        "dupersid",
        "panel",
        F.inline(F.array(F.struct(*purchase_cols), F.struct(*condition_cols))),
    )
    return events_df.dropna(subset=PERSON_YEAR_KEYS)


def attach_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort row's year-1 purchase count, distinct medicines, amount paid and distinct conditions.

    Records are pre-aggregated to one row per person-year, so a hot key, such as the placeholder ID for an unknown
    person, does not skew the join.
    """
    lines_and_layouts, cohort_df = run_concurrently(
        spark,
        lambda: load_lines_and_layouts(spark, data_dir),
        lambda: load_cohort(spark, data_dir),
    )
    grouped_by_code = _parse_events(*lines_and_layouts).groupBy(
        *PERSON_YEAR_KEYS, *named_exprs(is_purchase="event_kind = 'medicine'"), "code"
    )
    totals_df = (
        grouped_by_code.agg(
            *named_exprs(n="count(*)", paid="sum(IF(paid >= 0, paid, 0))")
        )
        .groupBy(*PERSON_YEAR_KEYS)
        .agg(
            *named_exprs(
                n_purchases="sum(IF(is_purchase, n, 0))",
                n_medicines="count(IF(is_purchase, code, NULL))",
                paid="sum(paid)",
                n_conditions="count(IF(is_purchase, NULL, code))",
            )
        )
    )
    return (
        salted_join(
            cohort_df.selectExpr("row_id", *FIRST_YEAR_KEY_EXPRS),
            totals_df,
            PERSON_YEAR_KEYS,
        )
        .drop(*PERSON_YEAR_KEYS)
        .fillna(0)
    )


def event_code_risk_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Which year-1 medicine and condition codes precede high year-2 cost. Saved as ``event_code_risks.csv``.

    Per code: the cohort rows that have it, the high-cost rows and jumpers among them, their mean year-2 cost, and
    their share of high cost relative to that of all other rows. Datasets without a usable layout are saved as
    ``skipped_datasets``. Both sides are reduced per person and year first, so a hot id multiplies nothing.
    """
    out_dir = out_dir or new_scratch_path(spark, "event-codes")
    lines, layouts = load_lines_and_layouts(spark, data_dir)
    codes_df = (
        _parse_events(lines, layouts).filter("code IS NOT NULL").drop("paid").distinct()
    )
    codes_df, outcomes_df, _ = run_concurrently(
        spark,
        lambda: materialize(codes_df, "person-codes"),
        lambda: materialize(
            _aggregate_outcomes_per_person(load_cohort_features(spark, data_dir)),
            "person-outcomes",
        ),
        lambda: report_skipped_datasets(lines, layouts, out_dir),
    )
    n_cohort, n_high_cost = (
        total or 0
        for total in outcomes_df.agg(F.sum("n_rows"), F.sum("n_high_cost")).first()
    )
    unexposed_risk_sql = (
        f"try_divide({n_high_cost}L - sum(n_high_cost), {n_cohort}L - sum(n_rows))"
    )
    agg_exprs = named_exprs(
        n_rows="sum(n_rows)",
        n_high_cost="sum(n_high_cost)",
        n_jumpers="sum(n_jumpers)",
        mean_cost_y2_adj="sum(cost) / sum(n_rows)",
        relative_risk=f"try_divide(sum(n_high_cost) / sum(n_rows), {unexposed_risk_sql})",
    )
    joined_df = attach_columns(codes_df, outcomes_df, PERSON_YEAR_KEYS, "inner")
    report_df = checkpoint(joined_df.groupBy("event_kind", "code").agg(*agg_exprs))
    write_report_csv(
        report_df, f"{out_dir}/event_code_risks.csv", ["event_kind", "code"]
    )
    return report_df


def _aggregate_outcomes_per_person(features_df: DataFrame) -> DataFrame:
    flag_cols = {
        "is_jumper": cost_path_flags()["is_jumper"],
        "is_high": outcome_flags()[HIGH_COST_LABEL],
    }
    flagged_df = attach_thresholds(features_df, COST_PATH_CUTS).withColumns(flag_cols)
    return flagged_df.groupBy(*map(F.expr, FIRST_YEAR_KEY_EXPRS)).agg(
        *named_exprs(
            n_rows="count(*)",
            n_high_cost="sum(is_high)",
            n_jumpers="sum(is_jumper)",
            cost="sum(cost_y2_adj)",
        )
    )


def build_medicine_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Build each cohort row's year-1 purchase sequence, with refill gaps, distinct medicines and cumulative spend.

    Purchases are ordered by month, then by arrival order. Those without a valid month (1 to 12) are excluded and
    counted in ``medicine_record_counts.csv``. Datasets without a valid layout are written to ``skipped_datasets``.

    The ``medicine_sequences`` table has one row per cohort row, with its label and a ``steps`` array. To bound the
    array size, a history longer than ``max_steps`` is split across additional rows with ``part`` 1, 2 and so on.
    The returned DataFrame has one row per step.
    """
    out_dir = out_dir or new_scratch_path(spark, "medicine-sequences")
    (lines, layouts), cohort_df = run_concurrently(
        spark,
        lambda: load_lines_and_layouts(spark, data_dir),
        lambda: _load_first_year_labels(spark, data_dir),
    )
    purchases_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            _parse_first_year_purchases(lines, layouts, cohort_df), "cohort-purchases"
        ),
        lambda: report_skipped_datasets(lines, layouts, out_dir),
    )

    def materialize_steps() -> DataFrame:
        numbered_df = add_step_columns(
            purchases_df.filter("rxmonth IS NOT NULL"), PURCHASE_COLUMNS, max_steps
        )
        return materialize(
            numbered_df.selectExpr(*PERSON_YEAR_KEYS, *PURCHASE_STEP_EXPRS),
            "purchase-steps",
        )

    steps_df, _ = run_concurrently(
        spark,
        materialize_steps,
        lambda: _report_undated_purchases(purchases_df, out_dir),
    )
    sequences_df = nest_steps(cohort_df, steps_df, PERSON_YEAR_KEYS, max_steps).select(
        ROW_ID, HIGH_COST_LABEL, "part", "steps"
    )
    saved_df = write_parquet(sequences_df, table_path(out_dir, "medicine_sequences"))
    return saved_df.select(ROW_ID, F.inline("steps"), HIGH_COST_LABEL)


def _load_first_year_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort row's person-year keys, high-cost label and year-1 price adjustment ``factor``."""
    labelled_df = add_quantile_labels(load_cohort_features(spark, data_dir))
    factor = price_factor("start_year", read_price_factors(spark, data_dir)).alias(
        "factor"
    )
    return materialize(
        labelled_df.select(
            ROW_ID, *map(F.expr, FIRST_YEAR_KEY_EXPRS), HIGH_COST_LABEL, factor
        ),
        "labelled-cohort",
    )


def _parse_first_year_purchases(
    lines: DataFrame, layouts: Layouts, cohort_df: DataFrame
) -> DataFrame:
    """Parse the cohort's year-1 medicine records. Missing or invalid months become null.

    Cohort keys are deduplicated before the join, so each record appears once even if its person has several versions.
    """
    medicine_layouts = filter_valid_layouts(layouts, having=MEDICINE_FIELD)
    records_df = resolve_fields_by_name(
        lines,
        medicine_layouts,
        ["dupersid", "rxcode"],
        ["panel", "rxyear", "rxmonth", "rxpaid"],
    )
    month = F.when(
        F.col("rxmonth").isin(*range(1, 13)), F.col("rxmonth").try_cast("int")
    ).alias("rxmonth")
    parsed_df = records_df.select(
        "line_id",
        "dupersid",
        "panel",
        F.col("rxyear").alias("year"),
        month,
        "rxcode",
        "rxpaid",
    )
    parsed_df = materialize(parsed_df.dropna(subset=PERSON_YEAR_KEYS), "purchases")
    joined_df = salted_join(
        parsed_df,
        cohort_df.select(*PERSON_YEAR_KEYS, "factor").distinct(),
        PERSON_YEAR_KEYS,
        "inner",
    )
    return joined_df.withColumn(
        "paid_adj", F.expr("IF(rxpaid > 0, rxpaid * factor, 0)")
    ).drop("rxpaid", "factor")


def _report_undated_purchases(purchases_df: DataFrame, out_dir: str) -> None:
    counts_df = purchases_df.agg(
        *named_exprs(n_records="count(*)", n_undated="count_if(rxmonth IS NULL)")
    )
    n_records, n_undated = counts_row = counts_df.first()
    report_df = create_local_df(
        purchases_df.sparkSession, [counts_row], counts_df.schema
    )
    write_report_csv(report_df, f"{out_dir}/medicine_record_counts.csv", ["n_records"])
    if n_undated:
        log.warning(
            "%d of the cohort's %d medicine records are undated and were set aside",
            n_undated,
            n_records,
        )
