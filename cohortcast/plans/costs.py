"""Jobs that build the feature table, the outcome labels and the reports on inflation-adjusted spending."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import presets
from cohortcast.functions.columns import bucketize, price_factor
from cohortcast.functions.sql import literal, literal_array, named_exprs
from cohortcast.operators import profile
from cohortcast.operators.features import (
    COST_PATH_CUTS,
    LABEL_CUTS,
    attach_thresholds,
    cost_path_flags,
    build_features,
    flag_cost_paths,
    outcome_flags,
    add_quantile_labels,
)
from cohortcast.operators.joins import sort_merge_join
from cohortcast.operators.quantiles import (
    estimated_quantiles,
    grouped_quantiles,
    approx_quantiles_sql,
)
from cohortcast.plans.inputs import load_cohort_features, load_cohort
from cohortcast.runtime import new_scratch_path
from cohortcast.sources.sinks import write_parquet
from cohortcast.sources.tables import read_price_factors, table_path

DERIVED_COLUMNS = (
    *presets.ADJUSTED_COSTS,
    "mnhlth_change",
    *presets.DIAGNOSIS_FLAGS,
    "chronic_count",
    "risk_bucket",
    "is_jumper",
    "is_stable_low",
    "mh_adverse",
    "interact_chronic_mental",
    "ratio_er_office",
)
LABEL_COLUMNS = (
    "row_id",
    "cost_y2_adj",
    "latent_cut",
    "high_cut",
    presets.LATENT_LABEL,
    presets.HIGH_COST_LABEL,
)
CUT_PERCENTS = (50, 85, 90)
APPROX_QUANTILE_PERCENTS = (25, 50, 75, 85, 90, 99)
TOP_PERCENTS = (1, 5, 10, 15, 50)


def build_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned cohort with all derived features to ``features`` and return the id and derived columns."""
    out_dir = out_dir or new_scratch_path(spark, "features")
    features_df = build_features(
        load_cohort(spark, data_dir), read_price_factors(spark, data_dir)
    )
    saved_df = write_parquet(features_df, table_path(out_dir, "features"))
    derived_cols = [column for column in DERIVED_COLUMNS if column in saved_df.columns]
    return saved_df.select("row_id", "dupersid", "panel", *derived_cols)


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cohort row by whether its year-2 cost is in the top 15% (latent event) and top 10% (high cost)."""
    return add_quantile_labels(load_cohort_features(spark, data_dir)).select(
        *LABEL_COLUMNS
    )


def approx_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome labels using approximate quantile thresholds, computed in one pass over the cohort."""
    return add_quantile_labels(
        load_cohort_features(spark, data_dir), method=estimated_quantiles
    ).select(*LABEL_COLUMNS)


def label_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rate of each outcome flag per panel, using thresholds from the pooled cohort."""
    with_thresholds_df = attach_thresholds(
        load_cohort_features(spark, data_dir), LABEL_CUTS | COST_PATH_CUTS
    )
    flags = outcome_flags() | cost_path_flags()
    return profile.population_counts(
        with_thresholds_df.withColumns(flags),
        presets.PERSON_ID,
        list(flags),
        by=["panel"],
    )


def risk_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cohort rows by risk bucket (year-2 spending tier)."""
    return profile.value_counts(load_cohort_features(spark, data_dir), "risk_bucket")


def risk_bucket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between risk buckets from year 1 to year 2."""
    bucketed_df = load_cohort_features(spark, data_dir).withColumns(
        {
            "bucket_y1": bucketize("cost_y1_adj", presets.RISK_BUCKET_EDGES),
            "bucket_y2": F.col("risk_bucket"),
        }
    )
    transitions_df = profile.group_means(
        bucketed_df,
        ["bucket_y1", "bucket_y2"],
        ["cost_y1_adj", "cost_y2_adj"],
        prefix="mean_",
    )
    return profile.with_share(transitions_df, ["bucket_y1"], "share_of_origin").select(
        "bucket_y1",
        "bucket_y2",
        "n_rows",
        "share_of_origin",
        "mean_cost_y1_adj",
        "mean_cost_y2_adj",
    )


def chronic_mental_cost_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean year-2 cost by chronic condition count and mental health status, to check for an interaction."""
    features_df = load_cohort_features(spark, data_dir)
    return profile.group_means(
        features_df, ["chronic_count", "mh_adverse"], ["cost_y2_adj"], prefix="mean_"
    )


def mental_health_change_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cost growth and the jumper rate by the change in mental health over the two years."""
    with_change_df = flag_cost_paths(load_cohort_features(spark, data_dir)).filter(
        "mnhlth_change IS NOT NULL"
    )
    return with_change_df.groupBy("mnhlth_change").agg(
        *named_exprs(
            n_rows="count(*)",
            mean_cost_y1_adj="avg(cost_y1_adj)",
            mean_cost_y2_adj="avg(cost_y2_adj)",
            share_cost_rose=profile.predicate_rate_sql("cost_y2_adj > cost_y1_adj"),
            jumper_rate="avg(is_jumper)",
        )
    )


def yearly_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nominal and inflation-adjusted spending per calendar year, pooling overlapping panels."""
    price_factors = read_price_factors(spark, data_dir)
    person_years_df = load_cohort(spark, data_dir).selectExpr(
        "inline(array((start_year AS cost_year, cost_y1 AS cost), (start_year + 1 AS cost_year, cost_y2 AS cost)))"
    )
    nominal_df = profile.describe_groups(
        person_years_df, "cost_year", "cost", total_nominal="sum(cost)"
    )
    return nominal_df.withColumn(
        "listed", price_factor("cost_year", price_factors, default=None)
    ).selectExpr(
        "cost_year",
        "coalesce(listed, 1D) AS factor",
        "listed IS NOT NULL AS has_factor",
        "n_values AS n_person_years",
        "total_nominal",
        "mean * coalesce(listed, 1D) AS mean_adjusted",
        "median * coalesce(listed, 1D) AS median_adjusted",
    )


def cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact cost quantiles used as label thresholds, for the pooled cohort (scope ``all``) and per panel."""
    scoped_df = load_cohort_features(spark, data_dir).withColumn(
        "scope", F.expr("explode(array('all', string(panel)))")
    )
    quantile_specs = [
        (measure, percent)
        for measure in ("cost_y1_adj", "cost_y2_adj")
        for percent in CUT_PERCENTS
    ]
    quantiles_df = grouped_quantiles(
        scoped_df,
        "scope",
        {
            f"{name}_{percent}": (name, percent / 100)
            for name, percent in quantile_specs
        },
    )
    stack_args = ", ".join(
        f"{literal(name)}, {percent}, n_rows, {name}_{percent}"
        for name, percent in quantile_specs
    )
    with_counts_df = sort_merge_join(
        scoped_df.groupBy("scope").agg(*named_exprs(n_rows="count(*)")),
        quantiles_df,
        "scope",
    )
    return with_counts_df.selectExpr(
        "scope",
        f"stack({len(quantile_specs)}, {stack_args}) AS (measure, percent, n_rows, cut_value)",
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of all six adjusted costs, using one pass and a bounded-size sketch per column."""
    probabilities = [percent / 100 for percent in APPROX_QUANTILE_PERCENTS]
    map_args = ", ".join(
        f"{literal(cost_col)}, {approx_quantiles_sql(cost_col, probabilities)}"
        for cost_col in presets.ADJUSTED_COSTS
    )
    return (
        load_cohort_features(spark, data_dir)
        .agg(*named_exprs(n_rows="count(*)", sketches=f"map({map_args})"))
        .selectExpr("n_rows", "explode(sketches) AS (measure, cuts)")
        .selectExpr(
            "*",
            f"posexplode({literal_array(APPROX_QUANTILE_PERCENTS)}) AS (slot, percent)",
        )
        .selectExpr("measure", "percent", "n_rows", "cuts[slot] AS cut_value")
    )


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of total year-2 spending attributable to the highest-cost persons."""
    concentration_df = profile.top_percent_concentration(
        load_cohort_features(spark, data_dir), "cost_y2_adj", TOP_PERCENTS
    )
    return concentration_df.withColumnsRenamed(
        {"min_value": "min_cost", "top_sum": "top_cost", "top_share": "cost_share"}
    )
