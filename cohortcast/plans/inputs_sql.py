"""Common table expressions shared by the DuckDB reference queries."""

from cohortcast import presets

_MEASURE_EXPRS = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in presets.MEASURES
)
_ZERO_FILL_EXPRS = ", ".join(
    f"if({name} >= 0, {name}, 0) AS {name}"
    for name in (*presets.COSTS, *presets.UTILIZATION_COUNTS)
)
_NEGATIVE_TO_NULL_EXPRS = ", ".join(
    f"if({name} >= 0, {name}, NULL) AS {name}"
    for name in (*presets.AGES, *presets.HEALTH_RATINGS)
)

PERSONS = f"persons AS (SELECT row_id, dupersid, panel, start_year, {_MEASURE_EXPRS}, recorded_at FROM person_panel)"

COHORT = f"""{PERSONS},
cohort AS (
    SELECT * REPLACE ({_ZERO_FILL_EXPRS}, {_NEGATIVE_TO_NULL_EXPRS}) FROM persons WHERE age_y1 >= 18 AND cancer_y1 IS DISTINCT FROM 1
)"""

FEATURES = f"""{COHORT},
row_features AS (
    SELECT cohort.*,
        cost_y1 * coalesce(year_1.factor, 1) AS cost_y1_adj,
        cost_y2 * coalesce(year_2.factor, 1) AS cost_y2_adj,
        cost_ip_y1 * coalesce(year_1.factor, 1) AS cost_ip_y1_adj,
        cost_er_y1 * coalesce(year_1.factor, 1) AS cost_er_y1_adj,
        cost_op_y1 * coalesce(year_1.factor, 1) AS cost_op_y1_adj,
        cost_rx_y1 * coalesce(year_1.factor, 1) AS cost_rx_y1_adj,
        mnhlth_rd5 - mnhlth_rd1 AS mnhlth_change,
        if(diab_y1 = 1, 1, 0) AS diab_y1_flag,
        if(hibp_y1 = 1, 1, 0) AS hibp_y1_flag,
        if(chol_y1 = 1, 1, 0) AS chol_y1_flag,
        if(cancer_y1 = 1, 1, 0) AS cancer_y1_flag,
        diab_y1_flag + hibp_y1_flag + chol_y1_flag + cancer_y1_flag AS chronic_count,
        (cost_y2_adj >= 5000)::INT + (cost_y2_adj >= 15000)::INT + (cost_y2_adj >= 30000)::INT AS risk_bucket,
        if(mnhlth_rd1 > 2, 1, 0) AS mh_adverse,
        if(mnhlth_rd1 >= 4, chronic_count, 0) AS interact_chronic_mental,
        util_er_y1 / (util_ob_y1 + 1) AS ratio_er_office
    FROM cohort
    LEFT JOIN price_index year_1 ON year_1.price_year = start_year
    LEFT JOIN price_index year_2 ON year_2.price_year = start_year + 1
),
with_cuts AS (
    SELECT *,
        (SELECT quantile_cont(cost_y1_adj, 0.5) FROM row_features) AS low_cut,
        (SELECT quantile_cont(cost_y2_adj, 0.85) FROM row_features) AS latent_cut,
        (SELECT quantile_cont(cost_y2_adj, 0.9) FROM row_features) AS high_cut
    FROM row_features
),
features AS (
    SELECT *,
        if(cost_y1_adj < low_cut AND cost_y2_adj > high_cut, 1, 0) AS is_jumper,
        if(cost_y1_adj < low_cut AND cost_y2_adj < low_cut, 1, 0) AS is_stable_low,
        if(cost_y2_adj > latent_cut, 1, 0) AS latent_event_y2,
        if(cost_y2_adj > high_cut, 1, 0) AS high_cost_y2
    FROM with_cuts
)"""

SEGMENTED = f"""{FEATURES},
with_deviations AS (
    SELECT *,
        (SELECT nullif(stddev_pop(util_er_y1), 0) FROM cohort) AS sd_er,
        (SELECT nullif(stddev_pop(util_ip_y1), 0) FROM cohort) AS sd_ip,
        (SELECT nullif(stddev_pop(util_ob_y1), 0) FROM cohort) AS sd_ob,
        (SELECT nullif(stddev_pop(util_rx_y1), 0) FROM cohort) AS sd_rx
    FROM features
),
with_distances AS (
    SELECT *, [
        coalesce(pow((util_er_y1 - center[1]) / sd_er, 2), 0) + coalesce(pow((util_ip_y1 - center[2]) / sd_ip, 2), 0)
        + coalesce(pow((util_ob_y1 - center[3]) / sd_ob, 2), 0) + coalesce(pow((util_rx_y1 - center[4]) / sd_rx, 2), 0)
        FOR center IN [[0, 0, 1, 1], [1, 1, 8, 14], [2, 0, 4, 4], [0, 0, 13, 20]]
    ] AS distances
    FROM with_deviations
),
segmented AS (
    SELECT *, list_min(distances) AS sq_distance, (list_position(distances, sq_distance) - 1)::INT AS care_cluster
    FROM with_distances
)"""

SCORED = f"""{FEATURES},
scored AS (
    SELECT *,
        1 / (1 + exp(-(-3.4821573 + 0.02 * age_y1 + 0.55 * chronic_count + 0.12 * coalesce(mnhlth_rd1, 2)
            + 0.25 * util_er_y1 + 0.5 * util_ip_y1 + 0.04 * util_rx_y1 + 0.00002 * cost_y1_adj))) AS score,
        if(score > 0.5, 1, 0) AS predicted
    FROM row_features
)"""

SUMMARY_STATS_EXPRS = """
    count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value"""


def build_unpivot_sql(
    table: str, columns: tuple[str, ...], name_col: str, value_col: str = "value"
) -> str:
    """Build a subquery that unpivots ``columns`` into ``name_col`` and ``value_col``, keeping all original columns."""
    selects = (
        f"SELECT *, '{column}' AS {name_col}, {column}::DOUBLE AS {value_col} FROM {table}"
        for column in columns
    )
    return f"({' UNION ALL '.join(selects)})"
