"""DuckDB SQL reference queries for the feature, label and spending jobs."""

from cohortcast.plans.inputs_sql import COHORT, FEATURES, build_unpivot_sql

BUILD_FEATURE_TABLE = f"""
WITH {FEATURES}
SELECT row_id, dupersid, panel, cost_y1_adj, cost_y2_adj, cost_ip_y1_adj, cost_er_y1_adj, cost_op_y1_adj,
    cost_rx_y1_adj, mnhlth_change, diab_y1_flag, hibp_y1_flag, chol_y1_flag, cancer_y1_flag, chronic_count,
    risk_bucket, is_jumper, is_stable_low, mh_adverse, interact_chronic_mental, ratio_er_office
FROM features
"""

OUTCOME_LABELS = f"""
WITH {FEATURES} SELECT row_id, cost_y2_adj, latent_cut, high_cut, latent_event_y2, high_cost_y2 FROM features
"""

LABEL_EVENT_RATES = f"""
WITH {FEATURES}
SELECT panel, flag_name, count(*) AS n_rows, count(*) FILTER (value = 1) AS n_flagged,
    count(DISTINCT dupersid) FILTER (value = 1) AS n_flagged_persons, avg(value) AS rate
FROM {build_unpivot_sql("features", ("latent_event_y2", "high_cost_y2", "is_jumper", "is_stable_low"), "flag_name")}
GROUP BY panel, flag_name
"""

RISK_BUCKET_COUNTS = f"""
WITH {FEATURES}
SELECT risk_bucket, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share FROM row_features GROUP BY risk_bucket
"""

RISK_BUCKET_TRANSITIONS = f"""
WITH {FEATURES},
tiers AS (
    SELECT *, (cost_y1_adj >= 5000)::INT + (cost_y1_adj >= 15000)::INT + (cost_y1_adj >= 30000)::INT AS bucket_y1
    FROM row_features
)
SELECT bucket_y1, risk_bucket AS bucket_y2, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY bucket_y1) AS share_of_origin,
    avg(cost_y1_adj) AS mean_cost_y1_adj, avg(cost_y2_adj) AS mean_cost_y2_adj
FROM tiers GROUP BY bucket_y1, risk_bucket
"""

CHRONIC_MENTAL_COST_MEANS = f"""
WITH {FEATURES}
SELECT chronic_count, mh_adverse, count(*) AS n_rows, avg(cost_y2_adj) AS mean_cost_y2_adj
FROM row_features GROUP BY ALL
"""

MENTAL_HEALTH_CHANGE_COSTS = f"""
WITH {FEATURES}
SELECT mnhlth_change, count(*) AS n_rows, avg(cost_y1_adj) AS mean_cost_y1_adj, avg(cost_y2_adj) AS mean_cost_y2_adj,
    avg(if(cost_y2_adj > cost_y1_adj, 1, 0)) AS share_cost_rose, avg(is_jumper) AS jumper_rate
FROM features WHERE mnhlth_change IS NOT NULL GROUP BY ALL
"""

YEARLY_COST_TREND = f"""
WITH {COHORT},
person_years AS (
    SELECT cost_year, cost, coalesce(factor, 1) AS factor, factor IS NOT NULL AS has_factor
    FROM (SELECT unnest([start_year, start_year + 1]) AS cost_year, unnest([cost_y1, cost_y2]) AS cost FROM cohort)
    LEFT JOIN price_index ON price_year = cost_year
)
SELECT cost_year, factor, has_factor, count(*) AS n_person_years, sum(cost) AS total_nominal,
    avg(cost * factor) AS mean_adjusted, quantile_cont(cost * factor, 0.5) AS median_adjusted
FROM person_years GROUP BY cost_year, factor, has_factor
"""

COST_QUANTILES = f"""
WITH {FEATURES},
cuts AS (
    SELECT coalesce(panel::VARCHAR, 'all') AS scope, measure, count(*) AS n_rows,
        quantile_cont(value, [0.5, 0.85, 0.9]) AS found
    FROM {build_unpivot_sql("row_features", ("cost_y1_adj", "cost_y2_adj"), "measure")} GROUP BY measure, ROLLUP (panel)
)
SELECT scope, measure, unnest([50, 85, 90]) AS percent, n_rows, unnest(found) AS cut_value FROM cuts
"""

COST_CONCENTRATION = f"""
WITH {FEATURES},
ranked AS (
    SELECT cost_y2_adj AS cost, row_number() OVER (ORDER BY cost_y2_adj DESC) AS place, count(*) OVER () AS n,
        sum(cost_y2_adj) OVER () AS total
    FROM row_features
)
SELECT top_percent, count(*) AS n_top, min(cost) AS min_cost, sum(cost) AS top_cost,
    sum(cost) / nullif(max(total), 0) AS cost_share
FROM (SELECT *, unnest([1, 5, 10, 15, 50]) AS top_percent FROM ranked)
WHERE place <= (n * top_percent + 99) // 100 GROUP BY top_percent
"""
