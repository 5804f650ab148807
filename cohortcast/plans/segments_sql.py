"""DuckDB reference queries for the expected output of the preset care segment jobs."""

from cohortcast.plans.inputs_sql import SEGMENTED

_STANDARDIZED_CTES = f"""{SEGMENTED},
standardized AS (
    SELECT row_id, care_cluster,
        coalesce((util_er_y1 - (SELECT avg(util_er_y1) FROM cohort)) / sd_er, 0) AS z_er,
        coalesce((util_ip_y1 - (SELECT avg(util_ip_y1) FROM cohort)) / sd_ip, 0) AS z_ip,
        coalesce((util_ob_y1 - (SELECT avg(util_ob_y1) FROM cohort)) / sd_ob, 0) AS z_ob,
        coalesce((util_rx_y1 - (SELECT avg(util_rx_y1) FROM cohort)) / sd_rx, 0) AS z_rx
    FROM segmented
)"""

STANDARDIZE_USE_COUNTS = (
    f"WITH {_STANDARDIZED_CTES} SELECT * EXCLUDE care_cluster FROM standardized"
)

ASSIGN_CARE_SEGMENTS = (
    f"WITH {SEGMENTED} SELECT row_id, care_cluster, sq_distance FROM segmented"
)

SEGMENT_PROFILE_BY_PANEL = f"""
WITH {SEGMENTED}
SELECT panel, care_cluster, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY panel) AS share,
    avg(util_er_y1) AS util_er_y1, avg(util_ip_y1) AS util_ip_y1, avg(util_ob_y1) AS util_ob_y1,
    avg(util_rx_y1) AS util_rx_y1, avg(cost_y2_adj) AS cost_y2_adj, avg(age_y1) AS age_y1
FROM segmented GROUP BY panel, care_cluster
"""

SEGMENT_COST_BOX_STATS = f"""
WITH {SEGMENTED},
boxes AS (
    SELECT care_cluster, quantile_cont(cost_y2_adj, 0.25) AS q1, quantile_cont(cost_y2_adj, 0.5) AS median,
        quantile_cont(cost_y2_adj, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM segmented GROUP BY care_cluster
)
SELECT care_cluster, count(*) AS n_rows,
    least(min(cost_y2_adj) FILTER (cost_y2_adj >= low_fence), q1) AS whisker_low, q1, median, q3,
    greatest(max(cost_y2_adj) FILTER (cost_y2_adj <= high_fence), q3) AS whisker_high,
    count(*) FILTER (cost_y2_adj NOT BETWEEN low_fence AND high_fence) AS n_outliers
FROM segmented JOIN boxes USING (care_cluster) GROUP BY care_cluster, q1, median, q3
"""
