"""DuckDB batch queries equivalent to the final output of the streaming monitors."""

from cohortcast.plans.evaluation_sql import VALID_SCORES_CTE
from cohortcast.plans.inputs_sql import PERSONS

STREAM_INTAKE_QUALITY = f"""
WITH {PERSONS}
SELECT panel, date_trunc('month', recorded_at)::DATE AS month_start, count(*) AS n_rows,
    count(*) FILTER (dupersid IS NULL) AS n_no_id, count(*) FILTER (cost_y2 IS NULL OR cost_y2 < 0) AS n_no_outcome,
    count(*) FILTER (age_y1 >= 18 AND cancer_y1 IS DISTINCT FROM 1) AS n_cohort,
    avg(cost_y2) FILTER (cost_y2 >= 0) AS mean_cost_y2
FROM persons GROUP BY ALL
"""

STREAM_SCORE_MONITOR = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, date_trunc('month', scored_at)::DATE AS month_start, count(*) AS n_rows,
    count(*) FILTER (outcome = 1) AS n_positive, count(*) FILTER (score > 0.5) AS n_flagged, avg(score) AS mean_score,
    count(*) FILTER (outcome = 1 AND score > 0.5) / nullif(n_positive, 0) AS recall,
    count(*) FILTER (outcome = 1 AND score > 0.5) / nullif(n_flagged, 0) AS precision
FROM (SELECT DISTINCT * FROM usable) GROUP BY model_name, month_start
"""
