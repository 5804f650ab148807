"""DuckDB reference queries for the evaluation jobs."""

from cohortcast import presets
from cohortcast.plans.inputs_sql import (
    COHORT,
    FEATURES,
    SUMMARY_STATS_EXPRS,
    build_unpivot_sql,
)

VALID_SCORES_CTE = "usable AS (FROM model_scores WHERE outcome IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score))"


def _build_sweep_cte(scores_table: str, group_by: str) -> str:
    return f"""
sweep AS (
    SELECT *, row_number() OVER descending AS point_no,
        (sum(pos) OVER descending)::BIGINT AS tp, (sum(neg) OVER descending)::BIGINT AS fp,
        (sum(pos) OVER whole)::BIGINT AS positives, (sum(neg) OVER whole)::BIGINT AS negatives
    FROM (
        SELECT {group_by}, score AS threshold, count(*) FILTER (outcome = 1) AS pos, count(*) FILTER (outcome = 0) AS neg
        FROM {scores_table} GROUP BY ALL
    )
    WINDOW whole AS (PARTITION BY {group_by}), descending AS (PARTITION BY {group_by} ORDER BY threshold DESC)
)"""


_SWEEP_CTE = f"{VALID_SCORES_CTE}, {_build_sweep_cte('usable', 'model_name')}"
_COUNTS = "max(positives + negatives) AS n_rows, max(positives) AS n_positive"
_AUC_METRICS = """
    sum(pos * (negatives - fp + neg / 2)) / nullif(max(positives * negatives), 0) AS auc_roc,
    sum(pos / nullif(positives, 0) * tp / (tp + fp)) AS pr_auc"""
_RECALL_AND_PRECISION = """
    sum(if(threshold > 0.5, pos, 0)) / nullif(sum(pos), 0) AS recall,
    sum(pos) FILTER (threshold > 0.5) / sum(pos + neg) FILTER (threshold > 0.5) AS precision"""

MODEL_COMPARISON_REPORT = f"""
WITH {_SWEEP_CTE}
SELECT model_name, {_COUNTS}, n_positive / n_rows AS prevalence, {_AUC_METRICS}, {_RECALL_AND_PRECISION} FROM sweep GROUP BY model_name
"""

THRESHOLD_SWEEP = f"""
WITH {_SWEEP_CTE}
SELECT model_name, threshold, pos + neg AS n_at, tp, fp, positives - tp AS fn, negatives - fp AS tn FROM sweep
"""

PR_CURVE = f"""
WITH {_SWEEP_CTE}
SELECT model_name, point_no, threshold, tp / positives AS recall, tp / (tp + fp) AS precision,
    positives / (positives + negatives) AS no_skill
FROM sweep WHERE positives > 0
UNION SELECT model_name, 0, NULL, 0, 1, positives / (positives + negatives) FROM sweep WHERE positives > 0
"""

ROC_CURVE = f"""
WITH {_SWEEP_CTE},
corners AS (
    FROM sweep WHERE positives > 0 AND negatives > 0
    WINDOW onward AS (PARTITION BY model_name ORDER BY point_no)
    QUALIFY point_no = 1 OR coalesce(pos != lead(pos) OVER onward OR neg != lead(neg) OVER onward, true)
)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC) AS point_no, threshold,
    fp / negatives AS fpr, tp / positives AS tpr
FROM corners
UNION SELECT model_name, 0, NULL, 0, 0 FROM corners
"""

RECALL_FIRST_CUTOFFS = f"""
WITH {_SWEEP_CTE}
SELECT model_name, target_percent, threshold, tp + fp AS n_flagged, fp AS n_false_alarms, tp / positives AS recall,
    tp / (tp + fp) AS precision
FROM (SELECT *, unnest([70, 80, 90, 95]) AS target_percent FROM sweep)
WHERE positives > 0 AND tp * 100 >= target_percent * positives
QUALIFY point_no = min(point_no) OVER (PARTITION BY model_name, target_percent)
"""

SCREENING_LIFT = f"""
WITH {_SWEEP_CTE}
SELECT model_name, top_percent, threshold, tp + fp AS n_flagged, tp / (tp + fp) AS precision,
    tp / nullif(positives, 0) AS recall, tp / (tp + fp) / nullif(positives / (positives + negatives), 0) AS lift
FROM (SELECT *, unnest([1, 5, 10, 15, 25, 50]) AS top_percent FROM sweep)
WHERE tp + fp >= ((positives + negatives) * top_percent + 99) // 100
QUALIFY point_no = min(point_no) OVER (PARTITION BY model_name, top_percent)
"""

CALIBRATION_TABLE = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, (1 + len([tenth FOR tenth IN range(1, 10) IF tenth / 10 < score]))::INT AS bin, count(*) AS n_rows,
    avg(score) AS mean_score, avg(outcome) AS positive_share
FROM usable GROUP BY ALL
"""

SCORE_DISTRIBUTION = f"""
SELECT model_name, count(*) AS n_rows, count(*) - count(known) AS n_missing,
    count(known) - count(value) AS n_out_of_range, {SUMMARY_STATS_EXPRS}
FROM (
    SELECT model_name, if(isnan(score), NULL, score) AS known, if(known BETWEEN 0 AND 1, known, NULL) AS value
    FROM model_scores
)
GROUP BY model_name
"""

SUBGROUP_MODEL_METRICS = f"""
WITH {COHORT}, {VALID_SCORES_CTE},
grouped AS (
    FROM usable JOIN {build_unpivot_sql("cohort", ("sex", "race", "povcat_y1", "inscov_y1"), "feature", "code")} USING (row_id)
    WHERE code IS NOT NULL
),
{_build_sweep_cte("grouped", "model_name, feature, code")}
SELECT model_name, feature, code, {_COUNTS}, {_AUC_METRICS}, {_RECALL_AND_PRECISION} FROM sweep GROUP BY model_name, feature, code
"""

FEATURE_RANKING_SCREEN = f"""
WITH {FEATURES},
as_scores AS (
    SELECT feature, score, high_cost_y2 AS outcome
    FROM {build_unpivot_sql("features", presets.NUMERIC_INPUTS, "feature", "score")} WHERE score IS NOT NULL
),
{_build_sweep_cte("as_scores", "feature")}
SELECT feature, coalesce(n_rows, 0) AS n_rows, coalesce(n_positive, 0) AS n_positive, auc_roc, pr_auc
FROM (SELECT unnest({list(presets.NUMERIC_INPUTS)}) AS feature)
LEFT JOIN (SELECT feature, {_COUNTS}, {_AUC_METRICS} FROM sweep GROUP BY feature) USING (feature)
"""

HIDDEN_RISER_WATCHLIST = f"""
WITH {FEATURES},
best AS (
    SELECT row_id, model_name, max(score) AS score
    FROM model_scores WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) GROUP BY row_id, model_name
)
SELECT model_name, panel,
    (row_number() OVER (PARTITION BY model_name, panel ORDER BY score DESC, row_id))::INT AS risk_rank,
    row_id, dupersid, cost_y1_adj, score
FROM features JOIN best USING (row_id) WHERE cost_y1_adj < low_cut QUALIFY risk_rank <= 50
"""

JUMPER_CAPTURE_BY_MODEL = f"""
WITH {FEATURES}
SELECT model_name,
    CASE WHEN is_jumper = 1 THEN 'jumper' WHEN is_stable_low = 1 THEN 'stable_low' ELSE 'other' END AS cost_path,
    count(*) AS n_rows, count(*) FILTER (score > 0.5) AS n_flagged, n_flagged / n_rows AS flag_rate,
    avg(score) AS mean_score
FROM model_scores JOIN features USING (row_id) WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
GROUP BY model_name, cost_path
"""
