"""DuckDB SQL reference queries for the contrast jobs."""

from cohortcast import presets
from cohortcast.plans.contrasts import CHRONIC_FLAGS, YEAR_1_FEATURES
from cohortcast.plans.inputs_sql import FEATURES, build_unpivot_sql

_GROUP_COUNTS = """
    count(*) FILTER (is_stable_low = 1 AND is_jumper = 0) AS n_stable_low,
    count(*) FILTER (is_jumper = 1) AS n_jumpers"""
_GROUP_MEANS = """
    avg(value) FILTER (is_stable_low = 1 AND is_jumper = 0) AS stable_low_avg,
    avg(value) FILTER (is_jumper = 1) AS jumper_avg,
    jumper_avg / nullif(stable_low_avg, 0) AS rel_risk_ratio"""
_RATIO_RANK = "(row_number() OVER (ORDER BY rel_risk_ratio DESC NULLS LAST, feature))::INT AS ratio_rank"

JUMPER_CONTRAST_REPORT = f"""
WITH {FEATURES}
SELECT *, {_RATIO_RANK}
FROM (SELECT feature, {_GROUP_MEANS} FROM {build_unpivot_sql("features", presets.CONTRAST_FEATURES, "feature")} GROUP BY feature)
"""

TOP_CONTRAST_FEATURES = f"""
WITH {FEATURES}
SELECT *, {_RATIO_RANK}
FROM (SELECT feature, {_GROUP_MEANS} FROM {build_unpivot_sql("features", YEAR_1_FEATURES, "feature")} GROUP BY feature)
WHERE rel_risk_ratio IS NOT NULL QUALIFY ratio_rank <= 10
"""

DIAGNOSIS_CONTRAST = f"""
WITH {FEATURES} SELECT feature, {_GROUP_COUNTS}, {_GROUP_MEANS} FROM {build_unpivot_sql("features", CHRONIC_FLAGS, "feature")} GROUP BY feature
"""

JUMPER_CONTRAST_BY_PANEL = f"""
WITH {FEATURES},
panel_cuts AS (
    SELECT panel, quantile_cont(cost_y1_adj, 0.5) AS low_cut, quantile_cont(cost_y2_adj, 0.9) AS high_cut
    FROM row_features GROUP BY panel
),
flagged AS (
    SELECT *, if(cost_y1_adj < low_cut AND cost_y2_adj > high_cut, 1, 0) AS is_jumper,
        if(cost_y1_adj < low_cut AND cost_y2_adj < low_cut, 1, 0) AS is_stable_low
    FROM row_features JOIN panel_cuts USING (panel)
)
SELECT panel, feature, {_GROUP_COUNTS}, {_GROUP_MEANS}
FROM {build_unpivot_sql("flagged", presets.CONTRAST_FEATURES, "feature")} GROUP BY panel, feature
"""
