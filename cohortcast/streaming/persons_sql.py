"""DuckDB batch queries equivalent to the final output of the person streams."""

from cohortcast.plans.inputs_sql import FEATURES, SCORED
from cohortcast.plans.maintenance_sql import CURRENT_VERSIONS

STREAM_COHORT_FEATURES = f"""
WITH {FEATURES}
SELECT row_id, dupersid, panel, cost_y1_adj, cost_y2_adj, mnhlth_change, chronic_count, risk_bucket, mh_adverse,
    interact_chronic_mental, ratio_er_office
FROM row_features
"""

STREAM_CURRENT_RISK = f"""
WITH {SCORED}, {CURRENT_VERSIONS}
SELECT panel, dupersid, row_id, score, predicted FROM scored WHERE row_id IN (SELECT row_id FROM current_versions)
"""
