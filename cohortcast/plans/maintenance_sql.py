"""DuckDB reference queries for the table maintenance jobs."""

from cohortcast.plans.inputs_sql import FEATURES, PERSONS

CURRENT_VERSIONS = """
current_versions AS (
    FROM persons WHERE dupersid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY panel, dupersid ORDER BY recorded_at DESC, row_id DESC) = 1
)"""

UPSERT_PERSON_ROWS = f"""
WITH {PERSONS}, {CURRENT_VERSIONS}
SELECT panel, dupersid, * EXCLUDE (panel, dupersid, recorded_at) FROM current_versions
"""

ADD_PANEL_AND_RELABEL = f"""
WITH {FEATURES},
older AS (
    SELECT row_id, cost_y1_adj, cost_y2_adj, quantile_cont(cost_y1_adj, 0.5) OVER () AS low_cut,
        quantile_cont(cost_y2_adj, 0.9) OVER () AS high_cut
    FROM row_features WHERE panel < (SELECT max(panel) FROM cohort)
),
old_flags AS (
    SELECT row_id, if(cost_y1_adj < low_cut AND cost_y2_adj > high_cut, 1, 0) AS was_jumper,
        if(cost_y1_adj < low_cut AND cost_y2_adj < low_cut, 1, 0) AS was_stable_low
    FROM older
)
SELECT row_id, panel, if(was_jumper IS NULL, 'added', 'relabelled') AS change_kind, was_jumper, was_stable_low,
    is_jumper, is_stable_low
FROM features LEFT JOIN old_flags USING (row_id)
WHERE was_jumper IS DISTINCT FROM is_jumper OR was_stable_low IS DISTINCT FROM is_stable_low
"""
