"""DuckDB reference queries for the jobs that join event records to the cohort."""

from cohortcast.plans.inputs_sql import COHORT, FEATURES
from cohortcast.plans.records_sql import CELLS, CONDITIONS, MEDICINES

ATTACH_EVENT_TOTALS = f"""
WITH {CELLS}, {COHORT},
medicines AS (
    SELECT dupersid, panel, rxyear AS start_year, count(*) AS n_purchases, count(DISTINCT rxcode) AS n_medicines,
        sum(rxpaid) FILTER (rxpaid >= 0) AS paid
    FROM ({MEDICINES}) GROUP BY ALL
),
conditions AS (
    SELECT dupersid, panel, condyear AS start_year, count(DISTINCT condcode) AS n_conditions
    FROM ({CONDITIONS}) GROUP BY ALL
)
SELECT row_id, coalesce(n_purchases, 0) AS n_purchases, coalesce(n_medicines, 0) AS n_medicines,
    coalesce(paid, 0) AS paid, coalesce(n_conditions, 0) AS n_conditions
FROM cohort
LEFT JOIN medicines USING (dupersid, panel, start_year)
LEFT JOIN conditions USING (dupersid, panel, start_year)
"""

EVENT_CODE_RISK_REPORT = f"""
WITH {CELLS}, {FEATURES},
codes AS (
    SELECT 'medicine' AS event_kind, rxcode AS code, dupersid, panel, rxyear AS start_year FROM ({MEDICINES})
    UNION SELECT 'condition', condcode, dupersid, panel, condyear FROM ({CONDITIONS})
),
per_code AS (
    SELECT event_kind, code, count(*) AS n_rows, sum(high_cost_y2)::BIGINT AS n_high_cost,
        sum(is_jumper)::BIGINT AS n_jumpers, avg(cost_y2_adj) AS mean_cost_y2_adj
    FROM features JOIN codes USING (dupersid, panel, start_year) WHERE code IS NOT NULL GROUP BY ALL
)
SELECT *, n_high_cost / n_rows * ((SELECT count(*) FROM features) - n_rows)
    / nullif((SELECT sum(high_cost_y2) FROM features) - n_high_cost, 0) AS relative_risk
FROM per_code
"""

BUILD_MEDICINE_SEQUENCES = f"""
WITH {CELLS}, {FEATURES},
dated AS (
    SELECT row_id, line_id, rxmonth::INT AS rxmonth, rxcode, high_cost_y2,
        if(rxpaid >= 0, rxpaid, 0) * coalesce(factor, 1) AS paid_adj
    FROM features
    JOIN (SELECT *, rxyear AS start_year FROM ({MEDICINES})) USING (dupersid, panel, start_year)
    LEFT JOIN price_index ON price_year = start_year
    WHERE rxmonth BETWEEN 1 AND 12 AND rxmonth = floor(rxmonth)
)
SELECT row_id, row_number() OVER history AS step_no, line_id, rxmonth, rxcode,
    if(rxcode IS NULL, NULL, rxmonth - lag(rxmonth) OVER refills) AS months_since_same,
    count(DISTINCT rxcode) OVER history AS n_medicines, sum(paid_adj) OVER history AS cum_paid_adj, high_cost_y2
FROM dated
WINDOW history AS (PARTITION BY row_id ORDER BY rxmonth, line_id),
    refills AS (PARTITION BY row_id, rxcode ORDER BY rxmonth, line_id)
"""
