"""DuckDB reference queries for the stacked panel jobs."""

from cohortcast import presets
from cohortcast.plans.ingest_sql import CATALOG_CTE
from cohortcast.plans.inputs_sql import (
    COHORT,
    PERSONS,
    SUMMARY_STATS_EXPRS,
    build_unpivot_sql,
)

# SQL cannot resolve table names from the load plan, so the input survey tables are hardcoded here.
_SURVEY_TABLES = ("survey_p18", "survey_p21", "survey_p23")

_TABLE_COLUMNS = " UNION ALL ".join(
    f"SELECT '{table}' AS source_name, 'table' AS source_kind, column_name FROM (DESCRIBE {table})"
    for table in _SURVEY_TABLES
)

_TABLE_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_name, *
    FROM (SELECT row_number() OVER () AS row_no, dupersid, COLUMNS(* EXCLUDE dupersid)::DOUBLE FROM {table})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, dupersid))))"""
    for table in _SURVEY_TABLES
)

LOAD_AND_STACK_PANELS = f"""
WITH chosen AS (
    SELECT source_name, canonical_name, first(column_name ORDER BY preference, source_column) AS column_name
    FROM ({_TABLE_COLUMNS}) JOIN column_aliases ON lower(column_name) = lower(source_column)
    GROUP BY source_name, canonical_name
),
cells AS (SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM ({_TABLE_CELLS}))
SELECT dupersid, panel, start_year,
    {", ".join(f"max(value) FILTER (canonical_name = '{name}') AS {name}" for name in presets.MEASURES)}
FROM cells LEFT JOIN chosen USING (source_name, column_name) JOIN load_plan USING (source_name)
WHERE source_kind = 'table'
GROUP BY source_name, row_no, dupersid, panel, start_year
"""

SCHEMA_COVERAGE = f"""
WITH {CATALOG_CTE},
source_columns AS ({_TABLE_COLUMNS} UNION ALL SELECT dataset, 'raw', field_name FROM fields),
sources AS (
    SELECT source_name, panel, names,
        unnest((SELECT list(DISTINCT canonical_name) FROM column_aliases)) AS canonical_name
    FROM load_plan
    LEFT JOIN (SELECT source_name, source_kind, list(lower(column_name)) AS names FROM source_columns GROUP BY ALL)
        USING (source_name, source_kind)
),
candidates AS (
    SELECT *, list_contains(names, lower(source_column)) AS present
    FROM sources JOIN column_aliases USING (canonical_name)
)
SELECT source_name, canonical_name, panel,
    first(source_column ORDER BY preference, source_column) FILTER (present) AS source_column,
    (count(*) FILTER (present))::INT AS n_candidates,
    CASE WHEN count(names) = 0 THEN 'no_source' WHEN bool_or(present) THEN 'found'
        WHEN regexp_matches(canonical_name, 'bmi|ip') THEN 'optional' ELSE 'missing' END AS status
FROM candidates GROUP BY source_name, canonical_name, panel
"""

PANEL_PREVIEW = f"""
WITH {PERSONS}
SELECT row_id, dupersid, panel, cost_y1, cost_y2, mnhlth_rd1, mnhlth_rd5 FROM persons ORDER BY row_id LIMIT 5
"""

PANEL_INSPECTION_REPORT = f"""
WITH {PERSONS}
SELECT measure, count(*) AS n_rows, count(DISTINCT dupersid) AS n_ids,
    avg(if(cost_y2 > cost_y1, 1, 0)) AS share_cost_rose, count(*) - count(value) AS n_missing, {SUMMARY_STATS_EXPRS}
FROM {build_unpivot_sql("persons", ("cost_y1", "cost_y2"), "measure")} GROUP BY measure
"""

MISSING_VALUE_PROFILE = f"""
WITH {PERSONS}
SELECT panel, measure, count(*) AS n_rows, count(*) - count(value) AS n_missing,
    count(*) FILTER (value < 0) AS n_negative, count(*) FILTER (value >= 0) AS n_valid
FROM {build_unpivot_sql("persons", presets.MEASURES, "measure")} GROUP BY panel, measure
"""

REPEATED_PERSON_AUDIT = f"""
WITH {PERSONS}
SELECT dupersid, count(*) AS n_rows, count(DISTINCT panel) AS n_panels,
    count(DISTINCT (panel, start_year, {", ".join(presets.MEASURES)})) AS n_versions,
    CASE WHEN n_versions > n_panels THEN 'conflicting' WHEN n_rows > n_panels THEN 'resent' ELSE 'reused' END AS finding
FROM persons WHERE dupersid IS NOT NULL GROUP BY dupersid HAVING count(*) > 1
"""

CLEAN_COHORT = f"WITH {COHORT} SELECT * EXCLUDE recorded_at FROM cohort"

COHORT_ATTRITION = f"""
WITH {PERSONS}
SELECT panel, count(*) AS n_rows,
    count(*) FILTER (age_y1 IS NULL OR age_y1 < 18) AS n_not_adult,
    count(*) FILTER (age_y1 IS NULL OR age_y1 < 0) AS n_age_unknown,
    count(*) FILTER (age_y1 >= 18 AND cancer_y1 = 1) AS n_cancer,
    n_rows - n_not_adult - n_cancer AS n_kept, n_kept / n_rows AS share_kept
FROM persons GROUP BY panel
"""

DESCRIBE_COHORT = f"""
WITH {COHORT}
SELECT measure, {SUMMARY_STATS_EXPRS}
FROM {build_unpivot_sql("cohort", (*presets.COSTS, *presets.UTILIZATION_COUNTS, *presets.AGES, *presets.HEALTH_RATINGS), "measure")}
GROUP BY measure
"""

CATEGORY_LEVELS = f"""
WITH {COHORT}
SELECT feature, code, (row_number() OVER (PARTITION BY feature ORDER BY code))::INT AS code_order, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share, min(panel) AS first_panel
FROM {build_unpivot_sql("cohort", presets.CATEGORICAL_INPUTS, "feature", "code")} WHERE code IS NOT NULL GROUP BY feature, code
"""
