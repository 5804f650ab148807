"""DuckDB reference queries for the model input preparation jobs."""

from cohortcast.plans.inputs_sql import COHORT, FEATURES, SEGMENTED, build_unpivot_sql
from cohortcast.presets import CATEGORICAL_INPUTS, NUMERIC_INPUTS

_FOLD_CTES = f"""{FEATURES},
folded AS (SELECT *, (ntile(5) OVER (PARTITION BY latent_event_y2 ORDER BY row_id))::INT AS fold FROM features)"""


def _build_preprocessing_ctes(source: str, group_by: str) -> str:
    """Build the per-group CTEs ``fills`` (median or mode) and ``stats`` (statistics after imputation)."""
    return f"""
modes AS (
    SELECT {group_by}, first(value ORDER BY n DESC, value) AS most_frequent
    FROM (SELECT {group_by}, value, count(*) AS n FROM {source} WHERE value IS NOT NULL GROUP BY ALL) GROUP BY {group_by}
),
fills AS (
    SELECT {group_by}, feature IN {NUMERIC_INPUTS} AS is_numeric,
        if(is_numeric, quantile_cont(value, 0.5), max(most_frequent)) AS fill_value
    FROM {source} LEFT JOIN modes USING ({group_by}) GROUP BY {group_by}
),
stats AS (
    SELECT {group_by}, count(*) AS n_train, count(*) - count(value) AS n_missing, fill_value,
        if(is_numeric, avg(coalesce(value, fill_value)), NULL) AS mean,
        if(is_numeric, stddev_pop(coalesce(value, fill_value)), NULL) AS sd,
        if(is_numeric, NULL, count(DISTINCT value)) AS n_levels
    FROM {source} JOIN fills USING ({group_by}) GROUP BY {group_by}, fill_value, is_numeric
)"""


SELECT_MODEL_INPUTS = f"""
WITH {SEGMENTED}
SELECT row_id, {", ".join((*NUMERIC_INPUTS, *CATEGORICAL_INPUTS))},
    {", ".join(f"if(care_cluster = {cluster_id}, 1, 0) AS cluster_{cluster_id}" for cluster_id in range(4))},
    latent_event_y2, high_cost_y2
FROM segmented
"""

STRATIFIED_FOLDS = f"WITH {_FOLD_CTES} SELECT row_id, latent_event_y2, fold FROM folded"

BALANCED_CLASS_WEIGHTS = f"""
WITH {FEATURES}
SELECT label_name, value::INT AS class_value, count(*) AS n_rows,
    sum(count(*)) OVER same_label / (count(*) * count(*) OVER same_label) AS class_weight
FROM {build_unpivot_sql("features", ("latent_event_y2", "high_cost_y2"), "label_name")}
GROUP BY label_name, value WINDOW same_label AS (PARTITION BY label_name)
"""

_IMPUTED_COLUMNS = ("mnhlth_rd1", "rthlth_rd1", *CATEGORICAL_INPUTS)

IMPUTE_FEATURES = f"""
WITH {COHORT},
cells AS (SELECT row_id, start_year < 2018 AS is_train, feature, value FROM {build_unpivot_sql("cohort", _IMPUTED_COLUMNS, "feature")}),
training_cells AS (FROM cells WHERE is_train),
{_build_preprocessing_ctes("training_cells", "feature")}
SELECT row_id, is_train,
    {", ".join(f"max(coalesce(value, fill_value)) FILTER (feature = '{name}') AS {name}" for name in _IMPUTED_COLUMNS)},
    (count(fill_value) FILTER (value IS NULL))::INT AS n_filled
FROM cells LEFT JOIN fills USING (feature) GROUP BY row_id, is_train
"""

FOLD_PREPROCESSING_STATS = f"""
WITH {_FOLD_CTES},
training_cells AS (
    SELECT unnest([other FOR other IN [1, 2, 3, 4, 5] IF other != own_fold]) AS fold, feature, value
    FROM (SELECT *, fold AS own_fold FROM {build_unpivot_sql("folded", (*NUMERIC_INPUTS, *CATEGORICAL_INPUTS), "feature")})
),
{_build_preprocessing_ctes("training_cells", "fold, feature")}
FROM stats
"""

DESIGN_MATRIX = f"""
WITH {SEGMENTED},
cells AS (
    SELECT row_id, start_year, feature, value
    FROM {build_unpivot_sql("row_features", (*NUMERIC_INPUTS, *CATEGORICAL_INPUTS), "feature")}
),
training_cells AS (FROM cells WHERE start_year < 2018),
{_build_preprocessing_ctes("training_cells", "feature")},
terms AS (
    SELECT *, (row_number() OVER (
        ORDER BY list_position({[*NUMERIC_INPUTS, *CATEGORICAL_INPUTS]}, feature) NULLS LAST, feature, code
    ) - 1)::INT AS slot
    FROM (
        SELECT feature, if(feature IN {NUMERIC_INPUTS}, NULL, value) AS code FROM training_cells WHERE value IS NOT NULL
        UNION SELECT 'cluster_' || unnest([0, 1, 2, 3]), NULL
    )
),
entries AS (
    SELECT row_id, feature, if(mean IS NULL, coalesce(value, fill_value), NULL) AS code,
        coalesce((coalesce(value, fill_value) - mean) / if(sd = 0, 1, sd), 1) AS term_value
    FROM cells JOIN stats USING (feature)
    UNION ALL SELECT row_id, 'cluster_' || care_cluster, NULL, 1 FROM segmented
)
SELECT row_id, slot, entries.feature, entries.code, term_value
FROM entries JOIN terms ON entries.feature = terms.feature AND entries.code IS NOT DISTINCT FROM terms.code
"""
