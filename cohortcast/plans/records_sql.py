"""DuckDB reference queries for the plain-text record jobs."""

from cohortcast import presets
from cohortcast.plans.ingest_sql import CATALOG_CTE

CELLS = rf"""{CATALOG_CTE},
usable_fields AS (
    FROM fields WHERE dataset IN (SELECT dataset FROM fields GROUP BY ALL HAVING count(*) = count(DISTINCT field_name))
),
cells AS (
    SELECT line_id, dataset, field_name, is_string,
        nullif(trim(substr(line_text, start_pos, width), ' ' || chr(9)), '') AS text,
        if(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), try_cast(text AS DOUBLE), NULL)
            AS number
    FROM record_lines JOIN usable_fields USING (dataset)
    WHERE trim(line_text, ' ' || chr(9)) != ''
)"""


def _build_records_sql(marker_field: str, **column_types: str) -> str:
    """Build a query for records of the datasets with ``marker_field``, reading each column as ``text`` or ``number``."""
    columns = ", ".join(
        f"max({column_type}) FILTER (field_name = '{name.upper()}') AS {name}"
        for name, column_type in column_types.items()
    )
    return f"SELECT line_id, dataset, {columns} FROM cells GROUP BY ALL HAVING bool_or(field_name = '{marker_field}')"


MEDICINES = _build_records_sql(
    "RXNAME",
    dupersid="text",
    panel="number",
    rxyear="number",
    rxmonth="number",
    rxname="text",
    rxcode="text",
    rxqty="number",
    rxpaid="number",
)
CONDITIONS = _build_records_sql(
    "CONDCODE",
    dupersid="text",
    panel="number",
    condyear="number",
    condrnd="number",
    condcode="text",
    injury="number",
    visits="number",
    agediag="number",
)

PARSE_MEDICINE_RECORDS = f"WITH {CELLS} {MEDICINES}"

PARSE_CONDITION_RECORDS = f"WITH {CELLS} {CONDITIONS}"

CONVERT_TEXT_DATASETS = f"""
WITH {CELLS}
SELECT dataset, field_name, count(*) AS n_rows,
    count(*) FILTER (if(is_string, text IS NULL, number IS NULL)) AS n_missing,
    sum(number) FILTER (NOT is_string) AS number_sum,
    (sum(length(text)) FILTER (is_string))::BIGINT AS text_chars
FROM cells GROUP BY ALL
"""

FIXED_WIDTH_TO_PANEL = f"""
WITH {CELLS},
chosen AS (
    SELECT dataset, canonical_name, first(field_name ORDER BY preference, source_column) AS field_name
    FROM usable_fields JOIN column_aliases ON lower(field_name) = lower(source_column) GROUP BY dataset, canonical_name
)
SELECT line_id, max(text) FILTER (field_name = 'DUPERSID') AS dupersid, panel, start_year,
    {", ".join(f"max(number) FILTER (canonical_name = '{name}') AS {name}" for name in presets.MEASURES)}
FROM cells LEFT JOIN chosen USING (dataset, field_name)
JOIN load_plan ON source_name = cells.dataset AND source_kind = 'raw'
GROUP BY line_id, panel, start_year HAVING bool_or(field_name = 'DUPERSID')
"""

NUMERIC_FIELD_AUDIT = f"""
WITH {CELLS}
SELECT dataset, field_name, text AS cell_text, count(*) AS n_cells, min(line_id) AS first_line_id
FROM cells WHERE NOT is_string AND text IS NOT NULL AND number IS NULL GROUP BY ALL
"""

RECORD_LENGTH_AUDIT = f"""
WITH {CATALOG_CTE},
widths AS (SELECT dataset, max(start_pos + width - 1) AS record_width FROM fields GROUP BY ALL),
lines AS (SELECT *, if(trim(line_text, ' ' || chr(9)) = '', NULL, line_text) AS record FROM record_lines)
SELECT dataset, record_width, count(*) AS n_lines, count(*) - count(record) AS n_blank,
    if(record_width IS NULL, NULL, count(*) FILTER (length(record) < record_width)) AS n_short,
    if(record_width IS NULL, NULL, count(*) FILTER (length(record) = record_width)) AS n_exact,
    if(record_width IS NULL, NULL, count(*) FILTER (length(record) > record_width)) AS n_long,
    count(record) - count(DISTINCT record) AS n_repeated, max(length(line_text))::INT AS max_length
FROM lines LEFT JOIN widths USING (dataset) GROUP BY dataset, record_width
"""

EXACT_DISTINCT_PERSONS = f"""
WITH {CELLS}
SELECT if(grouping(dataset) = 1, 'all', 'dataset') AS scope, dataset, count(*) AS n_lines, count(DISTINCT text) AS n_ids
FROM cells WHERE field_name = 'DUPERSID' AND text IS NOT NULL GROUP BY ROLLUP (dataset)
"""
