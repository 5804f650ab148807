"""DuckDB reference queries for the layout parsing and file matching jobs."""

LAYOUTS_CTE = r"""
layouts AS (
    SELECT file_name[:-7] AS dataset, file_name, file_bytes FROM layout_files WHERE ends_with(file_name, 'sp.txt')
)"""

CATALOG_CTE = rf"""{LAYOUTS_CTE},
layout_texts AS (
    SELECT dataset, regexp_split_to_array(
        array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(file_bytes), '..')], ''),
        '\r\n|\r|\n'
    ) AS lines
    FROM layouts
),
marked_lines AS (
    SELECT dataset, line_no::INT AS line_no,
        nullif(regexp_extract(line, '^\s*(INPUT|LABEL|;)', 1), '') AS mark,
        regexp_replace(regexp_replace(line, '^\s*(INPUT|LABEL|;)?\s*', ''), '\s+$', '') AS line_text
    FROM (SELECT dataset, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM layout_texts)
),
section_lines AS (
    SELECT *,
        last_value(mark IGNORE NULLS) OVER (PARTITION BY dataset ORDER BY line_no) AS section,
        regexp_extract(line_text, '@(\d+)\s+([A-Z0-9_]+)\s+(\$?)(\d+)\.', ['pos', 'name', 'dollar', 'width']) AS field,
        regexp_extract(line_text, '([A-Z0-9_]+)\s*=\s*"(.*)"', ['name', 'text']) AS caption
    FROM marked_lines
),
field_labels AS (
    SELECT dataset, caption.name AS field_name, arg_max(caption.text, line_no) AS label
    FROM section_lines WHERE section = 'LABEL' AND caption.name != '' GROUP BY ALL
),
fields AS (
    SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY line_no))::INT AS ordinal,
        field.name AS field_name, try_cast(field.pos AS INT) AS start_pos, try_cast(field.width AS INT) AS width,
        field.dollar = '$' AS is_string
    FROM section_lines WHERE section = 'INPUT' AND field.name != ''
)"""

PAIR_RAW_FILES = f"""
WITH {LAYOUTS_CTE},
archives AS (
    SELECT regexp_extract(file_path, '([^/]*)dat.zip$', 1) AS dataset, file_path, octet_length(file_bytes) AS n_bytes
    FROM data_archives WHERE ends_with(file_path, 'dat.zip')
)
SELECT dataset, file_path, file_name AS layout_file, n_bytes,
    CASE WHEN file_path IS NULL THEN 'no_archive' WHEN file_name IS NULL THEN 'no_layout' ELSE 'paired' END AS status
FROM archives FULL JOIN layouts USING (dataset)
"""

LAYOUT_CATALOG = f"WITH {CATALOG_CTE} SELECT fields.*, label FROM fields LEFT JOIN field_labels USING (dataset, field_name)"

LAYOUT_LABELS = f"""
WITH {CATALOG_CTE}
SELECT *, EXISTS (FROM fields WHERE dataset = own.dataset AND field_name = own.field_name) AS has_field
FROM field_labels own
"""

LAYOUT_UNMATCHED_LINES = f"""
WITH {CATALOG_CTE}
SELECT dataset, line_no, section, line_text
FROM section_lines
WHERE line_text != '' AND section != ';' AND coalesce(if(section = 'INPUT', field.name, caption.name), '') = ''
"""
