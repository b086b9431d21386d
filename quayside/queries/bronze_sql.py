"""DuckDB reference SQL for the queries over staged files and the bronze table."""

from quayside.queries.landing_sql import SNAPSHOT_TIME_FROM_FILE_NAME

UNSAFE_NAME_PATTERN = r"'[ ;{}()\n\t=]'"

# JSON-encode `text`, then tokenize the result so that only Unicode escapes are lowercased.
_JSON_QUOTE_EXPR = r"""
array_to_string([if(part LIKE '\u%', lower(part), part)
                 FOR part IN regexp_extract_all(to_json(text)::VARCHAR, '\\u....|\\.|[^\\]+')], '')
"""

_RAW_JSON = f"""
SELECT file_id, row_no,
       concat('{{', array_to_string([n || ': ' || c[i] FOR n, i IN names], ', '), '}}') AS spaced,
       concat('{{', array_to_string([n || ':' || c[i] FOR n, i IN names], ','), '}}') AS compact
FROM (
    SELECT file_id, row_no, [{_JSON_QUOTE_EXPR} FOR text IN column_names] AS names,
           [coalesce({_JSON_QUOTE_EXPR}, 'null') FOR text IN cells] AS c
    FROM staged_rows JOIN staged_files USING (file_id)
)
"""

_HASHED_FILES = rf"""
SELECT file_id, file_name, terminal_id, count(row_no) AS row_count,
       md5('[' || coalesce(string_agg(replace(compact, '/', '\/'), ',' ORDER BY row_no), '') || ']')
           AS file_hash
FROM staged_files LEFT JOIN ({_RAW_JSON}) USING (file_id)
GROUP BY file_id, file_name, terminal_id
"""

BRONZE_FILE_HASHES = f"""
SELECT file_id, file_name, row_count, file_hash,
       min(file_id) OVER (PARTITION BY terminal_id, file_hash) AS first_file_id,
       file_id > min(file_id) OVER (PARTITION BY file_name, file_hash) AS is_redelivery
FROM ({_HASHED_FILES})
"""

STAGING_TO_BRONZE = f"""
WITH stamped AS (
    SELECT *, substr(terminal_id, 10) AS n, {SNAPSHOT_TIME_FROM_FILE_NAME} AS published
    FROM ({_HASHED_FILES})
), loaded AS (
    SELECT *, strftime(published, '%Y%m%d_%H') AS stamp
    FROM stamped
    WHERE published IS NOT NULL
    QUALIFY file_id = min(file_id) OVER (PARTITION BY terminal_id, published, file_hash)
)
SELECT file_id, row_no::VARCHAR AS source_row_number,
       printf('brz_%02d_%s_%04d', n::BIGINT, stamp, row_no) AS bronze_row_id,
       terminal_id, n || '_' || stamp AS snapshot_id, file_name AS source_file_name,
       '/raw/' || terminal_id || '/' || file_name AS source_file_path,
       'Sheet1' AS source_sheet_name, strftime(published, '%Y-%m-%d %H:%M:%S') AS downloaded_at,
       spaced AS raw_row_json, md5(spaced) AS row_hash, file_hash
FROM loaded JOIN ({_RAW_JSON}) USING (file_id)
"""

BRONZE_COLUMN_UNION = f"""
WITH headings AS (
    SELECT file_id, place, raw, regexp_replace(raw, {UNSAFE_NAME_PATTERN}, '_', 'g') AS column_name
    FROM (SELECT file_id, unnest(column_names) AS raw,
                 generate_subscripts(column_names, 1) AS place FROM staged_files)
), counted AS (
    SELECT column_name, count(DISTINCT file_id) AS file_count, count(row_no) AS row_count,
           count(cells[place]) AS filled_count
    FROM (SELECT file_id, column_name, max(place) AS place FROM headings GROUP BY ALL)
    LEFT JOIN staged_rows USING (file_id)
    GROUP BY column_name
)
SELECT column_name, list_sort(list(DISTINCT raw)) AS raw_names, file_count, row_count, filled_count
FROM headings JOIN counted USING (column_name)
GROUP BY column_name, file_count, row_count, filled_count
"""

LAYOUT_DRIFT_REPORT = f"""
WITH present AS (
    SELECT file_id, regexp_replace(unnest(column_names), {UNSAFE_NAME_PATTERN}, '_', 'g') AS name
    FROM staged_files
), mapped AS (
    SELECT file_id, regexp_replace(raw_name, {UNSAFE_NAME_PATTERN}, '_', 'g') AS name, std_name
    FROM staged_files JOIN terminals USING (terminal_id) JOIN column_maps USING (layout_id)
), findings AS (
    SELECT *, 'missing' AS kind
    FROM (SELECT file_id, name FROM mapped WHERE std_name <> '_drop' EXCEPT FROM present)
    UNION ALL
    SELECT *, 'unmapped' FROM (FROM present EXCEPT SELECT file_id, name FROM mapped)
), files AS (
    SELECT *, count(*) OVER (PARTITION BY terminal_id) AS terminal_files FROM staged_files
)
SELECT terminal_id, kind, name AS column_name, count(*) AS file_count, terminal_files,
       min(staged_at) AS first_staged_at, max(staged_at) AS last_staged_at
FROM findings JOIN files USING (file_id)
GROUP BY ALL
"""

SOURCE_PREVIEW = """
SELECT terminal_id, row_no, file_id, file_name, column_names, cells
FROM staged_files JOIN staged_rows USING (file_id)
QUALIFY rank() OVER (PARTITION BY terminal_id ORDER BY file_name, file_id) = 1
    AND row_number() OVER (PARTITION BY file_id ORDER BY row_no) <= 2
"""
