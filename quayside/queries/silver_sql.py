"""DuckDB SQL for the queries that standardise staged rows and load silver."""

from quayside.queries.bronze_sql import STAGING_TO_BRONZE, UNSAFE_NAME_PATTERN

_FIELDS = """
    berth carrier vessel_name mother_vessel sun_vessel head_bridge_stern route eta etd closing
    discharge loading shift _workload amp status
""".split()

_TRIM_PATTERN = r"'^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$'"

_LAST_VALUE_PER_FIELD = ", ".join(
    f"arg_max(text, place) FILTER (std_name = '{field}') AS {field.lstrip('_')}"
    for field in _FIELDS
)

_MAPPED_CELLS = f"""
WITH cells AS (
    SELECT file_id, row_no, terminal_id, generate_subscripts(cells, 1) AS place,
           unnest(column_names) AS heading, unnest(cells) AS cell_text
    FROM staged_rows JOIN staged_files USING (file_id)
), cleaned AS (
    SELECT *, regexp_replace(heading, {UNSAFE_NAME_PATTERN}, '_', 'g') AS name,
           regexp_replace(cell_text, {_TRIM_PATTERN}, '', 'g') AS text
    FROM cells
), maps AS (
    SELECT terminal_id, regexp_replace(raw_name, {UNSAFE_NAME_PATTERN}, '_', 'g') AS name, std_name
    FROM terminals JOIN column_maps USING (layout_id)
)
SELECT *, coalesce(text NOT IN ('', 'nan', 'None', '<NA>', 'NaT'), false) AS has_value
FROM cleaned JOIN maps USING (terminal_id, name)
"""

SILVER_COLUMN_MAPPING = f"""
WITH fields AS (
    SELECT file_id, row_no, {_LAST_VALUE_PER_FIELD}
    FROM ({_MAPPED_CELLS}) WHERE has_value GROUP BY file_id, row_no
)
SELECT file_id, row_no, terminal_id, fields.* EXCLUDE (file_id, row_no)
FROM staged_rows JOIN staged_files USING (file_id) LEFT JOIN fields USING (file_id, row_no)
"""

_PARSED_COUNTS = ", ".join(
    f"""try_cast(CASE WHEN workload IS NULL
                      THEN regexp_extract(replace({field}, ',', ''), '^[+-]?[0-9]+$')
                      ELSE regexp_extract(replace(parts[{position}], ',', ''), '^[0-9]+$')
                 END AS INTEGER) AS {field}"""
    for position, field in enumerate(("discharge", "loading", "shift"), start=1)
)

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d{1,2}-\d{1,2}( ([01]?\d|2[0-3]):\d{2}(:\d{2})?)?"
    r"|\d{4}/\d{2}/\d{2} ([01]\d|2[0-3]):\d{2}"
)

_PARSED_TIMESTAMPS = ", ".join(
    f"""CASE WHEN regexp_full_match({field}, '{_TIMESTAMP_PATTERN}') AND {field} NOT LIKE '0000%'
             THEN try_strptime({field},
                  ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d', '%Y/%m/%d %H:%M'])
        END AS {field}"""
    for field in ("eta", "etd", "closing")
)

WORK_DATE = "(eta - INTERVAL 6 HOUR)::DATE"

DERIVED_COLUMNS = f"""
    {WORK_DATE} AS eta_work_date,
    concat_ws('_', terminal_id, mother_vessel, sun_vessel, {WORK_DATE}) AS business_key,
    eta::DATE AS eta_date,
    coalesce(discharge, 0)::BIGINT + coalesce(loading, 0) + coalesce(shift, 0) AS total_workload,
    hour(eta)::INTEGER AS eta_hour, dayofweek(eta)::INTEGER + 1 AS eta_dayofweek,
    CASE WHEN amp IN ('Y', 'y') THEN 1 ELSE 0 END AS is_amp
"""

STANDARDISED = f"""
WITH split AS (
    SELECT *, [regexp_replace(part, {_TRIM_PATTERN}, '', 'g')
               FOR part IN regexp_split_to_array(workload, '[/／｜|]')
               IF regexp_replace(part, {_TRIM_PATTERN}, '', 'g') <> ''] AS parts
    FROM ({SILVER_COLUMN_MAPPING})
), typed AS (
    SELECT * REPLACE ({_PARSED_COUNTS}, {_PARSED_TIMESTAMPS}),
           eta AS eta_text, etd AS etd_text, closing AS closing_text
    FROM split
), judged AS (
    SELECT *, nullif(concat_ws(', ',
        CASE WHEN coalesce(berth, vessel_name) IS NULL THEN 'no_berth_or_vessel' END,
        CASE WHEN eta_text IS NULL THEN 'eta_missing' END,
        CASE WHEN (etd_text IS NULL) <> (etd IS NULL) THEN 'etd_format' END,
        CASE WHEN (closing_text IS NULL) <> (closing IS NULL) THEN 'closing_format' END,
        CASE WHEN (eta_text IS NULL) <> (eta IS NULL) THEN 'eta_format' END,
        CASE WHEN etd < eta THEN 'etd_before_eta' END,
        CASE WHEN closing > eta THEN 'closing_after_eta' END,
        CASE WHEN discharge < 0 THEN 'discharge_negative' END,
        CASE WHEN loading < 0 THEN 'loading_negative' END,
        CASE WHEN shift < 0 THEN 'shift_negative' END), '') AS error_msg
    FROM typed
)
SELECT *, error_msg IS NULL AS is_valid, {DERIVED_COLUMNS} FROM judged
"""

WORKLOAD_COUNT_PARSING = f"""
SELECT file_id, row_no, discharge, loading, shift, total_workload FROM ({STANDARDISED})
"""

SCHEDULE_TIME_PARSING = f"""
SELECT file_id, row_no, eta, etd, closing, eta_date, eta_work_date, eta_hour, eta_dayofweek
FROM ({STANDARDISED})
"""

SILVER_VALIDATION = f"""
SELECT file_id, row_no, terminal_id, is_valid, error_msg FROM ({STANDARDISED})
"""

VALIDATION_FINDINGS = f"""
WITH broken AS (
    SELECT *, if(rule = 'no_berth_or_vessel', 'vessel_name', split_part(rule, '_', 1)) AS field
    FROM (SELECT file_id, row_no, unnest(string_split(error_msg, ', ')) AS rule
          FROM ({STANDARDISED}))
), sources AS (
    SELECT file_id, row_no, std_name AS field, cell_text, heading FROM ({_MAPPED_CELLS})
    QUALIFY row_number() OVER (PARTITION BY file_id, row_no, std_name
                               ORDER BY has_value DESC, place DESC) = 1
)
SELECT file_id, row_no, terminal_id, rule, field, cell_text, file_name, heading AS raw_name
FROM broken JOIN staged_files USING (file_id) LEFT JOIN sources USING (file_id, row_no, field)
"""

BRONZE_TO_SILVER = f"""
SELECT bronze_row_id, b.terminal_id, snapshot_id, downloaded_at::TIMESTAMP AS snapshot_time,
       source_file_name, source_file_path, source_row_number, row_hash,
       TIMESTAMP '2026-07-02 09:30:00' AS parsed_at, berth, carrier, vessel_name, mother_vessel,
       sun_vessel, head_bridge_stern, route, eta, etd, closing, discharge, loading, shift, amp,
       status, is_valid, error_msg, eta_work_date, business_key, eta_date, total_workload,
       eta_hour, eta_dayofweek, is_amp
FROM ({STAGING_TO_BRONZE}) b
JOIN ({STANDARDISED}) s ON s.file_id = b.file_id AND s.row_no = b.source_row_number::INTEGER
"""

SILVER_ERROR_LOG = f"""
SELECT snapshot_id, terminal_id, bronze_row_id, source_file_name, source_file_path,
       source_row_number, row_hash, parsed_at, error_msg
FROM ({BRONZE_TO_SILVER})
WHERE NOT is_valid
"""

LOAD_RESTART_AFTER_STOP = f"""
SELECT snapshot_id, b.terminal_id, count(DISTINCT file_hash) AS deliveries,
       count(*) AS bronze_rows, count(*) AS silver_rows, count(error_msg) AS error_rows
FROM ({STAGING_TO_BRONZE}) b
JOIN ({STANDARDISED}) s ON s.file_id = b.file_id AND s.row_no = b.source_row_number::INTEGER
GROUP BY ALL
"""

SILVER_DERIVED_COLUMNS = f"""
SELECT bronze_row_id, row_hash, eta_date, eta_work_date, eta_hour, eta_dayofweek, business_key,
       coalesce(nullif(trim(mother_vessel, ' '), ''), nullif(trim(vessel_name, ' '), ''))
           AS vessel_key,
       total_workload, is_amp
FROM (SELECT *, {DERIVED_COLUMNS} FROM silver_schedule)
"""

ERROR_RECORDS = """
SELECT DISTINCT bronze_row_id, row_hash,
       'err_' || md5(to_json([bronze_row_id, row_hash])::VARCHAR) AS error_id, terminal_id,
       source_file_name, source_row_number, 'PARSE_ERROR' AS error_type,
       error_msg AS error_message, parsed_at AS detected_at
FROM silver_schedule
WHERE NOT is_valid
"""

SILVER_AFTER_BATCH = """
SELECT * FROM silver_schedule WHERE snapshot_id NOT IN (SELECT snapshot_id FROM silver_batch)
UNION ALL BY NAME
SELECT * FROM silver_batch
"""

SILVER_REPLACE_SNAPSHOTS = f"""
SELECT bronze_row_id, terminal_id, snapshot_id, snapshot_time, row_hash, parsed_at, berth,
       vessel_name, eta, etd, discharge, loading, is_valid, remark
FROM ({SILVER_AFTER_BATCH})
"""
