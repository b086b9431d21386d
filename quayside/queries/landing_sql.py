"""DuckDB SQL for the landing queries that have a SQL equivalent."""

SNAPSHOT_TIME_FROM_FILE_NAME = r"""
CASE WHEN NOT regexp_matches(file_name, '_0000\d{4}_\d\d\.[^.]+$')
     THEN try_strptime(regexp_extract(file_name, '_(\d{8}_\d\d)\.[^.]+$', 1), '%Y%m%d_%H') END
"""

LANDING_FILE_INVENTORY = rf"""
WITH files AS (
    SELECT file_name,
           lower(regexp_extract(file_name, '\.([^.]*)$', 1)) AS extension,
           octet_length(content) AS size_bytes,
           try_cast(regexp_extract(file_name, 'terminal_(\d+)_', 1) AS BIGINT) AS terminal_no,
           {SNAPSHOT_TIME_FROM_FILE_NAME} AS snapshot_time
    FROM landing_files
)
SELECT *, terminal_no || '_' || strftime(snapshot_time, '%Y%m%d_%H') AS snapshot_id,
       row_number() OVER (ORDER BY file_name) AS position
FROM files
WHERE extension IN ('xls', 'xlsx', 'xml')
"""
