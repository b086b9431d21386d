"""DuckDB batch SQL for the expected final output of the streaming jobs."""

from quayside.queries.gold_sql import (
    GOLD_HOURLY_TERMINAL_WORKLOAD,
    HISTORY,
    INTEGRATED,
    LATEST_PUBLISHED_CALLS,
)
from quayside.queries.silver_sql import STANDARDISED

STREAM_STAGED_VALIDATION = f"""
SELECT file_id, terminal_id, count(*) AS silver_rows, count(error_msg) AS error_rows,
       sum(total_workload)::BIGINT AS total_workload, min(eta) AS first_eta, max(eta) AS last_eta
FROM ({STANDARDISED})
GROUP BY file_id, terminal_id
"""

STREAM_CHANGE_ALERTS = f"""
SELECT bronze_row_id, row_hash, gold_key, change_detail, current_parsed_at, terminal_id,
       prev_terminal_id, berth, prev_berth, eta, prev_eta, etd, prev_etd
FROM ({HISTORY})
WHERE change_type = 'CHANGED' AND change_detail <> 'else_change'
"""

STREAM_LATEST_SCHEDULE = f"""
SELECT gold_key, bronze_row_id, row_hash, snapshot_time, first_seen, terminal_id, berth,
       vessel_name, eta, etd, status
FROM ({LATEST_PUBLISHED_CALLS})
JOIN (SELECT gold_key, min(snapshot_time) AS first_seen FROM ({INTEGRATED}) GROUP BY gold_key)
    USING (gold_key)
"""

STREAM_HOURLY_WORKLOAD = f"""
SELECT * EXCLUDE (work_date, work_hour_of_day, berth_list, vessel_list)
FROM ({GOLD_HOURLY_TERMINAL_WORKLOAD})
"""

STREAM_SNAPSHOT_QUALITY = """
SELECT terminal_id, time_bucket(INTERVAL 1 DAY, snapshot_time, INTERVAL 6 HOUR) AS window_start,
       count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows,
       count(*) - count(eta) AS null_eta_rows,
       count(*) FILTER (parsed_at > snapshot_time + INTERVAL 1 HOUR) AS late_rows,
       max(snapshot_time) AS last_snapshot
FROM (SELECT DISTINCT * FROM silver_schedule)
GROUP BY ALL
"""
