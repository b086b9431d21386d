"""DuckDB SQL for the operations dashboard queries."""

from quayside.queries.gold_sql import (
    LATEST_LOADED_CALLS,
    GOLD_HOURLY_TERMINAL_WORKLOAD,
    GOLD_TODAY_TERMINAL_SCHEDULE,
    HISTORY,
    INTEGRATED,
    LOAD_ORDER,
    REASONS,
)

_NOW = "TIMESTAMP '2026-07-01 09:00:00'"
_CHANGED_TODAY = "change_type = 'CHANGED' AND parsed_at::DATE = DATE '2026-07-01'"

DASHBOARD_COUNTS = f"""
WITH calls AS ({LATEST_LOADED_CALLS}), history AS ({HISTORY})
SELECT terminal_id, count(*) FILTER (eta_work_date = DATE '2026-07-01') AS due_today,
       count(*) FILTER (eta <= {_NOW} AND {_NOW} < etd) AS alongside_now,
       count(*) FILTER ({_NOW} < eta AND eta <= {_NOW} + INTERVAL 2 HOUR) AS due_within_2h,
       (SELECT count(*) FROM history WHERE history.terminal_id = t.terminal_id
                                       AND {_CHANGED_TODAY}) AS changes_today
FROM (SELECT DISTINCT terminal_id FROM silver_schedule) t LEFT JOIN calls USING (terminal_id)
GROUP BY terminal_id
"""

CURRENT_WORK_STATUS = f"""
SELECT gold_key, terminal_id, berth, vessel_name, eta, etd, total_workload,
       epoch({_NOW} - eta) / epoch(etd - eta) AS progress,
       total_workload * progress AS done_moves, total_workload * (1 - progress) AS remaining_moves
FROM ({LATEST_LOADED_CALLS})
WHERE eta <= {_NOW} AND {_NOW} < etd AND total_workload > 0
"""

INTEGRATED_SCHEDULE_VIEW = f"""
SELECT row_number() OVER (ORDER BY terminal_id, eta NULLS FIRST, bronze_row_id, row_hash)
           AS position,
       terminal_id, eta, etd, berth, vessel_name, total_workload, gold_key, bronze_row_id, row_hash
FROM ({INTEGRATED})
"""

RECENT_CHANGES_VIEW = f"""
SELECT row_number() OVER (ORDER BY parsed_at DESC, terminal_id, eta NULLS FIRST, bronze_row_id,
                                   row_hash) AS position,
       current_parsed_at, terminal_id, eta, prev_eta, vessel_name, gold_key, change_type,
       change_detail, bronze_row_id, row_hash
FROM ({HISTORY})
"""

CHANGE_SUMMARY = f"""
SELECT change_type, change_detail, count(*) AS cnt,
       row_number() OVER (ORDER BY change_type, count(*) DESC, change_detail)::INTEGER AS position
FROM ({HISTORY})
GROUP BY change_type, change_detail
"""

CHANGE_PRIORITY_BOARD = f"""
WITH most_urgent AS (
    SELECT gold_key, terminal_id, vessel_name, change_detail,
           list_position({REASONS}, change_detail) AS priority, prev_eta, eta, current_parsed_at,
           count(*) OVER (PARTITION BY gold_key) AS changes_today
    FROM ({HISTORY})
    WHERE {_CHANGED_TODAY}
    QUALIFY row_number() OVER (PARTITION BY gold_key ORDER BY priority, ({LOAD_ORDER}) DESC) = 1
)
SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY priority, eta NULLS LAST, gold_key)
              AS board_rank
FROM most_urgent
"""

DAILY_TERMINAL_WORKLOAD = f"""
SELECT terminal_id, work_date, count(*) AS hourly_row_count,
       sum(vessel_count)::BIGINT AS total_hourly_vessel_count,
       sum(estimated_hourly_workload::DECIMAL(30, 2))::DOUBLE AS daily_estimated_workload
FROM ({GOLD_HOURLY_TERMINAL_WORKLOAD})
GROUP BY ALL
"""

WORKLOAD_PEAK_HOURS = f"""
SELECT terminal_id, work_date, work_hour AS peak_hour, estimated_hourly_workload AS peak_workload,
       vessel_count AS peak_vessels,
       peak_workload / nullif(sum(estimated_hourly_workload) OVER one_day, 0) AS peak_share,
       24 * peak_share AS peak_to_mean
FROM ({GOLD_HOURLY_TERMINAL_WORKLOAD})
WINDOW one_day AS (PARTITION BY terminal_id, work_date)
QUALIFY row_number() OVER (one_day ORDER BY estimated_hourly_workload DESC, work_hour) = 1
"""

_TODAY_CALLS_WITH_WORKLOAD = f"""
({GOLD_TODAY_TERMINAL_SCHEDULE}) LEFT JOIN terminals USING (terminal_id) WHERE total_workload > 0
"""

TERMINAL_WORKLOAD_SHARE = f"""
SELECT *, workload / sum(workload) OVER (PARTITION BY port_code) AS share,
       rank() OVER (PARTITION BY port_code ORDER BY workload DESC)::INTEGER AS port_rank
FROM (SELECT terminal_id, port_code, count(*) AS calls, sum(total_workload)::BIGINT AS workload
      FROM {_TODAY_CALLS_WITH_WORKLOAD} GROUP BY ALL)
"""

TOP_VESSELS_BY_WORKLOAD = f"""
SELECT gold_key, port_code,
       row_number() OVER (PARTITION BY port_code
                          ORDER BY total_workload DESC, eta, gold_key)::INTEGER AS workload_rank,
       terminal_id, vessel_display_name, eta, total_workload
FROM {_TODAY_CALLS_WITH_WORKLOAD}
QUALIFY workload_rank <= 10
"""

BERTH_CONFLICTS = f"""
WITH stays AS (
    SELECT * FROM ({INTEGRATED})
    QUALIFY snapshot_time = max(snapshot_time) OVER (PARTITION BY terminal_id)
        AND row_number() OVER (PARTITION BY terminal_id, snapshot_time, gold_key
                               ORDER BY bronze_row_id DESC, row_hash DESC) = 1
)
SELECT terminal_id, a.gold_key AS key_a, b.gold_key AS key_b, berth,
       greatest(a.eta, b.eta) AS overlap_start, least(a.etd, b.etd) AS overlap_end,
       epoch(overlap_end - overlap_start) / 3600 AS overlap_hours
FROM stays a JOIN stays b USING (terminal_id, berth)
WHERE a.gold_key < b.gold_key AND a.eta < a.etd AND b.eta < b.etd
  AND a.eta < b.etd AND b.eta < a.etd
"""

BERTH_OCCUPANCY_DAILY = f"""
WITH days AS (
    SELECT terminal_id, berth, eta, etd,
           unnest(range(eta_work_date + INTERVAL 6 HOUR, etd, INTERVAL 1 DAY)) AS day_start
    FROM ({LATEST_LOADED_CALLS})
    WHERE berth IS NOT NULL AND etd > eta
), pieces AS (
    SELECT terminal_id, berth, day_start::DATE AS work_date, greatest(eta, day_start) AS since,
           least(etd, day_start + INTERVAL 1 DAY) AS until
    FROM days
), covered AS (
    SELECT *, max(until) OVER (PARTITION BY terminal_id, berth, work_date ORDER BY since, until
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM pieces
)
SELECT terminal_id, berth, work_date, count(*) AS calls,
       sum(epoch(until - since)) / 3600 AS booked_hours,
       sum(greatest(epoch(until - greatest(since, reached)), 0)) / 3600 AS occupied_hours,
       occupied_hours / 24 AS occupancy
FROM covered
GROUP BY terminal_id, berth, work_date
"""


def _shift_to_previous_day(sql: str) -> str:
    shifted_sql = sql.replace(_NOW, "TIMESTAMP '2026-06-30 11:30:00'")
    return shifted_sql.replace("DATE '2026-07-01'", "DATE '2026-06-30'")


GOLD_TO_DASHBOARD = _shift_to_previous_day(f"""
WITH board AS ({CHANGE_PRIORITY_BOARD}), status AS ({CURRENT_WORK_STATUS}),
     shares AS ({TERMINAL_WORKLOAD_SHARE}), top AS ({TOP_VESSELS_BY_WORKLOAD}),
     daily AS ({DAILY_TERMINAL_WORKLOAD})
SELECT *,
       (SELECT gold_key FROM board WHERE terminal_id = c.terminal_id AND board_rank = 1)
           AS first_change_key,
       (SELECT coalesce(sum(remaining_moves), 0) FROM status WHERE terminal_id = c.terminal_id)
           AS remaining_moves,
       coalesce((SELECT share FROM shares WHERE terminal_id = c.terminal_id), 0) AS share,
       (SELECT count(*) FROM top WHERE terminal_id = c.terminal_id) AS top_calls,
       coalesce((SELECT daily_estimated_workload FROM daily
                 WHERE terminal_id = c.terminal_id AND work_date = DATE '2026-07-01'), 0)
           AS daily_estimated_workload
FROM ({DASHBOARD_COUNTS}) c
""")
