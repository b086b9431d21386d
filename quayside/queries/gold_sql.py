"""DuckDB SQL for the gold queries, using standard window functions and full rebuilds."""

from quayside.queries.silver_sql import DERIVED_COLUMNS, SILVER_AFTER_BATCH

INTEGRATED_TEMPLATE = f"""
WITH named AS (
    SELECT *, {DERIVED_COLUMNS},
           coalesce(discharge, 0) || '_' || coalesce(loading, 0) AS counts,
           CASE WHEN trim(mother_vessel, ' ') <> '' THEN 'mother_vessel'
                WHEN trim(vessel_name, ' ') <> '' THEN 'vessel_name'
                WHEN trim(sun_vessel, ' ') <> '' THEN 'sun_vessel'
                WHEN trim(route, ' ') <> '' THEN 'route'
                WHEN trim(carrier, ' ') <> '' THEN 'weak_carrier_workload'
                ELSE 'unknown' END AS gold_key_type
    FROM {{silver}}
), identified AS (
    SELECT *, CASE gold_key_type
                WHEN 'mother_vessel' THEN 'MV_' || trim(mother_vessel, ' ')
                WHEN 'vessel_name' THEN 'VN_' || trim(vessel_name, ' ')
                WHEN 'sun_vessel' THEN 'SV_' || trim(sun_vessel, ' ')
                WHEN 'route' THEN 'RT_' || trim(route, ' ')
                WHEN 'unknown' THEN 'UNKNOWN_' || counts
                ELSE 'WEAK_' || trim(carrier, ' ') || '_' || counts END AS call_name
    FROM named
)
SELECT *, call_name || '_' || coalesce(eta_work_date::VARCHAR, 'UNKNOWN_DATE') AS gold_key,
       round(epoch(etd - eta) / 36) / 100 AS stay_hours,
       round(epoch(etd - eta) / 864) / 100 AS stay_days,
       round(epoch(eta - closing) / 36) / 100 AS closing_to_eta_hours
FROM identified
"""

INTEGRATED = INTEGRATED_TEMPLATE.format(silver="silver_schedule")
INTEGRATED_BATCH = INTEGRATED_TEMPLATE.format(silver="silver_batch")
INTEGRATED_AFTER_BATCH = INTEGRATED_TEMPLATE.format(silver=f"({SILVER_AFTER_BATCH})")

LOAD_ORDER = "parsed_at, snapshot_id, bronze_row_id, row_hash"
PUBLISH_ORDER = "snapshot_time, bronze_row_id, row_hash"

TRACKED_COLUMNS = (
    "terminal_id",
    "berth",
    "eta",
    "etd",
    "closing",
    "discharge",
    "loading",
    "shift",
)
REASONS = """['terminal_change', 'berth_change', 'ETA_change', 'ETD_change', 'closing_change',
              'discharge_change', 'loading_change', 'shift_change', 'else_change']"""

_PREV_COLUMNS = ", ".join(
    f"earlier.{column} AS prev_{column}"
    for column in (*TRACKED_COLUMNS, "snapshot_id", "snapshot_time", "parsed_at")
)
_DIFFERENCES = ", ".join(
    f"earlier.{column} IS DISTINCT FROM {column}" for column in TRACKED_COLUMNS
)

CHANGES_TEMPLATE = f"""
SELECT *, {_PREV_COLUMNS}, snapshot_id AS current_snapshot_id, parsed_at AS current_parsed_at,
       if(earlier.row_hash IS NULL, 'NEW', 'CHANGED') AS change_type,
       if(earlier.row_hash IS NULL, 'new_schedule',
          {REASONS}[list_position([{_DIFFERENCES}, true], true)]) AS change_detail
FROM (SELECT *, lag(sighting) OVER (PARTITION BY gold_key ORDER BY {{order}}) AS earlier
      FROM ({{rows}}) sighting)
WHERE earlier.row_hash IS DISTINCT FROM row_hash
"""

LATEST_PER_CALL_TEMPLATE = """
SELECT * FROM ({rows})
QUALIFY row_number() OVER (PARTITION BY gold_key ORDER BY ({order}) DESC) = 1
"""

HISTORY = CHANGES_TEMPLATE.format(rows=INTEGRATED, order=LOAD_ORDER)
HISTORY_AFTER_BATCH = CHANGES_TEMPLATE.format(
    rows=INTEGRATED_AFTER_BATCH, order=LOAD_ORDER
)
LATEST_LOADED_CALLS = LATEST_PER_CALL_TEMPLATE.format(rows=INTEGRATED, order=LOAD_ORDER)
LATEST_PUBLISHED_CALLS = LATEST_PER_CALL_TEMPLATE.format(
    rows=INTEGRATED, order=PUBLISH_ORDER
)

_CALL_HOURS_TEMPLATE = """
SELECT *, unnest(generate_series(date_trunc('hour', eta), etd, INTERVAL 1 HOUR)) AS work_hour
FROM ({calls})
WHERE total_workload > 0 AND etd > eta
"""

_RATES = ", ".join(
    f"round(sum({column} / stay_hours)::DECIMAL(30, 6), 2)::DOUBLE"
    f" AS estimated_hourly_{column.removeprefix('total_')}"
    for column in ("total_workload", "discharge", "loading", "shift")
)

_HOURLY_WORKLOAD_TEMPLATE = f"""
SELECT terminal_id, work_hour, work_hour::DATE AS work_date,
       hour(work_hour)::INTEGER AS work_hour_of_day, count(*) AS vessel_count, {_RATES},
       coalesce(string_agg(DISTINCT berth, ', ' ORDER BY berth), '') AS berth_list,
       coalesce(string_agg(DISTINCT vessel_name, ', ' ORDER BY vessel_name), '') AS vessel_list,
       max(parsed_at) AS latest_parsed_at
FROM ({_CALL_HOURS_TEMPLATE})
WHERE stay_hours > 0
GROUP BY terminal_id, work_hour
"""

GOLD_INTEGRATED_SCHEDULE = f"""
SELECT terminal_id, berth, vessel_name, eta, etd, closing, eta_date, eta_work_date, discharge,
       loading, shift, total_workload, stay_hours, stay_days, closing_to_eta_hours, business_key,
       source_file_name, row_hash, snapshot_id, bronze_row_id, parsed_at, mother_vessel,
       sun_vessel, carrier, route, is_valid, error_msg, gold_key, gold_key_type
FROM ({INTEGRATED})
"""

GOLD_SCHEDULE_CHANGE_HISTORY = f"""
SELECT bronze_row_id, row_hash, terminal_id, prev_terminal_id, berth, prev_berth, vessel_name,
       eta, prev_eta, etd, prev_etd, closing, prev_closing, eta_date, eta_work_date, discharge,
       prev_discharge, loading, prev_loading, shift, prev_shift, total_workload, stay_hours,
       stay_days, closing_to_eta_hours, is_valid, error_msg, prev_snapshot_id,
       current_snapshot_id, prev_parsed_at, current_parsed_at, source_file_name, business_key,
       gold_key, gold_key_type, change_type, change_detail
FROM ({HISTORY})
"""

GOLD_HOURLY_TERMINAL_WORKLOAD = _HOURLY_WORKLOAD_TEMPLATE.format(
    calls=LATEST_LOADED_CALLS
)

GOLD_TODAY_TERMINAL_SCHEDULE = f"""
SELECT gold_key, terminal_id, berth, vessel_name,
       coalesce([trim(name, ' ') FOR name IN [vessel_name, mother_vessel, sun_vessel]
                 IF trim(name, ' ') <> ''][1],
                '미확인 선박(' || coalesce(carrier, 'UNKNOWN') || ')') AS vessel_display_name,
       carrier, eta, etd, closing, eta_date, eta_work_date, discharge, loading, shift,
       total_workload, stay_hours, stay_days, closing_to_eta_hours, is_valid, error_msg,
       snapshot_id, source_file_name, parsed_at, business_key, gold_key_type
FROM ({LATEST_LOADED_CALLS})
WHERE eta_work_date = DATE '2026-07-01'
"""

LATEST_SCHEDULE_PER_CALL = f"""
SELECT gold_key, gold_key_type, bronze_row_id, row_hash, snapshot_id, parsed_at, terminal_id,
       berth, vessel_name, eta, etd, discharge, loading, shift, is_valid, sightings,
       first_parsed_at
FROM ({LATEST_LOADED_CALLS})
JOIN (SELECT gold_key, count(*) AS sightings, min(parsed_at) AS first_parsed_at
      FROM ({INTEGRATED}) GROUP BY gold_key) USING (gold_key)
"""

CALL_HOUR_EXPANSION = f"""
SELECT gold_key, work_hour, terminal_id, berth, work_hour::DATE AS work_date,
       hour(work_hour)::INTEGER AS work_hour_of_day,
       row_number() OVER (PARTITION BY gold_key ORDER BY work_hour)::INTEGER AS hour_no,
       total_workload / stay_hours AS hourly_workload
FROM ({_CALL_HOURS_TEMPLATE.format(calls=LATEST_LOADED_CALLS)})
WHERE stay_hours > 0
"""

PRORATED_HOURLY_WORKLOAD = f"""
SELECT terminal_id, work_hour, count(*) AS vessel_count, sum(alongside) / 3600 AS vessel_hours,
       sum(total_workload * alongside / epoch(etd - eta)) AS workload
FROM (SELECT *, epoch(least(etd, work_hour + INTERVAL 1 HOUR) - greatest(eta, work_hour))
                    AS alongside
      FROM ({_CALL_HOURS_TEMPLATE.format(calls=LATEST_LOADED_CALLS)}))
WHERE is_valid AND alongside > 0
GROUP BY terminal_id, work_hour
"""

_CALL_SUMMARY_COLUMNS = (
    "terminal_id, count(*), count(DISTINCT gold_key), min(eta), max(eta)"
)

SILVER_TO_GOLD = f"""
SELECT 'gold_hourly_terminal_workload' AS table_name, terminal_id, count(*) AS row_count,
       NULL::BIGINT AS key_count, min(work_hour) AS first_time, max(work_hour) AS last_time
FROM ({GOLD_HOURLY_TERMINAL_WORKLOAD}) GROUP BY terminal_id
UNION ALL
SELECT 'gold_integrated_schedule', {_CALL_SUMMARY_COLUMNS} FROM ({INTEGRATED}) GROUP BY terminal_id
UNION ALL
SELECT 'gold_schedule_change_history', {_CALL_SUMMARY_COLUMNS} FROM ({HISTORY}) GROUP BY terminal_id
UNION ALL
SELECT 'gold_today_terminal_schedule', {_CALL_SUMMARY_COLUMNS}
FROM ({GOLD_TODAY_TERMINAL_SCHEDULE}) GROUP BY terminal_id
"""

GOLD_DATABASE_PUBLISH = (
    f"SELECT table_name, terminal_id, row_count FROM ({SILVER_TO_GOLD})"
)

LATEST_SCHEDULE_UPSERT = f"""
WITH target AS ({LATEST_PUBLISHED_CALLS}),
source AS ({LATEST_PER_CALL_TEMPLATE.format(rows=INTEGRATED_BATCH, order=PUBLISH_ORDER)}),
written AS (
    SELECT source.*, if(target.gold_key IS NULL, 'inserted', 'updated') AS action
    FROM source LEFT JOIN target ON source.gold_key = target.gold_key
    WHERE target.gold_key IS NULL OR source.snapshot_time >= target.snapshot_time
)
SELECT gold_key, action, bronze_row_id, row_hash, snapshot_time, terminal_id, berth, vessel_name,
       eta, etd, discharge, loading, shift
FROM (FROM written
      UNION ALL BY NAME
      SELECT *, 'kept' AS action FROM target ANTI JOIN written USING (gold_key))
"""

INCREMENTAL_CHANGE_HISTORY = f"""
SELECT bronze_row_id, row_hash, gold_key, terminal_id, prev_terminal_id, eta, prev_eta,
       prev_snapshot_id, current_snapshot_id, current_parsed_at, change_type, change_detail
FROM ({HISTORY_AFTER_BATCH})
"""

_CALLS_AFTER_BATCH = LATEST_PER_CALL_TEMPLATE.format(
    rows=INTEGRATED_AFTER_BATCH, order=LOAD_ORDER
)

INCREMENTAL_HOURLY_WORKLOAD = f"""
SELECT * EXCLUDE (work_date, work_hour_of_day, vessel_list)
FROM ({_HOURLY_WORKLOAD_TEMPLATE.format(calls=_CALLS_AFTER_BATCH)})
"""
