"""DuckDB SQL for the data quality queries."""

from quayside.queries.gold_sql import (
    HISTORY,
    HISTORY_AFTER_BATCH,
    INTEGRATED,
    INTEGRATED_AFTER_BATCH,
)

VALIDITY_COUNTS = """
SELECT count(*) AS total_rows, count(*) FILTER (is_valid) AS valid_rows,
       count(*) FILTER (NOT is_valid) AS invalid_rows
FROM silver_schedule
"""

ERROR_MESSAGE_FREQUENCY = """
SELECT error_msg, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, error_msg NULLS LAST)::INTEGER AS position
FROM silver_schedule
WHERE NOT is_valid
GROUP BY error_msg
"""

MISSING_IDENTITY_BY_TERMINAL = """
SELECT terminal_id, count(*) AS row_count
FROM silver_schedule
WHERE error_msg = 'no_berth_or_vessel'
GROUP BY terminal_id
"""

NULL_DATES_BY_TERMINAL = """
SELECT terminal_id, count(*) - count(eta) AS null_eta, count(*) - count(etd) AS null_etd,
       count(*) - count(closing) AS null_closing
FROM silver_schedule
GROUP BY terminal_id
"""

SILVER_COMPLETENESS = """
SELECT terminal_id, count(*) AS total_rows, count(eta) AS eta_rows, count(etd) AS etd_rows,
       count(eta) AS work_date_rows, count(*) AS business_key_rows,
       count(discharge) AS discharge_rows, count(loading) AS loading_rows
FROM silver_schedule
GROUP BY terminal_id
"""

GOLD_COMPLETENESS = f"""
SELECT terminal_id, count(*) AS total_rows, count(eta) AS eta_rows, count(etd) AS etd_rows,
       count(vessel_name) AS vessel_name_rows,
       count(*) FILTER (total_workload > 0) AS workload_rows
FROM ({INTEGRATED})
GROUP BY terminal_id
"""

GOLD_KEY_QUALITY = f"""
SELECT terminal_id, gold_key_type, count(*) AS row_count, count(DISTINCT gold_key) AS key_count,
       count(DISTINCT gold_key) FILTER (eta IS NULL) AS undated_keys,
       count(DISTINCT gold_key) FILTER (lines > 1) AS ambiguous_keys,
       count(*) / sum(count(*)) OVER (PARTITION BY terminal_id) AS row_share
FROM (SELECT *, count(DISTINCT bronze_row_id)
                    OVER (PARTITION BY terminal_id, snapshot_id, gold_key) AS lines
      FROM ({INTEGRATED}))
GROUP BY terminal_id, gold_key_type
"""

SILVER_DUPLICATE_AUDIT = """
SELECT snapshot_id, count(*) AS row_count, count(DISTINCT bronze_row_id) AS row_ids,
       count(*) - count(DISTINCT (bronze_row_id, row_hash)) AS exact_repeats,
       count(DISTINCT bronze_row_id) FILTER (hashes > 1) AS conflicting_ids
FROM (SELECT *, count(DISTINCT row_hash) OVER (PARTITION BY snapshot_id, bronze_row_id) AS hashes
      FROM silver_schedule)
GROUP BY snapshot_id
HAVING row_count > row_ids
"""

SNAPSHOT_GAPS = """
WITH present AS (
    SELECT terminal_id, date_trunc('hour', snapshot_time) AS slot FROM silver_schedule
), missing AS (
    SELECT terminal_id,
           unnest(generate_series(min(slot), (SELECT max(slot) FROM present), INTERVAL 1 HOUR))
               AS slot
    FROM present GROUP BY terminal_id
    EXCEPT
    FROM present
)
SELECT terminal_id, min(slot) AS gap_start, max(slot) AS gap_end, count(*) AS missing_hours,
       max(slot) = (SELECT max(slot) FROM present) AS is_open
FROM (SELECT *, slot - to_hours(row_number() OVER (PARTITION BY terminal_id ORDER BY slot)) AS run
      FROM missing)
GROUP BY terminal_id, run
"""

TERMINAL_FRESHNESS = """
SELECT terminal_id, max(snapshot_time) AS newest_snapshot,
       epoch(TIMESTAMP '2026-07-01 09:00:00' - max(snapshot_time)) / 3600 AS age_hours,
       count(delay) AS snapshots, count(*) FILTER (delay > 1) AS late_snapshots,
       avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM (SELECT terminal_id, snapshot_time, min(epoch(parsed_at - snapshot_time) / 3600) AS delay
      FROM silver_schedule
      WHERE greatest(snapshot_time, parsed_at) <= TIMESTAMP '2026-07-01 09:00:00' GROUP BY ALL)
FULL JOIN terminals USING (terminal_id)
GROUP BY terminal_id
"""

BATCH_SNAPSHOT_OVERLAP = """
WITH batch AS (
    SELECT snapshot_id, count(*) AS n, list(DISTINCT row_hash) AS hashes
    FROM silver_batch GROUP BY snapshot_id
), stored AS (
    SELECT snapshot_id, count(*) AS n, list(DISTINCT row_hash) AS hashes
    FROM silver_schedule GROUP BY snapshot_id
)
SELECT snapshot_id, if(stored.n IS NULL, 'insert', 'replace') AS action, batch.n AS batch_rows,
       coalesce(stored.n, 0) AS existing_rows,
       len(batch.hashes) - len(list_intersect(batch.hashes, coalesce(stored.hashes, [])))
           AS hashes_added,
       coalesce(len(stored.hashes) - len(list_intersect(batch.hashes, stored.hashes)), 0)
           AS hashes_removed
FROM batch LEFT JOIN stored USING (snapshot_id)
"""

_TERMINAL_STATE_TEMPLATE = """
SELECT terminal_id, count(*) AS n, count(DISTINCT snapshot_id) AS snapshots,
       list(DISTINCT gold_key) AS keys, any_value(changes) AS changes
FROM ({rows})
LEFT JOIN (SELECT terminal_id, count(*) AS changes FROM ({history})
           WHERE change_type = 'CHANGED' GROUP BY terminal_id) USING (terminal_id)
GROUP BY terminal_id
"""

RUN_BEFORE_AFTER_COMPARISON = f"""
SELECT terminal_id, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after,
       coalesce(b.snapshots, 0) AS snapshots_before, coalesce(a.snapshots, 0) AS snapshots_after,
       coalesce(len(b.keys), 0) AS keys_before, coalesce(len(a.keys), 0) AS keys_after,
       coalesce(b.changes, 0) AS changes_before, coalesce(a.changes, 0) AS changes_after,
       keys_after - coalesce(len(list_intersect(a.keys, b.keys)), 0) AS keys_added,
       keys_before - coalesce(len(list_intersect(a.keys, b.keys)), 0) AS keys_removed
FROM ({_TERMINAL_STATE_TEMPLATE.format(rows=INTEGRATED, history=HISTORY)}) b
FULL JOIN ({_TERMINAL_STATE_TEMPLATE.format(rows=INTEGRATED_AFTER_BATCH, history=HISTORY_AFTER_BATCH)}) a
    USING (terminal_id)
"""

APPROX_HOT_KEYS = f"""
SELECT field, value, count(*) AS estimated_rows,
       (SELECT count(*) FROM silver_schedule) AS total_rows
FROM (SELECT gold_key, terminal_id, carrier, berth FROM ({INTEGRATED}))
     UNPIVOT (value FOR field IN (gold_key, terminal_id, carrier, berth))
GROUP BY field, value
HAVING count(*) * 100 >= (SELECT count(*) FROM silver_schedule)
"""
