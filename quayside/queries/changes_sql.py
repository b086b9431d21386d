"""DuckDB SQL for the queries that track changes to vessel calls across snapshots."""

from quayside.queries.bronze_sql import STAGING_TO_BRONZE
from quayside.queries.gold_sql import (
    CHANGES_TEMPLATE,
    INTEGRATED,
    INTEGRATED_TEMPLATE,
    LOAD_ORDER,
    LATEST_PUBLISHED_CALLS,
    PUBLISH_ORDER,
    TRACKED_COLUMNS,
)
from quayside.queries.silver_sql import BRONZE_TO_SILVER, WORK_DATE

_HAS_STRONG_KEY = "gold_key_type IN ('mother_vessel', 'vessel_name', 'sun_vessel')"
_STRONG_KEY_ROWS = f"SELECT * FROM ({INTEGRATED}) WHERE {_HAS_STRONG_KEY}"
_TRACKED_COLUMNS_SQL = ", ".join(TRACKED_COLUMNS)

CHANGE_HISTORY_BY_SNAPSHOT_TIME = f"""
SELECT bronze_row_id, row_hash, gold_key, snapshot_time, prev_snapshot_time, terminal_id,
       prev_terminal_id, berth, prev_berth, eta, prev_eta, etd, prev_etd, change_type,
       change_detail
FROM ({CHANGES_TEMPLATE.format(rows=INTEGRATED, order=PUBLISH_ORDER)})
"""

_STRING_CAST_TEMPLATES = {
    field: (
        "strftime({}, '%Y-%m-%d %H:%M:%S')"
        if field in ("eta", "etd", "closing")
        else "{}::VARCHAR"
    )
    for field in TRACKED_COLUMNS
}

_FIELD_DIFFERENCES = " UNION ALL ".join(
    f"""SELECT bronze_row_id, row_hash, '{field}' AS field, gold_key, snapshot_time,
               {template.format(f"earlier.{field}")} AS old_value, {template.format(field)} AS new_value,
               {priority} AS priority
        FROM pairs
        WHERE earlier.row_hash IS NOT NULL AND earlier.{field} IS DISTINCT FROM {field}"""
    for priority, (field, template) in enumerate(
        _STRING_CAST_TEMPLATES.items(), start=1
    )
)

FIELD_LEVEL_CHANGES = f"""
WITH pairs AS (
    SELECT *, lag(sighting) OVER (PARTITION BY gold_key ORDER BY {PUBLISH_ORDER}) AS earlier
    FROM ({_STRONG_KEY_ROWS}) sighting
)
SELECT *, count(*) OVER (PARTITION BY bronze_row_id, row_hash)::INTEGER AS fields_changed
FROM ({_FIELD_DIFFERENCES})
"""

SCHEDULE_VERSIONS = f"""
WITH hourly AS (
    SELECT * FROM ({_STRONG_KEY_ROWS})
    QUALIFY row_number() OVER (PARTITION BY gold_key, snapshot_time
                               ORDER BY bronze_row_id DESC, row_hash DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY gold_key ORDER BY snapshot_time)
            - row_number() OVER (PARTITION BY gold_key, {_TRACKED_COLUMNS_SQL} ORDER BY snapshot_time) AS run
    FROM hourly
)
SELECT gold_key, (row_number() OVER in_time)::INTEGER AS version_no, {_TRACKED_COLUMNS_SQL},
       min(snapshot_time) AS valid_from, lead(min(snapshot_time)) OVER in_time AS valid_to,
       max(snapshot_time) AS last_seen, count(*) AS snapshots
FROM runs
GROUP BY gold_key, run, {_TRACKED_COLUMNS_SQL}
WINDOW in_time AS (PARTITION BY gold_key ORDER BY min(snapshot_time))
"""

BUSINESS_KEY_CHANGE_COUNTS = f"""
SELECT business_key, count(DISTINCT snapshot_id) AS snapshots, min(snapshot_time) AS first_seen,
       max(snapshot_time) AS last_seen, count(*) FILTER (changed) AS changes,
       max(snapshot_time) FILTER (changed) AS last_changed, count(DISTINCT gold_key) AS gold_keys
FROM (SELECT *, row_hash <> lag(row_hash) OVER (PARTITION BY business_key ORDER BY {PUBLISH_ORDER})
                    AS changed
      FROM ({INTEGRATED}))
GROUP BY business_key
"""

TERMINAL_MOVES = f"""
WITH listings AS (
    SELECT gold_key, snapshot_time, any_value(terminal_id) AS to_terminal,
           lag(any_value(terminal_id)) OVER (PARTITION BY gold_key ORDER BY snapshot_time)
               AS from_terminal
    FROM ({_STRONG_KEY_ROWS})
    GROUP BY gold_key, snapshot_time
    HAVING count(DISTINCT terminal_id) = 1
)
SELECT from_terminal, to_terminal, count(*) AS moves, count(DISTINCT gold_key) AS calls,
       max(snapshot_time) AS last_move
FROM listings
WHERE from_terminal <> to_terminal
GROUP BY ALL
"""

_AS_OF_TIMESTAMP = "TIMESTAMP '2026-06-28 12:00:00'"

SCHEDULE_AS_OF = f"""
SELECT DISTINCT bronze_row_id, row_hash, terminal_id, snapshot_time,
       epoch({_AS_OF_TIMESTAMP} - snapshot_time) / 3600 AS age_hours, berth, vessel_name, mother_vessel,
       eta, etd, is_valid
FROM silver_schedule
WHERE greatest(snapshot_time, parsed_at) <= {_AS_OF_TIMESTAMP}
QUALIFY snapshot_time = max(snapshot_time) OVER (PARTITION BY terminal_id)
"""

SNAPSHOT_DIFF = f"""
WITH listed AS (
    SELECT terminal_id, snapshot_time, gold_key, list_sort(list(DISTINCT row_hash)) AS hashes,
           dense_rank() OVER (PARTITION BY terminal_id ORDER BY snapshot_time) AS nth
    FROM ({INTEGRATED})
    GROUP BY terminal_id, snapshot_time, gold_key
), compared AS (
    SELECT new.terminal_id, new.snapshot_time, count(*) AS keys, count(old.gold_key) AS kept,
           count(*) FILTER (old.hashes = new.hashes) AS unchanged
    FROM listed new
    LEFT JOIN listed old
        ON (old.terminal_id, old.gold_key, old.nth + 1) = (new.terminal_id, new.gold_key, new.nth)
    GROUP BY ALL
)
SELECT terminal_id, snapshot_time, lag(snapshot_time) OVER in_time AS prev_snapshot_time,
       keys - kept AS added, lag(keys, 1, 0) OVER in_time - kept AS removed,
       kept - unchanged AS changed, unchanged
FROM compared
WINDOW in_time AS (PARTITION BY terminal_id ORDER BY snapshot_time)
"""

VANISHED_CALLS = f"""
WITH sightings AS ({_STRONG_KEY_ROWS}),
times AS (SELECT DISTINCT terminal_id, snapshot_time FROM silver_schedule)
SELECT gold_key, c.terminal_id, vessel_name, eta, c.snapshot_time AS last_seen,
       times.snapshot_time AS missing_since,
       EXISTS (FROM sightings s WHERE s.call_name = c.call_name AND s.gold_key <> c.gold_key
                                  AND s.snapshot_time > c.snapshot_time) AS rescheduled
FROM ({LATEST_PUBLISHED_CALLS}) c
ASOF JOIN times ON c.terminal_id = times.terminal_id AND c.snapshot_time < times.snapshot_time
WHERE {_HAS_STRONG_KEY} AND eta > times.snapshot_time
"""

ETA_DRIFT_BY_VOYAGE = f"""
WITH steps AS (
    SELECT *, trim(mother_vessel, ' ') AS voyage,
           epoch(eta - lag(eta) OVER (PARTITION BY voyage ORDER BY {PUBLISH_ORDER})) / 3600 AS step
    FROM silver_schedule
    WHERE trim(mother_vessel, ' ') <> '' AND eta IS NOT NULL
)
SELECT voyage, last(carrier ORDER BY {PUBLISH_ORDER}) AS carrier,
       first(eta ORDER BY {PUBLISH_ORDER}) AS first_eta,
       last(eta ORDER BY {PUBLISH_ORDER}) AS last_eta,
       min(snapshot_time) AS first_seen, max(snapshot_time) AS last_seen,
       count(*) FILTER (step <> 0) AS revisions, epoch(last_eta - first_eta) / 3600 AS drift_hours,
       coalesce(max(abs(step)), 0) AS largest_step_hours, count(DISTINCT {WORK_DATE}) AS work_dates
FROM steps
GROUP BY voyage
"""

CARRIER_SCHEDULE_RELIABILITY = f"""
SELECT coalesce(carrier, 'UNKNOWN') AS carrier, count(*) AS voyages,
       count(*) FILTER (abs(drift_hours) <= 2) AS on_time, on_time / voyages AS on_time_share,
       avg(revisions) AS mean_revisions, avg(abs(drift_hours)) AS mean_abs_drift_hours,
       median(drift_hours) AS median_drift_hours
FROM ({ETA_DRIFT_BY_VOYAGE})
WHERE first_seen < first_eta AND last_eta <= last_seen
GROUP BY 1
"""

CALL_IDENTITY_LINKING = f"""
WITH RECURSIVE names AS (
    SELECT DISTINCT gold_key, eta_work_date, field, trim(name, ' ') AS name
    FROM (SELECT gold_key, eta_work_date, mother_vessel, vessel_name, sun_vessel FROM ({_STRONG_KEY_ROWS}))
         UNPIVOT (name FOR field IN (mother_vessel, vessel_name, sun_vessel))
    WHERE eta_work_date IS NOT NULL AND trim(name, ' ') <> ''
), links AS (
    SELECT DISTINCT a.gold_key, b.gold_key AS other, b.eta_work_date
    FROM names a JOIN names b USING (field, name)
    WHERE abs(a.eta_work_date - b.eta_work_date) <= 1
), reached AS (
    FROM links
    UNION
    SELECT reached.gold_key, links.other, links.eta_work_date
    FROM reached JOIN links ON links.gold_key = reached.other
)
SELECT gold_key, min(other) AS call_group, count(*) AS group_size,
       min(eta_work_date) AS first_work_date, max(eta_work_date) AS last_work_date
FROM reached
GROUP BY gold_key
"""

_INTEGRATED_FROM_BRONZE = INTEGRATED_TEMPLATE.format(silver=f"({BRONZE_TO_SILVER})")

CHANGE_SOURCE_TRACE = f"""
WITH raw AS (
    SELECT bronze_row_id, row_hash, source_file_name, downloaded_at, column_names, cells
    FROM ({STAGING_TO_BRONZE}) JOIN staged_files USING (file_id) JOIN staged_rows USING (file_id)
    WHERE row_no::VARCHAR = source_row_number
    QUALIFY row_number() OVER (PARTITION BY bronze_row_id, row_hash ORDER BY source_file_name) = 1
), pairs AS (
    SELECT gold_key, change_detail, newer, older,
           unnest(list_distinct(older.column_names || newer.column_names)) AS raw_name
    FROM ({CHANGES_TEMPLATE.format(rows=_INTEGRATED_FROM_BRONZE, order=LOAD_ORDER)})
    JOIN raw newer USING (bronze_row_id, row_hash)
    JOIN raw older
        ON older.bronze_row_id = earlier.bronze_row_id AND older.row_hash = earlier.row_hash
)
SELECT newer.bronze_row_id, newer.row_hash, raw_name, gold_key, change_detail, newer.downloaded_at,
       older.bronze_row_id AS prev_bronze_row_id, newer.source_file_name,
       older.source_file_name AS prev_source_file_name,
       older.cells[list_position(older.column_names, raw_name)] AS old_cell,
       newer.cells[list_position(newer.column_names, raw_name)] AS new_cell
FROM pairs
WHERE old_cell IS DISTINCT FROM new_cell
"""
