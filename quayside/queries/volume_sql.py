"""DuckDB SQL for the volume queries that do not use a model."""

GOLD_MONTHLY_CONTAINER = """
SELECT terminal_id, date_trunc('month', report_month)::DATE AS month, import_teu, export_teu,
       transship_teu, import_teu + export_teu + transship_teu AS total_teu,
       transship_teu / nullif(total_teu, 0) AS transship_ratio,
       count(*) OVER revisions AS report_count
FROM volume_reports
WINDOW revisions AS (PARTITION BY terminal_id, date_trunc('month', report_month))
QUALIFY row_number() OVER (revisions ORDER BY reported_at DESC, report_id DESC) = 1
"""

YEARLY_CONTAINER_VOLUME = f"""
WITH months AS (SELECT * FROM ({GOLD_MONTHLY_CONTAINER}) WHERE total_teu IS NOT NULL)
SELECT m.terminal_id, year(m.month)::INTEGER AS year, count(*)::INTEGER AS months,
       sum(m.total_teu)::BIGINT AS total_teu, sum(m.transship_teu)::BIGINT AS transship_teu,
       count(earlier.month)::INTEGER AS compared_months,
       sum(m.total_teu) FILTER (earlier.month IS NOT NULL) / nullif(sum(earlier.total_teu), 0) - 1
           AS growth
FROM months m
LEFT JOIN months earlier
    ON earlier.terminal_id = m.terminal_id AND earlier.month + INTERVAL 1 YEAR = m.month
GROUP BY 1, 2
"""

_CALLS = """
SELECT DISTINCT *, date_trunc('month', berthed_at)::DATE AS month
FROM port_calls
WHERE berthed_at IS NOT NULL
"""

VOLUME_CROSS_CHECK = f"""
SELECT terminal_id, month, total_teu AS reported_teu, call_teu, total_teu - call_teu AS difference,
       CASE WHEN total_teu IS NULL THEN 'no_report'
            WHEN call_teu IS NULL THEN 'no_calls'
            WHEN 20 * abs(difference) <= abs(total_teu) THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM ({GOLD_MONTHLY_CONTAINER})
FULL JOIN (SELECT terminal_id, month, sum(teu)::BIGINT AS call_teu FROM ({_CALLS}) GROUP BY ALL)
    USING (terminal_id, month)
"""

BIWEEKLY_TO_MONTHLY_VOLUME = f"""
WITH buckets AS (
    SELECT terminal_id, time_bucket(INTERVAL 14 DAY, berthed_at, TIMESTAMP '1970-01-01') AS start,
           sum(teu) AS volume
    FROM ({_CALLS}) JOIN terminals USING (terminal_id)
    WHERE forecast_grain = 'biweek' AND teu IS NOT NULL
    GROUP BY ALL
)
SELECT terminal_id, date_trunc('month', one_day)::DATE AS month,
       count(DISTINCT start)::INTEGER AS buckets, count(*)::INTEGER AS covered_days,
       sum(volume) / 14 AS teu
FROM (SELECT *, unnest(range(start, start + INTERVAL 14 DAY, INTERVAL 1 DAY)) AS one_day
      FROM buckets)
GROUP BY ALL
"""

GOLD_ML_FEATURE_TABLE = f"""
WITH operations AS (
    SELECT terminal_id, month, count(*) AS calls, avg(stay) FILTER (stay > 0) AS avg_stay_hours,
           sum(stay) FILTER (stay > 0) AS stay_hours,
           coalesce(sum(shift), 0)
               / nullif(coalesce(sum(discharge), 0) + coalesce(sum(loading), 0)
                        + coalesce(sum(shift), 0), 0) AS shift_ratio
    FROM (SELECT *, epoch(departed_at - berthed_at) / 3600 AS stay FROM ({_CALLS}))
    GROUP BY terminal_id, month
), quays AS (
    SELECT terminal_id, count(DISTINCT berth) AS berths FROM port_calls GROUP BY terminal_id
), rates AS (
    SELECT date_trunc('month', week_date)::DATE AS since, avg(index_value) AS freight_index
    FROM freight_index WHERE index_value IS NOT NULL GROUP BY ALL
)
SELECT terminal_id, month, total_teu, transship_ratio, coalesce(calls, 0) AS vessel_count,
       avg_stay_hours,
       coalesce(stay_hours, 0) / nullif(24 * day(last_day(month)) * berths, 0) AS berth_occupancy,
       shift_ratio, rates.freight_index, round(sin(2 * pi() * month(month) / 12), 6) AS month_sin,
       round(cos(2 * pi() * month(month) / 12), 6) AS month_cos
FROM ({GOLD_MONTHLY_CONTAINER})
LEFT JOIN operations USING (terminal_id, month)
LEFT JOIN quays USING (terminal_id)
ASOF LEFT JOIN rates ON month >= since
"""
