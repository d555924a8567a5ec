"""DuckDB reference queries for the expected contents of each streaming table after all input is processed."""

from boxwatch.plans.alerts_sql import WITH_ALERT_LOG
from boxwatch.plans.common_sql import (
    TODAYS_RUNS,
    WITH_BASE_CTES,
    with_alerts,
    with_events,
)
from boxwatch.plans.ingest_sql import LANDING_INGEST

STREAM_REFRESH_DEDUP = f"{WITH_BASE_CTES} SELECT DISTINCT account_id, device_id, ts, action_kind, action FROM fetched"

STREAM_LANDING_EVENTS = f"""{with_events(history=LANDING_INGEST)}
SELECT line_id, account_id, device_id, ts, event_type, value, action AS raw FROM events"""

STREAM_USAGE_SPIKES = f"""{with_events()}
SELECT cat_id, window_start, window_start + INTERVAL 2 HOURS AS window_end, count(*) AS activity_count
FROM (SELECT cat_id, time_bucket(INTERVAL 2 HOURS, ts) AS window_start FROM readings)
GROUP BY ALL HAVING activity_count > 3"""

STREAM_VISIT_SESSIONS = f"{with_events()} SELECT * EXCLUDE (cat_id) FROM visits"

STREAM_DURATION_ALERTS = f"""{with_events()}
SELECT account_id, device_id, start_time, cat_id, duration_s,
    round(abs(duration_s - avg(duration_s) OVER earlier) / nullif(stddev_samp(duration_s) OVER earlier, 0), 11)
        AS z_score
FROM visits WHERE cat_id IS NOT NULL
WINDOW earlier AS (
    PARTITION BY cat_id ORDER BY start_time::DATE RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY z_score > 2"""

STREAM_SILENT_CATS = f"""{with_events()},
instants AS (
    SELECT cat_id, ts FROM readings WHERE ts > '2025-03-01' AND ts < '2025-03-22'
    UNION SELECT cat_id, unnest([TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-22']) FROM cats)
SELECT cat_id, lag(ts) OVER (PARTITION BY cat_id ORDER BY ts) AS silent_from, nullif(ts, '2025-03-22') AS seen_again_at
FROM instants QUALIFY ts > silent_from + INTERVAL 24 HOURS"""

STREAM_DEVICE_STATE = f"""{with_events()}
SELECT account_id, device_id, count(*) AS n_events, max(ts) AS last_event_at,
    last(event_type ORDER BY ts, event_type) FILTER (action_kind = 'status') AS last_status,
    last(value ORDER BY ts, value) FILTER (event_type = 'Pet Weight Recorded' AND value IS NOT NULL) AS last_weight,
    last(value ORDER BY ts, value) FILTER (event_type = 'Clean Cycles' AND value IS NOT NULL) AS last_counter
FROM events GROUP BY ALL"""

STREAM_UNFINISHED_CYCLES = f"""{WITH_BASE_CTES},
marks AS (SELECT DISTINCT account_id, device_id, ts, action FROM log WHERE action_kind = 'status' AND ts IS NOT NULL)
SELECT account_id, device_id, ts AS started_at FROM marks s
WHERE action = 'CLEAN_CYCLE' AND NOT EXISTS (
    FROM marks c WHERE c.account_id = s.account_id AND c.device_id = s.device_id
        AND c.action = 'CLEAN_CYCLE_COMPLETE' AND c.ts BETWEEN s.ts AND s.ts + INTERVAL 10 MINUTES)"""

STREAM_ALERT_COOLDOWN = f"""{WITH_ALERT_LOG},
placed AS (
    SELECT *, dense_rank() OVER (ORDER BY account_id, cat_name, rule_triggered) AS topic,
        row_number() OVER (PARTITION BY account_id, cat_name, rule_triggered ORDER BY run_at, alert_id) AS place
    FROM alerts),
passed AS (
    SELECT topic, place, run_at, 0::BIGINT AS muted_before FROM placed WHERE place = 1
    UNION ALL
    SELECT p.topic, min(a.place), min(a.run_at), min(a.place) - p.place - 1
    FROM passed p JOIN placed a ON a.topic = p.topic AND a.run_at >= p.run_at + INTERVAL 72 HOURS
    GROUP BY p.topic, p.place)
SELECT alert_id, account_id, cat_name, rule_triggered, run_at, details, muted_before
FROM placed JOIN passed USING (topic, place, run_at)"""

_RUNS_ON_EVERY_DATE = f"""
SELECT runs.* REPLACE (day AS d) FROM ({TODAYS_RUNS}) runs JOIN (
    SELECT DISTINCT account_id, ts::DATE + to_days(unnest(range(7))::INTEGER) AS day FROM readings
) USING (account_id)"""

STREAM_WEIGHT_DROPS = f"""{with_alerts(runs=_RUNS_ON_EVERY_DATE)}
SELECT cat_id, alert_date, past_average, current_average, difference FROM drop_alerts"""
