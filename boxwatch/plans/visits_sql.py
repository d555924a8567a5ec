"""DuckDB reference queries for the visit jobs."""

from boxwatch.plans.common_sql import with_events

VISIT_SESSIONS = f"{with_events()} FROM visits"

EVENT_SESSION_NUMBERS = f"""{with_events()}
SELECT account_id, device_id, ts, event_type,
    count(*) FILTER (event_type = 'Cat Detected') OVER (PARTITION BY account_id ORDER BY ts) AS session_id
FROM events"""

VISIT_DURATION_SCORES = f"""{with_events()},
baselines AS (
    SELECT cat_id, count(*) AS n, avg(duration_s) AS baseline_mean, stddev_samp(duration_s) AS baseline_sd
    FROM visits WHERE start_time >= '2025-03-07' AND start_time < '2025-03-21' GROUP BY ALL)
SELECT account_id, device_id, start_time, cat_id, duration_s, coalesce(n, 0) AS baseline_n, baseline_mean, baseline_sd,
    round(abs(duration_s - baseline_mean) / nullif(baseline_sd, 0), 11) AS z_score,
    coalesce(z_score > 2, false) AS anomalous
FROM visits LEFT JOIN baselines USING (cat_id)
WHERE cat_id IS NOT NULL AND start_time >= '2025-03-21'"""

SESSION_FUNNEL = f"""{with_events()},
started AS (
    SELECT account_id, device_id, count(DISTINCT ts) AS n_started
    FROM log WHERE action_kind = 'status' AND action = 'CAT_DETECTED' AND ts IS NOT NULL GROUP BY ALL)
SELECT account_id, device_id, n_started, count(start_time) AS n_completed, count(weight) AS n_weighed,
    count(cat_id) AS n_attributed, count(cat_id) FILTER (duration_s > 0) AS n_plausible
FROM started LEFT JOIN visits USING (account_id, device_id) GROUP BY ALL"""
