"""DuckDB reference queries for the generic event table jobs."""

from boxwatch.plans.common_sql import exact_mean, typical

UNKEYED_MARKER_SESSIONS = """
WITH numbered AS (
    SELECT *, count(*) FILTER (event_type = 'signup') OVER (ORDER BY ts) AS session_id
    FROM events WHERE ts IS NOT NULL),
sessions AS (
    SELECT session_id, min(ts) AS start_time, max(ts) FILTER (event_type = 'purchase') AS end_time,
        first(value ORDER BY ts, value) FILTER (event_type = 'view' AND NOT isnan(value)) AS value
    FROM numbered WHERE session_id > 0 GROUP BY ALL)
SELECT *,
    CASE WHEN value BETWEEN 40 AND 120 THEN 'high' WHEN value BETWEEN 18 AND 42 THEN 'mid'
        WHEN value BETWEEN 0 AND 20 THEN 'low' END AS band,
    date_diff('second', start_time, end_time) - 480 AS duration_s
FROM sessions WHERE end_time IS NOT NULL"""

GENERIC_DAILY_DETECTIONS = f"""
WITH readings AS (FROM events WHERE event_type = 'view' AND user_id IS NOT NULL AND isfinite(value)),
looked_back AS (FROM readings WHERE ts BETWEEN '2024-01-16' AND '2024-01-30')
SELECT user_id, 'drop' AS rule_name,
    ({exact_mean("round(value, 4)", "ts <= '2024-01-22'")}
        - {exact_mean("round(value, 4)", "ts BETWEEN '2024-01-23' AND '2024-01-29'")}) / 100 AS metric
FROM (FROM looked_back QUALIFY {typical("PARTITION BY user_id", value="value")})
GROUP BY user_id HAVING metric > 0.5
UNION ALL
SELECT user_id, 'trend', round(regr_slope(n, x), 12) AS slope
FROM (SELECT user_id, ts::DATE - DATE '2024-01-16' AS x, count(*) AS n FROM looked_back GROUP BY ALL)
GROUP BY user_id HAVING count(*) > 1 AND slope > 0.1
UNION ALL
SELECT DISTINCT user_id, 'missing', NULL
FROM events ANTI JOIN (FROM readings WHERE ts >= '2024-01-30') USING (user_id) WHERE user_id IS NOT NULL"""
