"""DuckDB reference queries for the usage reports."""

from boxwatch.plans.common_sql import with_events

USAGE_SPIKE_SLIDING = f"""{with_events()}
SELECT cat_id, window_start, window_start + INTERVAL 2 HOURS AS window_end, count(*) AS activity_count
FROM (SELECT cat_id, date_trunc('hour', ts) - to_hours(unnest([0, 1])) AS window_start FROM readings)
GROUP BY ALL HAVING activity_count > 3"""

USAGE_SPIKE_EPISODES = f"""{with_events()},
hot AS (
    SELECT DISTINCT cat_id, ts, count(*) OVER (
        PARTITION BY cat_id ORDER BY epoch_us(ts) RANGE BETWEEN 7199999999 PRECEDING AND CURRENT ROW) AS n
    FROM readings QUALIFY n > 3),
paused AS (SELECT *, ts >= lag(ts) OVER (PARTITION BY cat_id ORDER BY ts) + INTERVAL 2 HOURS AS pause FROM hot)
SELECT cat_id, min(ts) AS first_at, max(ts) AS last_at, max(n) AS peak_count
FROM (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY cat_id ORDER BY ts) AS episode FROM paused)
GROUP BY cat_id, episode"""

_WITH_CAT_DAYS = f"""{with_events()},
cat_days AS (
    SELECT c.cat_id, visit_date, count(ts) AS visits
    FROM (SELECT cat_id, DATE '2025-03-01' + unnest(range(21))::INTEGER AS visit_date FROM cats) c
    LEFT JOIN readings r ON r.cat_id = c.cat_id AND ts::DATE = visit_date
    GROUP BY ALL)"""

DAILY_VISIT_COUNTS = f"""{_WITH_CAT_DAYS}
SELECT *, visits > 4 AS above_typical,
    avg(visits) OVER (PARTITION BY cat_id ORDER BY visit_date ROWS 6 PRECEDING) AS trailing_mean
FROM cat_days"""

USAGE_TREND_ZERO_FILLED = f"""{_WITH_CAT_DAYS}
SELECT cat_id, round(regr_slope(visits, x), 12) AS slope, regr_intercept(visits, x) AS intercept,
    (count(*) FILTER (visits > 0))::INTEGER AS active_days,
    CASE WHEN active_days > 1 THEN regr_slope(visits, x) FILTER (visits > 0) END AS active_slope,
    slope > 0.5 AS rising
FROM (SELECT *, visit_date - DATE '2025-03-07' AS x FROM cat_days)
WHERE x BETWEEN 0 AND 13 GROUP BY cat_id"""

WITH_LOCAL_READINGS = f"""{with_events()},
zoned AS (
    SELECT cat_id, coalesce(name, 'UTC') AS zone_name
    FROM cats LEFT JOIN accounts USING (account_id) LEFT JOIN pg_timezone_names() ON name = time_zone),
local_readings AS (
    SELECT cat_id, ts, timezone(zone_name, timezone('UTC', ts)) AS local_ts FROM readings JOIN zoned USING (cat_id))"""

MISSED_DAY_LOCAL = f"""{WITH_LOCAL_READINGS}
SELECT c.cat_id, local_date, zone_name, max(ts) AS last_seen
FROM (SELECT *, DATE '2025-03-02' + unnest(range(19))::INTEGER AS local_date FROM zoned) c
LEFT JOIN local_readings r ON r.cat_id = c.cat_id AND local_ts::DATE <= local_date
GROUP BY ALL HAVING count(*) FILTER (local_ts::DATE = local_date) = 0"""

HOURLY_USAGE_PROFILE = f"""{WITH_LOCAL_READINGS},
days AS (SELECT cat_id, local_ts::DATE, list(hour(local_ts)) AS hours FROM local_readings GROUP BY ALL)
SELECT cat_id, local_hour, sum(len([h FOR h IN hours IF h = local_hour]))::BIGINT AS visits,
    avg((list_min(hours) <= local_hour)::INTEGER) AS seen_by_share
FROM (SELECT *, unnest(range(24))::INTEGER AS local_hour FROM days) GROUP BY cat_id, local_hour"""

CAT_WEEKLY_REPORT = f"""{with_events()},
weeks AS (
    SELECT cat_id,
        count(*) FILTER (ts::DATE BETWEEN '2025-03-14' AND '2025-03-20') AS visits,
        count(*) FILTER (ts::DATE BETWEEN '2025-03-07' AND '2025-03-13') AS previous_visits,
        round(median(weight) FILTER (ts::DATE BETWEEN '2025-03-14' AND '2025-03-20'), 10) AS median_weight
    FROM cats LEFT JOIN readings USING (cat_id) GROUP BY ALL),
durations AS (
    SELECT cat_id, median(duration_s::DOUBLE) AS median_duration_s
    FROM visits WHERE start_time::DATE BETWEEN '2025-03-14' AND '2025-03-20' GROUP BY ALL)
SELECT *, CASE WHEN median_weight IS NOT NULL THEN (rank() OVER (peers ORDER BY visits) - 1) / count(*) OVER peers END
    AS usage_percentile
FROM weeks LEFT JOIN durations USING (cat_id)
WINDOW peers AS (PARTITION BY floor(median_weight))"""
