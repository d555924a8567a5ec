"""DuckDB reference queries for the clock, scale and refresh reports."""

from boxwatch.plans.common_sql import NEW_BY_TIMESTAMP, WITH_BASE_CTES, with_events

BOX_CLOCK_HEALTH = f"""{WITH_BASE_CTES}
SELECT account_id, device_id,
    CASE WHEN max(microsecond(ts)) = 0 THEN 'minute' WHEN max(microsecond(ts) % 1000000) = 0 THEN 'second'
        WHEN count(ts) > 0 THEN 'finer' END AS tick,
    count(*) AS n_entries, count(*) - count(ts) AS n_undated, count(*) FILTER (ts > fetched_at) AS n_ahead,
    count(*) FILTER (ts < fetched_at - INTERVAL 7 DAYS) AS n_behind,
    count(*) FILTER (ts = ts::DATE AND ts BETWEEN fetched_at - INTERVAL 7 DAYS AND fetched_at) AS n_at_midnight,
    (n_undated + n_ahead + n_behind + n_at_midnight) / n_entries AS flawed_share
FROM log GROUP BY account_id, device_id"""

SCALE_OFFSETS = f"""{with_events()},
nearest AS (
    SELECT account_id, weight, first(avg_weight ORDER BY abs(weight - avg_weight), avg_weight) AS centre
    FROM weights JOIN cats USING (account_id) WHERE isfinite(weight) AND isfinite(avg_weight) GROUP BY ALL),
days AS (
    SELECT account_id, device_id, centre, ts::DATE AS day, median(weight) AS shown
    FROM weights JOIN nearest USING (account_id, weight) GROUP BY ALL),
compared AS (
    SELECT *, count(*) OVER boxes AS n_boxes, shown - median(shown) OVER boxes AS difference
    FROM days WINDOW boxes AS (PARTITION BY account_id, centre, day))
SELECT account_id, device_id, count(*) FILTER (n_boxes > 1) AS n_comparisons,
    count(*) FILTER (n_boxes > 2) AS n_decisive,
    if(n_decisive >= 10, median(difference) FILTER (n_boxes > 2), median(2 * difference) FILTER (n_boxes = 2))
        AS offset_lbs,
    CASE WHEN n_decisive < 10 THEN 'undecided' WHEN round(abs(offset_lbs), 9) > 0.1 THEN 'off' ELSE 'ok' END AS verdict
FROM compared GROUP BY account_id, device_id"""

REFRESH_DUE = f"""{WITH_BASE_CTES},
everyone AS (
    SELECT account_id FROM accounts UNION SELECT account_id FROM cats UNION SELECT account_id FROM fetches
    UNION SELECT account_id FROM log WHERE fetched_at < '2025-03-22'),
refreshes AS (
    SELECT account_id, max(fetched_at) AS last_refresh_at, max(fetched_at) FILTER (in_log) AS last_stored_at
    FROM (
        SELECT account_id, fetched_at, true AS in_log FROM log
        UNION ALL
        SELECT account_id, make_timestamp(epoch_us(fetched_at)), false FROM fetches WHERE activities IS NOT NULL)
    WHERE fetched_at < '2025-03-22' GROUP BY account_id),
unmerged AS (SELECT account_id, count(*) AS n FROM ({NEW_BY_TIMESTAMP}) WHERE fetched_at < '2025-03-22' GROUP BY ALL)
SELECT account_id, last_refresh_at, last_stored_at, coalesce(n, 0) AS n_unmerged,
    last_refresh_at + INTERVAL 7 DAYS AS due_at, epoch(due_at - TIMESTAMP '2025-03-22') / 3600 AS hours_left,
    coalesce(hours_left < 5 * 24, true) AS is_due, n IS NOT NULL AS store_lags
FROM everyone LEFT JOIN refreshes USING (account_id) LEFT JOIN unmerged USING (account_id)"""
