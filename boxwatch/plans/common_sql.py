"""Shared SQL fragments for the DuckDB reference queries that the tests compare the jobs against.

Each `*_sql` module defines the expected output of the corresponding module's jobs for their default
arguments, favouring simplicity over scalability. Timestamps are timezone-naive and in UTC.
"""

WITH_BASE_CTES = r"""
WITH RECURSIVE
log AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(fetched_at)) AS fetched_at)
    FROM activity_log),
fetched AS (
    SELECT fetch_id, entry_no::INTEGER AS entry_no, account_id, device_id, make_timestamp(epoch_us(entry.ts)) AS ts,
        entry.action_kind AS action_kind, entry.action AS action, make_timestamp(epoch_us(fetched_at)) AS fetched_at
    FROM (SELECT *, unnest(activities) AS entry, generate_subscripts(activities, 1) AS entry_no FROM fetches)),
bands AS (
    SELECT *, avg_weight - weight_range AS low, avg_weight + weight_range AS high
    FROM cats WHERE avg_weight IS NOT NULL AND weight_range >= 0)"""

NEW_BY_TIMESTAMP = """
SELECT account_id, device_id, ts, action_kind, action, fetched_at FROM fetched f
WHERE NOT EXISTS (FROM log l WHERE l.account_id = f.account_id AND l.ts IS NOT DISTINCT FROM f.ts)
    AND NOT EXISTS (
        FROM fetched e
        WHERE e.account_id = f.account_id AND e.ts IS NOT DISTINCT FROM f.ts AND e.fetched_at < f.fetched_at)"""

DEFAULT_SETTINGS = """
6 AS lookback_days, 0.5::DOUBLE AS weight_drop_threshold, 2::DOUBLE AS weight_stddev_multiplier,
'2 hours' AS spike_window, 3 AS spike_visit_threshold, 0.5::DOUBLE AS usage_increase_threshold,
2::DOUBLE AS duration_stddev_multiplier"""

# A run evaluates one account on one day `d`. It reads entries with `ts` < `ts_limit` and `fetched_at` <= `stored_limit`.
TODAYS_RUNS = f"""
SELECT DISTINCT account_id, 'today' AS run, TIMESTAMP '2025-03-21' AS d,
    TIMESTAMP 'infinity' AS ts_limit, TIMESTAMP 'infinity' AS stored_limit, {DEFAULT_SETTINGS}
FROM cats"""

ALERT_COLUMNS = "alert_date, account_id, cat_id, cat_name, rule_triggered, details"


def with_events(history: str = "FROM log") -> str:
    """Build the `events`, `weights`, `readings` and per-box `sessions` and `visits` CTEs over `history`."""
    return rf"""{WITH_BASE_CTES},
history AS ({history}),
events AS (
    SELECT h.*, label AS event_type, NULL::DOUBLE AS value, family
    FROM history h JOIN status_codes ON action = code WHERE action_kind = 'status' AND ts IS NOT NULL
    UNION ALL
    SELECT *, 'Pet Weight Recorded',
        try_cast(regexp_extract(action, '([0-9]+\.?[0-9]*)[ \t\n\v\f\r]*lbs', 1) AS DOUBLE), NULL
    FROM history WHERE action_kind = 'text' AND ts IS NOT NULL AND starts_with(action, 'Pet Weight Recorded')
    UNION ALL
    SELECT *, 'Clean Cycles', try_cast(regexp_extract(action, '([0-9]+)\n?$', 1) AS DOUBLE), NULL
    FROM history WHERE action_kind = 'text' AND ts IS NOT NULL AND starts_with(action, 'Clean Cycles')),
weights AS (
    SELECT account_id, device_id, ts, fetched_at, value AS weight FROM events WHERE event_type = 'Pet Weight Recorded'),
owners AS (
    SELECT w.account_id, weight, max(cat_id) AS cat_id
    FROM (SELECT DISTINCT account_id, weight FROM weights) w
    JOIN bands b ON b.account_id = w.account_id AND weight BETWEEN low AND high
    GROUP BY ALL),
readings AS (FROM weights JOIN owners USING (account_id, weight)),
sessions AS ({_build_sessions_sql("events", "account_id, device_id")}),
visits AS (FROM sessions WHERE end_time IS NOT NULL)"""


def with_alerts(history: str = "FROM log", runs: str = TODAYS_RUNS) -> str:
    """Build CTEs for each rule's metrics and alerts, and the `daily` and `hourly` alert unions, for every run."""
    return f"""{with_events(history)},
runs AS ({runs}),
seen AS (FROM readings JOIN runs USING (account_id) WHERE ts < ts_limit AND fetched_at <= stored_limit),
looked_back AS (
    SELECT *, {typical("PARTITION BY run, d, cat_id", "weight_stddev_multiplier")} AS kept
    FROM seen WHERE ts BETWEEN d - to_days(lookback_days) AND d),
halves AS (
    SELECT run, d, cat_id,
        {exact_mean("weight", "kept AND ts <= d - to_days(lookback_days // 2 + 1)")} AS past,
        {exact_mean("weight", "kept AND ts BETWEEN d - to_days(lookback_days // 2) AND d - to_days(1)")} AS recent
    FROM looked_back GROUP BY ALL),
drops AS (
    SELECT run, d, cat_id, past / 100 AS past_average, recent / 100 AS current_average,
        (past - recent) / 100 AS difference
    FROM halves),
slopes AS (
    SELECT run, d, cat_id, round(regr_slope(n, day - d::DATE), 12) AS slope
    FROM (SELECT run, d, cat_id, ts::DATE AS day, count(*) AS n FROM looked_back GROUP BY ALL)
    GROUP BY ALL HAVING count(*) > 1),
windows AS (
    SELECT run, d, cat_id, time_bucket(spike_window::INTERVAL, ts, TIMESTAMP '1970-01-01') AS window_start,
        count(*) AS activity_count
    FROM seen WHERE ts >= d GROUP BY ALL),
recent_events AS (
    FROM events JOIN runs USING (account_id)
    WHERE ts >= d - to_days(lookback_days) AND ts < ts_limit AND fetched_at <= stored_limit),
pooled AS (FROM ({_build_sessions_sql("recent_events", "run, d, account_id")}) WHERE end_time IS NOT NULL),
scores AS (
    SELECT run, d, cat_id, start_time, duration_s, round(abs(duration_s - mean) / nullif(sd, 0), 11) AS z_score
    FROM pooled JOIN (
        SELECT run, d, cat_id, avg(duration_s) AS mean, stddev_samp(duration_s) AS sd
        FROM pooled WHERE start_time < d GROUP BY ALL) USING (run, d, cat_id)
    WHERE start_time >= d),
watched AS (SELECT *, d::DATE AS alert_date FROM cats JOIN runs USING (account_id)),
drop_alerts AS (
    SELECT *, 'weight_trajectory_detection' AS rule_triggered,
        concat(cat_name, ' weight changed by ', difference, ', from ', past_average, ' to ', current_average) AS details
    FROM watched JOIN drops USING (run, d, cat_id) WHERE difference > weight_drop_threshold),
trend_alerts AS (
    SELECT *, 'upward_usage_trend_detection' AS rule_triggered,
        concat(cat_name, ' has been using the litter box more over the past ', lookback_days, ' days') AS details
    FROM watched JOIN slopes USING (run, d, cat_id) WHERE slope > usage_increase_threshold),
missed_alerts AS (
    SELECT *, 'missed_day_detection' AS rule_triggered,
        cat_name || ' was not seen using the litter box today' AS details
    FROM watched ANTI JOIN (SELECT run, d, cat_id FROM seen WHERE ts >= d) USING (run, d, cat_id)),
spike_alerts AS (
    SELECT *, 'sudden_usage_spike_detection' AS rule_triggered,
        concat('over ', spike_window, ', ', cat_name, ' used the litter box ', activity_count, ' times') AS details
    FROM watched JOIN windows USING (run, d, cat_id) WHERE activity_count > spike_visit_threshold),
duration_alerts AS (
    SELECT *, 'visit_duration_anomaly_detection' AS rule_triggered,
        concat(cat_name, ' was in the litter box for an anomalous duration of ', duration_s, ' seconds') AS details
    FROM watched JOIN scores USING (run, d, cat_id) WHERE z_score > duration_stddev_multiplier),
daily AS (
    SELECT run, {ALERT_COLUMNS}, 1 AS step, d AS started_at FROM drop_alerts
    UNION ALL SELECT run, {ALERT_COLUMNS}, 2, d FROM trend_alerts
    UNION ALL SELECT run, {ALERT_COLUMNS}, 3, d FROM missed_alerts),
hourly AS (
    SELECT run, {ALERT_COLUMNS}, 1 AS step, window_start AS started_at FROM spike_alerts
    UNION ALL SELECT run, {ALERT_COLUMNS}, 2, start_time FROM duration_alerts)"""


def exact_mean(value: str, condition: str) -> str:
    """Build an aggregate for the mean where `condition` holds, in integer hundredths, rounded half away from zero."""
    total = f"sum(round({value} * 1000000)::HUGEINT) FILTER ({condition})"
    count = f"nullif(count(*) FILTER ({condition}), 0)"
    return f"(sign({total}) * ((abs({total}) + 5000 * {count}) // (10000 * {count})))::BIGINT"


def digests(alerts_table: str, keys: str, order_by: str) -> str:
    """Build a query that aggregates `alerts_table` into one digest per key."""
    return rf"""
SELECT {keys}, sum(n)::BIGINT AS n_alerts,
    concat('Litter box alert: ', string_agg(cat_name, ', ' ORDER BY cat_name), ' (', sum(n), ' total)') AS subject,
    regexp_replace(
        string_agg(
            concat(cat_name, ' (', n, if(n = 1, ' alert):', ' alerts):'), lines), chr(10) || chr(10) ORDER BY first),
        '^[\t-\r\x85\p{{Z}}]+|[\t-\r\x85\p{{Z}}]+$', '', 'g') AS body
FROM (
    SELECT {keys}, cat_name, count(*) AS n, min(place) AS first,
        string_agg(
            concat(chr(10), '  - ', coalesce(rule_triggered, 'None'), ': ' || nullif(details, '')), ''
            ORDER BY place) AS lines
    FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS place FROM {alerts_table})
    GROUP BY ALL)
GROUP BY {keys}"""


def typical(window: str, multiplier: str = "2", value: str = "weight") -> str:
    """Build a check that `value` is within `multiplier` standard deviations of the window mean, with float tolerance."""
    deviation = f"abs({value} - avg({value}) OVER ({window}))"
    return f"coalesce({deviation} <= {multiplier} * stddev_samp({value}) OVER ({window}) + 1e-10, false)"


def _build_sessions_sql(events_table: str, keys: str) -> str:
    return f"""
SELECT s.*, cat_id, date_diff('second', start_time, end_time) - 60 * coalesce(cycle_delay, 8)::BIGINT AS duration_s
FROM (
    SELECT {keys}, start_time, max(ts) FILTER (event_type = 'Clean Cycle Complete') AS end_time,
        first(value ORDER BY ts, value) FILTER (event_type = 'Pet Weight Recorded' AND value IS NOT NULL) AS weight
    FROM (
        SELECT *, max(ts) FILTER (event_type = 'Cat Detected') OVER (PARTITION BY {keys} ORDER BY ts) AS start_time
        FROM {events_table})
    WHERE start_time IS NOT NULL GROUP BY ALL) s
LEFT JOIN owners USING (account_id, weight)
LEFT JOIN accounts USING (account_id)"""
