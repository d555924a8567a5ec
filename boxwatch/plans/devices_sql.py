"""DuckDB reference queries for the device reports."""

from boxwatch.plans.common_sql import WITH_BASE_CTES, with_events

DEVICE_OUTAGES = f"""{with_events()},
instants AS (
    SELECT account_id, device_id, ts, bool_or(family = 'down') AS down
    FROM events WHERE action_kind = 'status' GROUP BY ALL),
changes AS (FROM instants QUALIFY down <> lag(down, 1, false) OVER (PARTITION BY account_id, device_id ORDER BY ts))
SELECT account_id, device_id, ts AS down_at, lead(ts) OVER (PARTITION BY account_id, device_id ORDER BY ts) AS up_at,
    (epoch_us(up_at) - epoch_us(ts)) / 1e6 AS down_seconds
FROM changes QUALIFY down"""

FAULT_RATES = f"""{with_events()},
entries AS (
    SELECT DISTINCT e.account_id, device_id, ts, action, family,
        coalesce(model, 'unknown') AS model, coalesce(firmware, 'unknown') AS firmware
    FROM events e LEFT JOIN devices USING (device_id) WHERE action_kind = 'status')
SELECT CASE WHEN model IS NULL THEN 'fleet' WHEN firmware IS NULL THEN 'model' ELSE 'firmware' END AS grain,
    model, firmware, count(DISTINCT device_id) AS n_devices, count(*) FILTER (action = 'CLEAN_CYCLE') AS n_cycles,
    count(*) FILTER (family = 'fault') AS n_faults, 1000 * n_faults / nullif(n_cycles, 0) AS faults_per_1000
FROM entries GROUP BY ROLLUP (model, firmware)"""

CYCLE_COUNTER_USAGE = f"""{with_events()},
counters AS (
    SELECT account_id, device_id, ts, max(value) AS counter,
        counter - lag(counter) OVER (PARTITION BY account_id, device_id ORDER BY ts) AS step
    FROM events WHERE event_type = 'Clean Cycles' AND value IS NOT NULL GROUP BY account_id, device_id, ts),
counted AS (
    SELECT account_id, device_id, ts::DATE AS cycle_date, coalesce(sum(step) FILTER (step > 0), 0) AS counted_cycles,
        count(*) FILTER (step < 0) AS n_resets, arg_max(counter, ts) AS last_counter
    FROM counters GROUP BY ALL),
logged AS (
    SELECT account_id, device_id, ts::DATE AS cycle_date, count(DISTINCT ts) AS n
    FROM events WHERE event_type = 'Clean Cycle Complete' GROUP BY ALL)
SELECT counted.*, coalesce(n, 0) AS logged_cycles
FROM counted LEFT JOIN logged USING (account_id, device_id, cycle_date)"""

DRAWER_FULL_WAITS = f"""{WITH_BASE_CTES},
marks AS (SELECT DISTINCT account_id, device_id, ts, action FROM log WHERE action_kind = 'status' AND ts IS NOT NULL),
waits AS (
    SELECT account_id, device_id, ts AS full_at, (
        SELECT min(e.ts) FROM marks e
        WHERE e.account_id = f.account_id AND e.device_id = f.device_id AND e.action = 'EMPTY_CYCLE' AND e.ts > f.ts
    ) AS emptied_at
    FROM marks f WHERE action = 'DRAWER_FULL')
SELECT *, (epoch_us(emptied_at) - epoch_us(full_at)) / 1e6 AS wait_seconds, (
    SELECT count(*) FROM marks v
    WHERE v.account_id = w.account_id AND v.device_id = w.device_id AND action = 'CAT_DETECTED'
        AND ts > full_at AND ts < coalesce(emptied_at, 'infinity')
) AS visits_meanwhile
FROM waits w"""
