"""DuckDB reference queries for the ingestion jobs."""

from boxwatch.plans.common_sql import NEW_BY_TIMESTAMP, WITH_BASE_CTES, with_events

_ENTRY_KEYS = "account_id, device_id, ts, action_kind, action"

PARSE_ACTIVITY = f"{with_events()} SELECT account_id, device_id, ts, event_type, value, action AS raw FROM events"

PARSE_REJECTS = f"""{WITH_BASE_CTES}
SELECT *, CASE
    WHEN ts IS NULL THEN 'no_ts'
    WHEN action_kind IS NULL OR action_kind NOT IN ('status', 'text') THEN 'bad_kind'
    WHEN action IS NULL THEN 'no_action'
    WHEN action_kind = 'status' AND action NOT IN (SELECT code FROM status_codes) THEN 'unknown_status'
    WHEN action_kind = 'text' AND action NOT LIKE 'Pet Weight Recorded%' AND action NOT LIKE 'Clean Cycles%'
        THEN 'unknown_text' END AS reason
FROM log WHERE reason IS NOT NULL"""

LANDING_INGEST = r"""
WITH parsed AS (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS entry FROM landing_lines),
members AS (
    SELECT *, entry ->> 'action_kind' AS kind,
        CASE WHEN regexp_full_match(
            entry ->> 'ts',
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
        THEN make_timestamp(epoch_us(try_cast(entry ->> 'ts' AS TIMESTAMPTZ))) END AS instant
    FROM parsed)
SELECT line_id, account_id, device_id,
    CASE
        WHEN json_type(entry) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN instant IS NULL THEN 'bad_ts'
        WHEN kind IS NULL OR kind NOT IN ('status', 'text') THEN 'bad_kind'
        WHEN json_type(entry, 'action') IS DISTINCT FROM 'VARCHAR' THEN 'no_action'
        ELSE 'ok' END AS verdict,
    if(verdict = 'ok', instant, NULL) AS ts,
    if(verdict = 'ok', kind, NULL) AS action_kind,
    if(verdict = 'ok', entry ->> 'action', NULL) AS action
FROM members"""

FLATTEN_FETCHES = f"{WITH_BASE_CTES} FROM fetched"

HISTORY_CAP = f"""{WITH_BASE_CTES}
SELECT account_id, device_id, fetched_at,
    row_number() OVER (
        PARTITION BY account_id, device_id, fetched_at
        ORDER BY ts DESC NULLS LAST, action_kind NULLS LAST, action NULLS LAST)::INTEGER AS recency,
    ts, action_kind, action
FROM fetched QUALIFY recency <= 100"""

REFRESH_HISTORY = WITH_BASE_CTES + NEW_BY_TIMESTAMP

_WITH_NEW_ENTRIES = f"""{WITH_BASE_CTES},
unstored AS (
    SELECT {_ENTRY_KEYS}, min(fetched_at) AS fetched_at FROM fetched f
    WHERE NOT EXISTS (
        FROM log l WHERE l.account_id = f.account_id AND l.device_id = f.device_id AND l.ts IS NOT DISTINCT FROM f.ts
            AND l.action_kind IS NOT DISTINCT FROM f.action_kind AND l.action IS NOT DISTINCT FROM f.action)
    GROUP BY ALL)"""

REFRESH_HISTORY_STRICT = f"{_WITH_NEW_ENTRIES} FROM unstored"

MERGE_LOSS_AUDIT = f"""{_WITH_NEW_ENTRIES}
FROM (
    SELECT {_ENTRY_KEYS}, fetched_at AS first_fetched_at, CASE
        WHEN EXISTS (FROM log l WHERE l.account_id = u.account_id AND l.ts IS NOT DISTINCT FROM u.ts) THEN 'store'
        WHEN EXISTS (
            FROM fetched f WHERE f.account_id = u.account_id AND f.ts IS NOT DISTINCT FROM u.ts
                AND f.fetched_at < u.fetched_at) THEN 'earlier_fetch' END AS blocked_by
    FROM unstored u)
WHERE blocked_by IS NOT NULL"""

COMPACT_HISTORY = f"""{WITH_BASE_CTES}
SELECT ts::DATE AS event_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    max(first_fetched_at) AS latest_fetched_at
FROM (SELECT {_ENTRY_KEYS}, count(*) AS copies, min(fetched_at) AS first_fetched_at FROM log GROUP BY ALL)
GROUP BY ALL"""

REFRESH_GAPS = """
WITH refreshes AS (
    SELECT account_id, epoch_us(fetched_at) AS us FROM activity_log
    UNION SELECT account_id, epoch_us(fetched_at) FROM fetches WHERE activities IS NOT NULL),
steps AS (SELECT *, lag(us) OVER (PARTITION BY account_id ORDER BY us) AS previous FROM refreshes)
SELECT account_id, make_timestamp(previous) AS lost_from, make_timestamp(us) - INTERVAL 168 HOURS AS lost_until,
    (us - previous) / 3600e6 - 168 AS lost_hours
FROM steps WHERE us - previous > 168 * 3600e6"""
