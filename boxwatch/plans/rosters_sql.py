"""DuckDB reference queries for the roster jobs."""

from boxwatch.plans.common_sql import WITH_BASE_CTES, with_events

ATTRIBUTE_READINGS = f"""{with_events()}
SELECT account_id, device_id, ts, weight, cat_id, cat_name FROM readings JOIN cats USING (account_id, cat_id)"""

_VERSIONS = """
SELECT * REPLACE (make_timestamp(epoch_us(edited_at)) AS edited_at) FROM roster_edits
UNION BY NAME SELECT *, false AS removed FROM cats"""

ATTRIBUTE_READINGS_AS_OF = f"""{with_events()},
versions AS (
    SELECT *, lead(edited_at) OVER (PARTITION BY cat_id ORDER BY edited_at NULLS FIRST, edit_id) AS replaced_at
    FROM ({_VERSIONS}))
SELECT account_id, device_id, ts, weight, cat_id, cat_name, edit_id
FROM (SELECT *, row_number() OVER () AS reading FROM weights) JOIN versions USING (account_id)
WHERE NOT removed AND weight BETWEEN avg_weight - weight_range AND avg_weight + weight_range
    AND coalesce(edited_at <= ts, true) AND coalesce(ts < replaced_at, true)
QUALIFY row_number() OVER (PARTITION BY reading ORDER BY cat_id DESC) = 1"""

ATTRIBUTION_COVERAGE = f"""{with_events()}
SELECT account_id, count(*) AS n_readings, count(*) - count(weight) AS n_unreadable,
    count(weight) FILTER (fits = 0) AS n_unmatched, count(*) FILTER (fits = 1) AS n_single,
    count(*) FILTER (fits > 1) AS n_ambiguous
FROM (
    SELECT *, (SELECT count(*) FROM bands b WHERE b.account_id = w.account_id AND weight BETWEEN low AND high) AS fits
    FROM weights w)
GROUP BY ALL"""

CONFUSABLE_CAT_GROUPS = f"""{WITH_BASE_CTES},
reach AS (
    SELECT cat_id, account_id, cat_id AS other, low, high FROM bands
    UNION
    SELECT r.cat_id, r.account_id, b.cat_id, b.low, b.high
    FROM reach r JOIN bands b ON b.account_id = r.account_id AND b.low <= r.high AND r.low <= b.high),
covered AS (
    SELECT cat_id, account_id, low AS up_to, high, false AS started FROM bands
    UNION
    SELECT c.cat_id, c.account_id, b.high, c.high, true
    FROM covered c
    JOIN bands b ON b.account_id = c.account_id AND b.cat_id > c.cat_id AND up_to BETWEEN b.low AND b.high)
SELECT cat_id, account_id, min(other) AS group_id, count(*) AS group_size,
    min(low) AS group_low, max(high) AS group_high,
    cat_id IN (SELECT cat_id FROM covered WHERE started AND up_to >= high) AS shadowed
FROM reach GROUP BY cat_id, account_id"""

ROSTER_UPSERT = f"""
SELECT cat_id, account_id, cat_name, avg_weight, weight_range, edited_at FROM ({_VERSIONS})
QUALIFY row_number() OVER (PARTITION BY cat_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1 AND NOT removed"""

MISSED_DAY_CAUSES = f"""{with_events()},
latest_statuses AS (
    FROM events WHERE action_kind = 'status' QUALIFY ts = max(ts) OVER (PARTITION BY account_id, device_id)),
todays AS (FROM weights LEFT JOIN owners USING (account_id, weight) WHERE ts >= '2025-03-21' AND weight IS NOT NULL)
SELECT cat_id, c.account_id,
    CASE
        WHEN low IS NULL THEN 'no_band'
        WHEN c.account_id IN (SELECT account_id FROM latest_statuses WHERE family = 'down') THEN 'box_down'
        WHEN c.account_id NOT IN (SELECT account_id FROM log WHERE ts >= '2025-03-21') THEN 'no_data'
        WHEN EXISTS (FROM todays t WHERE t.account_id = c.account_id AND weight BETWEEN low AND high) THEN 'shadowed'
        WHEN c.account_id IN (SELECT t.account_id FROM todays t WHERE t.cat_id IS NULL) THEN 'unmatched_weight'
        ELSE 'unexplained' END AS cause,
    last_seen
FROM cats c LEFT JOIN bands USING (cat_id)
LEFT JOIN (SELECT cat_id, max(ts) AS last_seen FROM readings GROUP BY ALL) USING (cat_id)
WHERE last_seen IS NULL OR last_seen < '2025-03-21'"""
