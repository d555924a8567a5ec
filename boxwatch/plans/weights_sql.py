"""DuckDB reference queries for the weight reports."""

from boxwatch.plans.common_sql import exact_mean, typical, with_events

CLEAN_WEIGHT_READINGS = f"""{with_events()}
SELECT cat_id, device_id, ts, weight, avg(weight) OVER (PARTITION BY cat_id) AS mean_weight,
    stddev_samp(weight) OVER (PARTITION BY cat_id) AS sd_weight, {typical("PARTITION BY cat_id")} AS kept
FROM readings WHERE ts BETWEEN '2025-03-15' AND '2025-03-21'"""

WEIGHT_DROP_CALENDAR = f"""{with_events()},
weeks AS (
    SELECT cat_id, {exact_mean("weight", "ts < '2025-03-14'")} AS past,
        {exact_mean("weight", "ts >= '2025-03-14'")} AS recent
    FROM (FROM readings WHERE ts >= '2025-03-07' AND ts < '2025-03-21' QUALIFY {typical("PARTITION BY cat_id")})
    GROUP BY ALL)
SELECT cat_id, past / 100 AS past_average, recent / 100 AS current_average, (past - recent) / 100 AS difference,
    past - recent > 50 AS at_risk
FROM cats LEFT JOIN weeks USING (cat_id)"""

WEIGHT_CHANGE_POINTS = f"""{with_events()},
splits AS (
    SELECT cat_id, change_date,
        count(*) FILTER (ts < change_date) AS n_before, avg(weight) FILTER (ts < change_date) AS mean_before,
        count(*) FILTER (ts >= change_date) AS n_after, avg(weight) FILTER (ts >= change_date) AS mean_after,
        n_before * var_pop(weight) FILTER (ts < change_date)
            + n_after * var_pop(weight) FILTER (ts >= change_date) AS cost
    FROM (SELECT DISTINCT cat_id, ts::DATE AS change_date FROM readings) JOIN readings USING (cat_id)
    GROUP BY cat_id, change_date)
SELECT * EXCLUDE (cost) FROM splits WHERE n_before >= 5 AND n_after >= 5
QUALIFY row_number() OVER (PARTITION BY cat_id ORDER BY round(cost, 9), change_date) = 1"""

CAT_DAILY_SUMMARY_UPSERT = f"""{with_events()}
SELECT cat_id, ts::DATE AS reading_date, count(*) AS n_readings, min(weight) AS min_weight, max(weight) AS max_weight,
    avg(weight) AS mean_weight, last(weight ORDER BY ts, weight) AS last_weight, max(fetched_at) AS updated_at
FROM readings GROUP BY ALL"""
