"""DuckDB reference queries for the backtests. Each recomputes the detections for every run."""

from boxwatch.plans.common_sql import ALERT_COLUMNS, TODAYS_RUNS, with_alerts

_DAILY_RUNS = f"""
SELECT * REPLACE (d + INTERVAL 1 DAY AS ts_limit)
FROM (SELECT * REPLACE (d - to_days(unnest(range(15))::INTEGER) AS d) FROM ({TODAYS_RUNS}))"""

BACKFILL_DAILY_ALERTS = (
    f"{with_alerts(runs=_DAILY_RUNS)} SELECT {ALERT_COLUMNS} FROM daily"
)

_HOURLY_RUNS = f"""
SELECT * REPLACE (run AS stored_limit)
FROM (SELECT * REPLACE (d + to_hours(unnest(range(1, 24))) AS run) FROM ({TODAYS_RUNS}))"""

HOURLY_REPLAY = f"""{with_alerts(runs=_HOURLY_RUNS)}
SELECT cat_id, rule_triggered, started_at, min(run) AS first_run_at, max(run) AS last_run_at,
    count(*)::INTEGER AS n_runs
FROM hourly GROUP BY ALL"""

_COMPARISON_RUNS = f"""
SELECT * REPLACE ('added' AS run) FROM ({_DAILY_RUNS})
UNION ALL
SELECT * REPLACE ('withdrawn' AS run, ts_limit - INTERVAL 1 MICROSECOND AS stored_limit) FROM ({_DAILY_RUNS})"""

LATE_DATA_REVISIONS = f"""{with_alerts(runs=_COMPARISON_RUNS)}
SELECT alert_date, cat_id, rule_triggered, min(run) AS revision
FROM daily WHERE alert_date < '2025-03-21' GROUP BY ALL HAVING count(*) = 1"""

THRESHOLD_SWEEP = f"""{with_alerts()},
measured AS (
    SELECT 'weight_trajectory_detection' AS rule, cat_id, difference AS score FROM drops
    UNION ALL SELECT 'upward_usage_trend_detection', cat_id, slope FROM slopes
    UNION ALL SELECT 'sudden_usage_spike_detection', cat_id, activity_count FROM windows
    UNION ALL SELECT 'visit_duration_anomaly_detection', cat_id, z_score FROM scores),
trials AS (
    SELECT rule_triggered, unnest(thresholds)::DOUBLE AS threshold FROM (VALUES
        ('weight_trajectory_detection', [0.25, 0.5, 0.75, 1]), ('upward_usage_trend_detection', [0.25, 0.5, 0.75, 1]),
        ('sudden_usage_spike_detection', [2, 3, 4, 5]), ('visit_duration_anomaly_detection', [1.5, 2, 2.5, 3])
    ) v(rule_triggered, thresholds))
SELECT rule_triggered, threshold, count(cat_id) AS n_alerts, count(DISTINCT cat_id) AS n_cats,
    count(DISTINCT account_id) AS n_accounts
FROM trials LEFT JOIN (FROM measured JOIN cats USING (cat_id)) ON rule = rule_triggered AND score > threshold
GROUP BY ALL"""

ALERT_VET_AGREEMENT = f"""{with_alerts(runs=_DAILY_RUNS)},
daily_rules AS (
    SELECT unnest(['weight_trajectory_detection', 'upward_usage_trend_detection', 'missed_day_detection']) AS rule),
cases AS (
    SELECT rule, unwell, EXISTS (
        FROM daily a WHERE a.cat_id = v.cat_id AND rule_triggered = rule AND checked_on - alert_date BETWEEN 1 AND 3
    ) AS flagged
    FROM daily_rules LEFT JOIN (FROM vet_checks SEMI JOIN cats USING (cat_id)) v ON unwell IS NOT NULL)
SELECT rule AS rule_triggered,
    count(*) FILTER (flagged AND unwell) AS true_pos, count(*) FILTER (flagged AND NOT unwell) AS false_pos,
    count(*) FILTER (NOT flagged AND unwell) AS false_neg, count(*) FILTER (NOT flagged AND NOT unwell) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS alert_precision,
    true_pos / nullif(true_pos + false_neg, 0) AS alert_recall
FROM cases GROUP BY rule"""
