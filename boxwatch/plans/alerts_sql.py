"""DuckDB reference queries for the alert log jobs."""

from boxwatch.plans.common_sql import digests

WITH_ALERT_LOG = """
WITH RECURSIVE alerts AS (SELECT * REPLACE (make_timestamp(epoch_us(run_at)) AS run_at) FROM alert_log)"""

ALERT_DIGEST = WITH_ALERT_LOG + digests(
    "alerts", "account_id, run_at, run_mode", "alert_id"
)

ALERT_DEDUP = f"""{WITH_ALERT_LOG}
SELECT alert_id, account_id, run_at, alert_date, cat_name, rule_triggered, details,
    count(*) OVER same - 1 AS repeats, max(run_at) OVER same AS last_run_at
FROM alerts
WINDOW same AS (PARTITION BY account_id, alert_date, cat_name, rule_triggered, details)
QUALIFY row_number() OVER (same ORDER BY run_at, alert_id) = 1"""

ALERT_EPISODES = """
SELECT account_id, cat_name, min(alert_date) AS first_date, max(alert_date) AS last_date,
    (last_date - first_date + 1)::INTEGER AS n_days, count(*) AS n_rows,
    coalesce(string_agg(DISTINCT rule_triggered, ',' ORDER BY rule_triggered), '') AS rule_names
FROM (
    SELECT *, alert_date - dense_rank() OVER (PARTITION BY account_id, cat_name ORDER BY alert_date)::INTEGER AS episode
    FROM alert_log)
GROUP BY account_id, cat_name, episode"""
