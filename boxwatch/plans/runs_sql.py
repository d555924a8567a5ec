"""DuckDB reference queries for the scheduled runs."""

from boxwatch.plans.common_sql import (
    ALERT_COLUMNS,
    NEW_BY_TIMESTAMP,
    TODAYS_RUNS,
    digests,
    with_alerts,
)
from boxwatch.plans.detections_sql import EFFECTIVE_SETTINGS


def _build_messages_sql(alerts_cte: str) -> str:
    return f"""{with_alerts()}
SELECT account_id, sender, recipient, n_alerts, subject, body
FROM ({digests(alerts_cte, "account_id", "step, cat_id, started_at")}) LEFT JOIN accounts USING (account_id)"""


DAILY_RUN = _build_messages_sql("daily")

HOURLY_RUN = _build_messages_sql("hourly")

_BOTH_MODES = f"""
SELECT 'hourly' AS run_mode, {ALERT_COLUMNS} FROM hourly UNION ALL SELECT 'daily', {ALERT_COLUMNS} FROM daily"""

REFRESH_RUN = (
    with_alerts(history=f"FROM log UNION ALL {NEW_BY_TIMESTAMP}") + _BOTH_MODES
)

_FIRST_WEEK = """
FROM fetched f WHERE fetched_at = (
    SELECT make_timestamp(epoch_us(min(fetched_at))) FROM fetches WHERE account_id = f.account_id)"""

FIRST_RUN = f"""{with_alerts(history=_FIRST_WEEK)}
SELECT {ALERT_COLUMNS} FROM daily WHERE account_id IN (SELECT account_id FROM fetches)"""

_ACCOUNT_SETTINGS_RUNS = f"""
SELECT run, d, ts_limit, stored_limit, own.* FROM ({TODAYS_RUNS}) JOIN ({EFFECTIVE_SETTINGS}) own USING (account_id)
UNION ALL BY NAME
FROM ({TODAYS_RUNS}) ANTI JOIN accounts USING (account_id)"""

ACCOUNT_SETTINGS_RUN = with_alerts(runs=_ACCOUNT_SETTINGS_RUNS) + _BOTH_MODES
