"""DuckDB reference queries for the standalone detection jobs."""

from boxwatch.plans.common_sql import ALERT_COLUMNS, with_alerts

WEIGHT_DROP_ALERTS = f"""{with_alerts()}
SELECT {ALERT_COLUMNS}, past_average, current_average, difference FROM drop_alerts"""

USAGE_SPIKE_ALERTS = f"{with_alerts()} SELECT {ALERT_COLUMNS}, window_start, activity_count FROM spike_alerts"

USAGE_TREND_ALERTS = f"{with_alerts()} SELECT {ALERT_COLUMNS}, slope FROM trend_alerts"

MISSED_DAY_ALERTS = f"{with_alerts()} SELECT {ALERT_COLUMNS} FROM missed_alerts"

VISIT_DURATION_ALERTS = f"{with_alerts()} SELECT {ALERT_COLUMNS}, start_time, duration_s, z_score FROM duration_alerts"

_DEFAULTS = {
    "lookback_days": "6",
    "weight_drop_threshold": "0.5",
    "weight_stddev_multiplier": "2",
    "spike_window": "'2 hours'",
    "spike_visit_threshold": "3",
    "usage_increase_threshold": "0.5",
    "duration_stddev_multiplier": "2",
    "daily_usage_threshold": "4",
}
_VALIDITY_CHECKS = {
    name: f"(isfinite(detections.{name}::DOUBLE) AND detections.{name} > 0)"
    for name in _DEFAULTS
} | {
    "spike_window": "regexp_full_match(detections.spike_window, '[1-9][0-9]{0,3} (minute|minutes|hour|hours)')"
}
_SETTING_EXPRS = ", ".join(
    f"if({_VALIDITY_CHECKS[name]}, detections.{name}, {value}) AS {name}"
    for name, value in _DEFAULTS.items()
)
_INVALID_FIELD_EXPRS = ", ".join(
    f"CASE WHEN NOT {_VALIDITY_CHECKS[name]} THEN '{name}' END"
    for name in sorted(_DEFAULTS)
)

EFFECTIVE_SETTINGS = f"SELECT account_id, {_SETTING_EXPRS}, concat_ws(',', {_INVALID_FIELD_EXPRS}) AS invalid_fields FROM accounts"
