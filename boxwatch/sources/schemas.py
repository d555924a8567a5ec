"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

ACTIVITY_LOG = """
    account_id bigint, device_id bigint, ts timestamp, action_kind string, action string,
    fetched_at timestamp"""

FETCHES = """
    fetch_id bigint, account_id bigint, device_id bigint, fetched_at timestamp,
    activities array<struct<ts: timestamp, action_kind: string, action: string>>"""

LANDING_LINES = "line_id bigint, account_id bigint, device_id bigint, payload string"

ACCOUNTS = """
    account_id bigint, time_zone string, sender string, recipient string, cycle_delay int,
    detections struct<
        lookback_days: int, weight_drop_threshold: double, weight_stddev_multiplier: double,
        spike_window: string, spike_visit_threshold: int, usage_increase_threshold: double,
        duration_stddev_multiplier: double, daily_usage_threshold: int>"""

CATS = "cat_id bigint, account_id bigint, cat_name string, avg_weight double, weight_range double"

ROSTER_EDITS = """
    edit_id bigint, cat_id bigint, account_id bigint, edited_at timestamp, removed boolean,
    cat_name string, avg_weight double, weight_range double"""

DEVICES = "device_id bigint, account_id bigint, model string, firmware string"

ALERT_LOG = """
    alert_id bigint, account_id bigint, run_at timestamp, run_mode string, alert_date date,
    cat_name string, rule_triggered string, details string"""

VET_CHECKS = "check_id bigint, cat_id bigint, checked_on date, unwell boolean"

READING_TAGS = (
    "tag_id bigint, account_id bigint, device_id bigint, ts timestamp, cat_id bigint"
)

STATUS_CODES = "code string, label string, family string"

EVENTS = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double"
)

TABLES = {
    "activity_log": ACTIVITY_LOG,
    "fetches": FETCHES,
    "landing_lines": LANDING_LINES,
    "accounts": ACCOUNTS,
    "cats": CATS,
    "roster_edits": ROSTER_EDITS,
    "devices": DEVICES,
    "alert_log": ALERT_LOG,
    "vet_checks": VET_CHECKS,
    "reading_tags": READING_TAGS,
    "status_codes": STATUS_CODES,
    "events": EVENTS,
}


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    fields = StructType.fromDDL(schema).fields
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in fields])
        .limit(0)
    )
