"""Parsing of raw log entries into typed events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_extract, when

from boxwatch.operators.joins import lookup_join

# Composite key that identifies a device.
DEVICE_KEYS = ["account_id", "device_id"]

EVENT_SCHEMA = "account_id bigint, device_id bigint, ts timestamp, event_type string, value double, raw string"

# Prefixes of the two text entries that devices log, also used as their event types.
WEIGHT_EVENT = "Pet Weight Recorded"
COUNTER_EVENT = "Clean Cycles"

# Event types of the statuses that start and end a visit.
CAT_DETECTED_EVENT = "Cat Detected"
CYCLE_COMPLETE_EVENT = "Clean Cycle Complete"

# Linear-time equivalents of ([0-9]+\.?[0-9]*)\s*lbs for the weight and ([0-9]+)$ for the counter.
# The naive patterns backtrack excessively on long digit sequences. These skip to the first digit,
# attempt a match only at the start of a digit sequence, and never backtrack.
_WEIGHT_PATTERN = r"(?:\A[^0-9]*+|(?<![0-9]))([0-9]++\.?+[0-9]*+)\s*+lbs"
_TRAILING_DIGITS_PATTERN = r"(?:\A[^0-9]*+|(?<![0-9]))([0-9]++)\n?\z"

# The status table doesn't grow with the fleet. Broadcast it up to this size to avoid shuffling the log.
_STATUS_BROADCAST_BYTES = 1 << 20


def text_starts_with(prefix: str) -> Column:
    return (col("action_kind") == "text") & col("action").startswith(prefix)


def is_status(*codes: str) -> Column:
    return (col("action_kind") == "status") & col("action").isin(*codes)


def pounds() -> Column:
    """Extract the weight in pounds from `action`, or null if it cannot be parsed."""
    return regexp_extract("action", _WEIGHT_PATTERN, 1).try_cast("double")


def extract_cycle_count() -> Column:
    """Extract the cycle count from `action`, or null if it cannot be parsed."""
    return regexp_extract("action", _TRAILING_DIGITS_PATTERN, 1).try_cast("double")


def with_status(entries: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Add the `label` and `family` of known statuses; they are null for all other entries."""
    entries_with_code = entries.withColumn(
        "code", when(col("action_kind") == "status", col("action"))
    )
    return _join_status_codes(entries_with_code, status_codes, "left").drop("code")


def parse_entries(entries: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Add `event_type`, `value` and `raw`, plus a rejection `reason` for entries that fail to parse."""
    kind = col("action_kind")
    action = col("action")
    event_type = (
        when(kind == "status", col("label"))
        .when(text_starts_with(WEIGHT_EVENT), WEIGHT_EVENT)
        .when(text_starts_with(COUNTER_EVENT), COUNTER_EVENT)
    )
    reason = (
        when(col("ts").isNull(), "no_ts")
        .when(kind.isNull() | ~kind.isin("status", "text"), "bad_kind")
        .when(action.isNull(), "no_action")
        .when(event_type.isNull(), concat(lit("unknown_"), kind))
    )
    return with_status(entries, status_codes).select(
        *entries.columns,
        event_type.alias("event_type"),
        when(text_starts_with(WEIGHT_EVENT), pounds())
        .when(text_starts_with(COUNTER_EVENT), extract_cycle_count())
        .alias("value"),
        action.alias("raw"),
        reason.alias("reason"),
    )


def get_typed_events(entries: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Return the successfully parsed entries. Their `ts`, `event_type` and `raw` are never null."""
    events = parse_entries(entries, status_codes).select(
        *DEVICE_KEYS, "ts", "event_type", "value", "raw"
    )
    return events.filter(
        col("ts").isNotNull() & col("event_type").isNotNull() & col("raw").isNotNull()
    )


def get_rejected_entries(entries: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Return the entries that fail to parse, with their original columns and a rejection `reason`."""
    return (
        parse_entries(entries, status_codes)
        .filter(col("reason").isNotNull())
        .select(*entries.columns, "reason")
    )


def weights(entries: DataFrame) -> DataFrame:
    """Return timestamped weight entries, replacing the action columns with `weight` (null if unparseable)."""
    weight_entries = entries.filter(
        col("ts").isNotNull() & text_starts_with(WEIGHT_EVENT)
    )
    return weight_entries.withColumn("weight", pounds()).drop("action_kind", "action")


def get_status_entries(entries: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Return timestamped entries that have a known status, with their `code` and `family`."""
    status_entries = entries.filter(
        col("ts").isNotNull() & (col("action_kind") == "status")
    )
    entries_with_code = status_entries.select(
        *DEVICE_KEYS, "ts", col("action").alias("code")
    )
    return _join_status_codes(
        entries_with_code, status_codes.select("code", "family"), "inner"
    )


def _join_status_codes(
    entries: DataFrame, status_codes: DataFrame, how: str
) -> DataFrame:
    return lookup_join(
        entries, status_codes, ["code"], how, small_bytes=_STATUS_BROADCAST_BYTES
    )
