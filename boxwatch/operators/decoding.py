"""Strict parsing and validation of log entries ingested as JSON text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode,
    from_json,
    get,
    left,
    length,
    lit,
    schema_of_variant,
    substring,
    transform,
    when,
    xxhash64,
)

from boxwatch.functions.clock import HOUR, MINUTE, add_seconds

# `action` is read as a variant because a string field would also accept numbers and objects.
_PAYLOAD_SCHEMA = (
    "array<struct<ts: string, action_kind: string, action: variant, seal: string>>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}

# ISO 8601 with seconds, and an offset written as 'Z', '+hh:mm' or '-hh:mm'.
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_AND_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND = r"[0-5][0-9](?:\.[0-9]{1,6})?"
_TIMESTAMP_REGEX = (
    rf"\A{_DATE}T{_HOUR_AND_MINUTE}:{_SECOND}(?:Z|[+-]{_HOUR_AND_MINUTE})\z"
)


def decode_lines(lines: DataFrame) -> DataFrame:
    """Validate each `payload` and add its `verdict`, plus `ts`, `action_kind` and `action` (null unless 'ok')."""
    entry = col("entry")
    # The explode blocks predicate pushdown, which would inline the parser into later filters and rerun it.
    decoded = lines.select(
        "*", explode(array(_parse_single_object(col("payload")))).alias("entry")
    )
    fields = {
        "ts": _parse_timestamp(entry["ts"]),
        "action_kind": when(
            entry["action_kind"].isin("status", "text"), entry["action_kind"]
        ),
        "action": when(
            schema_of_variant(entry["action"]) == "STRING",
            entry["action"].cast("string"),
        ),
    }
    validation_status = (
        when(entry.isNull(), "malformed")
        .when(col("ts").isNull(), "bad_ts")
        .when(col("action_kind").isNull(), "bad_kind")
        .when(col("action").isNull(), "no_action")
        .otherwise("ok")
    )
    validated = decoded.withColumns(fields).withColumn("verdict", validation_status)
    valid_fields = [
        when(col("verdict") == "ok", col(name)).alias(name) for name in fields
    ]
    return validated.select(*lines.columns, "verdict", *valid_fields)


def _parse_single_object(payload: Column) -> Column:
    """Parse the payload into a struct, or return null unless the whole text is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. The payload is therefore parsed as
    the first element of an array, whose second and last element must be a sentinel holding its hash.
    """
    sentinel = xxhash64(payload).cast("string")
    wrapped = concat(lit("["), payload, lit(',{"seal":"'), sentinel, lit('"}]'))
    validated = transform(
        array(from_json(wrapped, _PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS)),
        lambda values: when(
            (array_size(values) == 2) & (get(values, 1)["seal"] == sentinel),
            get(values, 0),
        ),
    )
    return validated[0]


def _parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, applying the offset manually because Spark's cast rejects offsets over 18 hours."""
    local_time = left(text, length(text) - len("+hh:mm"))
    sign = substring(text, -6, 1)
    hours = substring(text, -5, 2)
    minutes = substring(text, -2, 2)
    offset = (hours.try_cast("long") * HOUR + minutes.try_cast("long") * MINUTE) * when(
        sign == "-", -1
    ).otherwise(1)
    utc_ts = add_seconds(concat(local_time, lit("Z")).try_cast("timestamp"), -offset)
    return when(
        text.rlike(_TIMESTAMP_REGEX),
        when(text.endswith("Z"), text.try_cast("timestamp")).otherwise(utc_ts),
    )
