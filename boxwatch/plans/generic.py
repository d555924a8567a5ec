"""Jobs that apply the session and detection operators to a generic event table.

The table has `ts` without a time zone, `user_id`, `event_type` and `value`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnan,
    lit,
    struct,
    when,
)

from boxwatch.functions.clock import days_before, timestamp_to_ntz, ntz_to_timestamp
from boxwatch.operators import lookback, sessions
from boxwatch.operators.timeline import BucketedTimelines
from boxwatch.settings import DEFAULT_CYCLE_DELAY, Settings
from boxwatch.sources.tables import Tables

# Named value ranges with inclusive bounds. Where they overlap, the last one takes precedence.
VALUE_BANDS = {"low": (0, 20), "mid": (18, 42), "high": (40, 120)}


def unkeyed_marker_sessions(
    spark: SparkSession,
    data_dir: str,
    start_event: str = "signup",
    end_event: str = "purchase",
    measurement_event: str = "view",
    value_bands: dict[str, tuple[float, float]] = VALUE_BANDS,
    delay_minutes: int = DEFAULT_CYCLE_DELAY,
) -> DataFrame:
    """Sessionize events without a partition key, number the sessions, and band each by its first value."""
    events = (
        Tables(spark, data_dir)
        .events.dropna(subset="ts")
        .withColumn("ts", ntz_to_timestamp("ts"))
    )
    event_type = col("event_type")
    markers = events.filter(
        event_type.isin(start_event, end_event, measurement_event)
    ).select(
        "ts",
        (event_type == start_event).alias("is_start"),
        (event_type == end_event).alias("is_end"),
        when((event_type == measurement_event) & ~isnan("value"), col("value")).alias(
            "value"
        ),
    )
    completed = sessions.completed(sessions.sessionize(markers, []))
    session_ids = sessions.compute_session_ids(
        markers.filter("is_start"), BucketedTimelines([]), col("is_start")
    )
    band = coalesce(
        *[
            when(col("value").between(*bounds), name)
            for name, bounds in reversed(value_bands.items())
        ]
    )
    return completed.join(
        session_ids.withColumnRenamed("ts", "start_time"), "start_time"
    ).select(
        "session_id",
        timestamp_to_ntz("start_time").alias("start_time"),
        timestamp_to_ntz("end_time").alias("end_time"),
        "value",
        band.alias("band"),
        sessions.net_duration(lit(delay_minutes)).alias("duration_s"),
    )


def generic_daily_detections(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2024, 1, 30),
    settings: Settings = Settings(lookback_days=14, usage_increase_threshold=0.1),
    measurement_event: str = "view",
) -> DataFrame:
    """Apply the daily rules per user to detect a value 'drop', a rising usage 'trend' or 'missing' activity."""
    events = Tables(spark, data_dir).events.dropna(subset="user_id")
    value = col("value")
    lookback_start = lit(days_before(run_date, settings.lookback_days)).cast(
        "timestamp_ntz"
    )
    readings = (
        events.filter(
            (col("event_type") == measurement_event) & (col("ts") >= lookback_start)
        )
        .filter(F.abs(value) < float("inf"))
        .withColumn("ts", ntz_to_timestamp("ts"))
        .transform(lookback.with_day)
        .withColumns(
            {
                "n": lit(1),
                "alert_date": lit(run_date),
                "lookback_days": lit(settings.lookback_days),
            }
        )
    )
    # Values may have high cardinality, so flag outliers using a join instead of per-value counts.
    with_stats = lookback.with_mean_stddev(
        readings, ["user_id"], when(lookback.is_in_lookback(), value)
    )
    flagged = with_stats.withColumn(
        "typical", lookback.is_inlier("value", settings.weight_stddev_multiplier)
    )
    metrics = lookback.compute_daily_metrics(
        flagged.withColumn("value", F.round(value, 4)), ["user_id"], "value"
    )
    rules = {
        "drop": (col("difference") > settings.weight_drop_threshold, col("difference")),
        "trend": (col("slope") > settings.usage_increase_threshold, col("slope")),
        "missing": (~col("seen").eqNullSafe(True), lit(None).cast("double")),
    }
    alerts = [
        when(condition, struct(lit(name).alias("rule_name"), metric.alias("metric")))
        for name, (condition, metric) in rules.items()
    ]
    users = events.select("user_id").distinct()
    return users.join(metrics, "user_id", "left").select(
        "user_id", inline(array_compact(array(alerts)))
    )
