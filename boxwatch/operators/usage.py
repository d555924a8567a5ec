"""How often and when cats use their boxes. One attributed weight reading counts as one visit."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    from_utc_timestamp,
    inline,
    lag,
    lit,
    struct,
    window,
)

from boxwatch.functions.clock import (
    explode_date_range,
    in_date_range,
    period_number,
    add_seconds,
    utc_date,
    utc_hour,
    zone_or_utc,
)
from boxwatch.operators.bands import get_cat_readings
from boxwatch.operators.joins import lookup_join


def find_spike_windows(
    readings: DataFrame,
    window_duration: str,
    threshold: int,
    slide_duration: str | None = None,
) -> DataFrame:
    """Return the windows, aligned to the Unix epoch, in which a cat has more than `threshold` readings."""
    counts = readings.groupBy(
        "cat_id", window("ts", window_duration, slide_duration)
    ).agg(count("*").alias("activity_count"))
    return counts.filter(col("activity_count") > threshold).select(
        "cat_id",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "activity_count",
    )


def compute_rolling_counts(readings: DataFrame, window_seconds: int) -> DataFrame:
    """Compute the `rolling_count` of readings in the last `window_seconds`, per cat and reading timestamp.

    Time is bucketed into `period`s of that length, which are counted independently: a reading adds
    a positive delta to its own period and the next, and a negative delta to the next when it expires.
    A running sum of the deltas takes linear time, whereas a sliding frame would be quadratic for a busy cat.
    """
    ts = col("ts")
    n = col("count")
    period = period_number("ts", window_seconds)

    def build_delta(
        target_period: Column, event_ts: Column, delta: Column, is_reading: bool = False
    ) -> Column:
        fields = {
            "period": target_period,
            "ts": event_ts,
            "change": delta,
            "is_reading": lit(is_reading),
        }
        return struct([value.alias(name) for name, value in fields.items()])

    deltas = array(
        build_delta(period, ts, n, is_reading=True),
        build_delta(period + 1, ts, n),
        build_delta(period + 1, add_seconds(ts, window_seconds), -n),
    )
    running_window = Window.partitionBy("cat_id", "period").orderBy("ts")
    return (
        readings.groupBy("cat_id", "ts")
        .count()
        .select("cat_id", inline(deltas))
        .withColumn("rolling_count", F.sum("change").over(running_window))
        .filter("is_reading")
        .select("cat_id", "period", "ts", "rolling_count")
    )


def find_bursts(readings: DataFrame, window_seconds: int, threshold: int) -> DataFrame:
    """Group timestamps where a cat's rolling count exceeds `threshold` into bursts with gaps under `window_seconds`."""
    above_threshold = compute_rolling_counts(readings, window_seconds).filter(
        col("rolling_count") > threshold
    )
    # Timestamps in the same period always belong to the same burst, so only whole periods need to be sessionized.
    periods = above_threshold.groupBy("cat_id", "period").agg(
        F.min("ts").alias("first_at"),
        F.max("ts").alias("last_at"),
        F.max("rolling_count").alias("peak_count"),
    )
    cat_window = Window.partitionBy("cat_id").orderBy("period")
    starts_new_burst = col("first_at") >= add_seconds(
        lag("last_at").over(cat_window), window_seconds
    )
    return (
        periods.withColumn("follows_pause", starts_new_burst)
        .withColumn("burst", count_if("follows_pause").over(cat_window))
        .groupBy("cat_id", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max("peak_count").alias("peak_count"),
        )
        .drop("burst")
    )


def count_daily_visits(
    entries: DataFrame, cats: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count `visits` per cat and UTC `visit_date` in the inclusive date range, filling missing days with 0."""
    readings = get_cat_readings(
        entries.filter(in_date_range("ts", start_date, end_date)), cats
    )
    counts = readings.groupBy("cat_id", utc_date("ts").alias("visit_date")).agg(
        count("*").alias("visits")
    )
    cat_dates = cats.select(
        "cat_id", explode_date_range(start_date, end_date).alias("visit_date")
    )
    return cat_dates.join(counts, ["cat_id", "visit_date"], "left").fillna(0, "visits")


def with_time_zone(cats: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's `zone_name`, defaulting to 'UTC' if its time zone is missing or invalid."""
    zones = accounts.select("account_id", zone_or_utc("time_zone").alias("zone_name"))
    return lookup_join(cats, zones, ["account_id"], "left").fillna("UTC", "zone_name")


def local_readings(entries: DataFrame, cats_with_zone: DataFrame) -> DataFrame:
    """Return the cats' readings with their `local_date` and `local_hour`.

    The time zone is carried through the weight band join to avoid a second join of all readings.
    """
    readings = get_cat_readings(entries, cats_with_zone, carry=["zone_name"])
    localized = readings.withColumn("local", from_utc_timestamp("ts", col("zone_name")))
    return localized.select(
        "cat_id",
        "ts",
        utc_date("local").alias("local_date"),
        utc_hour("local").alias("local_hour"),
    )
