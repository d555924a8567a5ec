"""Reports on how often and when each cat uses a box."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from boxwatch.functions.clock import (
    days_before,
    explode_date_range,
    utc_midnight,
    in_date_range,
)
from boxwatch.functions.stats import least_squares_slope
from boxwatch.operators import usage
from boxwatch.operators.bands import get_cat_readings
from boxwatch.operators.joins import lookup_join
from boxwatch.plans.periods import PERIOD_START, RUN_DATE
from boxwatch.plans.visits import visit_sessions
from boxwatch.settings import DEFAULTS, Settings
from boxwatch.sources.scratch import materialize
from boxwatch.sources.tables import Tables

_DAYS_PER_WEEK = 7


def usage_spike_sliding(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    slide: str = "1 hour",
) -> DataFrame:
    """Detect usage spikes over the full history, using sliding windows to catch bursts that span a boundary."""
    tables = Tables(spark, data_dir)
    readings = get_cat_readings(tables.activity_log, tables.cats)
    return usage.find_spike_windows(
        readings, settings.spike_window, settings.spike_visit_threshold, slide
    )


def usage_spike_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect usage spikes with a rolling count and merge them into one episode per burst."""
    tables = Tables(spark, data_dir)
    readings = get_cat_readings(tables.activity_log, tables.cats)
    return usage.find_bursts(
        readings, settings.spike_window_seconds, settings.spike_visit_threshold
    )


def daily_visit_counts(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = RUN_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return daily visit counts per cat, with an above-threshold flag and a trailing seven-day mean."""
    tables = Tables(spark, data_dir)
    daily_counts = usage.count_daily_visits(
        tables.activity_log, tables.cats, start, end
    )
    trailing_week = (
        Window.partitionBy("cat_id")
        .orderBy("visit_date")
        .rowsBetween(1 - _DAYS_PER_WEEK, 0)
    )
    return daily_counts.withColumns(
        {
            "above_typical": col("visits") > settings.daily_usage_threshold,
            "trailing_mean": avg("visits").over(trailing_week),
        }
    )


def usage_trend_zero_filled(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    settings: Settings = Settings(lookback_days=14),
) -> DataFrame:
    """Fit each cat's usage trend on zero-filled daily counts, and also report the slope over active days only."""
    tables = Tables(spark, data_dir)
    start = days_before(run_date, settings.lookback_days)
    end = days_before(run_date, 1)
    daily_counts = usage.count_daily_visits(
        tables.activity_log, tables.cats, start, end
    )
    day_index = datediff("visit_date", lit(start))
    visits = col("visits")
    slope = least_squares_slope(day_index, visits)
    return daily_counts.groupBy("cat_id").agg(
        slope.alias("slope"),
        (avg(visits) - slope * avg(day_index)).alias("intercept"),
        count_if(visits > 0).cast("int").alias("active_days"),
        least_squares_slope(day_index, when(visits > 0, visits)).alias("active_slope"),
        (slope > settings.usage_increase_threshold).alias("rising"),
    )


def missed_day_local(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START + timedelta(days=1),
    end: date = RUN_DATE - timedelta(days=1),
) -> DataFrame:
    """Return the dates, in the account's time zone, on which a cat had no readings, with its last-seen time."""
    tables = Tables(spark, data_dir)
    cats = usage.with_time_zone(tables.cats, tables.accounts)
    readings = usage.local_readings(tables.activity_log, cats)
    # Only the latest reading before the range matters, so collapse all earlier dates into one group.
    local_date = greatest("local_date", lit(days_before(start, 1))).alias("local_date")
    daily_last_seen = readings.groupBy("cat_id", local_date).agg(
        F.max("ts").alias("ts")
    )
    date_spine = cats.select(
        "cat_id", explode_date_range(start, end).alias("local_date"), "zone_name"
    )
    window = Window.partitionBy("cat_id").orderBy("local_date")
    last_seen_date = F.max(when(col("ts").isNotNull(), col("local_date"))).over(window)
    return (
        date_spine.unionByName(daily_last_seen, allowMissingColumns=True)
        .withColumns(
            {
                "last_seen": F.max("ts").over(window),
                "seen": last_seen_date.eqNullSafe(col("local_date")),
            }
        )
        .filter(~col("seen"))
        .select("cat_id", "local_date", "zone_name", "last_seen")
    )


def hourly_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cat's visits per local hour and the share of its active days with a visit by that hour.

    A missed-day check is reliable from the hour at which that share approaches 1.
    """
    tables = Tables(spark, data_dir)
    readings = usage.local_readings(
        tables.activity_log, usage.with_time_zone(tables.cats, tables.accounts)
    )
    first_hour = F.min("local_hour").over(Window.partitionBy("cat_id", "local_date"))
    hourly_usage = (
        readings.groupBy("cat_id", "local_date", "local_hour")
        .count()
        .repartition("cat_id")
        .withColumn("opens_day", col("local_hour") == first_hour)
        .groupBy("cat_id", "local_hour")
        .agg(
            struct(
                F.sum("count").alias("visits"), count_if("opens_day").alias("days")
            ).alias("usage")
        )
    )
    all_hours = (
        hourly_usage.groupBy("cat_id")
        .agg(
            map_from_entries(collect_list(struct("local_hour", "usage"))).alias(
                "by_hour"
            ),
            F.sum("usage.days").alias("days"),
        )
        .withColumn("local_hour", explode(sequence(lit(0), lit(23))))
        .withColumn("usage", try_element_at("by_hour", "local_hour"))
    )
    cumulative_days = F.sum(zeroifnull("usage.days")).over(
        Window.partitionBy("cat_id").orderBy("local_hour")
    )
    return all_hours.select(
        "cat_id",
        "local_hour",
        zeroifnull("usage.visits").alias("visits"),
        (cumulative_days / col("days")).alias("seen_by_share"),
    )


def cat_weekly_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize each cat's visits, weight, visit duration and usage percentile for the seven days before the run."""
    tables = Tables(spark, data_dir)
    week_start = days_before(run_date, _DAYS_PER_WEEK)
    week_end = days_before(run_date, 1)
    two_week_entries = tables.activity_log.filter(
        in_date_range("ts", days_before(week_start, _DAYS_PER_WEEK), week_end)
    )
    in_current_week = col("ts") >= utc_midnight(week_start)
    weekly_stats = (
        get_cat_readings(two_week_entries, tables.cats)
        .groupBy("cat_id")
        .agg(
            count_if(in_current_week).alias("visits"),
            count_if(~in_current_week).alias("previous_visits"),
            median(when(in_current_week, col("weight"))).alias("median_weight"),
        )
    )
    visits = visit_sessions(spark, data_dir, since=week_start).filter(
        in_date_range("start_time", week_start, week_end)
    )
    durations = visits.groupBy("cat_id").agg(
        median("duration_s").alias("median_duration_s")
    )
    return (
        tables.cats.join(_with_usage_percentile(weekly_stats), "cat_id", "left")
        .join(durations, "cat_id", "left")
        .fillna(0, ["visits", "previous_visits"])
        .select(
            "cat_id",
            "visits",
            "previous_visits",
            "median_weight",
            "median_duration_s",
            "usage_percentile",
        )
    )


def _with_usage_percentile(weekly_stats: DataFrame) -> DataFrame:
    """Add the share of cats in the same one-pound weight bucket that have fewer visits.

    One bucket can hold a large share of all cats, so rank aggregated counts to keep window partitions small.
    """
    bucketed = materialize(weekly_stats, "cat-weeks").withColumn(
        "pound", floor("median_weight")
    )
    bucket_window = Window.partitionBy("pound")
    n_below = F.sum("count").over(bucket_window.orderBy("visits")) - col("count")
    ranks = bucketed.groupBy("pound", "visits").count()
    ranks = ranks.select(
        "pound",
        "visits",
        (n_below / F.sum("count").over(bucket_window)).alias("usage_percentile"),
    )
    return lookup_join(bucketed, ranks, ["pound", "visits"], "left")
