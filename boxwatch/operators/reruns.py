"""Point-in-time replay of a day's hourly alerts, using only the entries stored as of each run.

Runs are numbered by hour, from 1 to 23. Running the detections 23 times would mostly repeat
the same work, so each entry is tagged with the first `run` it is visible to, and results are
computed once for each range of runs over which they cannot change.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from boxwatch.functions import stats
from boxwatch.functions.clock import (
    HOUR,
    days_before,
    utc_midnight,
    period_start,
    seconds_between,
    add_seconds,
)
from boxwatch.operators import rules, sessions
from boxwatch.operators.bands import assign_cat_ids, get_cat_readings
from boxwatch.operators.hot_keys import HotKeys
from boxwatch.operators.joins import lookup_join
from boxwatch.settings import Settings
from boxwatch.sources.scratch import materialize
from boxwatch.sources.tables import Tables

FIRST_RUN = 1
LAST_RUN = 23

_RUN_RANGE_COLUMNS = ["first_run", "last_run"]


def replay_hourly_alerts(
    tables: Tables, run_date: date, settings: Settings
) -> DataFrame:
    """Return one row per `run_at` and alert (`cat_id`, `rule_triggered`, `started_at`)."""
    day_start = utc_midnight(run_date)
    first_visible_run = greatest(
        ceil(seconds_between(day_start, "fetched_at") / HOUR), lit(FIRST_RUN)
    )
    entries = (
        tables.activity_log.filter(
            col("ts") >= utc_midnight(days_before(run_date, settings.lookback_days))
        )
        .filter(col("fetched_at") <= add_seconds(day_start, LAST_RUN * HOUR))
        .withColumn("run", first_visible_run.cast("int"))
    )
    spikes = _detect_spikes(
        get_cat_readings(entries.filter(col("ts") >= day_start), tables.cats), settings
    )
    alerts = spikes.unionByName(
        _detect_duration_anomalies(entries, tables, day_start, settings)
    )
    return alerts.withColumn("run_at", add_seconds(day_start, col("run") * HOUR)).drop(
        "run"
    )


def _detect_spikes(readings: DataFrame, settings: Settings) -> DataFrame:
    """Emit each usage spike for the first run that detects it and all later runs, since counts never decrease."""
    started_at = period_start("ts", settings.spike_window_seconds).alias("started_at")
    running_count = F.sum("count").over(
        Window.partitionBy("cat_id", "started_at").orderBy("run")
    )
    return (
        readings.groupBy("cat_id", started_at, "run")
        .count()
        .withColumn("activity_count", running_count)
        .filter(col("activity_count") > settings.spike_visit_threshold)
        .groupBy("cat_id", "started_at")
        .agg(F.min("run").alias("run"))
        .withColumn("run", explode(sequence("run", lit(LAST_RUN))))
        .withColumn("rule_triggered", lit(rules.USAGE_SPIKE.name))
    )


def _detect_duration_anomalies(
    entries: DataFrame, tables: Tables, day_start: Column, settings: Settings
) -> DataFrame:
    all_sessions = _sessionize_by_run_range(entries, tables.status_codes)
    completed_visits = sessions.sessions_to_visits(
        sessions.completed(all_sessions), tables.accounts
    )
    attributed_visits = assign_cat_ids(completed_visits, tables.cats)
    visits = materialize(
        attributed_visits.select(
            "cat_id", *_RUN_RANGE_COLUMNS, "start_time", "duration_s"
        ),
        "visits",
    )
    exploded_runs = explode(sequence(*_RUN_RANGE_COLUMNS))
    is_today = col("start_time") >= day_start
    baselines = (
        sessions.compute_duration_baselines(
            visits.filter(~is_today), ["cat_id", *_RUN_RANGE_COLUMNS]
        )
        .withColumn("run", exploded_runs)
        .groupBy("cat_id", "run")
        .agg(*stats.merge_moments())
    )
    todays_visits = visits.filter(is_today).withColumn("run", exploded_runs)
    return (
        sessions.score_durations(todays_visits, baselines, ["cat_id", "run"])
        .filter(
            stats.exceeds_threshold(col("z_score"), settings.duration_stddev_multiplier)
        )
        .select("cat_id", col("start_time").alias("started_at"), "run")
        .withColumn("rule_triggered", lit(rules.VISIT_DURATION.name))
    )


def _sessionize_by_run_range(entries: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Sessionize per account, with each version of a session valid from `first_run` to `last_run`.

    Start markers visible to the first run split the timeline into segments that no session crosses.
    Most segments have no late-arriving markers and are identical across runs. Only markers in the
    remaining segments are replicated, once for each run that changes their segment.
    """
    account_keys, run = ["account_id"], col("run")
    markers = (
        sessions.Markers.listed_in(status_codes)
        .marks(entries)
        .select(*account_keys, *sessions.MARKER_COLUMNS, run)
    )
    is_segment_start = col("is_start") & (run == FIRST_RUN)
    segmented = sessions.with_session_ids(
        markers, account_keys, is_segment_start, HotKeys(entries, account_keys)
    )
    markers = materialize(segmented.withColumnRenamed("session_id", "stretch"), "marks")

    segment_keys = [*account_keys, "stretch"]
    hot_segments = HotKeys(markers, segment_keys)
    late_runs = (
        markers.filter(run > FIRST_RUN)
        .groupBy(*segment_keys)
        .agg(sort_array(collect_set(run)).alias("late_runs"))
    )
    run_ranges = arrays_zip(
        array_prepend("late_runs", FIRST_RUN).alias("first_run"),
        array_append(
            transform("late_runs", lambda late_run: late_run - 1), LAST_RUN
        ).alias("last_run"),
    )
    full_run_range = array(
        struct(lit(FIRST_RUN).alias("first_run"), lit(LAST_RUN).alias("last_run"))
    )
    replicated = (
        lookup_join(
            markers,
            late_runs.select(*segment_keys, run_ranges.alias("spans")),
            segment_keys,
            "left",
            hot_keys=hot_segments,
        )
        .select(*markers.columns, inline(coalesce("spans", full_run_range)))
        .filter(run <= col("first_run"))
    )
    return sessions.sessionize(
        replicated, [*segment_keys, *_RUN_RANGE_COLUMNS], hot_segments
    )
