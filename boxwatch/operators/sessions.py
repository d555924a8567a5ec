"""Sessionization of log markers into visits.

A device logs when a cat enters, but not when it leaves. A session therefore runs from one start marker
to the next, and the visit duration is estimated from the session's last completed cleaning cycle.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lit,
    min_by,
    row_number,
    when,
    zeroifnull,
)

from boxwatch.functions import stats
from boxwatch.functions.clock import MINUTE, whole_seconds_between
from boxwatch.operators.bands import assign_cat_ids
from boxwatch.operators.hot_keys import HotKeys
from boxwatch.operators.joins import lookup_join
from boxwatch.operators.parsing import (
    DEVICE_KEYS,
    CAT_DETECTED_EVENT,
    CYCLE_COMPLETE_EVENT,
    WEIGHT_EVENT,
    is_status,
    text_starts_with,
    pounds,
)
from boxwatch.operators.timeline import BucketedTimelines, Timelines
from boxwatch.settings import DEFAULT_CYCLE_DELAY
from boxwatch.sources.tables import Tables

# Columns of a marker row, excluding its partition keys.
MARKER_COLUMNS = ["ts", "is_start", "is_end", "value"]


class Markers(NamedTuple):
    """The status codes that start and end a visit."""

    entered: tuple[str, ...] = ("CAT_DETECTED",)
    completed: tuple[str, ...] = ("CLEAN_CYCLE_COMPLETE",)

    @classmethod
    def listed_in(cls, status_codes: DataFrame) -> "Markers":
        """Collect the start and end codes for predicate pushdown to the log scan. The status table doesn't grow."""
        labels = CAT_DETECTED_EVENT, CYCLE_COMPLETE_EVENT
        rows = status_codes.filter(col("label").isin(*labels)).collect()
        return cls(
            *[
                tuple(sorted(row.code for row in rows if row.label == label))
                for label in labels
            ]
        )

    def shape_visits(self) -> Column:
        """Check whether a raw entry is a timestamped start marker, end marker or weight reading."""
        return col("ts").isNotNull() & (
            is_status(*self.entered, *self.completed) | text_starts_with(WEIGHT_EVENT)
        )

    def marks(self, entries: DataFrame) -> DataFrame:
        """Filter to the entries used for sessionization, adding `is_start`, `is_end` and the weight as `value`."""
        return entries.filter(self.shape_visits()).withColumns(
            {
                "is_start": is_status(*self.entered),
                "is_end": is_status(*self.completed),
                "value": when(text_starts_with(WEIGHT_EVENT), pounds()),
            }
        )


def sessionize(
    markers: DataFrame, keys: list[str], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return one row per key and `start_time`, with the session's last `end_time` and first `value`.

    `markers` must have `ts`, `is_start`, `is_end` and `value`; timestamp ties resolve to the smallest value.
    `end_time` and `value` are null if the session has none. With no keys, the whole table is one timeline.
    Pass `hot_keys` if they are cheaper to detect in the upstream table.
    """
    if keys:
        sessions = (hot_keys or HotKeys(markers, keys)).route(
            markers,
            ordinary=lambda df: _sessionize_unbucketed(df, keys),
            hot=lambda df: _sessionize_bucketed(df, keys),
        )
    else:
        sessions = _sessionize_bucketed(markers, keys)
    return sessions.filter(col("start_time").isNotNull())


def compute_session_ids(
    events: DataFrame, timelines: Timelines, is_start: Column
) -> DataFrame:
    """Compute `session_id` per key and timestamp as the running count of start events, including duplicates."""
    start_counts = timelines.instants(events, count_if(is_start).alias("starts"))
    running_counts = timelines.with_preceding(
        start_counts, "earlier", F.sum, col("starts")
    )
    return running_counts.select(
        *timelines.keys,
        "ts",
        (zeroifnull("earlier") + col("starts")).alias("session_id"),
    )


def with_session_ids(
    events: DataFrame,
    keys: list[str],
    is_start: Column,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a `session_id` to each event based on its key and timestamp."""

    def assign_ids_unbucketed(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "session_id",
            count_if(is_start).over(Window.partitionBy(*keys).orderBy("ts")),
        )

    def assign_ids_bucketed(df: DataFrame) -> DataFrame:
        session_ids = compute_session_ids(df, BucketedTimelines(keys), is_start)
        join_keys = [*keys, "ts"]
        return lookup_join(df, session_ids, join_keys, hot_keys=HotKeys(df, join_keys))

    return (hot_keys or HotKeys(events, keys)).route(
        events, ordinary=assign_ids_unbucketed, hot=assign_ids_bucketed
    )


def net_duration(delay_minutes: Column) -> Column:
    """Return the session duration in seconds minus the cleaning cycle delay; may be negative."""
    return (
        whole_seconds_between("start_time", "end_time")
        - delay_minutes.cast("long") * MINUTE
    )


def sessions_to_visits(
    sessions: DataFrame, accounts: DataFrame, hot_accounts: HotKeys | None = None
) -> DataFrame:
    """Rename `value` to `weight` and add `duration_s`, net of the account's cycle delay."""
    delays = accounts.select("account_id", "cycle_delay")
    return (
        lookup_join(sessions, delays, ["account_id"], "left", hot_keys=hot_accounts)
        .withColumn(
            "duration_s",
            net_duration(coalesce("cycle_delay", lit(DEFAULT_CYCLE_DELAY))),
        )
        .withColumnRenamed("value", "weight")
        .drop("cycle_delay")
    )


def completed(sessions: DataFrame) -> DataFrame:
    return sessions.filter(col("end_time").isNotNull())


def sessionize_entries(
    entries: DataFrame, status_codes: DataFrame, keys: list[str] = DEVICE_KEYS
) -> DataFrame:
    """Sessionize raw log entries, per device by default."""
    return sessionize(
        Markers.listed_in(status_codes).marks(entries), keys, HotKeys(entries, keys)
    )


def get_completed_visits(entries: DataFrame, tables: Tables) -> DataFrame:
    """Build each device's visits from raw log entries, keeping those with a completed cleaning cycle."""
    completed_sessions = completed(sessionize_entries(entries, tables.status_codes))
    return sessions_to_visits(
        completed_sessions, tables.accounts, HotKeys(entries, ["account_id"])
    )


def get_attributed_visits(
    entries: DataFrame,
    tables: Tables,
    keys: list[str] = DEVICE_KEYS,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Return completed visits with their `cat_id`. Hot accounts are detected once and reused for both joins."""
    hot_accounts = HotKeys(entries, ["account_id"])
    visits = sessions_to_visits(
        completed(sessionize_entries(entries, tables.status_codes, keys)),
        tables.accounts,
        hot_accounts,
    )
    return assign_cat_ids(
        visits, tables.cats, keep_unmatched=keep_unmatched, hot_keys=hot_accounts
    )


def compute_duration_baselines(
    visits: DataFrame, keys: list[str | Column]
) -> DataFrame:
    """Compute the statistical moments of visit duration per key."""
    return visits.groupBy(*keys).agg(*stats.moments("duration_s"))


def score_durations(
    visits: DataFrame, baselines: DataFrame, keys: list[str]
) -> DataFrame:
    """Add each visit's baseline count, mean and standard deviation, and the `z_score` of its duration."""
    baseline_stats = baselines.select(
        *keys,
        col("n").alias("baseline_n"),
        stats.mean_from_moments().alias("baseline_mean"),
        stats.stddev_from_moments().alias("baseline_sd"),
    )
    return lookup_join(
        visits, baseline_stats, keys, "left", hot_keys=HotKeys(visits, keys)
    ).withColumns(
        {
            "baseline_n": zeroifnull("baseline_n"),
            "z_score": stats.z_score(
                col("duration_s"), col("baseline_mean"), col("baseline_sd")
            ),
        }
    )


def _sessionize_unbucketed(markers: DataFrame, keys: list[str]) -> DataFrame:
    ts, value = col("ts"), col("value")
    ordered_window = Window.partitionBy(*keys).orderBy(ts, desc("is_start"), value)
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    markers_with_start = markers.withColumns(
        {
            "start_time": F.max(when(col("is_start"), ts)).over(running_window),
            "place": row_number().over(running_window),
        }
    )
    return markers_with_start.groupBy(*keys, "start_time").agg(
        F.max(when(col("is_end"), ts)).alias("end_time"),
        min_by(value, when(value.isNotNull(), col("place"))).alias("value"),
    )


def _sessionize_bucketed(markers: DataFrame, keys: list[str]) -> DataFrame:
    timelines = BucketedTimelines(keys)
    ts = col("ts")
    markers_by_timestamp = timelines.instants(
        markers,
        F.max("is_start").alias("is_start"),
        when(F.max("is_end"), ts).alias("end_time"),
        F.min("value").alias("value"),
        when(F.min("value").isNotNull(), ts).alias("value_at"),
    )
    aggregations = [
        F.max("end_time").alias("end_time"),
        min_by("value", "value_at").alias("value"),
        F.min("value_at").alias("value_at"),
    ]
    segments = timelines.segments(markers_by_timestamp, col("is_start"), aggregations)
    return segments.select(
        *keys, col("marker_at").alias("start_time"), "end_time", "value"
    )
