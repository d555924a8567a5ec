"""Streaming visit sessionization and duration alerts for events that arrive across batches and out of order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    datediff,
    exists,
    last,
    lit,
    unix_date,
    when,
)

from boxwatch.functions import stats
from boxwatch.functions.clock import utc_date
from boxwatch.operators import sessions
from boxwatch.operators.bands import assign_cat_ids
from boxwatch.operators.hot_keys import HotKeys
from boxwatch.operators.joins import lookup_join, prefilter_by_keys
from boxwatch.operators.parsing import DEVICE_KEYS
from boxwatch.operators.sessions import Markers
from boxwatch.settings import DEFAULTS, Settings
from boxwatch.sources.pruning import date_pruning_filter
from boxwatch.sources.scratch import cached, resolve_table_path
from boxwatch.sources.store import AppendTable, KeyedTable
from boxwatch.sources.tables import Tables
from boxwatch.streaming.live import StreamingTable

_DEVICE_DAY_KEYS = [*DEVICE_KEYS, "day"]
_ACCOUNT_KEYS = ["account_id"]
_CAT_DAY_KEYS = ["account_id", "cat_id", "day"]
_DEVICE_KEY_SCHEMA = "account_id bigint, device_id bigint"
_MARKER_SCHEMA = f"{_DEVICE_KEY_SCHEMA}, ts timestamp, is_start boolean, is_end boolean, value double, day date"
_DAY_INDEX_SCHEMA = (
    f"{_DEVICE_KEY_SCHEMA}, day date, has_start boolean, next_start date"
)
_VISIT_SCHEMA = f"{_DEVICE_KEY_SCHEMA}, start_time timestamp, end_time timestamp, weight double, duration_s bigint, day date"
_ALERT_SCHEMA = f"{_DEVICE_KEY_SCHEMA}, start_time timestamp, cat_id bigint, duration_s bigint, z_score double, day date"


class StreamingVisits(StreamingTable):
    """Streaming table of completed visits for each device.

    A late start marker can split a session of any age, so all markers are retained, partitioned by day.
    A small device-day index identifies the days a micro-batch may have changed and the days needed to
    recompute them. Only those are read. The index is partitioned by the next day with a session start,
    since markers after that day cannot affect anything before it.
    """

    def __init__(self, tables: Tables, home: str, markers: Markers = Markers()):
        super().__init__(tables, home)
        self._markers = markers
        self._marks = AppendTable(self._spark, f"{home}/marks", _MARKER_SCHEMA, "day")
        self._days = KeyedTable(
            self._spark,
            f"{home}/days",
            _DAY_INDEX_SCHEMA,
            [*_DEVICE_DAY_KEYS, "next_start"],
            "next_start",
        )
        self._visits = KeyedTable(
            self._spark,
            f"{home}/visits",
            _VISIT_SCHEMA,
            [*_DEVICE_DAY_KEYS, "start_time"],
            "day",
        )

    def read(self) -> DataFrame:
        return self._visits.read().drop("day")

    def is_relevant(self) -> Column:
        return self._markers.shape_visits()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self._markers.marks(stream_df).select(
            *DEVICE_KEYS, *sessions.MARKER_COLUMNS
        )

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        self._revise_visits(batch_df, batch_name)

    def _revise_visits(self, batch_df: DataFrame, batch_name: str) -> DataFrame:
        """Append the batch's markers and return the visits upserted or retracted as a result."""
        new_markers = self._marks.append(
            batch_df.withColumn("day", utc_date("ts")), batch_name
        )
        batch_days = new_markers.select(
            *_DEVICE_DAY_KEYS,
            col("is_start").alias("has_start"),
            lit(True).alias("touched"),
        )
        if self._marks.names() == {batch_name}:
            self._days.upsert(_build_day_index(batch_days), batch_name)
            return self._store(
                _sessionize_with_day(new_markers, HotKeys(new_markers, DEVICE_KEYS)),
                new_markers,
                batch_name,
            )
        batch_devices = batch_days.groupBy(*DEVICE_KEYS).agg(
            F.min("day").alias("earliest")
        )
        stored_index = self._days.read_from(
            batch_days.agg(F.min("day")).first()[0]
        ).join(batch_devices, DEVICE_KEYS)
        candidate_days = stored_index.filter(
            coalesce("next_start", "earliest") >= col("earliest")
        )
        with cached(
            _build_day_index(
                batch_days.unionByName(candidate_days, allowMissingColumns=True)
            )
        ) as day_index:
            self._days.replace(candidate_days, day_index, batch_name)
            required_days = day_index.filter("needed").select(
                *_DEVICE_DAY_KEYS, "stale"
            )
            stored_markers = self._marks.read(without=batch_name).filter(
                date_pruning_filter(col("day"), required_days.select("day"))
            )
            candidate_markers = new_markers.unionByName(stored_markers)
            hot_devices = HotKeys(candidate_markers, DEVICE_KEYS)
            markers_df = new_markers.unionByName(
                lookup_join(
                    stored_markers,
                    required_days,
                    _DEVICE_DAY_KEYS,
                    "left_semi",
                    hot_keys=hot_devices,
                )
            )
            rebuilt_sessions = _sessionize_with_day(markers_df, hot_devices)
            updated_sessions = lookup_join(
                rebuilt_sessions,
                required_days.filter("stale"),
                _DEVICE_DAY_KEYS,
                "left_semi",
                hot_keys=hot_devices,
            )
            return self._store(updated_sessions, candidate_markers, batch_name)

    def _store(
        self, updated_sessions: DataFrame, markers_df: DataFrame, batch_name: str
    ) -> DataFrame:
        # A session's start is never removed, but a late start marker can split the session and leave it incomplete.
        visits = sessions.sessions_to_visits(
            updated_sessions, self._tables.accounts, HotKeys(markers_df, _ACCOUNT_KEYS)
        )
        return self._visits.upsert(
            visits.withColumn("withdrawn", col("end_time").isNull()), batch_name
        )


class StreamingDurationAlerts(StreamingVisits):
    """Streaming table of visits whose duration is an outlier relative to the same cat's visits on preceding days.

    An updated visit changes the baseline for the following days. Those days are re-evaluated for the
    affected account, and alerts that no longer apply are retracted.
    """

    def __init__(
        self,
        tables: Tables,
        home: str,
        markers: Markers = Markers(),
        settings: Settings = DEFAULTS,
    ):
        super().__init__(tables, home, markers)
        self._settings = settings
        self._alerts = KeyedTable(
            self._spark,
            f"{home}/alerts",
            _ALERT_SCHEMA,
            [*_DEVICE_DAY_KEYS, "start_time"],
            "day",
        )

    def read(self) -> DataFrame:
        return self._alerts.read().drop("day")

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        lookback_days = self._settings.lookback_days
        day = col("day")
        updated_visits = self._revise_visits(batch_df, batch_name)
        changed_accounts = updated_visits.groupBy(*_ACCOUNT_KEYS).agg(
            collect_set(day).alias("changed_days")
        )
        is_stale = exists(
            "changed_days",
            lambda changed_day: datediff(day, changed_day).between(0, lookback_days),
        )
        date_filter = date_pruning_filter(
            day, updated_visits.select(day), lookback_days
        )
        hot_accounts = HotKeys(self._marks.read().filter(date_filter), _ACCOUNT_KEYS)

        def filter_stale(df: DataFrame) -> DataFrame:
            return lookup_join(
                df,
                changed_accounts,
                _ACCOUNT_KEYS,
                "left_semi",
                where=is_stale,
                hot_keys=hot_accounts,
            )

        candidate_visits = prefilter_by_keys(
            self._visits.read().filter(date_filter), changed_accounts, _ACCOUNT_KEYS
        )
        existing_alerts = prefilter_by_keys(
            self._alerts.read().filter(date_filter), changed_accounts, _ACCOUNT_KEYS
        )
        with cached(
            assign_cat_ids(
                candidate_visits, self._tables.cats, hot_keys=hot_accounts
            ).drop("end_time", "weight")
        ) as visits:
            self._alerts.replace(
                filter_stale(existing_alerts),
                self._unusual(visits, filter_stale(self._baselines(visits))),
                batch_name,
            )

    def _baselines(self, visits: DataFrame) -> DataFrame:
        """Compute duration moments over the preceding lookback window for each cat and day with visits."""
        cat_window = Window.partitionBy("cat_id").orderBy(unix_date("day"))
        lookback_window = cat_window.rangeBetween(-self._settings.lookback_days, -1)
        return sessions.compute_duration_baselines(visits, _CAT_DAY_KEYS).select(
            *_CAT_DAY_KEYS, *stats.merge_moments(lookback_window)
        )

    def _unusual(self, visits: DataFrame, baselines: DataFrame) -> DataFrame:
        """Return visits that have a baseline and whose duration z-score exceeds the threshold."""
        scored_visits = sessions.score_durations(visits, baselines, _CAT_DAY_KEYS)
        return scored_visits.filter(
            stats.exceeds_threshold(
                col("z_score"), self._settings.duration_stddev_multiplier
            )
        )


def stream_visit_sessions(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream the activity log into a visits table, correcting visits as late events arrive."""
    return StreamingVisits(
        Tables(spark, data_dir), resolve_table_path(spark, home, "live_visits")
    ).catch_up()


def stream_duration_alerts(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream the activity log into a table of unusually long or short visits."""
    tables = Tables(spark, data_dir)
    markers = Markers.listed_in(tables.status_codes)
    return StreamingDurationAlerts(
        tables,
        resolve_table_path(spark, home, "live_duration_alerts"),
        markers,
        settings,
    ).catch_up()


def _sessionize_with_day(markers_df: DataFrame, hot_devices: HotKeys) -> DataFrame:
    return sessions.sessionize(markers_df, DEVICE_KEYS, hot_devices).withColumn(
        "day", utc_date("start_time")
    )


def _build_day_index(device_days: DataFrame) -> DataFrame:
    """Return one row per device and day, with its `next_start` date and `stale` and `needed` flags.

    Sessions starting on a given day can extend to the next day with a session start. They are `stale` if
    the batch touched any day in that range, and markers from the whole range are `needed` to recompute them.
    """
    day, has_start = col("day"), col("has_start")
    descending_window = Window.partitionBy(*DEVICE_KEYS).orderBy(day.desc())
    next_start = F.min(when(has_start, day)).over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_touched = F.min(when(col("touched"), day)).over(descending_window)
    preceding_window = (
        Window.partitionBy(*DEVICE_KEYS)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_start_is_stale = last(when(has_start, col("stale")), ignorenulls=True).over(
        preceding_window
    )
    return (
        device_days.groupBy(*_DEVICE_DAY_KEYS)
        .agg(F.max(has_start).alias("has_start"), F.max("touched").alias("touched"))
        .withColumn("next_start", next_start)
        .withColumn(
            "stale",
            has_start
            & (next_touched <= coalesce("next_start", next_touched)).eqNullSafe(True),
        )
        .withColumn("needed", col("stale") | prev_start_is_stale)
    )
