"""Streaming alerts based on the weight readings in raw log entries."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    inline,
    lead,
    lit,
    nullif,
    struct,
    window,
)

from boxwatch.functions.clock import (
    DAY,
    utc_midnight,
    period_number,
    add_seconds,
    utc_date,
)
from boxwatch.operators import lookback, rules
from boxwatch.operators.bands import get_cat_readings
from boxwatch.operators.detections import measure_cats
from boxwatch.operators.joins import prefilter_by_keys
from boxwatch.operators.parsing import WEIGHT_EVENT, text_starts_with
from boxwatch.operators.policy import Policy
from boxwatch.operators.spreading import repartition_by_key
from boxwatch.plans.periods import PERIOD_START, RUN_DATE
from boxwatch.settings import DEFAULTS, Settings
from boxwatch.sources.pruning import date_pruning_filter
from boxwatch.sources.scratch import cached, resolve_table_path
from boxwatch.sources.store import AppendTable, KeyedTable
from boxwatch.sources.tables import Tables
from boxwatch.streaming.live import StreamingTable

_WINDOW_SCHEMA = "cat_id bigint, window_start timestamp, window_end timestamp, activity_count bigint, day date"
_WINDOW_KEYS = ["cat_id", "window_start", "window_end", "day"]
_INACTIVITY_SCHEMA = (
    "cat_id bigint, silent_from timestamp, seen_again_at timestamp, ended_on date"
)
_WEIGHT_COUNT_SCHEMA = (
    "cat_id bigint, at_midnight boolean, weight double, n bigint, day date"
)
_WEIGHT_DROP_SCHEMA = "cat_id bigint, alert_date date, past_average double, current_average double, difference double"


class _StreamingWeightTable(StreamingTable):
    """Base class for streaming tables built from weight readings.

    Readings are matched to cats per micro-batch, not in the stream, so skewed accounts can be detected and split.
    """

    def is_relevant(self) -> Column:
        return text_starts_with(WEIGHT_EVENT)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("account_id", "ts", "action_kind", "action")


class StreamingSpikes(_StreamingWeightTable):
    """Current reading counts for the windows in which a cat exceeded the visit threshold.

    Counts only increase, so a spike is published immediately and never retracted. Readings can be arbitrarily
    late, so all counts are retained, partitioned by date. Each micro-batch reads only the affected partitions.
    """

    def __init__(self, tables: Tables, home: str, settings: Settings = DEFAULTS):
        super().__init__(tables, home)
        self._settings = settings
        self._windows = KeyedTable(
            self._spark, f"{home}/windows", _WINDOW_SCHEMA, _WINDOW_KEYS, "day"
        )

    def read(self) -> DataFrame:
        return (
            self._windows.read()
            .filter(col("activity_count") > self._settings.spike_visit_threshold)
            .drop("day")
        )

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        readings = get_cat_readings(batch_df, self._tables.cats)
        counts = readings.withColumn(
            "window", window("ts", self._settings.spike_window)
        ).select(
            "cat_id",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            lit(1).alias("activity_count"),
            utc_date("window.start").alias("day"),
        )
        self._windows.merge(counts, _sum_window_counts, batch_name)


class StreamingInactivityGaps(_StreamingWeightTable):
    """Gaps of more than `seconds` without a reading, between the dates `first` and `last` inclusive.

    Each cat starts with one gap spanning that range, and a reading can only split the gap that contains it. Readings
    are therefore not stored, and a micro-batch reads only the gaps that had not ended before its earliest reading.
    """

    def __init__(
        self, tables: Tables, home: str, first: date, last: date, seconds: int = DAY
    ):
        super().__init__(tables, home)
        self._start = utc_midnight(first)
        self._end = utc_midnight(last + timedelta(days=1))
        self._seconds = seconds
        key_cols = ["cat_id", "silent_from", "ended_on"]
        self._silences = KeyedTable(
            self._spark, f"{home}/silences", _INACTIVITY_SCHEMA, key_cols, "ended_on"
        )
        self._watch_new_cats(
            AppendTable(self._spark, f"{home}/watched", "cat_id bigint")
        )

    def read(self) -> DataFrame:
        return (
            self._silences.read()
            .filter(self._is_long(coalesce("seen_again_at", self._end)))
            .drop("ended_on")
        )

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        in_range_df = batch_df.filter(
            (col("ts") > self._start) & (col("ts") < self._end)
        )
        # A reportable gap is longer than one period, so only each period's first and last readings are needed.
        periods = get_cat_readings(in_range_df, self._tables.cats).groupBy(
            "cat_id", period_number("ts", self._seconds)
        )
        with cached(
            periods.agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        ) as reading_bounds:
            existing_gaps = self._silences.read_from(
                reading_bounds.agg(F.min(utc_date("first"))).first()[0]
            )
            affected_gaps = existing_gaps.join(reading_bounds, "cat_id", "left_semi")
            self._silences.replace(
                affected_gaps, self._split(affected_gaps, reading_bounds), batch_name
            )

    def _watch_new_cats(self, tracked_cats: AppendTable) -> None:
        """Create the initial gap for each cat added to the roster, first completing any interrupted initialization."""
        initial_gap_cols = {
            "silent_from": self._start,
            "seen_again_at": lit(None).cast("timestamp"),
        }

        def initialize_latest_batch() -> None:
            for batch in tracked_cats.live_batches()[-1:]:
                gaps = tracked_cats.read_batches([batch]).withColumns(initial_gap_cols)
                self._silences.upsert(_with_end_date(gaps), f"cats_{batch.number}")

        initialize_latest_batch()
        tracked_cats.append_new(self._tables.cats, ["cat_id"])
        initialize_latest_batch()

    def _split(self, gaps: DataFrame, reading_bounds: DataFrame) -> DataFrame:
        """Split gaps at reading timestamps, using a running count of open gaps per cat."""
        gap_events = array(
            _boundary_event(col("silent_from"), 1),
            _boundary_event(coalesce("seen_again_at", self._end), -1),
        )
        reading_events = array(
            _boundary_event(col("first"), 0), _boundary_event(col("last"), 0)
        )
        cat_window = Window.partitionBy("cat_id").orderBy("silent_from")
        split_gaps = (
            gaps.select("cat_id", inline(gap_events))
            .unionByName(reading_bounds.select("cat_id", inline(reading_events)))
            .withColumns(
                {
                    "depth": F.sum("change").over(cat_window),
                    "until": lead("silent_from").over(cat_window),
                }
            )
            .filter((col("depth") > 0) & self._is_long(col("until")))
        )
        return _with_end_date(
            split_gaps.withColumn("seen_again_at", nullif("until", self._end))
        )

    def _is_long(self, gap_end: Column) -> Column:
        return gap_end > add_seconds("silent_from", self._seconds)


class StreamingWeightDrops(_StreamingWeightTable):
    """Weight-drop alerts per cat and date.

    Each micro-batch appends its daily weight counts and re-evaluates only the cats and dates whose
    lookback window includes the new readings. Alerts that no longer apply are retracted.
    """

    def __init__(self, tables: Tables, home: str, settings: Settings = DEFAULTS):
        super().__init__(tables, home)
        self._policy = Policy(settings)
        self._tallies = AppendTable(
            self._spark, f"{home}/tallies", _WEIGHT_COUNT_SCHEMA, "day"
        )
        self._drops = KeyedTable(
            self._spark,
            f"{home}/drops",
            _WEIGHT_DROP_SCHEMA,
            ["cat_id", "alert_date"],
            "alert_date",
        )

    def read(self) -> DataFrame:
        return self._drops.read()

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        lookback_days = self._policy.longest_lookback
        new_counts = self._tallies.append(
            lookback.count_daily_weights(get_cat_readings(batch_df, self._tables.cats)),
            batch_name,
        )
        counts = self._tallies.read().filter(
            date_pruning_filter(col("day"), new_counts.select("day"), lookback_days)
        )
        counts = prefilter_by_keys(counts, new_counts, ["cat_id"])
        # Co-partition both sides of the join, sized for the row count after exploding by alert date.
        n_exploded_rows = counts.count() * (lookback_days + 1)
        affected_days = repartition_by_key(
            new_counts.select("cat_id", "day").distinct(), ["cat_id"], n_exploded_rows
        )
        stale_dates = collect_set("alert_date").alias("stale")
        stale_dates_by_cat = (
            lookback.explode_alert_dates(affected_days, lookback_days)
            .groupBy("cat_id")
            .agg(stale_dates)
        )
        is_stale = array_contains("stale", col("alert_date"))
        counts = repartition_by_key(counts, ["cat_id"], n_exploded_rows).join(
            stale_dates_by_cat, "cat_id"
        )
        exploded_counts = lookback.explode_alert_dates(counts, lookback_days).filter(
            is_stale
        )
        drops = self._policy.attach(measure_cats(exploded_counts, self._policy)).filter(
            rules.WEIGHT_DROP.fires()
        )
        existing_drops = prefilter_by_keys(
            self._drops.read_near(new_counts.select("day"), lookback_days),
            new_counts,
            ["cat_id"],
        )
        self._drops.replace(
            existing_drops.join(stale_dates_by_cat, "cat_id").filter(is_stale),
            drops,
            batch_name,
        )


def stream_usage_spikes(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream the stored weights into a table of usage spikes."""
    return StreamingSpikes(
        Tables(spark, data_dir),
        resolve_table_path(spark, home, "live_spikes"),
        settings,
    ).catch_up()


def stream_silent_cats(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    first: date = PERIOD_START,
    last: date = RUN_DATE,
) -> DataFrame:
    """Stream the stored weights into a table of each cat's inactivity gaps longer than 24 hours."""
    return StreamingInactivityGaps(
        Tables(spark, data_dir),
        resolve_table_path(spark, home, "live_silences"),
        first,
        last,
    ).catch_up()


def stream_weight_drops(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream the stored weights into a table of weight drops by date."""
    return StreamingWeightDrops(
        Tables(spark, data_dir),
        resolve_table_path(spark, home, "live_weight_drops"),
        settings,
    ).catch_up()


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_WINDOW_KEYS).agg(
        F.sum("activity_count").alias("activity_count")
    )


def _boundary_event(ts: Column, delta: int) -> Column:
    return struct(ts.alias("silent_from"), lit(delta).alias("change"))


def _with_end_date(gaps: DataFrame) -> DataFrame:
    return gaps.withColumn("ended_on", utc_date("seen_again_at"))
