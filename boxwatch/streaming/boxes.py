"""Device-level streaming tables built from raw log entries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, sequence, struct, when

from boxwatch.functions.clock import DAY, MINUTE, period_number, add_seconds, utc_date
from boxwatch.operators.joins import prefilter_by_keys
from boxwatch.operators.parsing import (
    DEVICE_KEYS,
    COUNTER_EVENT,
    WEIGHT_EVENT,
    parse_entries,
    is_status,
)
from boxwatch.sources.pruning import date_pruning_filter
from boxwatch.sources.scratch import resolve_table_path
from boxwatch.sources.store import AppendTable, KeyedTable
from boxwatch.sources.tables import Tables
from boxwatch.streaming.live import StreamingTable, advance_state

_CYCLE_STARTED = "CLEAN_CYCLE"
_CYCLE_COMPLETED = "CLEAN_CYCLE_COMPLETE"

_STATE_SCHEMA = """
    account_id bigint, device_id bigint, n_events bigint, last_event_at timestamp,
    last_status string, last_weight double, last_counter double"""
_CYCLE_MARKER_SCHEMA = (
    "account_id bigint, device_id bigint, ts timestamp, completes boolean, day date"
)
_UNFINISHED_CYCLE_SCHEMA = (
    "account_id bigint, device_id bigint, started_at timestamp, day date"
)


class StreamingDeviceState(StreamingTable):
    """Each device's latest status, weight and cycle counter, by event time rather than arrival order."""

    output_mode = "update"

    def __init__(self, tables: Tables, home: str):
        super().__init__(tables, home)
        self._state = KeyedTable(
            self._spark, f"{home}/state", _STATE_SCHEMA, DEVICE_KEYS
        )

    def read(self) -> DataFrame:
        return self._state.read()

    def transform(self, stream: DataFrame) -> DataFrame:
        def get_latest_value(column: str, condition: Column) -> Column:
            return F.max(
                when(condition & col(column).isNotNull(), struct("ts", column))
            )[column]

        events = parse_entries(stream, self._tables.status_codes).filter(
            col("reason").isNull()
        )
        return events.groupBy(*DEVICE_KEYS).agg(
            count("*").alias("n_events"),
            F.max("ts").alias("last_event_at"),
            get_latest_value("event_type", col("action_kind") == "status").alias(
                "last_status"
            ),
            get_latest_value("value", col("event_type") == WEIGHT_EVENT).alias(
                "last_weight"
            ),
            get_latest_value("value", col("event_type") == COUNTER_EVENT).alias(
                "last_counter"
            ),
        )

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        if batch_name in self._state.names():
            advance_state(batch_df)
        self._state.upsert(batch_df, batch_name)


class StreamingUnfinishedCycles(StreamingTable):
    """Cleaning cycles with no completion event within `seconds` of their start, based on the data so far.

    Events are bucketed into periods of that length. A completion can only match a cycle in the same or the
    previous period, so each micro-batch recomputes only those periods for the devices it contains.
    """

    def __init__(self, tables: Tables, home: str, seconds: int = 10 * MINUTE):
        super().__init__(tables, home)
        self._seconds = seconds
        self._marks = AppendTable(
            self._spark, f"{home}/marks", _CYCLE_MARKER_SCHEMA, "day"
        )
        key_cols = [*DEVICE_KEYS, "started_at", "day"]
        self._unfinished = KeyedTable(
            self._spark, f"{home}/unfinished", _UNFINISHED_CYCLE_SCHEMA, key_cols, "day"
        )

    def read(self) -> DataFrame:
        return self._unfinished.read().drop("day")

    def is_relevant(self) -> Column:
        return col("ts").isNotNull() & is_status(_CYCLE_STARTED, _CYCLE_COMPLETED)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *DEVICE_KEYS,
            "ts",
            is_status(_CYCLE_COMPLETED).alias("completes"),
            utc_date("ts").alias("day"),
        )

    def absorb(self, batch_df: DataFrame, batch_name: str) -> None:
        period_keys = [*DEVICE_KEYS, "period"]
        new_markers = self._marks.append(batch_df.distinct(), batch_name)
        affected_periods = self._in_periods(new_markers).select(period_keys)
        date_filter = date_pruning_filter(
            col("day"),
            new_markers.select("day"),
            days_around=2 * self._seconds // DAY + 1,
        )
        lookahead_window = Window.partitionBy(*period_keys).orderBy(desc("ts"))
        unfinished_df = (
            self._in_periods(self._marks.read(without=batch_name).filter(date_filter))
            .join(affected_periods, period_keys, "left_semi")
            .unionByName(self._in_periods(new_markers))
            .withColumn(
                "completed_at",
                F.min(when(col("completes"), col("ts"))).over(lookahead_window),
            )
            .filter(
                col("completed_at").isNull()
                | (col("completed_at") > add_seconds("ts", self._seconds))
            )
            .select(*period_keys, col("ts").alias("started_at"), "day")
            .distinct()
        )
        existing_df = prefilter_by_keys(
            self._unfinished.read().filter(date_filter), new_markers, DEVICE_KEYS
        )
        existing_df = existing_df.withColumn(
            "period", period_number("started_at", self._seconds)
        )
        self._unfinished.replace(
            existing_df.join(affected_periods, period_keys, "left_semi"),
            unfinished_df,
            batch_name,
        )

    def _in_periods(self, markers: DataFrame) -> DataFrame:
        period = period_number("ts", self._seconds)
        return markers.withColumn(
            "period", explode(sequence(period - col("completes").cast("long"), period))
        )


def stream_device_state(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream the stored entries into a table of each device's latest status, weight and counter."""
    return StreamingDeviceState(
        Tables(spark, data_dir), resolve_table_path(spark, home, "live_box_state")
    ).catch_up()


def stream_unfinished_cycles(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Stream the stored cycle statuses into a table of unfinished cycles."""
    return StreamingUnfinishedCycles(
        Tables(spark, data_dir),
        resolve_table_path(spark, home, "live_unfinished_cycles"),
    ).catch_up()
