"""Device-level metrics from raw log entries: outages, cycle counts and drawer wait times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from boxwatch.functions.clock import seconds_between, utc_date
from boxwatch.operators.joins import lookup_join
from boxwatch.operators.parsing import (
    DEVICE_KEYS,
    COUNTER_EVENT,
    CYCLE_COMPLETE_EVENT,
    is_status,
    get_status_entries,
    get_typed_events,
)
from boxwatch.operators.timeline import Timelines, apply_over_timelines

# The status codes used to track the waste drawer, keyed by flag column name.
_DRAWER_STATUSES = {
    "full": "DRAWER_FULL",
    "emptied": "EMPTY_CYCLE",
    "entered": "CAT_DETECTED",
}


def with_device_info(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Add the box's `model` and `firmware` from the devices table, each defaulting to 'unknown'."""
    device_info = devices.select("device_id", "model", "firmware")
    return lookup_join(df, device_info, ["device_id"], "left").fillna(
        "unknown", ["model", "firmware"]
    )


def find_outages(entries: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Find each run of timestamps with a 'down' status, from `down_at` to the next timestamp without one, `up_at`."""
    down_at = F.min(when(col("family") == "down", col("ts"))).alias("down_at")
    is_up = col("down_at").isNull()

    def build_segments(entries_subset: DataFrame, timelines: Timelines) -> DataFrame:
        instants = timelines.instants(
            get_status_entries(entries_subset, status_codes), down_at
        )
        return timelines.segments(
            instants, is_up, [F.min("down_at").alias("down_at")], backwards=True
        )

    return (
        apply_over_timelines(entries, DEVICE_KEYS, build_segments)
        .filter(~is_up)
        .select(*DEVICE_KEYS, "down_at", col("marker_at").alias("up_at"))
        .withColumn("down_seconds", seconds_between("down_at", "up_at"))
    )


def counted_cycles(entries: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Aggregate counter increments, resets and logged cycle completions per box and date with a counter reading."""
    event_type = col("event_type")
    counter = col("counter")

    def compute_counter_deltas(
        entries_subset: DataFrame, timelines: Timelines
    ) -> DataFrame:
        instants = timelines.instants(
            get_typed_events(entries_subset, status_codes).filter(
                event_type.isin(COUNTER_EVENT, CYCLE_COMPLETE_EVENT)
            ),
            F.max("value").alias("counter"),
            F.max(event_type == CYCLE_COMPLETE_EVENT).alias("completed"),
        )
        reading = when(counter.isNotNull(), struct("ts", counter))
        with_previous = timelines.with_preceding(instants, "previous", F.max, reading)
        return with_previous.withColumn("step", counter - col("previous.counter"))

    return (
        apply_over_timelines(entries, DEVICE_KEYS, compute_counter_deltas)
        .groupBy(*DEVICE_KEYS, utc_date("ts").alias("cycle_date"))
        .agg(
            F.sum(greatest("step", lit(0.0))).alias("counted_cycles"),
            count_if(col("step") < 0).alias("n_resets"),
            max_by(counter, when(counter.isNotNull(), col("ts"))).alias("last_counter"),
            count_if("completed").alias("logged_cycles"),
        )
        .filter(col("last_counter").isNotNull())
    )


def compute_drawer_waits(entries: DataFrame) -> DataFrame:
    """Pair each drawer's `full_at` with the next `emptied_at`, and count the cat visits strictly between them."""
    return apply_over_timelines(entries, DEVICE_KEYS, _compute_drawer_waits)


def _compute_drawer_waits(entries: DataFrame, timelines: Timelines) -> DataFrame:
    instants = timelines.instants(
        entries.filter(col("ts").isNotNull() & is_status(*_DRAWER_STATUSES.values())),
        *[
            F.max(col("action") == code).alias(flag)
            for flag, code in _DRAWER_STATUSES.items()
        ],
    )
    # Pre-aggregate visits onto the few drawer events: those at the event's timestamp, and all until the next event.
    is_drawer_event = col("full") | col("emptied")
    entered = col("entered")
    visit_counts = instants.withColumns(
        {
            "visits_at": (is_drawer_event & entered).cast("long"),
            "visits": entered.cast("long"),
        }
    )
    agg_funcs = {"full": F.max, "emptied": F.max, "visits_at": F.sum, "visits": F.sum}
    events = timelines.segments(
        visit_counts,
        is_drawer_event,
        [agg(name).alias(name) for name, agg in agg_funcs.items()],
    )
    events = events.withColumnRenamed("marker_at", "ts").dropna(subset="ts")

    events = timelines.with_preceding(
        events, "later_visits", F.sum, col("visits"), backwards=True
    )
    events = events.withColumn(
        "visits_left", col("visits") + zeroifnull("later_visits")
    )
    emptied_event = when(col("emptied"), struct("ts", "visits_left"))
    waits = timelines.with_preceding(
        events, "next", F.min, emptied_event, backwards=True
    ).filter(col("full"))
    return waits.select(
        *DEVICE_KEYS,
        col("ts").alias("full_at"),
        col("next.ts").alias("emptied_at"),
        seconds_between("ts", "next.ts").alias("wait_seconds"),
        (col("visits_left") - col("visits_at") - zeroifnull("next.visits_left")).alias(
            "visits_meanwhile"
        ),
    )
