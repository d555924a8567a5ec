"""Incremental merge of fetched entries into the stored history.

Each fetch returns a device's last seven days, so most of its entries are already stored.
`new_by_timestamp` and `new_by_entry` are the two strategies for identifying new entries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lag,
    lit,
    posexplode,
    row_number,
    struct,
    when,
    zeroifnull,
)

from boxwatch.functions.clock import (
    DAY,
    HOUR,
    period_number,
    seconds_between,
    add_seconds,
)
from boxwatch.operators.hot_keys import HotKeys
from boxwatch.operators.joins import lookup_join
from boxwatch.operators.parsing import DEVICE_KEYS
from boxwatch.operators.timeline import time_bucket

# Deduplication key for log entries.
ENTRY_KEYS = [*DEVICE_KEYS, "ts", "action_kind", "action"]

# Lookback window and maximum number of entries requested per fetch.
FETCH_LOOKBACK_SECONDS = 7 * DAY
DEFAULT_HISTORY_CAP = 1_000_000

_TIMESTAMP_KEYS = ["account_id", "ts"]
_DEVICE_REFRESH_KEYS = [*DEVICE_KEYS, "fetched_at"]
# Sentinel bucket for null timestamps; sorts before every real time bucket.
_NULL_TS_BUCKET = -(2**63)


def explode_fetches(fetches: DataFrame) -> DataFrame:
    """Explode each response into one row per entry, with its 1-based position as `entry_no`."""
    header_columns = ["fetch_id", *DEVICE_KEYS, "fetched_at"]
    entries = fetches.select(
        *header_columns, posexplode("activities").alias("place", "entry")
    )
    return entries.select(
        "fetch_id",
        (col("place") + 1).alias("entry_no"),
        *DEVICE_KEYS,
        "entry.*",
        "fetched_at",
    )


def get_first_refreshes(fetches: DataFrame) -> DataFrame:
    """Return the responses from each account's earliest refresh."""
    earliest = fetches.groupBy("account_id").agg(
        F.min("fetched_at").alias("fetched_at")
    )
    return lookup_join(fetches, earliest, ["account_id", "fetched_at"], "left_semi")


def get_latest_entries(entries: DataFrame, cap: int = DEFAULT_HISTORY_CAP) -> DataFrame:
    """Return the latest `cap` entries per device and refresh, with a 1-based `recency` rank."""
    latest = HotKeys(entries, _DEVICE_REFRESH_KEYS).route(
        entries,
        ordinary=lambda df: _newest(df, _DEVICE_REFRESH_KEYS, cap),
        hot=lambda df: _get_latest_bucketed(df, cap),
    )
    return latest.select(
        *_DEVICE_REFRESH_KEYS, col("recency").cast("int"), "ts", "action_kind", "action"
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries, keeping the earliest `fetched_at` of each."""
    return entries.groupBy(*ENTRY_KEYS).agg(F.min("fetched_at").alias("fetched_at"))


def new_by_entry(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct fetched entries that are not yet stored."""
    return (
        _aggregate_key_presence(fetched, stored, ENTRY_KEYS)
        .filter(~col("stored"))
        .drop("stored")
    )


def new_by_timestamp(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the fetched entries whose timestamp was new to the account as of their refresh.

    Each new timestamp goes to the earliest refresh containing it, as it would in a sequential merge,
    so any number of refreshes can be merged in one batch. Duplicates within that refresh are kept.
    """
    new_timestamps = _aggregate_key_presence(fetched, stored, _TIMESTAMP_KEYS).filter(
        ~col("stored")
    )
    # Wrap the join key in a struct to make the timestamp comparison null-safe.
    entries, new_keys = (
        df.withColumn("sighting", struct(*_TIMESTAMP_KEYS, "fetched_at"))
        for df in (fetched, new_timestamps)
    )
    new_entries = lookup_join(
        entries,
        new_keys,
        ["sighting"],
        "left_semi",
        hot_keys=HotKeys(fetched, _TIMESTAMP_KEYS),
    )
    return new_entries.select(*ENTRY_KEYS, "fetched_at")


def find_timestamp_merge_losses(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the entries that `new_by_entry` keeps but `new_by_timestamp` drops, with the cause in `blocked_by`."""
    new_entries = new_by_entry(fetched, stored).withColumnRenamed(
        "fetched_at", "first_fetched_at"
    )
    seen_timestamps = _aggregate_key_presence(fetched, stored, _TIMESTAMP_KEYS).filter(
        col("fetched_at").isNotNull()
    )
    seen_timestamps = seen_timestamps.withColumnsRenamed(
        {"account_id": "taken_in", "ts": "taken_at"}
    )
    blocked_by = when(col("stored"), "store").when(
        col("fetched_at") < col("first_fetched_at"), "earlier_fetch"
    )
    return (
        new_entries.join(
            seen_timestamps,
            (col("account_id") == col("taken_in"))
            & col("ts").eqNullSafe(col("taken_at")),
        )
        .select(*ENTRY_KEYS, "first_fetched_at", blocked_by.alias("blocked_by"))
        .filter(col("blocked_by").isNotNull())
    )


def get_refresh_times(stored: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the `account_id` and `fetched_at` of every `stored` entry and every successful response."""
    successful_fetches = fetches.filter(col("activities.ts").isNotNull())
    return stored.select(
        "account_id", "fetched_at", lit(True).alias("stored")
    ).unionByName(
        successful_fetches.select(
            "account_id", "fetched_at", lit(False).alias("stored")
        )
    )


def find_refresh_gaps(stored: DataFrame, fetches: DataFrame) -> DataFrame:
    """Find the intervals that no fetch covered because consecutive refreshes were too far apart.

    Refreshes within one lookback-length period cannot leave a gap, so only each account's
    first and last refresh per period are needed.
    """
    refreshes = get_refresh_times(stored, fetches)
    periods = refreshes.groupBy(
        "account_id", period_number("fetched_at", FETCH_LOOKBACK_SECONDS)
    ).agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    return (
        periods.select(
            "account_id",
            lag("last")
            .over(Window.partitionBy("account_id").orderBy("first"))
            .alias("lost_from"),
            add_seconds("first", -FETCH_LOOKBACK_SECONDS).alias("lost_until"),
        )
        .filter(col("lost_from") < col("lost_until"))
        .withColumn("lost_hours", seconds_between("lost_from", "lost_until") / HOUR)
    )


def _newest(entries: DataFrame, partition_keys: list[str], cap: int) -> DataFrame:
    sort_order = [desc("ts"), asc_nulls_last("action_kind"), asc_nulls_last("action")]
    ranked = entries.withColumn(
        "recency",
        row_number().over(Window.partitionBy(*partition_keys).orderBy(*sort_order)),
    )
    return ranked.filter(col("recency") <= cap)


def _get_latest_bucketed(entries: DataFrame, cap: int) -> DataFrame:
    """Rank within time buckets and offset by cumulative bucket counts, so no single task sorts a whole hot key."""
    bucket_keys = [*_DEVICE_REFRESH_KEYS, "slice"]
    bucketed = entries.withColumn(
        "slice", coalesce(time_bucket(entries), lit(_NULL_TS_BUCKET))
    )
    newer_buckets_window = (
        Window.partitionBy(*_DEVICE_REFRESH_KEYS)
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            zeroifnull(F.sum("count").over(newer_buckets_window)).alias("offset"),
        )
        .filter(col("offset") < cap)
    )
    return (
        _newest(bucketed, bucket_keys, cap)
        .join(offsets, bucket_keys)
        .withColumn("recency", col("offset") + col("recency"))
        .filter(col("recency") <= cap)
        .drop("slice", "offset")
    )


def _aggregate_key_presence(
    fetched: DataFrame, stored: DataFrame, keys: list[str]
) -> DataFrame:
    """Return one row per key with a `stored` flag and the earliest `fetched_at` among the fetched entries.

    Unlike an anti join, this deduplicates both sides before the shuffle.
    """
    combined = fetched.select(
        *keys, "fetched_at", lit(False).alias("stored")
    ).unionByName(
        stored.select(*keys, lit(True).alias("stored")), allowMissingColumns=True
    )
    return combined.groupBy(*keys).agg(
        F.min("fetched_at").alias("fetched_at"), F.max("stored").alias("stored")
    )
