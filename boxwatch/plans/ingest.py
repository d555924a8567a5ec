"""Ingestion jobs: decode, parse and merge raw entries, and maintain the history table.

Jobs that write store their tables under `home`, or in a new shared directory if it is not set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from boxwatch.functions.clock import utc_date
from boxwatch.operators import merging, parsing
from boxwatch.operators.decoding import decode_lines
from boxwatch.sources import schemas
from boxwatch.sources.history import History, MergeFn
from boxwatch.sources.pruning import date_pruning_filter
from boxwatch.sources.scratch import cached, resolve_table_path
from boxwatch.sources.store import AppendTable
from boxwatch.sources.tables import Tables

_EVENT_TABLE_SCHEMA = f"{parsing.EVENT_SCHEMA}, event_date date"
_RAW_ACTIVITY_SCHEMA = "line_id bigint, account_id bigint, device_id bigint, ts timestamp, action_kind string, action string"


def parse_activity(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Build the date-partitioned typed event table, mapping statuses to labels and parsing numbers from texts."""
    tables = Tables(spark, data_dir)
    events = parsing.get_typed_events(tables.activity_log, tables.status_codes)
    table = AppendTable(
        spark,
        resolve_table_path(spark, home, "events"),
        _EVENT_TABLE_SCHEMA,
        "event_date",
    )
    return table.rewrite(events.withColumn("event_date", utc_date("ts"))).drop(
        "event_date"
    )


def parse_rejects(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Quarantine entries rejected by the parser, with the reason, so that none are silently dropped."""
    tables = Tables(spark, data_dir)
    table = AppendTable(
        spark,
        resolve_table_path(spark, home, "rejects"),
        f"{schemas.ACTIVITY_LOG}, reason string",
    )
    return table.rewrite(
        parsing.get_rejected_entries(tables.activity_log, tables.status_codes)
    )


def landing_ingest(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Ingest valid landed JSON lines, quarantine the rest, and return every line's validation result."""
    raw = AppendTable(
        spark, resolve_table_path(spark, home, "raw_activity"), _RAW_ACTIVITY_SCHEMA
    )
    quarantine = AppendTable(
        spark,
        resolve_table_path(spark, home, "quarantine"),
        f"{schemas.LANDING_LINES}, verdict string",
    )
    with cached(decode_lines(Tables(spark, data_dir).landing_lines)) as decoded:
        raw.append_new(decoded.filter(col("verdict") == "ok"), ["line_id"])
        quarantine.append_new(decoded.filter(col("verdict") != "ok"), ["line_id"])
    accepted = raw.read().withColumn("verdict", lit("ok"))
    validation_results = accepted.unionByName(
        quarantine.read(), allowMissingColumns=True
    )
    return validation_results.select(
        "line_id", *parsing.DEVICE_KEYS, "verdict", "ts", "action_kind", "action"
    )


def flatten_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode fetches into one row per entry, with its device and position in the response."""
    return merging.explode_fetches(Tables(spark, data_dir).fetches)


def history_cap(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """Return the latest `cap` entries per device and refresh, so that no device dominates the output."""
    return merging.get_latest_entries(flatten_fetches(spark, data_dir), cap)


def refresh_history(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    merge: MergeFn = merging.new_by_timestamp,
) -> DataFrame:
    """Append and return the fetched entries whose timestamp is not yet in the account's history."""
    tables = Tables(spark, data_dir)
    history = History(spark, resolve_table_path(spark, home, "history"))
    if not history.exists():
        history.create(tables.activity_log)
    return history.refresh(merging.explode_fetches(tables.fetches), merge)


def refresh_history_strict(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Like `refresh_history`, but deduplicate on the full entry to keep distinct events that share a timestamp."""
    return refresh_history(spark, data_dir, home, merging.new_by_entry)


def merge_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched entries that are lost when merging by timestamp alone."""
    tables = Tables(spark, data_dir)
    fetched = merging.explode_fetches(tables.fetches)
    stored = tables.activity_log.filter(
        date_pruning_filter(utc_date("ts"), fetched.select(utc_date("ts")))
    )
    return merging.find_timestamp_merge_losses(fetched, stored)


def compact_history(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Deduplicate and rewrite the history, and return the row counts before and after per date."""
    history = History(spark, resolve_table_path(spark, home, "history"))
    before = (
        history.read() if history.exists() else Tables(spark, data_dir).activity_log
    )
    history.compact(before)
    combined = before.select("ts").unionByName(
        history.read().select("ts", "fetched_at"), allowMissingColumns=True
    )
    return combined.groupBy(utc_date("ts").alias("event_date")).agg(
        count_if(col("fetched_at").isNull()).alias("rows_before"),
        count("fetched_at").alias("rows_after"),
        F.max("fetched_at").alias("latest_fetched_at"),
    )


def refresh_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrecoverable history gaps where an account's refreshes were more than a week apart."""
    tables = Tables(spark, data_dir)
    return merging.find_refresh_gaps(tables.activity_log, tables.fetches)
