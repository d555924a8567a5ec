"""Roster and weight band jobs: attribute readings to cats and report on attribution quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from boxwatch.functions.clock import utc_midnight
from boxwatch.operators import bands, roster_history, sweeps
from boxwatch.operators.joins import lookup_join
from boxwatch.operators.parsing import (
    DEVICE_KEYS,
    WEIGHT_EVENT,
    text_starts_with,
    pounds,
    get_status_entries,
    weights,
)
from boxwatch.plans.periods import RUN_DATE
from boxwatch.sources import schemas
from boxwatch.sources.increments import IncrementalSource
from boxwatch.sources.scratch import materialize, resolve_table_path
from boxwatch.sources.store import KeyedTable
from boxwatch.sources.tables import Tables


def attribute_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each weight reading to a cat in the same account, dropping unmatched readings."""
    tables = Tables(spark, data_dir)
    readings = bands.get_cat_readings(
        tables.activity_log, tables.cats, carry=["cat_name"]
    )
    return readings.select(*DEVICE_KEYS, "ts", "weight", "cat_id", "cat_name")


def attribute_readings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `attribute_readings`, but use the roster version in effect at each reading's timestamp."""
    tables = Tables(spark, data_dir)
    readings = roster_history.attribute_as_of(
        weights(tables.activity_log), tables.cats, tables.roster_edits
    )
    return readings.select(
        *DEVICE_KEYS, "ts", "weight", "cat_id", "cat_name", "edit_id"
    )


def attribution_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's weight readings that are unparseable or match zero, one or multiple cats."""
    tables = Tables(spark, data_dir)
    matches = when(col("weight").isNotNull(), col("fits"))
    conditions = {
        "n_unreadable": matches.isNull(),
        "n_unmatched": matches == 0,
        "n_single": matches == 1,
        "n_ambiguous": matches > 1,
    }
    return (
        sweeps.count_band_matches(weights(tables.activity_log), tables.cats)
        .groupBy("account_id")
        .agg(
            F.sum("n").alias("n_readings"),
            *[
                F.sum(when(condition, col("n")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )


def confusable_cat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cats with overlapping weight bands, and flag those that can never be assigned a reading."""
    cats = Tables(spark, data_dir).cats
    assignable_cats = bands.get_assignable_cats(cats).withColumn("can_win", lit(True))
    return (
        sweeps.with_overlap_groups(cats)
        .join(assignable_cats, "cat_id", "left")
        .withColumn("shadowed", col("can_win").isNull())
        .select(
            "cat_id",
            "account_id",
            "group_id",
            "group_size",
            "group_low",
            "group_high",
            "shadowed",
        )
    )


def roster_upsert(
    spark: SparkSession, data_dir: str, home: str | None = None, num_batches: int = 2
) -> DataFrame:
    """Merge the owners' inserts, updates and deletes into the stored roster, and return its active cats.

    Removed cats are kept as tombstones so that a late-arriving, older edit cannot restore them.
    """
    tables = Tables(spark, data_dir)
    roster = KeyedTable(
        spark,
        resolve_table_path(spark, home, "roster"),
        schemas.ROSTER_EDITS,
        ["cat_id"],
    )
    roster.upsert(roster_history.to_initial_versions(tables.cats), "initial")
    edit_source = IncrementalSource(
        tables, "roster_edits", resolve_table_path(spark, home, "roster_inbox")
    )
    for batch_name, edits in edit_source.increments(
        "edit_id", num_batches, done=roster.names()
    ):
        roster.merge(edits, roster_history.deciding_edits, batch_name)
    active_cats = roster.read().filter(~col("removed"))
    return active_cats.select(
        "cat_id", "account_id", "cat_name", "avg_weight", "weight_range", "edited_at"
    )


def missed_day_causes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the most likely cause for each cat not seen on the run date; 'unexplained' may be a real absence."""
    tables = Tables(spark, data_dir)
    log = tables.activity_log
    day_start = utc_midnight(run_date)
    last_seen = (
        bands.get_cat_readings(log, tables.cats)
        .groupBy("cat_id")
        .agg(F.max("ts").alias("last_seen"))
    )
    cats = bands.with_band(tables.cats).join(last_seen, "cat_id", "left")
    missing_cats = cats.filter(
        col("last_seen").isNull() | (col("last_seen") < day_start)
    )

    # Keep entries without a parseable weight as nulls, since they still show that the account has data.
    todays_rows = log.filter(col("ts") >= day_start).withColumn(
        "weight", when(text_starts_with(WEIGHT_EVENT), pounds())
    )
    todays_weights = materialize(
        todays_rows.select("account_id", "weight").distinct(), "todays-weights"
    )
    matched_bands = sweeps.get_matched_bands(todays_weights, tables.cats).withColumn(
        "band_hit", lit(True)
    )
    with_matches = lookup_join(missing_cats, matched_bands, sweeps.BAND_KEYS, "left")
    attributed_weights = bands.assign_cat_ids(
        todays_weights, tables.cats, keep_unmatched=True
    )
    diagnostics = _get_account_diagnostics(
        get_status_entries(log, tables.status_codes), attributed_weights
    )
    cause = (
        when(col("low").isNull(), "no_band")
        .when(col("box_down"), "box_down")
        .when(col("has_rows").isNull(), "no_data")
        .when(col("band_hit"), "shadowed")
        .when(col("stray_weight"), "unmatched_weight")
        .otherwise("unexplained")
    )
    with_diagnostics = lookup_join(with_matches, diagnostics, ["account_id"], "left")
    return with_diagnostics.select(
        "cat_id", "account_id", cause.alias("cause"), "last_seen"
    )


def _get_account_diagnostics(
    status_entries: DataFrame, todays_weights: DataFrame
) -> DataFrame:
    """Flag whether each account has a device down, any rows today, and an unmatched weight today."""
    last_down = F.max(when(col("family") == "down", col("ts")))
    device_flags = (
        status_entries.groupBy(*DEVICE_KEYS)
        .agg((last_down == F.max("ts")).alias("box_down"))
        .drop("device_id")
    )
    is_unmatched = col("weight").isNotNull() & col("cat_id").isNull()
    data_flags = todays_weights.select(
        "account_id", lit(True).alias("has_rows"), is_unmatched.alias("stray_weight")
    )
    flags = device_flags.unionByName(data_flags, allowMissingColumns=True)
    return flags.groupBy("account_id").agg(
        *[F.max(name).alias(name) for name in flags.columns[1:]]
    )
