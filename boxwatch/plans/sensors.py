"""Data quality reports. An inaccurate device clock or scale can trigger false alerts for a healthy cat."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, median, when

from boxwatch.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    utc_midnight,
    period_start,
    seconds_between,
    add_seconds,
    utc_date,
)
from boxwatch.functions.stats import exceeds_threshold
from boxwatch.operators import merging
from boxwatch.operators.hot_keys import HotKeys
from boxwatch.operators.joins import lookup_join
from boxwatch.operators.merging import FETCH_LOOKBACK_SECONDS
from boxwatch.operators.parsing import DEVICE_KEYS, weights
from boxwatch.plans.periods import RUN_DATE
from boxwatch.sources.pruning import date_pruning_filter
from boxwatch.sources.scratch import materialize
from boxwatch.sources.tables import Tables


def box_clock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's clock resolution and its number of entries with invalid timestamps.

    A timestamp is invalid if it is null, after the fetch time or before the fetch lookback window.
    Exact midnight is also flagged, as it usually indicates truncation. Minute resolution (`tick` = 'minute')
    makes visit durations imprecise and causes timestamp-based merges to drop entries.
    """
    ts = col("ts")
    age_seconds = seconds_between("ts", "fetched_at")
    issue_type = (
        when(ts.isNull(), "undated")
        .when(age_seconds < 0, "ahead")
        .when(age_seconds > FETCH_LOOKBACK_SECONDS, "behind")
        .when(ts == period_start(ts, DAY), "at_midnight")
    )
    resolution = (
        when(bool_and(ts == period_start(ts, MINUTE)), "minute")
        .when(bool_and(ts == period_start(ts, 1)), "second")
        .when(count(ts) > 0, "finer")
    )
    issue_types = ("undated", "ahead", "behind", "at_midnight")
    entries = Tables(spark, data_dir).activity_log.withColumn("flaw", issue_type)
    return entries.groupBy(*DEVICE_KEYS).agg(
        resolution.alias("tick"),
        count("*").alias("n_entries"),
        *[count_if(col("flaw") == name).alias(f"n_{name}") for name in issue_types],
        (count("flaw") / count("*")).alias("flawed_share"),
    )


def scale_offsets(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.1,
    min_comparisons: int = 10,
) -> DataFrame:
    """Estimate each device's scale offset, in pounds above the cross-device median for the same cat and day.

    A cat that switches to a device that reads low appears to lose weight. Such readings can fall outside its
    weight band, so each is matched to the nearest configured weight instead. Isolating a faulty scale requires
    at least three devices; `n_decisive` counts those cat-days. Given at least `min_comparisons` of them,
    `verdict` is 'off' if the absolute offset exceeds `tolerance` pounds and 'ok' otherwise. With fewer, it is
    'undecided', and the offset is the pairwise difference on cat-days with exactly two devices.
    """
    tables = Tables(spark, data_dir)
    cat_day_keys = ["account_id", "centre", "day"]
    readings = _with_nearest_centre(tables).withColumn("day", utc_date("ts"))
    daily_medians = readings.groupBy(*cat_day_keys, "device_id").agg(
        median("weight").alias("shown")
    )
    per_device = materialize(daily_medians, "box-weights")
    baselines = per_device.groupBy(*cat_day_keys).agg(
        count("*").alias("n_boxes"), median("shown").alias("usual")
    )
    n_boxes = col("n_boxes")
    offset = col("shown") - col("usual")
    is_conclusive = count_if(n_boxes > 2) >= max(min_comparisons, 1)
    bias = median(when(n_boxes > 2, offset))
    pairwise_diff = median(when(n_boxes == 2, 2 * offset))
    verdict = (
        when(~is_conclusive, "undecided")
        .when(exceeds_threshold(F.abs(bias), tolerance), "off")
        .otherwise("ok")
    )
    return (
        lookup_join(per_device, baselines, cat_day_keys)
        .groupBy(*DEVICE_KEYS)
        .agg(
            count_if(n_boxes > 1).alias("n_comparisons"),
            count_if(n_boxes > 2).alias("n_decisive"),
            when(is_conclusive, bias).otherwise(pairwise_diff).alias("offset_lbs"),
            verdict.alias("verdict"),
        )
    )


def refresh_due(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, warning_days: int = 5
) -> DataFrame:
    """Report each account's next refresh deadline and whether its last refresh has been stored.

    `is_due` is true if the account has never refreshed, or will permanently lose history unless it refreshes
    within `warning_days`. `hours_left` is measured from the end of the run date and is negative once entries
    are being lost. `store_lags` means that `n_unmerged` fetched entries have yet to be merged into the history,
    so cats may incorrectly appear to be missing.
    """
    tables = Tables(spark, data_dir)
    cutoff = utc_midnight(run_date + timedelta(days=1))
    stored, fetches = (
        table.filter(col("fetched_at") < cutoff)
        for table in (tables.activity_log, tables.fetches)
    )
    fetched = merging.explode_fetches(fetches)
    date_filter = date_pruning_filter(utc_date("ts"), fetched.select(utc_date("ts")))
    unmerged = merging.new_by_timestamp(fetched, stored.filter(date_filter))
    account_dfs = [
        merging.get_refresh_times(stored, fetches),
        unmerged.select("account_id", lit(True).alias("unmerged")),
        *[
            table.select("account_id")
            for table in (tables.accounts, tables.cats, tables.fetches)
        ],
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), account_dfs)
        .groupBy("account_id")
        .agg(
            F.max("fetched_at").alias("last_refresh_at"),
            F.max(when(col("stored"), col("fetched_at"))).alias("last_stored_at"),
            count("unmerged").alias("n_unmerged"),
        )
        .withColumn("due_at", add_seconds("last_refresh_at", FETCH_LOOKBACK_SECONDS))
        .withColumns(
            {
                "hours_left": seconds_between(cutoff, "due_at") / HOUR,
                "is_due": col("due_at").isNull()
                | (col("due_at") < add_seconds(cutoff, warning_days * DAY)),
                "store_lags": col("n_unmerged") > 0,
            }
        )
    )


def _with_nearest_centre(tables: Tables) -> DataFrame:
    """Return readings with the account's nearest configured weight as `centre`. Ties go to the lower weight."""
    readings = weights(tables.activity_log)
    join_keys = ["account_id", "weight"]
    centres = tables.cats.select(
        "account_id", *[col("avg_weight").alias(name) for name in ("weight", "centre")]
    )
    all_weights = (
        readings.select(join_keys)
        .unionByName(centres, allowMissingColumns=True)
        .distinct()
    )
    weight = col("weight")
    window = Window.partitionBy("account_id")
    lower = F.max("centre").over(window.orderBy(weight))
    upper = F.min("centre").over(window.orderBy(weight.desc()))
    centre = when(lower.isNull() | (upper - weight < weight - lower), upper).otherwise(
        lower
    )
    centre_lookup = (
        all_weights.filter(F.abs(weight) < float("inf"))
        .withColumn("centre", centre)
        .dropna()
        .distinct()
    )
    return lookup_join(
        readings,
        centre_lookup,
        join_keys,
        hot_keys=HotKeys(tables.activity_log, ["account_id"]),
    )
