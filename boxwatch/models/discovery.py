"""Discover an account's cats from raw weight readings, independently of its configured cats."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    flatten,
    greatest,
    lag,
    last,
    lit,
    nullif,
    rint,
    row_number,
    sequence,
    size,
    sqrt,
    when,
)

from boxwatch.functions.clock import utc_date
from boxwatch.operators.bands import assign_cat_ids
from boxwatch.operators.parsing import weights
from boxwatch.sources.tables import Tables

_BINS_PER_POUND = 10
# Radius of the smoothing kernel in bins, roughly matching a scale's measurement noise.
_SMOOTHING_BINS = 2
_MIN_RANGE = 0.5


def discover_cats(
    spark: SparkSession,
    data_dir: str,
    min_day_share: float = 0.5,
    min_readings: int = 5,
) -> DataFrame:
    """Return one row per cat detected in an account's weight readings, with a proposed weight band.

    A cat is a peak in the smoothed weight histogram with readings on at least `min_day_share` of the
    account's active days; spurious readings are too scattered to qualify. `cat_no` ranks the account's
    `n_cats_found` cats by ascending weight. `listed_cat_id` is the configured cat that currently
    matches that weight; if it is null, the owner should add the proposed band. Cats of nearly the
    same weight merge into one peak.
    """
    tables = Tables(spark, data_dir)
    account_window = Window.partitionBy("account_id")
    detected_cats = (
        _segment_histogram(weights(tables.activity_log))
        .withColumn(
            "active_days",
            size(array_distinct(flatten(collect_list("days").over(account_window)))),
        )
        .filter(
            (size("days") >= min_day_share * col("active_days"))
            & (col("n_readings") >= min_readings)
        )
        .withColumn("cat_no", row_number().over(account_window.orderBy("weight")))
        .withColumn("n_cats_found", count("*").over(account_window))
    )
    return assign_cat_ids(detected_cats, tables.cats, keep_unmatched=True).select(
        "account_id",
        "cat_no",
        "n_cats_found",
        F.round("weight", 2).alias("avg_weight"),
        F.round(greatest(3 * col("deviation"), lit(_MIN_RANGE)), 2).alias(
            "weight_range"
        ),
        "n_readings",
        size("days").alias("n_days"),
        col("cat_id").alias("listed_cat_id"),
    )


def _segment_histogram(readings: DataFrame) -> DataFrame:
    """Split each account's smoothed weight histogram at local minima and gaps, returning one row per peak."""
    weight = col("weight")
    n = col("n")
    is_centre_bin = col("offset") == 0
    distinct_days = array_distinct(flatten(collect_list("days"))).alias("days")
    offsets = sequence(lit(-_SMOOTHING_BINS), lit(_SMOOTHING_BINS))
    bins = (
        readings.groupBy("account_id", rint(weight * _BINS_PER_POUND).alias("bin"))
        .agg(count("*").alias("n"), collect_set(utc_date("ts")).alias("days"))
        .withColumn("offset", explode(when(col("bin").isNotNull(), offsets)))
        .repartition("account_id")
        .groupBy("account_id", (col("bin") + col("offset")).alias("bin"))
        .agg(
            F.sum(n * (_SMOOTHING_BINS + 1 - F.abs("offset"))).alias("height"),
            F.sum(when(is_centre_bin, n)).alias("n"),
            first(when(is_centre_bin, col("days")), ignorenulls=True).alias("days"),
        )
    )
    bin_window = Window.partitionBy("account_id").orderBy("bin")
    slope = nullif(col("height") - lag("height").over(bin_window), lit(0))
    prev_slope = last("step", ignorenulls=True).over(
        bin_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    after_gap = col("bin") - lag("bin").over(bin_window) > 1
    mean_bin, mean_square = (
        F.sum(n * F.pow("bin", power)) / F.sum(n) for power in (1, 2)
    )
    return (
        bins.withColumns(
            {"step": when(after_gap, 1).otherwise(slope), "after_gap": after_gap}
        )
        .withColumn(
            "after_valley", col("after_gap") | ((col("step") > 0) & (prev_slope < 0))
        )
        .withColumn("hill", count_if("after_valley").over(bin_window))
        .groupBy("account_id", "hill")
        .agg(
            F.sum(n).alias("n_readings"),
            (mean_bin / _BINS_PER_POUND).alias("weight"),
            (sqrt(F.abs(mean_square - mean_bin * mean_bin)) / _BINS_PER_POUND).alias(
                "deviation"
            ),
            distinct_days,
        )
    )
