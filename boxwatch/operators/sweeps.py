"""Sweep-line queries over each account's overlapping weight bands.

Duplicate weights and bands are aggregated first. This avoids pairwise reading-to-cat and cat-to-cat
joins, and limits the rows a task processes per account to its distinct weights and band bounds.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, inline, lit, struct

from boxwatch.functions.stats import next_double
from boxwatch.operators.bands import get_valid_bands

BAND_KEYS = ["account_id", "low", "high"]


def count_band_matches(readings: DataFrame, cats: DataFrame) -> DataFrame:
    """Count the readings (`n`) and matching bands (`fits`) per account and `weight`."""
    endpoints = array(
        struct(col("low").alias("weight"), lit(1).alias("opened")),
        struct(next_double("high").alias("weight"), lit(-1).alias("opened")),
    )
    points = readings.select(
        "account_id", "weight", lit(1).alias("n"), lit(0).alias("opened")
    ).unionByName(
        get_valid_bands(cats).select("account_id", inline(endpoints)),
        allowMissingColumns=True,
    )
    return (
        points.groupBy("account_id", "weight")
        .agg(F.sum("n").alias("n"), F.sum("opened").alias("opened"))
        .withColumn(
            "fits",
            F.sum("opened").over(Window.partitionBy("account_id").orderBy("weight")),
        )
        .filter(col("n").isNotNull())
        .drop("opened")
    )


def get_matched_bands(readings: DataFrame, cats: DataFrame) -> DataFrame:
    """Return each account's distinct bands (`low`, `high`) that contain at least one of its readings."""
    points = readings.select(
        "account_id", col("weight").alias("low"), "weight"
    ).unionByName(get_valid_bands(cats).select(BAND_KEYS), allowMissingColumns=True)
    next_weight = F.min("weight").over(
        Window.partitionBy("account_id").orderBy(desc("low"))
    )
    return (
        points.distinct()
        .withColumn("weight", next_weight)
        .filter(col("weight") <= col("high"))
        .select(BAND_KEYS)
    )


def with_overlap_groups(cats: DataFrame) -> DataFrame:
    """Add the ID, size and bounds of each cat's group of transitively overlapping bands.

    With bands sorted by lower bound, a new group starts when `low` exceeds every preceding `high`.
    """
    bands = get_valid_bands(cats)
    sweep_window = Window.partitionBy("account_id").orderBy("low", "high")
    max_preceding_high = F.max("high").over(
        sweep_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_window = Window.partitionBy("account_id", "group")
    groups = (
        bands.groupBy(*BAND_KEYS)
        .agg(F.min("cat_id").alias("first_cat"), count("*").alias("n_cats"))
        .withColumn("after_gap", col("low") > max_preceding_high)
        .withColumn("group", count_if("after_gap").over(sweep_window))
        .select(
            *BAND_KEYS,
            F.min("first_cat").over(group_window).alias("group_id"),
            F.sum("n_cats").over(group_window).alias("group_size"),
            F.min("low").over(group_window).alias("group_low"),
            F.max("high").over(group_window).alias("group_high"),
        )
    )
    return bands.join(groups, BAND_KEYS)
