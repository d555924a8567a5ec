"""Iterative jobs that clean weight readings and recalibrate weight bands.

Readings are first aggregated into counts per weight. A scale reports a limited number of distinct weights, so
each cat's or account's array stays small regardless of the reading count and can be iterated over in one task.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    desc,
    format_string,
    inline,
    isnan,
    lit,
    raise_error,
    rint,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from boxwatch.functions import fits
from boxwatch.functions.clock import (
    DAY,
    days_before,
    explode_date_range,
    utc_midnight,
    in_date_range,
    seconds_between,
    utc_date,
)
from boxwatch.functions.stats import MILLION
from boxwatch.operators.bands import get_cat_readings, get_valid_bands
from boxwatch.operators.parsing import weights
from boxwatch.operators.robust_lines import huber_lines
from boxwatch.plans.periods import PERIOD_START, RUN_DATE
from boxwatch.settings import DEFAULTS, Settings
from boxwatch.sources.tables import Tables

# Up to this many pounds, a double is accurate to six decimal places. A configured weight or range above
# a quarter of this limit is rejected, so readings beyond the limit cannot fall within any band.
_MAX_EXACT_WEIGHT = 8e9


def iterative_weight_cleaning(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each cat's weights after iterative sigma clipping; one pass misses outliers masked by larger ones."""
    tables = Tables(spark, data_dir)
    weight_counts = _collect_weight_counts(
        get_cat_readings(tables.activity_log, tables.cats), "cat_id"
    )
    summary = fits.sigma_clipped_stats(
        col("tallies"), settings.weight_stddev_multiplier
    )
    return weight_counts.select("cat_id", summary.alias("summary")).select(
        "cat_id", "summary.*"
    )


def recalibrate_bands(
    spark: SparkSession, data_dir: str, reach: float = 2.0, max_iterations: int = 20
) -> DataFrame:
    """Recalibrate the configured weights with k-means over each account's readings and report each shift."""
    tables = Tables(spark, data_dir)
    cats = tables.cats.filter(col("avg_weight").isNotNull())
    accounts = _collect_candidate_cats(
        cats, max_iterations, centre=_to_fixed_point_strict("avg_weight")
    ).join(
        _collect_weight_counts(
            _get_fixed_point_weights(tables.activity_log), "account_id"
        ),
        "account_id",
    )
    centroids = fits.refine_centroids(
        col("cats"), col("tallies"), round(reach * MILLION), max_iterations
    )
    return cats.join(accounts.select(inline(centroids)), "cat_id", "left").select(
        "cat_id",
        coalesce(col("centre") / MILLION, "avg_weight").alias("centre"),
        zeroifnull((col("centre") - _to_fixed_point("avg_weight")) / MILLION).alias(
            "shift"
        ),
        zeroifnull("n_readings").alias("n_readings"),
    )


def track_weight_bands(
    spark: SparkSession,
    data_dir: str,
    start_date: date = PERIOD_START,
    end_date: date = RUN_DATE,
) -> DataFrame:
    """Update each band's centre daily, so that a cat gaining or losing weight stays within its band."""
    tables = Tables(spark, data_dir)
    n_days = (end_date - start_date).days + 1
    cats = tables.cats.filter(
        col("avg_weight").isNotNull() & col("weight_range").isNotNull()
    )
    valid_bands = get_valid_bands(cats)
    readings = _get_fixed_point_weights(
        tables.activity_log.filter(in_date_range("ts", start_date, end_date))
    )
    weight_counts = _collect_weight_counts(
        readings.withColumn("day", datediff(utc_date("ts"), lit(start_date))),
        "account_id",
        "day",
    )
    daily_bands = (
        _collect_candidate_cats(
            valid_bands,
            n_days,
            centre=_to_fixed_point_strict("avg_weight"),
            reach=_to_fixed_point_strict("weight_range"),
        )
        .join(weight_counts, "account_id")
        .select(inline(fits.track_bands(col("cats"), col("tallies"), n_days)))
        .withColumn("band_date", date_add(lit(start_date), col("day").cast("int")))
    )
    return (
        cats.withColumn("band_date", explode_date_range(start_date, end_date))
        .join(daily_bands, ["cat_id", "band_date"], "left")
        .select(
            "cat_id",
            "band_date",
            coalesce(col("centre") / MILLION, "avg_weight").alias("centre"),
            zeroifnull("n_readings").alias("n_readings"),
        )
    )


def robust_weight_trend(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lookback_days: int = 14,
    huber_delta: float = 0.2,
    min_timestamps: int = 10,
) -> DataFrame:
    """Fit each cat's weight trend in pounds per day, down-weighting residuals over `huber_delta` pounds."""
    tables = Tables(spark, data_dir)
    start_date = days_before(run_date, lookback_days)
    readings = get_cat_readings(
        tables.activity_log.filter(
            in_date_range("ts", start_date, days_before(run_date, 1))
        ),
        tables.cats,
    )
    points = readings.withColumns(
        {"x": seconds_between(utc_midnight(start_date), "ts") / DAY, "y": col("weight")}
    )
    return huber_lines(points, huber_delta, min_timestamps)


def _to_fixed_point(weight_col: str) -> Column:
    return when(
        F.abs(weight_col) <= _MAX_EXACT_WEIGHT,
        rint(col(weight_col) * MILLION).cast("long"),
    )


def _to_fixed_point_strict(weight_col: str) -> Column:
    range_error = raise_error(
        format_string(
            f"the {weight_col} of cat %s is too large to compute with", "cat_id"
        )
    )
    return when(
        ~isnan(weight_col) & (F.abs(weight_col) > _MAX_EXACT_WEIGHT / 4), range_error
    ).otherwise(_to_fixed_point(weight_col))


def _get_fixed_point_weights(entries: DataFrame) -> DataFrame:
    return weights(entries).withColumn("weight", _to_fixed_point("weight"))


def _collect_weight_counts(
    readings: DataFrame, key: str, *extra_cols: str
) -> DataFrame:
    """Collect each non-null `weight` and its count `n` into a sorted `tallies` array per key."""
    counts = readings.groupBy(key, "weight", *extra_cols).agg(count("*").alias("n"))
    weight_count = when(col("weight").isNotNull(), struct("weight", "n", *extra_cols))
    return counts.groupBy(key).agg(
        sort_array(collect_list(weight_count)).alias("tallies")
    )


def _collect_candidate_cats(
    cats: DataFrame, max_iterations: int, **initial_state: Column
) -> DataFrame:
    """Collect each account's `cats` that can be assigned a weight within `max_iterations`, sorted by id.

    Ties between cats with the same initial state go to the highest id, and the next becomes eligible only after
    that cat's centre moves. At most one becomes eligible per iteration, which bounds the array for huge accounts.
    """
    tie_break_window = Window.partitionBy("account_id", *initial_state).orderBy(
        desc("cat_id")
    )
    return (
        cats.withColumns(initial_state)
        .dropna(subset=list(initial_state))
        .withColumn("turn", row_number().over(tie_break_window))
        .filter(col("turn") <= max_iterations)
        .groupBy("account_id")
        .agg(sort_array(collect_list(struct("cat_id", *initial_state))).alias("cats"))
    )
