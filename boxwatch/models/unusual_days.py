"""Multivariate anomaly detection per cat and day, including days where no single signal is an outlier."""

from datetime import date, timedelta
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    datediff,
    greatest,
    hypot,
    lead,
    least,
    lit,
    median,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from boxwatch.functions.clock import explode_date_range
from boxwatch.models.features import cat_days, log_scaled_duration
from boxwatch.plans.periods import RUN_DATE
from boxwatch.sources.scratch import materialize
from boxwatch.sources.tables import Tables

# Lower bound on each signal's day-to-day spread. Without it, a very regular cat would be flagged
# for negligible changes. Usage is on a square-root scale and duration on a log scale.
_MIN_SPREAD = {"weight": 0.08, "usage": 0.3, "timing": 0.35, "duration": 0.1}
# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745
# Z-scores are clipped to this magnitude when estimating correlations, so that outliers don't dominate.
_LEARNING_LIMIT = 3.0
# The signals available on days with a completed visit, with only incomplete visits, and with no visits.
# Each set maps to the 99th percentile of the distance for that many signals of pure noise.
_DISTANCE_THRESHOLDS = {
    tuple(_MIN_SPREAD): 3.64,
    ("weight", "usage", "timing"): 3.37,
    ("usage",): 2.58,
}
# An initial observation with no follow-up within this many days is treated as a clock reset and is not gap-filled.
_CONFIRMATION_DAYS = 7


def unusual_day_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    threshold: float = 3.64,
    single_signal_threshold: float = 3.0,
) -> DataFrame:
    """Score each cat's days up to the run date, including days without visits, against its own baseline.

    Each signal is converted to a robust z-score using the cat's median and spread, and is null if missing
    that day. `score` is the Mahalanobis distance of the available signals under fleet-wide correlations,
    rescaled to be comparable to a distance over all four. A day is `unusual` if it exceeds `threshold`
    (by default the 99th percentile for pure noise), and `only_in_combination` if it does so without any
    signal reaching `single_signal_threshold`.
    """
    observed_days = cat_days(
        Tables(spark, data_dir), before=run_date + timedelta(days=1)
    )
    days = materialize(
        _with_z_scores(_fill_missing_days(observed_days, run_date)), "standardized-days"
    )
    correlations = _regularized_correlation_matrix(
        days.dropna(), [col(f"{name}_z") for name in _MIN_SPREAD]
    )
    all_signals_cutoff = max(_DISTANCE_THRESHOLDS.values())
    score = coalesce(
        *[
            _mahalanobis_distance(names, correlations) * (all_signals_cutoff / cutoff)
            for names, cutoff in _DISTANCE_THRESHOLDS.items()
        ]
    )
    magnitudes = [
        struct(F.abs(f"{name}_z").alias("size"), lit(name).alias("name"))
        for name in _MIN_SPREAD
    ]
    strongest_signal = greatest(*magnitudes)
    is_unusual = col("score") > threshold
    return days.withColumn("score", F.round(score, 6)).withColumns(
        {
            "unusual": is_unusual,
            "main_signal": strongest_signal["name"],
            "only_in_combination": is_unusual
            & (strongest_signal["size"] < single_signal_threshold),
        }
    )


def _fill_missing_days(observed_days: DataFrame, end_date: date) -> DataFrame:
    """Fill each cat's date gaps through `end_date` with rows that have zero visits and null measurements."""
    cat_window = Window.partitionBy("cat_id").orderBy("day")
    is_confirmed = F.max(datediff("next_day", "day") <= _CONFIRMATION_DAYS).over(
        cat_window
    )
    fill_until = when(
        is_confirmed, coalesce(date_sub("next_day", 1), lit(end_date))
    ).otherwise(col("day"))
    days = (
        observed_days.withColumn("next_day", lead("day").over(cat_window))
        .withColumn("quiet_until", fill_until)
        .withColumn("date", explode_date_range(col("day"), col("quiet_until")))
    )
    metric_names = ("visits", "weight", "time_x", "time_y", "duration_s")
    metric_cols = [
        when(col("date") == col("day"), col(name)).alias(name) for name in metric_names
    ]
    return days.select("cat_id", col("date").alias("day"), *metric_cols).fillna(
        0, "visits"
    )


def _with_z_scores(days: DataFrame) -> DataFrame:
    """Compute a robust z-score `<name>_z` for each signal, using days with visits as the baseline."""
    cat_window = Window.partitionBy("cat_id")

    def baseline_median(signal: Column) -> Column:
        return median(when(col("visits") > 0, signal)).over(cat_window)

    def z_score(name: str) -> Column:
        spread = greatest(
            baseline_median(F.abs(name)) / _NORMAL_MAD, lit(_MIN_SPREAD[name])
        )
        return F.round(col(name) / spread, 6).alias(f"{name}_z")

    # The mean visit time is noisier on days with few visits; scaling by sqrt(visits) corrects for that.
    time_shift = hypot(
        *[col(axis) - avg(axis).over(cat_window) for axis in ("time_x", "time_y")]
    ) * sqrt("visits")
    signals = days.withColumns(
        {
            "usage": sqrt("visits"),
            "timing": time_shift,
            "duration": log_scaled_duration(),
        }
    )
    centred = signals.withColumns(
        {name: col(name) - baseline_median(col(name)) for name in _MIN_SPREAD}
    )
    return centred.select("cat_id", "day", "visits", *map(z_score, _MIN_SPREAD))


def _mahalanobis_distance(
    signal_names: tuple[str, ...], correlations: np.ndarray
) -> Column:
    """Return the Mahalanobis distance over the given signals, or null if any of them is null."""
    indices = [list(_MIN_SPREAD).index(name) for name in signal_names]
    precision = np.linalg.inv(correlations[np.ix_(indices, indices)]).round(6)
    pairs = product([col(f"{name}_z") for name in signal_names], repeat=2)
    return sqrt(
        sum(float(weight) * a * b for weight, (a, b) in zip(precision.flat, pairs))
    )


def _regularized_correlation_matrix(
    days: DataFrame, signals: list[Column]
) -> np.ndarray:
    """Estimate the signals' correlation matrix, shrunk slightly towards the identity to keep it invertible."""
    clipped = [
        greatest(least(signal, lit(_LEARNING_LIMIT)), lit(-_LEARNING_LIMIT))
        for signal in signals
    ]
    sums = days.agg(
        *[zeroifnull(F.sum(a * b)) for a, b in product(clipped, repeat=2)]
    ).first()
    scatter = np.reshape(sums, (len(signals), -1)) + np.eye(len(signals))
    scale = np.sqrt(scatter.diagonal())
    return scatter / np.outer(scale, scale)
