"""Predict the probability that a vet finds a cat unwell, based on earlier vet check outcomes."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    lit,
    max_by,
    median,
    sqrt,
    stddev_samp,
    when,
)

from boxwatch.functions.clock import days_before
from boxwatch.models.features import cat_days, log_scaled_duration, decay_weight_sum
from boxwatch.models.logistic import fit_probability_column
from boxwatch.plans.periods import RUN_DATE
from boxwatch.sources.scratch import materialize
from boxwatch.sources.tables import Tables

_CHECK_KEY = ["cat_id", "checked_on"]
_RECENT_DAYS = 3


def illness_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = days_before(RUN_DATE, 1),
    decay: float = 0.95,
) -> DataFrame:
    """Train on labelled vet checks before `cutoff`, and predict a `risk` for each check on or after it.

    A check's features use all days before the check date, with weights shrinking by a factor of `decay` per day of age.
    """
    tables = Tables(spark, data_dir)
    checks = tables.vet_checks
    daily_stats = cat_days(
        tables, before=checks.agg(F.max("checked_on")).first()[0] or cutoff
    )
    check_features = _build_risk_features(
        checks.select(_CHECK_KEY).distinct(), daily_stats, decay
    )
    examples = materialize(checks.join(check_features, _CHECK_KEY, "left"), "vet-cases")
    features = [col(name) for name in check_features.columns if name not in _CHECK_KEY]
    is_past = col("checked_on") < cutoff
    risk = fit_probability_column(
        examples.filter(is_past & col("unwell").isNotNull()), features, "unwell"
    )
    return examples.filter(~is_past).select("check_id", "cat_id", risk.alias("risk"))


def _build_risk_features(
    checks: DataFrame, daily_stats: DataFrame, decay: float
) -> DataFrame:
    """Build features measuring how far the days before each check deviate from the cat's own baseline."""
    age = datediff("checked_on", "day")
    visits = col("visits")
    check_window = Window.partitionBy(*_CHECK_KEY)
    median_visits = median(visits).over(check_window)
    deviations = (
        checks.join(daily_stats, "cat_id")
        .filter(age >= 1)
        .withColumns(
            {
                # The square root stabilises the variance of counts across low- and high-activity cats.
                "surge": sqrt(visits) - sqrt(median_visits),
                "busy": visits > 2 * median_visits,
                "gain": col("weight") - median("weight").over(check_window),
                "slowness": log_scaled_duration()
                - median(log_scaled_duration()).over(check_window),
            }
        )
    )
    is_recent = age <= _RECENT_DAYS
    is_slow = (col("slowness") > math.log(1.4)) & (col("n_timed") > 1)
    decay_weight = F.pow(decay, age - 1)
    missing_days_weight = decay_weight_sum(lit(0), F.max(age), decay) - F.sum(
        decay_weight
    )
    return deviations.groupBy(*_CHECK_KEY).agg(
        lit(1).alias("seen"),
        F.max(decay_weight * col("surge")).alias("surge"),
        F.max(when(is_recent, col("surge"))).alias("recent_surge"),
        sqrt(F.sum(when(col("busy"), decay_weight))).alias("busy_days"),
        greatest(-max_by("gain", "day"), lit(0.0)).alias("weight_lost"),
        stddev_samp("weight").alias("weight_swing"),
        median(when(is_recent, col("slowness"))).alias("recent_slowness"),
        sqrt(F.sum(when(is_slow, decay_weight))).alias("slow_days"),
        sqrt(F.abs(F.round(missing_days_weight, 6))).alias("missed_days"),
    )
