"""Lookback metrics used by the daily rules for any monitored entity: value drop, count trend and presence.

Input rows have the entity's keys, `alert_date`, `lookback_days`, a value, the UTC `day` of the reading,
whether it was taken exactly `at_midnight`, and the number `n` of readings that the row represents.

Let D be midnight at the start of the alert date, L the lookback in days and h = floor(L / 2). The
lookback window is [D-L, D], its past half is [D-L, D-h-1] and its current half is [D-h, D-1]. All
bounds fall on midnight and are inclusive.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from boxwatch.functions import stats
from boxwatch.functions.clock import DAY, explode_date_range, period_start, utc_date
from boxwatch.operators.hot_keys import HotKeys
from boxwatch.operators.joins import lookup_join

_HALF_SUMS = ("past_total", "past_n", "current_total", "current_n")


def with_day(readings: DataFrame) -> DataFrame:
    """Add the UTC `day` and the `at_midnight` flag, the only parts of `ts` that the daily rules need."""
    return readings.withColumns(
        {"day": utc_date("ts"), "at_midnight": col("ts") == period_start("ts", DAY)}
    )


def count_daily_weights(readings: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Count each cat's readings by day and weight.

    A scale reports only a few hundred distinct weights within a band, so the output per cat stays small
    regardless of the number of readings. Downstream steps can safely process a cat in a single task.
    """
    grouped = with_day(readings).groupBy(
        "cat_id", "day", "at_midnight", "weight", *extra_keys
    )
    return grouped.agg(F.count("*").alias("n"))


def explode_alert_dates(
    df: DataFrame,
    lookback_days: int,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Explode each row to every `alert_date` from `start_date` to `end_date` whose lookback includes its day."""
    earliest = greatest("day", lit(start_date))
    latest = least(date_add("day", lookback_days), lit(end_date))
    return df.withColumn("alert_date", explode_date_range(earliest, latest))


def is_in_lookback() -> Column:
    return _between_midnights(col("lookback_days"), lit(0))


def with_weighted_mean_stddev(
    value_counts: DataFrame, keys: list[str], value_col: str, n: Column
) -> DataFrame:
    """Add the `mean` and sample standard `deviation` per key, using `n` as the frequency weight.

    A window avoids a join but processes all rows of a key in one task, so the input must be pre-aggregated.
    """
    key_window = Window.partitionBy(*keys)
    count = F.sum(n).over(key_window)
    squared_deviations = n * F.pow(col(value_col) - col("mean"), 2)
    with_mean = value_counts.withColumn(
        "mean", try_divide(F.sum(n * col(value_col)).over(key_window), count)
    )
    return with_mean.withColumn(
        "deviation",
        sqrt(try_divide(F.sum(squared_deviations).over(key_window), count - 1)),
    )


def with_mean_stddev(readings: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """Add the `mean` and sample standard `deviation` per key to individual readings. Safe for skewed keys."""
    key_stats = readings.groupBy(*keys).agg(
        avg(value).alias("mean"), stddev_samp(value).alias("deviation")
    )
    return lookup_join(readings, key_stats, keys, hot_keys=HotKeys(readings, keys))


def is_inlier(value_col: str, multiplier: Column | float) -> Column:
    """Check if the value is within `multiplier` standard deviations of `mean`. A key's only reading never passes."""
    return stats.within_deviations(
        col(value_col), col("mean"), col("deviation"), multiplier
    )


def period_aggregates(
    value_col: str, in_past: Column, in_current: Column
) -> list[Column]:
    """Return aggregate expressions for the exact sum and count of the values in the past and current periods."""
    n = col("n")
    total = col("n") * stats.to_millionths(value_col)
    return [
        F.sum(when(in_past, total)).alias("past_total"),
        F.sum(when(in_past, n)).alias("past_n"),
        F.sum(when(in_current, total)).alias("current_total"),
        F.sum(when(in_current, n)).alias("current_n"),
    ]


def with_half_averages(sums: DataFrame) -> DataFrame:
    """Replace the `period_aggregates` columns with `past_average`, `current_average` and their `difference`."""
    past = stats.mean_in_hundredths(col("past_total"), col("past_n"))
    current = stats.mean_in_hundredths(col("current_total"), col("current_n"))
    averages = {
        "past_average": past / 100,
        "current_average": current / 100,
        "difference": (past - current) / 100,
    }
    return sums.withColumns(averages).drop(*_HALF_SUMS)


def compute_daily_metrics(
    flagged: DataFrame, keys: list[str], value_col: str
) -> DataFrame:
    """Compute these metrics per key, from rows whose `typical` flag marks the lookback's inliers:

    - `past_average`, `current_average` and `difference` of the two halves, excluding outliers;
    - `slope` of the daily reading count, over the lookback days that have readings;
    - `seen`, whether there is a reading on or after the alert date.
    """
    lookback_days = col("lookback_days")
    half_lookback = floor(lookback_days / 2)
    daily_totals = flagged.groupBy(*keys, _age_in_days().alias("age")).agg(
        F.sum(when(is_in_lookback(), col("n"))).alias("readings"),
        *period_aggregates(
            value_col,
            in_past=col("typical")
            & _between_midnights(lookback_days, half_lookback + 1),
            in_current=col("typical") & _between_midnights(half_lookback, lit(1)),
        ),
    )
    sums = daily_totals.groupBy(*keys).agg(
        stats.least_squares_slope(-col("age"), col("readings")).alias("slope"),
        (F.min("age") <= 0).alias("seen"),
        *[F.sum(name).alias(name) for name in _HALF_SUMS],
    )
    return with_half_averages(sums)


def _age_in_days() -> Column:
    return datediff("alert_date", "day")


def _between_midnights(max_age: Column, min_age: Column) -> Column:
    age = _age_in_days()
    return (age <= max_age) & (
        (age > min_age) | ((age == min_age) & col("at_midnight"))
    )
