"""Daily per-cat features and feature transforms shared by the models."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    cos,
    count,
    lit,
    median,
    pmod,
    sin,
    unix_seconds,
)

from boxwatch.functions.clock import DAY, utc_midnight, utc_date
from boxwatch.operators.bands import get_cat_readings
from boxwatch.operators.parsing import DEVICE_KEYS
from boxwatch.operators.sessions import get_attributed_visits
from boxwatch.sources.tables import Tables

# The duration transform is approximately logarithmic well above this value.
_SHORT_VISIT_SECONDS = 20


def time_of_day_angle(ts_col: str) -> Column:
    """Encode the time of day as an angle in radians, so that 23:59 is adjacent to 00:00."""
    return pmod(unix_seconds(ts_col), lit(DAY)) * (math.tau / DAY)


def log_scaled_duration() -> Column:
    """Scale `duration_s` with asinh, a log-like transform that is also defined for zero and negative values."""
    return asinh(col("duration_s") / _SHORT_VISIT_SECONDS)


def decay_weight_sum(start_age: Column, end_age: Column, decay: float) -> Column:
    """Return the sum of `decay ** age` for ages in [start_age, end_age), measured in days."""
    return (
        end_age - start_age
        if decay == 1
        else (F.pow(decay, start_age) - F.pow(decay, end_age)) / (1 - decay)
    )


def cat_days(tables: Tables, before: date) -> DataFrame:
    """Return one row per cat and UTC `day` with a weight reading, for all history before the given date.

    Columns are the number of `visits`, the median `weight`, the mean time-of-day vector
    (`time_x`, `time_y`), and the median `duration_s` of the `n_timed` completed visits.
    Sessions are split at midnight so that no row depends on data from a later day.
    """
    entries = tables.activity_log.filter(col("ts") < utc_midnight(before)).withColumn(
        "day", utc_date("ts")
    )
    reading_stats = (
        get_cat_readings(entries, tables.cats)
        .groupBy("cat_id", "day")
        .agg(
            count("*").alias("visits"),
            median("weight").alias("weight"),
            avg(cos(time_of_day_angle("ts"))).alias("time_x"),
            avg(sin(time_of_day_angle("ts"))).alias("time_y"),
        )
    )
    duration_stats = (
        get_attributed_visits(entries, tables, [*DEVICE_KEYS, "day"])
        .groupBy("cat_id", "day")
        .agg(median("duration_s").alias("duration_s"), count("*").alias("n_timed"))
    )
    return reading_stats.join(duration_stats, ["cat_id", "day"], "left")
