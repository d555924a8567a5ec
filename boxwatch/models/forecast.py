"""Forecast each cat's daily visit count as a per-cat baseline of typical usage."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    datediff,
    inline,
    lag,
    lit,
    percentile,
    struct,
    zeroifnull,
)

from boxwatch.functions.clock import (
    days_before,
    explode_date_range,
    utc_midnight,
    utc_date,
)
from boxwatch.models.features import decay_weight_sum
from boxwatch.operators.bands import get_cat_readings
from boxwatch.plans.periods import RUN_DATE
from boxwatch.sources.tables import Tables

# Weight of the most recent day, scaled up because Spark's percentile only accepts integer weights.
_FULL_WEIGHT = 1e9


def visit_count_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = days_before(RUN_DATE, 3),
    horizon_days: int = 3,
    decay: float = 0.85,
) -> DataFrame:
    """Forecast daily visits from `cutoff` onwards as the weighted median of each cat's earlier daily counts.

    Weights shrink by a factor of `decay` per day of age, so the forecast adapts to changing habits.
    The median minimises absolute error and is robust to a single spike or outage. Days without
    visits count as zero, but only after the cat's first reading.
    """
    tables = Tables(spark, data_dir)
    history_end = days_before(cutoff, 1)
    forecast_end = history_end + timedelta(days=horizon_days)
    readings = get_cat_readings(
        tables.activity_log.filter(col("ts") < utc_midnight(cutoff)), tables.cats
    )
    daily_counts = readings.groupBy(
        "cat_id", datediff(lit(history_end), utc_date("ts")).alias("age")
    ).count()
    age = col("age")
    next_age = lag("age", default=-1).over(Window.partitionBy("cat_id").orderBy("age"))

    def make_weighted_count(
        visits: Column, start_age: Column, end_age: Column
    ) -> Column:
        return struct(
            visits.alias("visits"),
            ceil(_FULL_WEIGHT * decay_weight_sum(start_age, end_age, decay)).alias(
                "weight"
            ),
        )

    weighted_counts = array(
        make_weighted_count(col("count"), age, age + 1),
        make_weighted_count(lit(0), col("next_age") + 1, age),
    )
    medians = (
        daily_counts.withColumn("next_age", next_age)
        .select("cat_id", inline(weighted_counts))
        .groupBy("cat_id")
        .agg(percentile("visits", 0.5, col("weight")).alias("median"))
    )
    return tables.cats.join(medians, "cat_id", "left").select(
        "cat_id",
        explode_date_range(cutoff, forecast_end).alias("visit_date"),
        zeroifnull("median").alias("expected_visits"),
    )
