"""Reports on the cats' weights."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    least,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from boxwatch.functions.clock import days_before, utc_midnight, in_date_range, utc_date
from boxwatch.functions.stats import MILLION, exceeds_threshold, to_millionths
from boxwatch.operators import lookback
from boxwatch.operators.bands import get_cat_readings
from boxwatch.operators.parsing import WEIGHT_EVENT, text_starts_with
from boxwatch.plans.periods import RUN_DATE
from boxwatch.settings import DEFAULTS, Settings
from boxwatch.sources.increments import IncrementalSource
from boxwatch.sources.scratch import resolve_table_path
from boxwatch.sources.store import KeyedTable
from boxwatch.sources.tables import Tables

_CAT_DAY_KEYS = ["cat_id", "reading_date"]
_SUMMARY_SCHEMA = """
    cat_id bigint, reading_date date, n_readings bigint, min_weight double, max_weight double,
    total_weight double, latest struct<ts: timestamp, weight: double>, updated_at timestamp"""


def clean_weight_readings(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return all readings in the lookback period, with `kept` false for outliers to exclude from averages."""
    tables = Tables(spark, data_dir)
    in_period = col("ts").between(
        utc_midnight(days_before(run_date, settings.lookback_days)),
        utc_midnight(run_date),
    )
    readings = get_cat_readings(tables.activity_log.filter(in_period), tables.cats)
    return lookback.with_mean_stddev(readings, ["cat_id"], col("weight")).select(
        "cat_id",
        "device_id",
        "ts",
        "weight",
        col("mean").alias("mean_weight"),
        col("deviation").alias("sd_weight"),
        lookback.is_inlier("weight", settings.weight_stddev_multiplier).alias("kept"),
    )


def weight_drop_calendar(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    settings: Settings = Settings(lookback_days=14),
) -> DataFrame:
    """Compare each cat's mean weight, excluding outliers, between the two halves of the lookback period.

    The halves cover every calendar day in full, whereas the weight rule omits the middle and last days.
    """
    tables = Tables(spark, data_dir)
    in_period = in_date_range(
        "ts", days_before(run_date, settings.lookback_days), days_before(run_date, 1)
    )
    weight_counts = lookback.count_daily_weights(
        get_cat_readings(tables.activity_log.filter(in_period), tables.cats)
    )
    is_inlier = lookback.is_inlier("weight", settings.weight_stddev_multiplier)
    is_recent = col("day") >= days_before(run_date, settings.lookback_days // 2)
    averages = (
        lookback.with_weighted_mean_stddev(
            weight_counts, ["cat_id"], "weight", col("n")
        )
        .groupBy("cat_id")
        .agg(
            *lookback.period_aggregates(
                "weight",
                in_past=is_inlier & ~is_recent,
                in_current=is_inlier & is_recent,
            )
        )
        .transform(lookback.with_half_averages)
    )
    cat_averages = tables.cats.select("cat_id").join(averages, "cat_id", "left")
    return cat_averages.withColumn(
        "at_risk", col("difference") > settings.weight_drop_threshold
    )


def weight_change_points(
    spark: SparkSession, data_dir: str, min_readings: int = 5
) -> DataFrame:
    """Find the best change point date in each cat's weights, with at least `min_readings` on each side.

    Minimizing within-segment variance is equivalent to maximizing between-segment variance,
    which can be computed for all candidate dates at once from running sums of daily totals.
    """
    tables = Tables(spark, data_dir)
    daily = (
        get_cat_readings(tables.activity_log, tables.cats)
        .groupBy("cat_id", utc_date("ts").alias("change_date"))
        .agg(count("*").alias("n"), F.sum(to_millionths("weight")).alias("total"))
    )
    window = Window.partitionBy("cat_id")
    preceding = window.orderBy("change_date").rowsBetween(Window.unboundedPreceding, -1)
    splits = daily.select(
        "cat_id",
        "change_date",
        *[
            F.sum(name).over(preceding).alias(f"{name}_before")
            for name in ("n", "total")
        ],
        *[
            (F.sum(name).over(window) - F.sum(name).over(preceding)).alias(
                f"{name}_after"
            )
            for name in ("n", "total")
        ],
    )
    n_before, n_after, total_before, total_after = map(
        col, ("n_before", "n_after", "total_before", "total_after")
    )
    split_score = (
        F.pow(total_before * n_after - total_after * n_before, 2) / n_before / n_after
    )
    return (
        splits.filter(least(zeroifnull(n_before), n_after) >= min_readings)
        .withColumn("score", split_score)
        .withColumn(
            "is_best", ~exceeds_threshold(F.max("score").over(window), col("score"))
        )
        .withColumn(
            "place", row_number().over(window.orderBy(desc("is_best"), "change_date"))
        )
        .filter(col("place") == 1)
        .select(
            "cat_id",
            "change_date",
            n_before,
            (total_before / n_before / MILLION).alias("mean_before"),
            n_after,
            (total_after / n_after / MILLION).alias("mean_after"),
        )
    )


def cat_daily_summary_upsert(
    spark: SparkSession,
    data_dir: str,
    base_dir: str | None = None,
    max_batches: int = 2,
) -> DataFrame:
    """Upsert newly stored readings into a daily summary per cat, including late-arriving data of any age."""
    tables = Tables(spark, data_dir)
    summary = KeyedTable(
        spark,
        resolve_table_path(spark, base_dir, "cat_days"),
        _SUMMARY_SCHEMA,
        _CAT_DAY_KEYS,
        "reading_date",
    )

    def to_summary_rows(entries: DataFrame) -> DataFrame:
        return get_cat_readings(entries, tables.cats).select(
            "cat_id",
            utc_date("ts").alias("reading_date"),
            lit(1).alias("n_readings"),
            *[
                col("weight").alias(name)
                for name in ("min_weight", "max_weight", "total_weight")
            ],
            struct("ts", "weight").alias("latest"),
            col("fetched_at").alias("updated_at"),
        )

    source = IncrementalSource(
        tables,
        "activity_log",
        resolve_table_path(spark, base_dir, "cat_days_inbox"),
        text_starts_with(WEIGHT_EVENT),
    )
    for batch_name, entries in source.increments(
        "fetched_at", max_batches, done=summary.names()
    ):
        summary.merge(to_summary_rows(entries), _merge_summaries, batch_name)
    return summary.read().select(
        *_CAT_DAY_KEYS,
        "n_readings",
        "min_weight",
        "max_weight",
        (col("total_weight") / col("n_readings")).alias("mean_weight"),
        col("latest.weight").alias("last_weight"),
        "updated_at",
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    agg_funcs = {
        "n_readings": F.sum,
        "min_weight": F.min,
        "max_weight": F.max,
        "total_weight": F.sum,
        "latest": F.max,
        "updated_at": F.max,
    }
    return summaries.groupBy(*_CAT_DAY_KEYS).agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )
