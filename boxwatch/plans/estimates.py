"""Approximate fleet-wide metrics from sketches, which need one pass and fixed memory per group."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    expr,
    inline,
    percentile_approx,
    regexp_replace,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from boxwatch.functions.clock import explode_date_range, utc_date, whole_seconds_between
from boxwatch.operators import sessions
from boxwatch.operators.bands import get_cat_readings
from boxwatch.operators.boxes import with_device_info
from boxwatch.operators.parsing import COUNTER_EVENT, WEIGHT_EVENT, text_starts_with
from boxwatch.sources.tables import Tables

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Distinct counts are exact up to 2 ** precision, with a standard error of 0.8% above that.
_DISTINCT_PRECISION = 14


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 visit durations per device model and date."""
    tables = Tables(spark, data_dir)
    visits = sessions.get_completed_visits(tables.activity_log, tables)
    return (
        with_device_info(visits, tables.devices)
        .groupBy("model", utc_date("start_time").alias("visit_date"))
        .agg(
            count("*").alias("n_visits"),
            *_approx_quantiles("duration_s", p50_s=0.5, p90_s=0.9, p99_s=0.99),
        )
    )


def approx_weight_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p05, p50 and p95 weights per cat, as a guide for setting its weight band."""
    tables = Tables(spark, data_dir)
    quantiles = _approx_quantiles(
        "weight", p05_weight=0.05, p50_weight=0.5, p95_weight=0.95
    )
    readings = get_cat_readings(tables.activity_log, tables.cats)
    return readings.groupBy("cat_id").agg(count("*").alias("n_readings"), *quantiles)


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag quantiles per fetch date. This lag is a lower bound on alert latency."""
    entries = Tables(spark, data_dir).activity_log.dropna(subset="ts")
    lags = entries.withColumn("lag", whole_seconds_between("ts", "fetched_at"))
    return lags.groupBy(utc_date("fetched_at").alias("fetch_date")).agg(
        count("*").alias("n_entries"),
        count_if(col("lag") < 0).alias("n_ahead"),
        *_approx_quantiles("lag", p50_s=0.5, p95_s=0.95, p99_s=0.99),
    )


def approx_active_cats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cats and devices with a reading, per date and trailing 7-day window.

    Weekly counts are unions of the daily sketches, so each reading is scanned once.
    """
    tables = Tables(spark, data_dir)
    id_cols = {"cats": "cat_id", "devices": "device_id"}
    sketches = (
        get_cat_readings(tables.activity_log, tables.cats)
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            *[
                theta_sketch_agg(column, _DISTINCT_PRECISION).alias(name)
                for name, column in id_cols.items()
            ]
        )
    )
    is_same_day = col("day") == col("active_date")
    daily = [
        F.max(when(is_same_day, theta_sketch_estimate(name))).alias(f"{name}_day")
        for name in id_cols
    ]
    unions = {name: theta_union_agg(name, _DISTINCT_PRECISION) for name in id_cols}
    weekly = [
        theta_sketch_estimate(union).alias(f"{name}_week")
        for name, union in unions.items()
    ]
    windowed = sketches.withColumn(
        "active_date", explode_date_range(col("day"), date_add("day", 6))
    )
    return (
        windowed.groupBy("active_date").agg(*daily, *weekly).dropna(subset="cats_day")
    )


def frequent_unparsed_texts(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find frequent patterns in texts the parser does not recognize, with numbers masked as '#'."""
    is_unknown = (
        (col("action_kind") == "text")
        & ~text_starts_with(WEIGHT_EVENT)
        & ~text_starts_with(COUNTER_EVENT)
    )
    texts = Tables(spark, data_dir).activity_log.filter(is_unknown)
    return _find_heavy_hitters(
        texts.select(regexp_replace("action", "[0-9]+", "#").alias("shape")),
        [],
        "shape",
        share,
    )


def approx_noisy_devices(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find devices that produced a large share of a date's entries, e.g. because of a stuck sensor."""
    entries = (
        Tables(spark, data_dir)
        .activity_log.dropna(subset="ts")
        .withColumn("event_date", utc_date("ts"))
    )
    return _find_heavy_hitters(entries, ["event_date"], "device_id", share)


def _approx_quantiles(value_col: str, **quantiles: float) -> list[Column]:
    """Return one aggregate column per named quantile, all computed from a single sketch."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def _find_heavy_hitters(
    df: DataFrame, keys: list[str], item_col: str, share: float
) -> DataFrame:
    """Return all items with at least `share` of their group's rows and none with less than `share / 2`.

    The sketch is sized to keep its error below `share / 4`, and the filter threshold is
    the midpoint of the two bounds.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(12 / share)
    top_items = expr(f"approx_top_k({item_col}, {top_k}, {max_items_tracked})")
    return (
        df.groupBy(*keys)
        .agg(top_items.alias("top"), count("*").alias("total"))
        .select(*keys, "total", inline("top"))
        .filter(col("count") >= col("total") * share * 0.75)
        .select(*keys, col("item").alias(item_col), col("count").alias("n_estimate"))
    )
