"""Predict the probability that a device reports a fault in the coming week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, explode, lit, sqrt, when

from boxwatch.functions.clock import days_before, utc_midnight, utc_date
from boxwatch.models.logistic import fit_probability_column
from boxwatch.operators.boxes import with_device_info
from boxwatch.operators.joins import lookup_join
from boxwatch.operators.parsing import DEVICE_KEYS, is_status, with_status
from boxwatch.plans.periods import RUN_DATE
from boxwatch.sources.scratch import materialize
from boxwatch.sources.tables import Tables


def device_fault_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = days_before(RUN_DATE, 6),
    horizon_days: int = 7,
) -> DataFrame:
    """Predict each device's fault `risk` for the `horizon_days` starting at `cutoff`, using only earlier logs.

    Labels are derived from the log: the model is trained on device features as of one horizon before
    the cutoff and the faults that followed, then applied to the features as of the cutoff.
    """
    tables = Tables(spark, data_dir)
    signals = {
        "faults": col("family") == "fault",
        "pauses": is_status("PAUSED"),
        "sensor_upsets": is_status("CAT_SENSOR_TIMING", "CAT_SENSOR_INTERRUPTED"),
        "cycles": is_status("CLEAN_CYCLE"),
    }
    daily_counts = (
        with_status(
            tables.activity_log.filter(col("ts") < utc_midnight(cutoff)),
            tables.status_codes,
        )
        .groupBy(*DEVICE_KEYS, utc_date("ts").alias("day"))
        .agg(*[count_if(condition).alias(name) for name, condition in signals.items()])
    )
    is_history = col("day") < col("as_of")
    snapshots = (
        daily_counts.withColumn(
            "as_of", explode(lit([days_before(cutoff, horizon_days), cutoff]))
        )
        .groupBy(*DEVICE_KEYS, "as_of")
        .agg(
            *[sqrt(avg(when(is_history, col(name)))).alias(name) for name in signals],
            F.max(~is_history & (col("faults") > 0)).alias("faulted"),
        )
        .dropna(subset="faults")
    )
    snapshots = materialize(with_device_info(snapshots, tables.devices), "box-rates")
    firmware_rates = snapshots.groupBy("as_of", "firmware").agg(
        avg("faults").alias("firmware_faults")
    )
    examples = lookup_join(snapshots, firmware_rates, ["as_of", "firmware"])
    features = [col(name) for name in (*signals, "firmware_faults")]
    risk = fit_probability_column(
        examples.filter(col("as_of") < cutoff), features, "faulted"
    )
    return examples.filter(col("as_of") == cutoff).select(
        *DEVICE_KEYS, risk.alias("risk")
    )
