"""Device health reports. A device that is down, full or faulty cannot monitor cats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, lit, try_divide, when

from boxwatch.operators import boxes
from boxwatch.operators.parsing import get_status_entries
from boxwatch.sources.tables import Tables


def device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outage intervals, from a device going offline or off until its next non-down status, if any."""
    tables = Tables(spark, data_dir)
    return boxes.find_outages(tables.activity_log, tables.status_codes)


def fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute faults per 1,000 cleaning cycles, rolled up at firmware, model and fleet grain."""
    tables = Tables(spark, data_dir)
    is_cycle = col("code") == "CLEAN_CYCLE"
    is_fault = col("family") == "fault"
    device_counts = (
        get_status_entries(tables.activity_log, tables.status_codes)
        # Other statuses only feed the device count. Null their timestamps so they deduplicate before the shuffle.
        .withColumn("ts", when(is_cycle | is_fault, col("ts")))
        .distinct()
        .groupBy("device_id")
        .agg(count_if(is_cycle).alias("cycles"), count_if(is_fault).alias("faults"))
    )
    # A rollup of empty input returns no rows, so add a placeholder to guarantee a fleet-level row.
    placeholder = spark.range(1).select(lit(0).alias("cycles"), lit(0).alias("faults"))
    fleet = boxes.with_device_info(device_counts, tables.devices).unionByName(
        placeholder, allowMissingColumns=True
    )
    grain = (
        when(grouping("model") == 1, "fleet")
        .when(grouping("firmware") == 1, "model")
        .otherwise("firmware")
    )
    return (
        fleet.rollup("model", "firmware")
        .agg(
            grain.alias("grain"),
            count("device_id").alias("n_devices"),
            F.sum("cycles").alias("n_cycles"),
            F.sum("faults").alias("n_faults"),
            try_divide(F.sum("faults") * 1000, F.sum("cycles")).alias(
                "faults_per_1000"
            ),
        )
        .filter((col("grain") == "fleet") | (col("n_devices") > 0))
        .select(
            "grain",
            "model",
            "firmware",
            "n_devices",
            "n_cycles",
            "n_faults",
            "faults_per_1000",
        )
    )


def cycle_counter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lifetime counter increments, adjusted for resets, with logged cycles per device and date."""
    tables = Tables(spark, data_dir)
    return boxes.counted_cycles(tables.activity_log, tables.status_codes)


def drawer_full_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time until each full waste drawer was emptied and the visit count in that interval."""
    return boxes.compute_drawer_waits(Tables(spark, data_dir).activity_log)
