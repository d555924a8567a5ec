"""Built-in device status codes, for deployments without their own lookup table."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from boxwatch.sources import schemas

# (status code, event type label, status family)
STATUSES = [
    ("BONNET_REMOVED", "Bonnet Removed", "other"),
    ("CAT_DETECTED", "Cat Detected", "visit"),
    ("CAT_SENSOR_FAULT", "Cat Sensor Fault", "fault"),
    ("CAT_SENSOR_INTERRUPTED", "Cat Sensor Interrupted", "visit"),
    ("CAT_SENSOR_TIMING", "Cat Sensor Timing", "visit"),
    ("CLEAN_CYCLE", "Clean Cycle In Progress", "cycle"),
    ("CLEAN_CYCLE_COMPLETE", "Clean Cycle Complete", "cycle"),
    ("DRAWER_FULL", "Drawer Full", "drawer"),
    ("DRAWER_FULL_1", "Drawer Full 1", "drawer"),
    ("DRAWER_FULL_2", "Drawer Full 2", "drawer"),
    ("DUMP_HOME_POSITION_FAULT", "Dump Home Position Fault", "fault"),
    ("DUMP_POSITION_FAULT", "Dump Position Fault", "fault"),
    ("EMPTY_CYCLE", "Empty Cycle", "cycle"),
    ("HOME_POSITION_FAULT", "Home Position Fault", "fault"),
    ("OFF", "Off", "down"),
    ("OFFLINE", "Offline", "down"),
    ("OVER_TORQUE_FAULT", "Over Torque Fault", "fault"),
    ("PAUSED", "Paused", "other"),
    ("PINCH_DETECT", "Pinch Detect", "fault"),
    ("POWER_DOWN", "Power Down", "down"),
    ("POWER_UP", "Power Up", "other"),
    ("READY", "Ready", "other"),
    ("STARTUP_CAT_SENSOR_FAULT", "Startup Cat Sensor Fault", "fault"),
    ("STARTUP_DRAWER_FULL", "Startup Drawer Full", "drawer"),
    ("STARTUP_PINCH_DETECT", "Startup Pinch Detect", "fault"),
    ("UNKNOWN", "Unknown", "other"),
]


def create_status_codes_df(spark: SparkSession) -> DataFrame:
    """Create the status code lookup table. It is built via Arrow so that Spark has an accurate size estimate."""
    columns = [list(column) for column in zip(*STATUSES)]
    return spark.createDataFrame(
        pa.table(columns, ["code", "label", "family"]), schemas.STATUS_CODES
    )
