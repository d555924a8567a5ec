"""SparkSession builder with the recommended configuration for these jobs."""

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets a task write to multiple date partitions concurrently without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Streaming state has one row per device and may not fit in the JVM heap, so store it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression slows plan building down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterative jobs repeat the same plans, so cache generated code and keep compilation fast.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The recommended settings only affect performance; `options` overrides them."""
    builder = SparkSession.builder.appName("boxwatch").config(
        map=RECOMMENDED_CONF | (options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
