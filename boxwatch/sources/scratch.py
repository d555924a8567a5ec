"""Scratch space for intermediate data on the cluster's shared storage."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from boxwatch.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="boxwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/boxwatch/{prefix}-{uuid4().hex}"


def resolve_table_path(
    spark: SparkSession, base_dir: str | None, table_name: str
) -> str:
    """Return the table's path under `base_dir`, or a new scratch path for a one-off run."""
    return (
        f"{base_dir}/{table_name}" if base_dir else new_scratch_path(spark, table_name)
    )


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to the scratch directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for downstream joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Workspace:
    """Context manager for the tables that a multi-step job materializes in the scratch directory.

    Each write truncates the lineage, so upstream shuffle files are cleaned up as soon as it completes.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)
        self._n_tables = 0

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        files.delete_dir(self._spark, f"{self._folder}/steps")

    def step(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate DataFrame that is deleted when the context exits."""
        return self._written(rows, "steps")

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame that is retained after the context exits."""
        return self._written(rows, "results")

    def _written(self, rows: DataFrame, subdir: str) -> DataFrame:
        self._n_tables += 1
        path = f"{self._folder}/{subdir}/{self._n_tables}"
        previous_setting = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            rows.write.parquet(path, compression="zstd")
        finally:
            # If cleanup was already enabled, another thread may have set it for its own write and will reset it.
            if previous_setting != "true":
                self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return self._spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across actions until the context exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
