"""Shuffle partition sizing based on row counts.

Adaptive query execution sizes partitions by compressed bytes. Narrow rows take tens of times more space once
sorted and grouped, and more still if replicated after the shuffle, so this module uses row counts instead.
"""

import math

from pyspark.sql import DataFrame, SparkSession

# Spark config key for the target number of rows sorted and grouped per task.
ROWS_PER_TASK_CONF = "spark.boxwatch.taskRows"

_DEFAULT_ROWS_PER_TASK = 500_000


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))


def repartition_by_key(
    df: DataFrame, keys: list[str], estimated_rows: int
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with `estimated_rows` to limit task size."""
    spark = df.sparkSession
    num_partitions = math.ceil(estimated_rows / get_rows_per_task(spark))
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )
