"""Exact corpus-wide counts of 64-bit keys, such as word hashes or n-gram ids."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from boxwatch.llm.batches import Columns, map_partitions, text_batches


def count_keys(
    df: DataFrame, extract_keys: Callable[[list[bytes]], np.ndarray], least: int = 1
) -> DataFrame:
    """Return each `key` extracted from the `text` column with its count `n`, filtered to `n >= least`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, texts in text_batches(batches):
            yield np.unique(extract_keys(texts), return_counts=True)

    partial_counts_df = map_partitions(
        df.select("text"), "key long, n long", count_partition
    )
    return (
        partial_counts_df.groupBy("key")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= least)
    )
