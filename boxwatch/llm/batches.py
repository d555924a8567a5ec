"""Helpers for applying vectorized functions to a DataFrame in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxwatch.llm.words import is_run_start, sizes_to_offsets, encode_utf8

# Bytes of text per batch, small enough for the derived arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 19

# One NumPy array, Arrow array or list per schema field.
Columns = Sequence[Sequence]


def with_text_results(
    df: DataFrame, text_col: str, schema: str, func: Callable[[list[bytes]], Columns]
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to batches of UTF-8 texts.

    Only the text column is sent to the Python workers. `func` is broadcast along with any model it references.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    load_func = shared(df.sparkSession, func)

    @arrow_udf(spark_schema)
    def text_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_func = load_func()
        for texts in batches:
            for chunk in _parts(texts, BATCH_BYTES):
                yield _record_batch(
                    batch_func(encode_utf8(texts[chunk])), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that Spark doesn't evaluate it again for a filter on its output.
    results = text_results.asNondeterministic()(col(text_col).cast("string"))
    tmp_col = f"results_{uuid4().hex}"
    return (
        df.withColumn(tmp_col, results)
        .withColumns({field: col(tmp_col)[field] for field in spark_schema.names})
        .drop(tmp_col)
    )


def map_partitions(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Broadcast `func` and apply it to each partition's record batches, producing rows with `schema`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    load_func = shared(df.sparkSession, func)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in load_func()(batches):
            yield _record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches into chunks with about `target_bytes` in the `text` column, and yield each with its texts."""
    for batch in batches:
        for chunk in _parts(batch["text"], target_bytes):
            yield batch[chunk], encode_utf8(batch["text"][chunk])


def shared(spark: SparkSession, value: object) -> Callable:
    """Broadcast a value of bounded size, and return a loader that gives each task its own copy."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast.value)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list column, treating nulls as empty lists."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), sizes_to_offsets(
        sizes
    )


def _parts(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Return slices that divide `texts` into chunks of about `target_bytes`.

    Texts are never split, so a chunk can exceed the target by at most the size of its last text.
    """
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    boundaries = [
        *np.flatnonzero(is_run_start(byte_offsets // target_bytes)).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def _record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
