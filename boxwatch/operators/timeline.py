"""Skew-aware window computations over each key's timeline.

A window partitioned by key and ordered by time needs one shuffle, but sends all rows of a busy account
or box to one task. `Timelines` uses that approach for non-skewed keys. `BucketedTimelines` gives the same
results for hot keys, and `apply_over_timelines` routes each key to the appropriate implementation.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, last, lead, least, when

from boxwatch.functions.clock import DAY, HOUR, period_number
from boxwatch.operators.hot_keys import HotKeys
from boxwatch.operators.spreading import repartition_by_key
from boxwatch.sources.scratch import materialize

AggregateFn = Callable[[Column], Column]


def time_bucket(df: DataFrame) -> Column:
    """Return the time bucket of `ts`: one hour, or shorter if needed to spread a day over all shuffle partitions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return period_number("ts", min(math.ceil(DAY / n_partitions), HOUR))


class Timelines:
    """Window operations ordered by `ts`, for keys that fit in one task. `n_rows` is the estimated total row count."""

    def __init__(self, keys: list[str], n_rows: int = 0):
        self.keys = keys
        self._n_rows = n_rows

    def instants(self, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Aggregate to one row per key and timestamp, as required by the other methods."""
        return (
            repartition_by_key(df, self.keys, self._n_rows)
            .groupBy(*self.keys, "ts")
            .agg(*agg_exprs)
        )

    def segments(
        self,
        df: DataFrame,
        is_marker: Column,
        agg_exprs: list[Column],
        backwards: bool = False,
    ) -> DataFrame:
        """Split each timeline at the rows where `is_marker` is true and aggregate each segment.

        A row belongs to the latest marker at or before it, or with `backwards` to the earliest
        at or after it. The result has one row per key and `marker_at`, which is null for rows that
        have no such marker. Each of `agg_exprs` must be aliased to its input column name and be able
        to re-aggregate its own partial results, e.g. `F.max("x").alias("x")`.
        """
        marked = df.withColumn("marker_at", when(is_marker, col("ts")))
        segmented = marked.withColumn("marker_at", _latest_marker(self.keys, backwards))
        return segmented.groupBy(*self.keys, "marker_at").agg(*agg_exprs)

    def with_preceding(
        self,
        df: DataFrame,
        output_col: str,
        agg_fn: AggregateFn,
        value: Column,
        backwards: bool = False,
    ) -> DataFrame:
        """Add the running sum, minimum or maximum of `value` over the key's strictly earlier rows.

        With `backwards`, aggregate over later rows instead. The result is null if there are none.
        """
        return df.withColumn(
            output_col, agg_fn(value).over(_before(self.keys, "ts", backwards))
        )


class BucketedTimelines(Timelines):
    """Timelines partitioned by time bucket to avoid skew. Without keys, the whole table is one timeline.

    Windows run within buckets, and only boundary state is propagated between them. Rows with the
    same key and timestamp are aggregated before the shuffle, so a window partition holds at most
    one row per timestamp in a bucket, or two rows per bucket of a key's history.
    """

    def instants(self, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        return df.groupBy(*self.keys, "ts").agg(*agg_exprs)

    def segments(
        self,
        df: DataFrame,
        is_marker: Column,
        agg_exprs: list[Column],
        backwards: bool = False,
    ) -> DataFrame:
        bucket_keys = [*self.keys, "slice"]
        merge_keys = [*self.keys, "lane"]
        is_last_in_bucket = (
            lead("ts").over(_ordered_window(bucket_keys, "ts", backwards)).isNull()
        )
        partial_segments = (
            df.withColumns(
                {"slice": time_bucket(df), "marker_at": when(is_marker, col("ts"))}
            )
            .withColumns(
                {
                    "marker_at": _latest_marker(bucket_keys, backwards),
                    "ends_slice": is_last_in_bucket,
                }
            )
            .groupBy(*bucket_keys, "marker_at")
            .agg(
                F.min("ts").alias("ts"),
                F.max("ends_slice").alias("ends_slice"),
                *agg_exprs
            )
        )
        # Segments between two markers in a bucket are complete and stay partitioned by bucket. Only each bucket's
        # first and last segments share a partition (null `lane`), where they are merged with their neighbours.
        is_complete = col("marker_at").isNotNull() & ~col("ends_slice")
        return (
            partial_segments.withColumn("lane", when(is_complete, col("slice")))
            .withColumn("marker_at", _latest_marker(merge_keys, backwards))
            .groupBy(*merge_keys, "marker_at")
            .agg(*agg_exprs)
            .drop("lane")
        )

    def with_preceding(
        self,
        df: DataFrame,
        output_col: str,
        agg_fn: AggregateFn,
        value: Column,
        backwards: bool = False,
    ) -> DataFrame:
        combine = {F.sum: _add, F.min: least, F.max: greatest}[agg_fn]
        bucket_keys = [*self.keys, "slice"]
        bucketed = materialize(df, "instants").withColumn("slice", time_bucket(df))
        preceding_bucket_aggs = (
            bucketed.groupBy(*bucket_keys)
            .agg(agg_fn(value).alias("carried"))
            .withColumn(
                "carried",
                agg_fn(col("carried")).over(_before(self.keys, "slice", backwards)),
            )
        )
        return (
            bucketed.withColumn(
                output_col, agg_fn(value).over(_before(bucket_keys, "ts", backwards))
            )
            .join(preceding_bucket_aggs, bucket_keys)
            .withColumn(output_col, combine(col(output_col), col("carried")))
            .drop("slice", "carried")
        )


def apply_over_timelines(
    df: DataFrame,
    keys: list[str],
    transform: Callable[[DataFrame, Timelines], DataFrame],
) -> DataFrame:
    """Apply `transform` using `Timelines` for non-skewed keys and `BucketedTimelines` for hot keys."""
    hot_keys = HotKeys(df, keys)
    return hot_keys.route(
        df,
        ordinary=lambda subset: transform(subset, Timelines(keys, hot_keys.n_rows())),
        hot=lambda subset: transform(subset, BucketedTimelines(keys)),
    )


def _ordered_window(
    partition_cols: list[str], order_col: str, backwards: bool
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(
        desc(order_col) if backwards else order_col
    )


def _before(partition_cols: list[str], order_col: str, backwards: bool) -> WindowSpec:
    return _ordered_window(partition_cols, order_col, backwards).rowsBetween(
        Window.unboundedPreceding, -1
    )


def _latest_marker(partition_cols: list[str], backwards: bool) -> Column:
    running_window = _ordered_window(partition_cols, "ts", backwards).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return last("marker_at", ignorenulls=True).over(running_window)


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
