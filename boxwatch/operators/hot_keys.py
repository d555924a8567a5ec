"""Detect hot (skewed) keys, so that only those are split across multiple tasks.

Splitting a key requires extra shuffles or replicating the other side of a join. Nearly all accounts
and boxes are small and should not incur that overhead.
"""

import math
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit, map_from_arrays, when, xxhash64

from boxwatch.operators.spreading import get_rows_per_task

# Session config key for a fixed row count above which a key is considered hot.
HOT_KEY_ROWS = "spark.boxwatch.hotKeyRows"

# If that is unset, a key is hot when it exceeds this minimum row count and also exceeds either
# this fraction of an average task's rows or the target rows per task.
_MIN_HOT_KEY_ROWS = 100_000
_HOT_KEY_TASK_FRACTION = 0.5

# Maximum number of hot keys to track. If there are more, all keys are treated as hot.
_MAX_HOT_KEYS = 1000
# Expected number of sampled rows for the smallest key that could be hot.
_PROBED_ROWS = 100

Path = Callable[..., DataFrame]


class HotKeys:
    """Identifies the values of `keys` that would cause straggler tasks or have more than about `limit` rows.

    On first use, a small job samples only the key columns to estimate row counts. The estimate affects
    only how the work is distributed: every row is processed, and the result is the same.
    """

    def __init__(self, df: DataFrame, keys: list[str], limit: int | None = None):
        self._rows = df
        self._keys = keys
        self._limit = limit
        self._fingerprint = xxhash64(*keys)

    def route(self, *dfs: DataFrame, ordinary: Path, hot: Path) -> DataFrame:
        """Apply `hot` to the hot-key rows of each DataFrame and `ordinary` to the rest, then union the results."""
        if not self._parts:
            return ordinary(*dfs)
        if len(self._parts) > _MAX_HOT_KEYS:
            return hot(*dfs)
        is_hot = self._fingerprint.isin(*self._parts)
        ordinary_result = ordinary(*[df.filter(~is_hot) for df in dfs])
        return ordinary_result.unionByName(hot(*[df.filter(is_hot) for df in dfs]))

    def n_parts(self) -> Column:
        """Return the number of buckets to split each row's key into; 1 if the key is not hot."""
        if not self._parts:
            return lit(1)
        buckets_by_hash = map_from_arrays(
            lit(list(self._parts)), lit(list(self._parts.values()))
        )
        default_buckets = (
            min(self._parts.values()) if len(self._parts) > _MAX_HOT_KEYS else 1
        )
        return when(
            self._fingerprint.isin(*self._parts), buckets_by_hash[self._fingerprint]
        ).otherwise(default_buckets)

    def n_rows(self) -> int:
        """Return the estimated total row count across all keys."""
        return round(self._sizes.get(None, 0))

    @cached_property
    def _fixed_limit(self) -> int:
        return self._limit or int(self._rows.sparkSession.conf.get(HOT_KEY_ROWS, "0"))

    @cached_property
    def _sizes(self) -> dict[int | None, float]:
        """Estimated row counts of the largest keys by key hash, with the overall total under None."""
        fraction = min(1.0, _PROBED_ROWS / (self._fixed_limit or _MIN_HOT_KEY_ROWS))
        sampled = (
            self._rows.select(self._keys)
            .sample(fraction, seed=0)
            .select(self._fingerprint.alias("key"))
        )
        top_keys = (
            sampled.rollup("key")
            .count()
            .orderBy(desc("count"))
            .limit(_MAX_HOT_KEYS + 2)
        )
        return {key: count / fraction for key, count in top_keys.collect()}

    @cached_property
    def _parts(self) -> dict[int, int]:
        """The number of tasks needed for each of the largest hot keys, by key hash."""
        spark = self._rows.sparkSession
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        sizes = {key: size for key, size in self._sizes.items() if key is not None}
        skew_threshold = min(
            self.n_rows() / n_tasks * _HOT_KEY_TASK_FRACTION, get_rows_per_task(spark)
        )
        limit = self._fixed_limit or max(_MIN_HOT_KEY_ROWS, skew_threshold)
        return {
            key: min(math.ceil(size / limit), n_tasks)
            for key, size in sorted(sizes.items())
            if size > limit
        }
