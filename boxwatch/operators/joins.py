"""Join helpers that handle skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from boxwatch.operators.hot_keys import HotKeys

# Number of salt buckets per key when the hot keys are unknown.
_PARTS_PER_KEY = 8


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    where: Column | None = None,
    hot_keys: HotKeys | None = None,
    small_bytes: int = -1,
) -> DataFrame:
    """Join `rows` to a smaller lookup table on `keys` and an optional `where`, as an inner, left or semi join.

    The table is broadcast only if it is below the session's broadcast threshold or `small_bytes`.
    Otherwise the join is salted: each key's rows are split into buckets, and the table is replicated
    per bucket. Given `hot_keys` on some or all of the join keys, only hot keys are salted.

    The salt is derived from the row's input partition ID. This distributes even exact duplicates and
    is stable across task retries. Spark cannot push filters down past it, so filter the rows beforehand.

    Salting also means that both sides are shuffled right before the join and no downstream step reuses
    its partitioning. Adaptive query execution needs this plan shape to split any partition that is
    still skewed.
    """
    if _fits_broadcast(table, small_bytes):
        return _join(rows, broadcast(table), keys, where, how)
    n_buckets = hot_keys.n_parts() if hot_keys else lit(_PARTS_PER_KEY)
    salted = rows.withColumn("salt", spark_partition_id() % n_buckets)
    replicated = table.withColumn("salt", explode(sequence(lit(0), n_buckets - 1)))
    return _join(salted, replicated, [*keys, "salt"], where, how).drop("salt")


def null_safe_filter_join(
    rows: DataFrame, filter_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Perform a 'left_semi' or 'left_anti' join using null-safe equality on the join keys."""
    renamed = filter_df.select([col(key).alias(f"other_{key}") for key in keys])
    return rows.join(
        renamed, [col(key).eqNullSafe(col(f"other_{key}")) for key in keys], how
    )


def prefilter_by_keys(
    rows: DataFrame, filter_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Drop rows whose key is not in `filter_df`, if its keys are small enough to broadcast.

    Otherwise all rows are kept, so use this only to reduce the input of a later shuffle.
    """
    filter_df = filter_df.select(keys)
    return (
        rows.join(broadcast(filter_df), keys, "left_semi")
        if _fits_broadcast(filter_df, -1)
        else rows
    )


def _join(
    rows: DataFrame, table: DataFrame, keys: list[str], where: Column | None, how: str
) -> DataFrame:
    if where is None:
        return rows.join(table, keys, how)
    key_aliases = {key: f"other_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    return rows.join(
        table.withColumnsRenamed(key_aliases), [*key_conditions, where], how
    ).drop(*key_aliases.values())


def _fits_broadcast(table: DataFrame, small_bytes: int) -> bool:
    """Check if the table is small enough to broadcast. Uses the JVM, as PySpark has no API for plan size estimates."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max(
        threshold, small_bytes
    )
