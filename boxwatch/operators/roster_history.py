"""Roster version history built from owner edits, and point-in-time attribution against it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from boxwatch.functions.clock import utc_midnight
from boxwatch.operators.bands import assign_cat_ids, get_valid_bands
from boxwatch.operators.hot_keys import HotKeys
from boxwatch.operators.joins import lookup_join
from boxwatch.operators.sessions import compute_session_ids
from boxwatch.operators.timeline import (
    BucketedTimelines,
    Timelines,
    apply_over_timelines,
)
from boxwatch.sources.scratch import materialize

_ROSTER_COLUMNS = ["account_id", "removed", "cat_name", "avg_weight", "weight_range"]
_MATCH_COLUMNS = ["cat_id", "cat_name", "edit_id"]


def to_initial_versions(cats: DataFrame) -> DataFrame:
    """Convert the configured cats to the edit schema. Their null `edited_at` sorts before any real edit."""
    return cats.withColumns(
        {
            "edit_id": lit(None).cast("long"),
            "edited_at": lit(None).cast("timestamp"),
            "removed": lit(False),
        }
    )


def deciding_edits(edits: DataFrame) -> DataFrame:
    """Return each cat's latest edit, breaking timestamp ties by the highest `edit_id` (last to arrive)."""
    latest = F.max(struct("edited_at", "edit_id", *_ROSTER_COLUMNS)).alias("latest")
    return edits.groupBy("cat_id").agg(latest).select("cat_id", "latest.*")


def attribute_as_of(
    rows: DataFrame, cats: DataFrame, edits: DataFrame, max_scan_versions: int = 100
) -> DataFrame:
    """Attribute each `weight` to a cat using the roster as of its `ts`, adding `cat_id`, `cat_name` and `edit_id`.

    Accounts with at most `max_scan_versions` versions are matched by a linear scan.
    Accounts with more are indexed by time and weight instead.
    """
    changes = edits.unionByName(to_initial_versions(cats)).withColumn(
        "ts", coalesce("edited_at", utc_midnight(date.min))
    )
    versions = apply_over_timelines(changes, ["cat_id"], _versions)
    hot_accounts = HotKeys(changes, ["account_id"], max_scan_versions)
    return hot_accounts.route(
        rows, versions, ordinary=_match_by_linear_scan, hot=_match_by_segment_tree
    )


def _versions(changes: DataFrame, timelines: Timelines) -> DataFrame:
    """Build each cat's SCD Type 2 versions, valid over [`valid_from`, `valid_until`); a null end is open-ended."""
    effective_changes = timelines.instants(
        changes, F.max(struct("edit_id", *_ROSTER_COLUMNS)).alias("entry")
    )
    return (
        timelines.with_preceding(
            effective_changes, "valid_until", F.min, col("ts"), backwards=True
        )
        .select("cat_id", "entry.*", col("ts").alias("valid_from"), "valid_until")
        .filter(~col("removed"))
    )


def _match_by_linear_scan(rows: DataFrame, versions: DataFrame) -> DataFrame:
    def is_match(version: Column) -> Column:
        is_superseded = (col("ts") >= version["valid_until"]).eqNullSafe(True)
        is_active = (col("ts") >= version["valid_from"]) & ~is_superseded
        return is_active & col("weight").between(version["low"], version["high"])

    version_list = collect_list(
        struct(*_MATCH_COLUMNS, "low", "high", "valid_from", "valid_until")
    )
    account_versions = (
        get_valid_bands(versions)
        .groupBy("account_id")
        .agg(sort_array(version_list, asc=False).alias("versions"))
    )
    best_match = inline(F.slice(F.filter("versions", is_match), 1, 1))
    rows_with_versions = lookup_join(
        rows, account_versions, ["account_id"], hot_keys=HotKeys(rows, ["account_id"])
    )
    return rows_with_versions.select(*rows.columns, best_match).select(
        *rows.columns, *_MATCH_COLUMNS
    )


def _match_by_segment_tree(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Match weights to versions at a cost that scales with the sum of their counts, not the product.

    An account's changes split its timeline into epochs, which are the leaves of a segment tree. Each
    version is stored in the few nodes covering its validity interval, so each node is a static roster.
    Each weight is looked up in its epoch's leaf and ancestors, and the highest matching `cat_id` is chosen.
    """
    account_keys = ["account_id"]
    versions = materialize(versions, "versions")
    changes = (
        versions.select(
            *account_keys, explode(array("valid_from", "valid_until")).alias("ts")
        )
        .dropna()
        .distinct()
    )
    events = changes.withColumn("is_change", lit(True)).unionByName(
        rows, allowMissingColumns=True
    )
    session_ids = compute_session_ids(
        events, BucketedTimelines(account_keys), col("is_change")
    )
    epochs = materialize(session_ids.withColumnRenamed("session_id", "epoch"), "epochs")
    depth = (epochs.agg(F.max("epoch")).first()[0] or 0).bit_length()

    for bound_column, epoch_column in (
        ("valid_from", "first_epoch"),
        ("valid_until", "end_epoch"),
    ):
        versions = lookup_join(
            versions,
            epochs.toDF(*account_keys, bound_column, epoch_column),
            [*account_keys, bound_column],
            "left",
        )
    covering_nodes = _covering_nodes(
        col("first_epoch"), coalesce("end_epoch", lit(2**depth)), depth
    )
    node_versions = versions.withColumn("node", explode(covering_nodes))

    timestamp_keys = [*account_keys, "ts"]
    query_keys = [*account_keys, "epoch", "weight"]
    rows_with_epoch = lookup_join(
        rows, epochs, timestamp_keys, hot_keys=HotKeys(rows, timestamp_keys)
    )
    ancestors = array(
        [shiftright(col("epoch") + 2**depth, level) for level in range(depth + 1)]
    )
    node_queries = (
        rows_with_epoch.select(query_keys)
        .distinct()
        .withColumn("node", explode(ancestors))
    )
    best_matches = (
        assign_cat_ids(
            node_queries,
            node_versions,
            carry=_MATCH_COLUMNS[1:],
            roster=[*account_keys, "node"],
        )
        .groupBy(*query_keys)
        .agg(F.max(struct(*_MATCH_COLUMNS)).alias("winner"))
    )
    return lookup_join(rows_with_epoch, best_matches, query_keys).select(
        *rows.columns, "winner.*"
    )


def _covering_nodes(start: Column, end: Column, depth: int) -> Column:
    """Return the segment tree nodes covering the leaves in [`start`, `end`). Node n has children 2n and 2n+1."""
    nodes = []
    for level in range(depth + 1):
        low = shiftright(start + (2**depth + 2**level - 1), level)
        high = shiftright(end + 2**depth, level)
        nodes += [
            when((low < high) & (low % 2 == 1), low),
            when((low < high) & (high % 2 == 1), high - 1),
        ]
    return array_compact(array(nodes))
